"""Jobs that train models on data before a cutoff and evaluate them on the data after it."""
