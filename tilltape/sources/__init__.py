"""Sources and sinks: schemas, the JSON wire format, logs and stored tables."""
