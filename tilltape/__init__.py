"""Spark jobs for the event logs of a retail chain and its brokerage."""
