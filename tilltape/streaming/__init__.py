"""Structured Streaming jobs. Each can process its backlog and stop, or keep running, with exactly-once recovery."""
