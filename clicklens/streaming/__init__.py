"""Structured Streaming jobs: continuous ingest of log lines into the fact
table, and running counts that survive restarts through their checkpoints."""
