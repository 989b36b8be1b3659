"""Structured Streaming jobs: the same transforms as the batch jobs, run as
checkpointed streaming queries with exactly-once or replay-safe sinks."""
