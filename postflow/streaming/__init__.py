"""Checkpointed Structured Streaming jobs with exactly-once sinks and durable state."""
