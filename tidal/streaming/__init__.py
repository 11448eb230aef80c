"""Structured Streaming jobs and replay-safe micro-batch sinks."""
