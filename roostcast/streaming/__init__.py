"""Structured Streaming jobs that consume the topics and resume from their own checkpoints."""
