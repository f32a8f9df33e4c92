"""Structured Streaming jobs. Each checkpoints to its own directory and can be restarted."""
