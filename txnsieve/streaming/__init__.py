"""Structured Streaming jobs that consume a topic and resume from their checkpoints after a restart."""
