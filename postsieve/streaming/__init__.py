"""Restartable Structured Streaming jobs. Each takes a source, data directories and a checkpoint."""
