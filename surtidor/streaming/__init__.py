"""Structured Streaming jobs over landed records and files, restartable from checkpoints."""
