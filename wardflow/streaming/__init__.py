"""Structured Streaming and incremental jobs over landing folders, restartable from checkpoints."""
