"""Structured Streaming versions of the feed jobs, restartable from their checkpoints."""
