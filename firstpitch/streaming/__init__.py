"""Structured Streaming jobs over landing folders: keep tables current as
landed files arrive, restartable from a checkpoint."""
