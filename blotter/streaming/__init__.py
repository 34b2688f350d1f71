"""Structured Streaming jobs that incrementally update published tables as new files arrive."""
