"""Structured Streaming jobs that incrementally update tables as offers and scores arrive."""
