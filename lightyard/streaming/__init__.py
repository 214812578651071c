"""Resumable jobs that incrementally process a stream or a growing table."""
