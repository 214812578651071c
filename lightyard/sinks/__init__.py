"""Idempotent sinks that write rows directly from the executors to the target."""
