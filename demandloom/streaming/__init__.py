"""Structured Streaming jobs that incrementally update tables as input files arrive.

Late data is always accepted, so there are no watermarks. Writes are idempotent: each micro-batch is
written under its batch ID, so a batch replayed after a restart overwrites its own output.
"""
