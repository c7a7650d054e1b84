"""Continuous enforcement with Structured Streaming.

Every stream writes each micro-batch under its batch id, so a batch that
is replayed after a failure overwrites its own output instead of adding to
it, and a table that several sinks must change together is published only
after all of them are written.
"""
