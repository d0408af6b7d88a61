"""Readers: stored tables, file streams, raw mail archives and message topics."""
