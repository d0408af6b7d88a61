"""Structured Streaming jobs: file and topic sources, watermarks, state and sinks."""
