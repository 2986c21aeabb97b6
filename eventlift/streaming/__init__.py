"""Structured Streaming jobs over the export stream."""
