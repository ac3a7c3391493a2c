"""Structured Streaming jobs. Each can process the available data and exit, or run until stopped."""
