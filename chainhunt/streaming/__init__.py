"""Structured Streaming jobs over topic records and typed log streams."""
