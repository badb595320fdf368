"""Readers for stored log tables and topic records, and writers for the sinks."""
