"""Readers with declared schemas, and the file sinks."""
