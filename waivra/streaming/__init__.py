"""Structured Streaming jobs over arriving extract rows."""
