"""Streaming jobs that incrementally update stored tables, handling late and out-of-order files."""
