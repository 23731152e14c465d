"""Structured Streaming jobs that incrementally update the raw zone, entity tables and indicators."""
