"""Ingest downloaded archives into the raw zone, and report on the contents of both."""
