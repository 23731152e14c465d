"""Distributed DataFrame operators that Spark does not provide."""
