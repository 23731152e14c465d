"""Publish the prepared table for other tools."""
