"""Queries on the spatial relationships between buildings and parcels."""
