"""Readers for archives, the raw file zone, shapefile layers and the declared Parquet tables."""
