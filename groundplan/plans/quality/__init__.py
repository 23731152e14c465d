"""Data quality checks that catch invalid geometries, key conflicts and suspect attributes before they affect reports."""
