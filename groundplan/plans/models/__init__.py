"""Models that impute missing registry values, cluster districts and predict new construction."""
