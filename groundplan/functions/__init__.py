"""Column functions: Spark SQL expressions for text, paths and dates, and vectorised Arrow UDFs for geometry."""
