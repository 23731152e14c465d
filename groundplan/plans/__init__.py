"""Pipeline jobs and reports.

Each is a function of DataFrames, paths and parameters. Its ``run_`` entry point takes a SparkSession and a folder
containing the Parquet tables of :mod:`groundplan.schemas`, and runs it on those tables with the default parameters.
"""
