"""Read the Parquet tables of a data folder, each a file or a folder called ``<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from groundplan.schemas import TABLES


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def read_features(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the decoded building and parcel layers."""
    return read_table(spark, data_dir, "building_features"), read_table(
        spark, data_dir, "parcel_features"
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # A file stream source requires a folder or a glob, and only a glob also matches a single-file table.
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
