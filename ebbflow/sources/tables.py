"""Readers for the raw tables, batch and stream, always with their schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from .schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    """Location of a raw table: ``<data_dir>/<name>.parquet``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Bounded scan of one raw table. Filters and projections applied later
    are pushed into the Parquet scan by the optimizer."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str,
                 max_files_per_trigger: int = 1000) -> DataFrame:
    """Unbounded scan of one raw table's folder of Parquet files.

    New files dropped into the folder become new micro-batches; the source's
    file log in the query checkpoint makes a restart resume where it stopped.
    """
    reader = spark.readStream.schema(TABLES[name])
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(table_path(data_dir, name))
