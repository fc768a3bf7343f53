"""Growing-file jobs: tailing files and merging them with a line feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.files import file_lines, prefixed
from ..sources.tables import read_table


def tail_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every completed, non-empty line of each file, prefixed with the file name."""
    lines = file_lines(read_table(spark, data_dir, "file_appends"))
    return prefixed(lines).select("file_name", "byte_offset", "line", "value")


def merge_feed_and_files(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Union a line feed (line_id, value) with tailed file lines into one shape."""
    a = feed.select(F.lit("feed").alias("source"), F.lit(None).cast("string").alias("file_name"),
                    F.col("line_id").alias("position"), "value")
    b = files.select(F.lit("file").alias("source"), "file_name",
                     F.col("byte_offset").alias("position"), "value")
    return a.unionByName(b)


def resumable_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed lines and tailed file lines in one table (source, file_name, position, value)."""
    return merge_feed_and_files(read_table(spark, data_dir, "word_lines"),
                                tail_files(spark, data_dir))
