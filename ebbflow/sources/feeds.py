"""Line feeds: text files, landing folders and message topics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Bounded scan, one row per text line (``value``)."""
    return spark.read.text(path)


def stream_lines(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """Unbounded feed of the lines of text files landing in ``folder``.

    A backlog is read in batches of at most ``max_files_per_trigger`` files.
    """
    reader = spark.readStream.format("text")
    reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(folder)


def topic_lines(spark: SparkSession, servers: str, topic: str, starting: str = "earliest",
                max_offsets_per_trigger: int = 50_000_000) -> DataFrame:
    """Stream a topic's values as text, keeping partition and offset for ordering.

    Offsets are committed in the query checkpoint, so a restart resumes at the
    next offset of every partition. Needs the Kafka connector on the classpath.
    """
    raw = (spark.readStream.format("kafka").option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic).option("startingOffsets", starting)
           .option("maxOffsetsPerTrigger", max_offsets_per_trigger).load())
    return raw.select(F.col("value").cast("string").alias("value"), "partition", "offset",
                      F.col("timestamp").alias("arrival_ts"))


def number_range(spark: SparkSession, lo: int, hi: int, partitions: int | None = None) -> DataFrame:
    """Integers ``lo`` to ``hi`` inclusive, generated in parallel (column ``id``)."""
    return spark.range(lo, hi + 1, numPartitions=partitions)
