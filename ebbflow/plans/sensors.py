"""Sensor reading jobs over comma-separated lines (``reading_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pyspark.sql import functions as F

from ..operators.ingest import ingest_sensor_readings as _ingest
from ..operators.ingest import sensor_readings_checked
from ..operators.ingest import sensor_keys as _keys
from ..sources.tables import read_table


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings: line_id, sensor_id (as written), ts_ms, temperature."""
    return _ingest(read_table(spark, data_dir, "reading_lines"))


def sensor_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parsed reading's sensor id as a 32-bit key (null when not integral)."""
    return _keys(ingest_sensor_readings(spark, data_dir))


def sensor_reject_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines the reading ingest skips, counted per first reason.

    Reasons: ``short_line`` (under three pieces), ``bad_time`` (not an integral
    millisecond time) and ``bad_temperature`` (empty or not a number).
    """
    checked = sensor_readings_checked(read_table(spark, data_dir, "reading_lines"))
    return checked.where(F.col("reason").isNotNull()).groupBy("reason") \
        .agg(F.count(F.lit(1)).alias("lines"))


def quarantine_reading_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sensor lines the ingest skips, kept aside with the first reason found."""
    checked = sensor_readings_checked(read_table(spark, data_dir, "reading_lines"))
    return checked.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
