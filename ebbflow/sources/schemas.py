"""Explicit schemas of the raw tables; nothing is inferred from data."""

from __future__ import annotations

from pyspark.sql.types import (BinaryType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, kind, True) for name, kind in fields])


BEHAVIOR_EVENTS = _schema(
    ("event_id", LongType()), ("user_id", StringType()), ("item_id", StringType()),
    ("category_id", StringType()), ("behavior", StringType()), ("ts_ms", LongType()),
    ("counts", LongType()), ("arrival_ts", TimestampType()))

TALLIES = _schema(
    ("seq", LongType()), ("ts_ms", LongType()), ("word", StringType()), ("n", IntegerType()),
    ("arrival_ts", TimestampType()))

ORDER_EVENTS = _schema(
    ("seq", LongType()), ("order_id", StringType()), ("user_id", LongType()),
    ("category", StringType()), ("province", StringType()), ("city", StringType()),
    ("amount", DoubleType()), ("create_ms", LongType()))

ACCESS_LINES = _schema(("line_id", LongType()), ("value", StringType()))

TRAFFIC_LINES = _schema(
    ("line_id", LongType()), ("partition", IntegerType()), ("offset", LongType()),
    ("arrival_ts", TimestampType()), ("value", StringType()))

EDGE_HITS = _schema(
    ("hit_id", LongType()), ("site", StringType()), ("country", StringType()),
    ("level", StringType()), ("hit_time", TimestampType()), ("ip", StringType()),
    ("domain", StringType()), ("traffic", LongType()))

WORD_LINES = _schema(("line_id", LongType()), ("value", StringType()))

READING_LINES = _schema(
    ("line_id", LongType()), ("arrival_ts", TimestampType()), ("value", StringType()))

FILE_APPENDS = _schema(
    ("append_id", LongType()), ("file_name", StringType()), ("byte_offset", LongType()),
    ("chunk", BinaryType()), ("written_ts", TimestampType()))

TABLES: dict[str, StructType] = {
    "behavior_events": BEHAVIOR_EVENTS,
    "tallies": TALLIES,
    "order_events": ORDER_EVENTS,
    "access_lines": ACCESS_LINES,
    "traffic_lines": TRAFFIC_LINES,
    "edge_hits": EDGE_HITS,
    "word_lines": WORD_LINES,
    "reading_lines": READING_LINES,
    "file_appends": FILE_APPENDS,
}
