"""Keyed-amount jobs over the tally feed (``tallies``).

Each row is (seq, ts_ms, word, n, arrival_ts): ``seq`` is arrival order,
``ts_ms`` event time and ``arrival_ts`` the recorded processing time. Words
are matched exactly; a null ``n`` adds 0 to sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import window_label
from ..operators.count_windows import count_window_apply as _apply
from ..operators.count_windows import count_window_reduce as _reduce
from ..operators.count_windows import count_window_sums
from ..operators.ordered import order_bounds, running_count, running_sum
from ..operators.windows import (open_for, session_totals, tumbling_start_ms, window_aggregate,
                                 with_watermark_ms)
from ..session import use_utc
from ..sources.tables import read_table

#: Rows per count window.
COUNT_WINDOW = 5
#: Session gap of the event-time and processing-time session jobs.
SESSION_GAP_MS = 10_000


def _tallies(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "tallies")


def _amount() -> Column:
    return F.coalesce(F.col("n"), F.lit(0)).cast("long")


def _keyed(df: DataFrame) -> DataFrame:
    return df.where(F.col("word").isNotNull())


def tally_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """One final sum per word (null word is a group); total null when all n are null."""
    return _tallies(spark, data_dir).groupBy("word").agg(
        F.sum(F.col("n").cast("long")).alias("total"), F.count(F.lit(1)).alias("rows"))


def tally_running_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row in seq order, the running total of its word."""
    rows = _keyed(_tallies(spark, data_dir)).withColumn("__amount", _amount())
    out = running_sum(rows, "__amount", order="seq", out="running_total", keys=["word"])
    return out.select("seq", "word", "n", "running_total")


def tally_occurrence_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per row in seq order, which occurrence of its word it is (1, 2, 3, ...)."""
    rows = _keyed(_tallies(spark, data_dir))
    out = running_count(rows, order="seq", out="occurrence", keys=["word"])
    return out.select("seq", "word", "occurrence")


def _event_time_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """All rows with their zero-delay watermark (null words still move it)."""
    return with_watermark_ms(_tallies(spark, data_dir), event_ms="ts_ms", order="seq",
                             out="watermark_ms")


def _event_window_sums(spark: SparkSession, data_dir: str, size: str, delay_ms: int,
                       extra: list[Column]) -> DataFrame:
    rows = _keyed(_event_time_rows(spark, data_dir))
    watermark = F.timestamp_millis(F.col("watermark_ms") - F.lit(delay_ms))
    return window_aggregate(rows, keys=["word"], event_time=F.timestamp_millis("ts_ms"), size=size,
                            watermark=watermark,
                            aggs=[F.sum(_amount()).alias("total"), *extra])


def tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word per 10-second event-time window, zero-delay watermark."""
    out = _event_window_sums(spark, data_dir, "10 seconds", 0, [])
    return out.select("word", "window_start", "window_end", "total")


def tumbling_sum_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word per 5-second window, with the event time of its first-arrived row."""
    out = _event_window_sums(spark, data_dir, "5 seconds", 0,
                             [F.min_by("ts_ms", "seq").alias("ts_ms")])
    return out.select("ts_ms", "word", "window_start", "window_end", "total")


def tumbling_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word per 60-second window (10 s of disorder), labelled ``start-end``."""
    out = _event_window_sums(spark, data_dir, "60 seconds", 10_000, [])
    return out.select(window_label(F.col("window_start"), F.col("window_end")).alias("label"),
                      "word", "total", "window_start")


def late_tally_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the 10-second windows drop as late, with the watermark they missed."""
    rows = _event_time_rows(spark, data_dir)
    end_ms = tumbling_start_ms(F.col("ts_ms"), 10_000) + F.lit(10_000)
    return rows.where(~open_for(end_ms, F.col("watermark_ms"))).select(
        "seq", "word", "ts_ms", "n", "watermark_ms")


def session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word per event-time session (a gap over 10 s splits), late rows dropped.

    A row is late when its own session would already have closed, that is
    when ``ts_ms + 10 s`` is not after the watermark.
    """
    rows = _keyed(_event_time_rows(spark, data_dir))
    rows = rows.where(open_for(F.col("ts_ms") + F.lit(SESSION_GAP_MS), F.col("watermark_ms")))
    # block bounds from the raw times, so the watermark plan runs once
    bounds = order_bounds(read_table(spark, data_dir, "tallies"), "ts_ms")
    out = session_totals(rows, keys=["word"], time_col="ts_ms", gap=SESSION_GAP_MS, bounds=bounds,
                         aggs=[F.min_by("ts_ms", "seq").alias("ts_ms"),
                               F.sum(_amount()).alias("total")])
    return out.select("ts_ms", "word", F.timestamp_millis("session_first").alias("session_start"),
                      F.timestamp_millis(F.col("session_last") + SESSION_GAP_MS).alias("session_end"),
                      "total")


def proc_tumbling_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word per 5-second window of arrival time; no row is late."""
    rows = _keyed(_tallies(spark, data_dir))
    out = window_aggregate(rows, keys=["word"], event_time=F.col("arrival_ts"), size="5 seconds",
                           aggs=[F.sum(_amount()).alias("total")])
    return out.select("word", "window_start", "window_end", "total")


def proc_tumbling_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unkeyed sum and row count per 5-second window of arrival time."""
    out = window_aggregate(_tallies(spark, data_dir), keys=[], event_time=F.col("arrival_ts"),
                           size="5 seconds",
                           aggs=[F.sum(_amount()).alias("total"), F.count(F.lit(1)).alias("rows")])
    return out.select("window_start", "window_end", "total", "rows")


def proc_session_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum per word per arrival-time session: emitted 10 s after the word's last arrival."""
    rows = _keyed(_tallies(spark, data_dir)).withColumn("__us", F.unix_micros("arrival_ts"))
    gap_us = SESSION_GAP_MS * 1000
    out = session_totals(rows, keys=["word"], time_col="__us", gap=gap_us,
                         aggs=[F.sum(_amount()).alias("total"), F.count(F.lit(1)).alias("rows")])
    return out.select("word", F.timestamp_micros("session_first").alias("session_start"),
                      F.timestamp_micros(F.col("session_last") + gap_us).alias("session_end"),
                      "total", "rows")


def wall_clock_window_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word sums per 5-second window of the engine's own clock at ingest.

    Rows are stamped with ``current_timestamp()`` as they are read, which is
    how a live processing-time job sees its input; a batch run stamps one
    instant, a stream one per micro-batch.
    """
    rows = _keyed(_tallies(spark, data_dir)).withColumn("proc_ts", F.current_timestamp())
    out = window_aggregate(rows, keys=["word"], event_time=F.col("proc_ts"), size="5 seconds",
                           aggs=[F.sum(_amount()).alias("total")])
    return out.select("word", "window_start", "window_end", "total")


def word_minute_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """At each minute end, the all-time total of every word that arrived in that minute.

    Sums are combined per (word, minute) first; the running total then runs
    over one row per active minute of a word, never over raw rows.
    """
    rows = _keyed(_tallies(spark, data_dir))
    per_minute = rows.groupBy("word", F.window("arrival_ts", "1 minute").end.alias("fire_time")) \
        .agg(F.sum(_amount()).alias("minute_total"))
    w = Window.partitionBy("word").orderBy("fire_time") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_minute.select("word", "fire_time", F.sum("minute_total").over(w).alias("total"))


def count_window_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every five consecutive rows of each word; incomplete tails omitted."""
    rows = _keyed(_tallies(spark, data_dir))
    out = count_window_sums(rows, COUNT_WINDOW, value="n", order="seq", keys=["word"])
    return out.select("word", "window_no", "first_seq", "last_seq", "total")


def count_window_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of every five consecutive rows of the whole feed."""
    out = count_window_sums(_tallies(spark, data_dir), COUNT_WINDOW, value="n", order="seq")
    return out.select("window_no", "first_seq", "last_seq", "total")


def add(a: Column, b: Column) -> Column:
    """The reducer of the count-window fold: addition."""
    return a + b


def count_window_reduce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every five consecutive rows folded with addition (null n as 0)."""
    rows = _tallies(spark, data_dir).withColumn("__v", _amount())
    return _reduce(rows, COUNT_WINDOW, value="__v", order="seq", reducer=add)


def values_and_sum(items: Column) -> dict[str, Column]:
    """Window function of the count-window apply job: the seqs, values and their sum."""
    values = F.transform(items, lambda s: s["v"])
    total = F.aggregate(values, F.lit(0).cast("long"),
                        lambda acc, v: acc + F.coalesce(v.cast("long"), F.lit(0).cast("long")))
    return {"seqs": F.transform(items, lambda s: s["o"]), "values": values, "total": total}


def count_window_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per five-row window: its seqs, its values in order (nulls kept) and their sum."""
    return _apply(_tallies(spark, data_dir), COUNT_WINDOW, value="n", order="seq",
                  fn=values_and_sum)
