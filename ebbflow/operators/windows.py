"""Tumbling, sliding and session windows with event-time lateness.

Time windows are half-open ``[start, end)`` and aligned to the epoch; empty
windows produce nothing. Lateness follows a watermark: as each row arrives,
the watermark is the largest event time among rows that arrived before it,
minus a fixed delay. A row counts in a window only while that window is open,
that is while ``window end > watermark``.

Batch jobs compute each row's watermark exactly with the blocked prefix
maximum of ``operators.ordered``; the stream forms in ``streaming.windows``
hand the same rule to ``withWatermark``, which advances it per micro-batch.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import parallelism
from .ordered import BLOCK, DEFAULT_ROWS_PER_BLOCK, Bounds, encode_keys, max_before, with_order_block

#: Rows that one task repeats for each of their sliding windows.
SLIDING_ROWS_PER_TASK = 100_000


def with_watermark_ms(df: DataFrame, *, event_ms: str, order: str, delay_ms: int = 0,
                      out: str = "watermark_ms",
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, few_blocks_per_task: bool = False) -> DataFrame:
    """Add each row's watermark in epoch ms: the largest ``event_ms`` among rows
    with a smaller ``order``, minus ``delay_ms``; null for the first row."""
    df = max_before(df, event_ms, order=order, out=out, rows_per_block=rows_per_block,
                    few_blocks_per_task=few_blocks_per_task)
    if delay_ms:
        df = df.withColumn(out, F.col(out) - F.lit(delay_ms))
    return df


def with_watermark_ts(df: DataFrame, *, event_time: str, order: str, delay_ms: int = 0,
                      out: str = "watermark",
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      bounds: Bounds | None = None) -> DataFrame:
    """As ``with_watermark_ms`` for a timestamp column; the watermark is a timestamp.

    ``bounds`` of the order column may come from the raw table (one column
    scan) when ``df`` is expensive to derive, such as parsed log lines.
    """
    tmp = "__event_ms"
    df = df.withColumn(tmp, F.unix_micros(F.col(event_time)))
    df = max_before(df, tmp, order=order, out=out, rows_per_block=rows_per_block, bounds=bounds)
    return df.withColumn(out, F.timestamp_micros(F.col(out) - F.lit(delay_ms * 1000))).drop(tmp)


def open_for(window_end: Column, watermark: Column) -> Column:
    """True while a window still accepts rows: no watermark yet, or end > watermark."""
    return watermark.isNull() | (window_end > watermark)


def tumbling_start_ms(event_ms: Column, size_ms: int) -> Column:
    """Start of the epoch-aligned tumbling window holding ``event_ms``."""
    return F.floor(event_ms / F.lit(size_ms)).cast("long") * F.lit(size_ms)


def window_column(event_time: Column, size: str, slide: str | None = None) -> Column:
    """Epoch-aligned tumbling (or sliding) window struct ``(start, end)``."""
    return F.window(event_time, size, slide) if slide else F.window(event_time, size)


def window_aggregate(df: DataFrame, *, keys: Sequence[str], event_time: Column, size: str,
                     aggs: Sequence[Column], slide: str | None = None,
                     watermark: Column | None = None) -> DataFrame:
    """Aggregate per key and time window, counting each row only in open windows.

    A sliding window repeats each row once per overlapping window (``Expand``);
    partial aggregation runs before the shuffle, so the repetition never crosses
    the network. Output has ``window_start``, ``window_end``, the keys and aggs.
    """
    w = window_column(event_time, size, slide).alias("__w")
    expanded = df.select("*", w)
    if watermark is not None:
        expanded = expanded.where(open_for(F.col("__w.end"), watermark))
    out = expanded.groupBy(*keys, "__w").agg(*aggs)
    return out.select(*keys, F.col("__w.start").alias("window_start"),
                      F.col("__w.end").alias("window_end"),
                      *[c for c in out.columns if c not in (*keys, "__w")])


def sliding_tasks(df: DataFrame, n_rows: int, rows_per_task: int = SLIDING_ROWS_PER_TASK) -> int:
    """Tasks for ``n_rows`` rows in sliding windows: about ``rows_per_task`` each, and no core idle."""
    return max(parallelism(df.sparkSession), math.ceil(n_rows / rows_per_task))


def sliding_totals(df: DataFrame, *, keys: Sequence[str], event_ms: str, size_ms: int, slide_ms: int,
                   value: Column, out: str, watermark_ms: str, n_rows: int,
                   rows_per_task: int = SLIDING_ROWS_PER_TASK, part: str | None = None) -> DataFrame:
    """Sum ``value`` per key and sliding window, counting each row only in open windows.

    ``size_ms`` is a multiple of ``slide_ms``. A row lies in ``size_ms / slide_ms`` windows, so it is
    shuffled before it is repeated: rows of one slide are summed up first, then meet in stretches of
    time as long as a window, of which each row reaches two. A task gets about ``rows_per_task`` of
    the ``n_rows`` rows, however many they are. Output has the keys, ``window_start``, ``window_end`` and ``out``,
    and ``part`` if that is given: the number of the task that holds a total. Grouping by it, among others, moves no rows.
    """
    steps = size_ms // slide_ms
    tasks = sliding_tasks(df, n_rows, rows_per_task)
    # windows are numbered by start / slide; one is open if it ends after the watermark
    slot = F.floor(F.col(event_ms) / F.lit(slide_ms))
    still_open = F.floor(F.col(watermark_ms) / F.lit(slide_ms)) - (steps - 1)
    rows = df.select(*keys, value.alias(out), slot.alias("__last"),
                     F.greatest(slot - (steps - 1), still_open).alias("__first")).where("__first <= __last")
    rows = rows.repartition(tasks, *keys, "__first", "__last").groupBy(*keys, "__first", "__last").agg(F.sum(out).alias(out))
    stretch = lambda c: F.floor(F.col(c) / F.lit(steps))
    rows = rows.withColumn("__stretch", F.explode(F.sequence(stretch("__first"), stretch("__last"))))
    if part is None:
        rows = rows.repartition(tasks, *keys, "__stretch")
    else:
        rows = rows.withColumn(part, F.pmod(F.xxhash64(*keys, "__stretch"), F.lit(tasks)).cast("int")).repartitionById(tasks, part)
        keys = [*keys, part]
    start = F.col("__stretch") * steps
    rows = rows.withColumn("__window", F.explode(F.sequence(
        F.greatest("__first", start), F.least("__last", start + (steps - 1)))))
    totals = rows.groupBy(*keys, "__stretch", "__window").agg(F.sum(out).alias(out))
    return totals.select(*keys, F.timestamp_millis(F.col("__window") * slide_ms).alias("window_start"),
                         F.timestamp_millis(F.col("__window") * slide_ms + size_ms).alias("window_end"), out)


def sessionize(df: DataFrame, *, keys: Sequence[str], time_col: str, gap: int,
               out: str = "session_id", rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
               bounds: Bounds | None = None) -> DataFrame:
    """Tag each row with its session: a gap of more than ``gap`` starts a new one.

    ``time_col`` is an integral time (ms or us) and ``gap`` is in the same
    unit; rows exactly ``gap`` apart share a session. ``out`` is the time of
    the session's first row. One blocked pass over time, so a key with a
    third of all rows is spread over many tasks instead of being sorted in one:

    1. inside each (key, block), every row sees the previous time in the block;
       a row more than ``gap`` after it starts a session, and each row takes
       the latest such start at or before it;
    2. a per-(key, block) summary (first and last time, latest start) gets,
       over the key's earlier blocks, the last time before the block, whether
       the block's first time starts a session, and the latest start carried in;
    3. rows with no start of their own in the block take the carried start.

    A table that fits one block needs the first step alone.

    ``bounds`` of the time column may come from the raw table when ``df`` is
    expensive to derive.
    """
    keys = list(keys)
    t = F.col(time_col)
    blocked, blocks = with_order_block(df, time_col, rows_per_block, bounds)
    if blocks == 1:
        w = Window.partitionBy(*keys, BLOCK).orderBy(t)
        before = F.max(t).over(w.rangeBetween(Window.unboundedPreceding, -1))
        starts = blocked.withColumn("__start", F.when(before.isNull() | ((t - before) > F.lit(gap)), t))
        return starts.withColumn(out, F.max("__start").over(w)).drop(BLOCK, "__start")
    blocked, enc = encode_keys(blocked, keys)
    part = enc + [BLOCK]
    w = Window.partitionBy(*part).orderBy(t)
    prev_in = F.max(t).over(w.rangeBetween(Window.unboundedPreceding, -1))
    rows = blocked.withColumn("__prev_in", prev_in) \
        .withColumn("__own_start", F.when(F.col("__prev_in").isNotNull()
                                          & ((t - F.col("__prev_in")) > F.lit(gap)), t))
    rows = rows.withColumn("__own_latest", F.max("__own_start").over(
        w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    summary = rows.groupBy(*part).agg(F.min(t).alias("__first"), F.max(t).alias("__last"),
                                      F.max("__own_start").alias("__inner"))
    earlier = Window.partitionBy(*enc).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("__last_before", F.max("__last").over(earlier))
    first_starts = F.col("__last_before").isNull() | ((F.col("__first") - F.col("__last_before")) > F.lit(gap))
    summary = summary.withColumn("__first_start", F.when(first_starts, F.col("__first"))) \
        .withColumn("__block_latest", F.coalesce("__inner", "__first_start"))
    summary = summary.withColumn("__carried", F.last("__block_latest", ignorenulls=True).over(earlier)) \
        .select(*part, "__first_start", "__carried")
    joined = rows.join(summary, on=part, how="left")
    session = F.coalesce(F.col("__own_latest"), F.col("__first_start"), F.col("__carried"))
    return joined.withColumn(out, session).drop(
        *part, "__prev_in", "__own_start", "__own_latest", "__first_start", "__carried")


def session_totals(df: DataFrame, *, keys: Sequence[str], time_col: str, gap: int,
                   aggs: Sequence[Column], rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                   bounds: Bounds | None = None) -> DataFrame:
    """Aggregate per key and session (see ``sessionize``).

    Output: keys, ``session_first`` and ``session_last`` (times of the first and
    last row, in ``time_col`` units) and the aggregates. Partial aggregates
    are combined before the shuffle on (key, session).
    """
    tagged = sessionize(df, keys=keys, time_col=time_col, gap=gap, out="__session",
                        rows_per_block=rows_per_block, bounds=bounds)
    out = tagged.groupBy(*keys, "__session").agg(
        F.min(time_col).alias("session_first"), F.max(time_col).alias("session_last"), *aggs)
    return out.drop("__session")
