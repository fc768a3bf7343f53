"""Running (prefix) aggregates in arrival order, without one-task hot spots.

Streams define results "so far": a word's running total, a user's history,
the watermark as the largest event time seen before a row, the position of a
row in the whole feed. A plain ``Window.partitionBy(key).orderBy(seq)`` puts
every row of a key into one task, and an unpartitioned window puts the whole
table there. These operators instead cut the order column into range blocks:

1. every row gets ``block = f(seq)``, a monotone function of its position;
2. each (key, block) computes its running value with an ordinary window, so a
   hot key is spread over as many tasks as it has blocks;
3. a per-(key, block) summary (one row per key and block) gets an exclusive
   prefix over the earlier blocks of its key, and is joined back.

The summary table has at most keys x blocks rows; the number of blocks is
derived from the row count and ``rows_per_block``, so its size is bounded by
the data divided by the block size. Block bounds come from small aggregates
that count the rows in ranges of the order column.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import parallelism

#: Default number of rows per ordering block; one block's window partition of
#: one key must fit a task comfortably, with sort spilling beyond memory.
DEFAULT_ROWS_PER_BLOCK = 1 << 20
#: Blocks are not split below this size just to use more cores.
MIN_ROWS_PER_BLOCK = 1 << 18

#: Column holding a row's ordering block.
BLOCK = "__block"
_WITHIN = "__within"
_BEFORE = "__before"

AGGREGATES = ("sum", "count", "max", "list")


#: Ranges that the order column is counted in at once, as a power of two.
RANGE_BITS = 12
#: Up to this many blocks are told apart by plain comparisons.
FEW_BLOCKS = 64

#: The first order value of every block, in order.
Bounds = list[int]


def _ranges(df: DataFrame, x: Column, full: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """``(least value, largest value, rows)`` of the finer ranges of the ranges in ``full``, in order."""
    bits = max(4, RANGE_BITS - len(full).bit_length() + 1)
    # a range's values share their leading bits; the next ones tell finer ranges apart
    shifts = [max(0, (high - low).bit_length() - bits) for low, high in full]
    at = _last_at_most([low for low, _ in full], x)
    rows = (df.withColumn("__at", at).where(x.between(full[0][0], F.get(_longs([high for _, high in full]), "__at")))
              .groupBy("__at", F.call_function("shiftright", x, F.get(_longs(shifts), "__at").cast("int")))
              .agg(F.min(x), F.max(x), F.count(F.lit(1))).collect())
    return sorted((int(row[2]), int(row[3]), row[4]) for row in rows)


def busy_keys(df: DataFrame, key: str, n_rows: int, limit: int = MIN_ROWS_PER_BLOCK) -> list:
    """Keys with more than ``limit`` of the ``n_rows`` rows, so at most ``n_rows / limit`` keys; null isn't one."""
    if n_rows <= limit:
        return []
    rows = df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("__rows"))
    return [row[0] for row in rows.where(F.col("__rows") > limit).collect()]


def order_bounds(df: DataFrame, order: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> Bounds:
    """Where to cut an order column so that no block has more than ``rows_per_block`` rows.

    One small aggregate job counts the rows; further ones count them in ranges, if there is
    more than one block to cut. A range with too many rows is counted again in finer
    ranges, so gaps, bursts and outliers don't matter. Rows of one order value always share a
    block, however many they are.
    """
    x = F.col(order)
    low, high, n = df.agg(F.min(x), F.max(x), F.count(x)).first()
    # Use all cores once blocks stay reasonably large.
    size = min(rows_per_block, max(MIN_ROWS_PER_BLOCK, math.ceil(n / parallelism(df.sparkSession))))
    if n <= size:
        return [int(low)] if n else []
    full, ranges = [(int(low), int(high))], []
    while full:
        found = _ranges(df, x, full)
        # blocks are filled from whole ranges, which must therefore be small
        full = [(a, b) for a, b, rows in found if rows > size // 2 and a < b]
        ranges += [r for r in found if r[2] <= size // 2 or r[0] == r[1]]
    bounds, filled = [], 0
    for start, _, rows in sorted(ranges):
        if not filled or filled + rows > size:
            bounds.append(start)
            filled = 0
        filled += rows
    return bounds


def _longs(values: list[int]) -> Column:
    """An array literal, passed as one text however long it is."""
    return F.split(F.lit(",".join(map(str, values))), ",").cast("array<bigint>")


def _last_at_most(values: list[int], x: Column) -> Column:
    """Index of the last of the sorted ``values`` that isn't above ``x`` (0 if none)."""
    if len(values) <= FEW_BLOCKS:
        return F.greatest(sum((F.when(x >= v, 1).otherwise(0) for v in values), F.lit(-1)), F.lit(0))
    steps = F.lit([1 << k for k in range(len(values).bit_length() - 1, -1, -1)])
    known = _longs(values)
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(
        F.get(known, at + step) <= x, at + step).otherwise(at))


def with_order_block(df: DataFrame, order: str, rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                     bounds: Bounds | None = None) -> tuple[DataFrame, int]:
    """Add a ``__block`` column: a monotone, range-based bucket of ``order``.

    Returns the frame and the number of blocks. ``bounds`` (as returned by ``order_bounds``)
    skips the jobs that find them. Rows without an order value are in the first block.
    """
    bounds = order_bounds(df, order, rows_per_block) if bounds is None else bounds
    return df.withColumn(BLOCK, _last_at_most(bounds, F.col(order)).cast("long")), max(1, len(bounds))


def _frame(keys: Sequence[str], order: str, inclusive: bool, ties: Sequence[str] = ()):
    w = Window.partitionBy(*keys).orderBy(F.col(order), *ties)
    if inclusive:
        return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    if ties:
        return w.rowsBetween(Window.unboundedPreceding, -1)
    # Strictly smaller positions; equal positions (redelivered copies) are
    # not "before" each other.
    return w.rangeBetween(Window.unboundedPreceding, -1)


def _running(how: str, value: Column, frame) -> Column:
    if how == "sum":
        return F.sum(value).over(frame)
    if how == "count":
        return F.count(F.lit(1)).over(frame)
    if how == "max":
        return F.max(value).over(frame)
    # collect_list skips nulls; wrapping in a struct keeps null elements.
    return F.transform(F.collect_list(F.struct(value.alias("v"))).over(frame), lambda s: s["v"])


def _block_summary(how: str, value: Column, order: str) -> Column:
    if how == "sum":
        return F.sum(value)
    if how == "count":
        return F.count(F.lit(1))
    if how == "max":
        return F.max(value)
    ordered = F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), value.alias("v"))))
    return F.transform(ordered, lambda s: s["v"])


def _prefix_over_blocks(how: str, col: Column, frame) -> Column:
    if how in ("sum", "count"):
        return F.sum(col).over(frame)
    if how == "max":
        return F.max(col).over(frame)
    return F.flatten(F.collect_list(col).over(frame))


def _combine(how: str, before: Column, within: Column) -> Column:
    if how == "count":
        return F.coalesce(before, F.lit(0)) + within
    if how == "sum":
        return F.when(before.isNull(), within).when(within.isNull(), before).otherwise(before + within)
    return F.greatest(before, within)


def encode_keys(df: DataFrame, keys: list[str]) -> tuple[DataFrame, list[str]]:
    """Replace each key by two plain columns: a non-null value and a null flag.

    Joining and partitioning on plain columns (not on null-safe expressions)
    lets the join back reuse the window's hash partitioning, so the large
    side is not shuffled a second time when the summary is too big to
    broadcast. A null key stays a group of its own through its flag.
    """
    encoded = []
    for i, k in enumerate(keys):
        kind = df.schema[k].dataType
        if kind.typeName() in _DEFAULTS:
            plain = F.coalesce(F.col(k), F.lit(_DEFAULTS[kind.typeName()]).cast(kind))
        elif kind.typeName() == "binary":
            plain = F.coalesce(F.hex(k), F.lit(""))
        elif kind.typeName() in ("struct", "array", "map", "variant"):
            plain = F.coalesce(F.to_json(k), F.lit(""))
        else:  # within one type, equal text means equal values
            plain = F.coalesce(F.col(k).cast("string"), F.lit(""))
        df = df.withColumn(f"__kv{i}", plain) \
            .withColumn(f"__kn{i}", F.col(k).isNull())
        encoded += [f"__kv{i}", f"__kn{i}"]
    return df, encoded


#: Stand-in values for null keys, by type; the null flag tells them apart.
_DEFAULTS = {"string": "", "integer": 0, "long": 0, "short": 0, "byte": 0, "double": 0.0,
             "float": 0.0, "boolean": False, "date": "1970-01-01", "timestamp": "1970-01-01 00:00:00"}


def running_aggregate(df: DataFrame, *, order: str, out: str, how: str,
                      value: str | Column | None = None, keys: Sequence[str] = (),
                      inclusive: bool = True, ties: Sequence[str] = (),
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK,
                      bounds: Bounds | None = None, few_blocks_per_task: bool = False) -> DataFrame:
    """Add ``out``: the aggregate of ``value`` over earlier rows of the same key.

    ``how`` is ``sum``, ``count``, ``max`` or ``list`` (values in order, nulls
    kept). With ``inclusive`` the row itself and every row before it in row
    order count; otherwise only rows with a strictly smaller ``order`` value.
    ``ties`` are columns that put rows of one ``order`` value in order and must tell them
    apart. Keys are compared null-safely, so a null key is a group of its own.
    ``bounds`` (as returned by ``order_bounds``) skips the bounds job when known.
    With ``few_blocks_per_task`` the number of tasks grows with that of blocks; otherwise adaptive
    execution puts ever more blocks into a task as the table grows, up to its advised size.
    """
    if how not in AGGREGATES:
        raise ValueError(f"how must be one of {AGGREGATES}")
    keys = list(keys)
    val = F.lit(1) if value is None else (F.col(value) if isinstance(value, str) else value)
    blocked, blocks = with_order_block(df, order, rows_per_block, bounds)
    if blocks == 1:
        within = _running(how, val, _frame(keys + [BLOCK], order, inclusive, ties))
        return blocked.withColumn(out, within).drop(BLOCK)
    blocked, enc = encode_keys(blocked, keys)
    part = enc + [BLOCK]
    if few_blocks_per_task:
        blocked = blocked.repartition(max(2 * blocks, parallelism(df.sparkSession)), *part)
    within = _running(how, val, _frame(part, order, inclusive, ties))
    summary = blocked.groupBy(*part).agg(_block_summary(how, val, order).alias("__total"))
    bframe = Window.partitionBy(*enc).orderBy(BLOCK).rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(*part, _prefix_over_blocks(how, F.col("__total"), bframe).alias(_BEFORE))
    joined = blocked.withColumn(_WITHIN, within).join(prefix, on=part, how="left")
    if how == "list":
        empty = F.slice(F.col(_WITHIN), 1, 0)
        combined = F.concat(F.coalesce(F.col(_BEFORE), empty), F.col(_WITHIN))
    else:
        combined = _combine(how, F.col(_BEFORE), F.col(_WITHIN))
    return joined.withColumn(out, combined).drop(*part, _WITHIN, _BEFORE)


def running_sum(df: DataFrame, value: str | Column, *, order: str, out: str,
                keys: Sequence[str] = (), rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per-row running total of ``value`` per key, in ``order`` (row included).

    Nulls add nothing; a key whose values so far are all null has a null total.
    """
    return running_aggregate(df, order=order, out=out, how="sum", value=value, keys=keys,
                             rows_per_block=rows_per_block)


def running_count(df: DataFrame, *, order: str, out: str, keys: Sequence[str] = (),
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per-row occurrence number (1, 2, 3, ...) per key, in ``order``."""
    return running_aggregate(df, order=order, out=out, how="count", keys=keys,
                             rows_per_block=rows_per_block)


def running_list(df: DataFrame, value: str | Column, *, order: str, out: str,
                 keys: Sequence[str] = (), rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per-row list of the key's values so far, in order, nulls and repeats kept."""
    return running_aggregate(df, order=order, out=out, how="list", value=value, keys=keys,
                             rows_per_block=rows_per_block)


def max_before(df: DataFrame, value: str | Column, *, order: str, out: str,
               keys: Sequence[str] = (), ties: Sequence[str] = (),
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK, bounds: Bounds | None = None,
               few_blocks_per_task: bool = False) -> DataFrame:
    """Largest ``value`` among rows with a strictly smaller ``order`` (or ``ties``); null for the first.

    With a time column this is a zero-delay watermark as each row meets it.
    """
    return running_aggregate(df, order=order, out=out, how="max", value=value, keys=keys,
                             inclusive=False, ties=ties, rows_per_block=rows_per_block, bounds=bounds,
                             few_blocks_per_task=few_blocks_per_task)


def count_windows(df: DataFrame, size: int, *, order: str, keys: Sequence[str] = (),
                  rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Number rows per key in ``order`` and tag each with its count window.

    Adds ``row_no`` (1-based) and ``window_no`` (0-based; window k holds rows
    k*size+1 to k*size+size). Rows are numbered with the blocked prefix, so a
    global numbering never moves all rows to one task.
    """
    numbered = running_count(df, order=order, out="row_no", keys=keys, rows_per_block=rows_per_block)
    return numbered.withColumn("window_no", F.floor((F.col("row_no") - 1) / F.lit(size)).cast("long"))
