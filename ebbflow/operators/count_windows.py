"""Count windows: every ``size`` consecutive rows (per key) in arrival order.

Rows are numbered with the blocked prefix count of ``ordered``, so neither a
hot key nor a global numbering gathers rows in one task. A window is a group
of exactly ``size`` rows; an incomplete tail is never emitted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .ordered import DEFAULT_ROWS_PER_BLOCK, count_windows


def _windows(df: DataFrame, size: int, order: str, keys: Sequence[str],
             rows_per_block: int) -> DataFrame:
    return count_windows(df, size, order=order, keys=keys, rows_per_block=rows_per_block)


def count_window_sums(df: DataFrame, size: int, *, value: str, order: str,
                      keys: Sequence[str] = (),
                      rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Per complete window: keys, ``window_no``, ``first_seq``, ``last_seq``, ``total``.

    A null value adds 0.
    """
    w = _windows(df, size, order, keys, rows_per_block)
    out = w.groupBy(*keys, "window_no").agg(
        F.count(F.lit(1)).alias("__rows"),
        F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
        F.sum(F.coalesce(F.col(value).cast("long"), F.lit(0))).alias("total"))
    return out.where(F.col("__rows") == size).drop("__rows")


def _ordered_items(order: str, value: str) -> Column:
    return F.sort_array(F.collect_list(F.struct(F.col(order).alias("o"), F.col(value).alias("v"))))


def count_window_reduce(df: DataFrame, size: int, *, value: str, order: str,
                        reducer: Callable[[Column, Column], Column],
                        keys: Sequence[str] = (), fill: Column | None = None,
                        rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Fold each complete window's values in order with a binary ``reducer``.

    The fold is seeded with the first value, as a reduce over the window.
    ``fill`` replaces null values first (default: keep them). The reducer is a
    column function, so it runs as a JVM higher-order expression.
    """
    w = _windows(df, size, order, keys, rows_per_block)
    out = w.groupBy(*keys, "window_no").agg(_ordered_items(order, value).alias("__items"))
    vals = F.transform("__items", lambda s: s["v"] if fill is None else F.coalesce(s["v"], fill))
    reduced = F.aggregate(F.slice(vals, 2, size - 1), F.element_at(vals, 1), reducer)
    return out.where(F.size("__items") == size).select(*keys, "window_no", reduced.alias("reduced"))


def count_window_apply(df: DataFrame, size: int, *, value: str, order: str,
                       fn: Callable[[Column], dict[str, Column]],
                       keys: Sequence[str] = (),
                       rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Apply ``fn`` to the whole contents of each complete window.

    ``fn`` receives the window as an ordered array of structs ``(o, v)`` (the
    order value and the value) and returns named output columns.
    """
    w = _windows(df, size, order, keys, rows_per_block)
    out = w.groupBy(*keys, "window_no").agg(_ordered_items(order, value).alias("__items"))
    cols = fn(F.col("__items"))
    return out.where(F.size("__items") == size).select(
        *keys, "window_no", *[c.alias(name) for name, c in cols.items()])


def count_window_apply_pandas(df: DataFrame, size: int, *, order: str,
                              fn: Callable, schema: str,
                              keys: Sequence[str] = (),
                              rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Apply an arbitrary pandas function to each complete window.

    ``fn(pdf)`` gets one window's rows sorted by ``order`` (with ``window_no``)
    and returns a pandas frame matching ``schema``. Windows are small, fixed
    groups, so each task holds one window at a time; prefer
    ``count_window_apply`` when the function can be a column expression.
    """
    w = _windows(df, size, order, keys, rows_per_block)
    sizes = w.groupBy(*keys, "window_no").agg(F.count(F.lit(1)).alias("window_rows"))
    complete = w.join(sizes.where(F.col("window_rows") == size), on=[*keys, "window_no"]) \
        .drop("window_rows", "row_no")

    def run(pdf):
        return fn(pdf.sort_values(order, kind="stable", ignore_index=True))
    return complete.groupBy(*keys, "window_no").applyInPandas(run, schema)
