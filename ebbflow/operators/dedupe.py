"""Removing redelivered and resubmitted rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep, per key, the whole row with the smallest ``order``.

    ``min_by`` over a struct is an ordinary aggregate, so each task keeps only
    its current best row per key before the shuffle; a key with many copies
    never gathers them in one place.
    """
    cols = [c for c in df.columns]
    best = F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("__best")
    return df.groupBy(*[F.col(k).alias(f"__key{i}") for i, k in enumerate(keys)]) \
        .agg(best).select("__best.*")


def drop_copies(df: DataFrame, key: str) -> DataFrame:
    """Keep one row per ``key`` when rows sharing it are identical copies."""
    return df.dropDuplicates([key])
