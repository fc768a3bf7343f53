"""Table sinks for batch results."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame


def write_table(df: DataFrame, path: str, mode: str = "overwrite", fmt: str = "parquet") -> None:
    """Write a result table (Parquet by default)."""
    df.write.mode(mode).format(fmt).save(path)


def write_by_tag(df: DataFrame, path: str, tag: str = "tag", mode: str = "overwrite") -> None:
    """One folder per tag value (``tag=<value>``); untagged rows never reach here."""
    df.write.mode(mode).partitionBy(tag).parquet(path)


def write_routed(df: DataFrame, path: str, tag: str = "tag", mode: str = "overwrite") -> None:
    """Routed output: ``<path>/tag=<value>`` per tag and an empty ``<path>/main``.

    Every row is routed to a tag, so the main output holds the schema and no rows.
    """
    df.drop(tag).limit(0).write.mode(mode).parquet(f"{path.rstrip('/')}/main")
    df.write.mode(mode).partitionBy(tag).parquet(f"{path.rstrip('/')}/by_tag")


def write_fan_out(df: DataFrame, raw_path: str, result_path: str,
                  result: Callable[[DataFrame], DataFrame], mode: str = "overwrite") -> None:
    """Feed one read to two sinks: the raw rows and a derived result.

    The input is persisted so the source is read once for both writes.
    """
    cached = df.persist()
    try:
        cached.write.mode(mode).parquet(raw_path)
        result(cached).write.mode(mode).parquet(result_path)
    finally:
        cached.unpersist()


def write_with_quarantine(checked: DataFrame, *, accepted: list, rejected: list, reason: str,
                          table: str, quarantine: str, mode: str = "overwrite") -> None:
    """Write a checked feed in one read: accepted rows to ``table``, the rest to ``quarantine``.

    ``checked`` carries a ``reason`` column (null when the row is accepted),
    as the ``*_checked`` ingest operators produce. It is persisted so the raw
    input is read and parsed once for both writes; use it in ``foreachBatch``
    to do the same per micro-batch.
    """
    cached = checked.persist()
    try:
        cached.where(cached[reason].isNull()).select(*accepted).write.mode(mode).parquet(table)
        cached.where(cached[reason].isNotNull()).select(*rejected).write.mode(mode).parquet(quarantine)
    finally:
        cached.unpersist()
