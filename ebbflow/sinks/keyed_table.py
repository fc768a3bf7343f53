"""A keyed table kept current by merging stream updates, idempotent on replay.

Each micro-batch of an update-mode aggregate carries the absolute values of
the keys it changed. They are written to ``<table>/batch_id=<id>`` with
overwrite, so replaying a batch after a restart rewrites the same folder.
Readers take, per key, the row of the highest batch: one row per key at
every moment.

``compact`` writes the current rows up to a batch as a snapshot under
``<table>.snapshots/upto=<id>``; readers then combine the newest snapshot with
the batches after it, so reads stay proportional to the keys, not to the
number of batches. Compaction only adds folders; old batch folders can be
expired by the storage's retention rules.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def upsert_batches(table: str) -> Callable[[DataFrame, int], None]:
    """``foreachBatch`` function that merges each batch's changed keys into ``table``."""
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{table.rstrip('/')}/batch_id={batch_id}")
    return write_batch


def _snapshots(table: str) -> str:
    return f"{table.rstrip('/')}.snapshots"


def _latest_snapshot(spark: SparkSession, table: str, before: int | None = None) -> tuple[DataFrame | None, int]:
    """The newest snapshot, or the newest up to a batch lower than ``before``."""
    try:
        snaps = spark.read.parquet(_snapshots(table))
    except AnalysisException:
        return None, -1
    # folder names tell the batches, without reading the rows of every snapshot
    found = {int(file.rpartition("/upto=")[2].partition("/")[0]) for file in snaps.inputFiles()}
    upto = max((u for u in found if before is None or u < before), default=None)
    if upto is None:
        return None, -1
    return snaps.where(F.col("upto") == upto).drop("upto"), upto


def _latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    cols = [c for c in df.columns if c not in (*keys, "batch_id")]
    latest = F.max_by(F.struct(*[F.col(c) for c in cols], F.col("batch_id")), F.col("batch_id")).alias("__v")
    return df.groupBy(*keys).agg(latest).select(*keys, "__v.*")


def _current_with_batch(spark: SparkSession, table: str, keys: Sequence[str], last: int | None = None,
                        snapshot_before: int | None = None, only: DataFrame | None = None) -> DataFrame:
    """Current rows; with ``last``, only batches up to that id count, with ``only``, only its keys."""
    snapshot, upto = _latest_snapshot(spark, table, snapshot_before)
    updates = spark.read.parquet(table).where(F.col("batch_id") > upto)
    if last is not None:
        updates = updates.where(F.col("batch_id") <= last)
    rows = updates if snapshot is None else snapshot.unionByName(updates)
    if only is not None:
        rows = rows.join(only.select(*keys).distinct(), list(keys), "left_semi")
    return _latest_per_key(rows, keys)


def read_current(spark: SparkSession, table: str, keys: Sequence[str]) -> DataFrame:
    """Current state: per key, the values from the latest batch that changed it."""
    return _current_with_batch(spark, table, keys).drop("batch_id")


def read_before(spark: SparkSession, table: str, keys: Sequence[str], batch_id: int, only: DataFrame) -> DataFrame:
    """State that batch ``batch_id`` finds: the values of the keys of ``only`` after the batches before it."""
    return _current_with_batch(spark, table, keys, last=batch_id - 1, snapshot_before=batch_id, only=only).drop("batch_id")


def compact(spark: SparkSession, table: str, keys: Sequence[str], upto: int | None = None) -> int:
    """Snapshot the current rows up to batch ``upto``, the newest by default; returns that batch id.

    The batch id is read first, so a batch that lands meanwhile stays an update on
    top of the snapshot. Snapshots build on older ones, so one that was cut short can be made again.
    """
    if upto is None:
        upto = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    current = _current_with_batch(spark, table, keys, last=upto, snapshot_before=upto)
    current.write.mode("overwrite").parquet(f"{_snapshots(table)}/upto={upto}")
    return upto
