"""All-time totals per key as a log of changes.

``ChangedTotals`` is a ``foreachBatch`` function. Batch ``b`` writes the new totals of the keys
that it holds, and of no others, to ``<table>/batch_id=b``, so what is written follows the changes,
not the number of keys. The totals so far are read from the same log, for the batch's keys alone.
Now and then the log before a batch is summed up in a snapshot, which keeps those reads short: before every batch
whose number is a square, and every ``batches_per_snapshot`` batches. After ``b`` batches a snapshot has at most the rows
of ``b`` batches and the next one comes about ``2 * sqrt(b)`` batches later, so what snapshots write and what is
read of the log after them both grow with ``sqrt(b)`` a batch, however many keys there are. A batch only
builds on the batches before it, so replaying one after a restart writes the same rows again.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..sinks.keyed_table import compact, read_before


class ChangedTotals:
    """``foreachBatch`` function: running totals per key, written for changed keys only.

    ``totals`` names aggregates that add up over batches, and ``labels`` aggregates that
    describe the batch alone. Keys must not be null.
    """

    def __init__(self, *, keys: Sequence[str], totals: Mapping[str, Column], table: str,
                 labels: Mapping[str, Column] | None = None, batches_per_snapshot: int = 100):
        self.keys, self.totals, self.labels = list(keys), dict(totals), dict(labels or {})
        self.table, self.batches_per_snapshot = table.rstrip("/"), batches_per_snapshot

    def of_batch(self, batch: DataFrame) -> DataFrame:
        """Totals and labels of the batch alone."""
        return batch.groupBy(*self.keys).agg(*(c.alias(n) for n, c in (self.totals | self.labels).items()))

    def before(self, batch: DataFrame, batch_id: int) -> DataFrame | None:
        """Totals of the batch's keys after all earlier batches; None for the first batch.

        ``batch`` comes from ``of_batch``.
        """
        if batch_id == 0:
            return None
        spark = batch.sparkSession
        try:
            spark.read.schema(batch.schema).parquet(f"{self.table}/batch_id={batch_id - 1}")
        except AnalysisException as missing:
            # batch b - 1 always writes its totals before it commits
            raise RuntimeError(f"totals of batch {batch_id - 1} are missing under {self.table}") from missing
        is_square = batch_id > 1 and math.isqrt(batch_id) ** 2 == batch_id
        if is_square or batch_id % self.batches_per_snapshot == 0:
            compact(spark, self.table, self.keys, upto=batch_id - 1)
        return read_before(spark, self.table, self.keys, batch_id, only=batch).select(*self.keys, *self.totals)

    def write(self, new: DataFrame, batch_id: int, before: DataFrame | None) -> None:
        """Add the totals of the batch alone to those that ``before`` returned for it."""
        if before is not None:
            old = before.select(*self.keys, *(F.col(n).alias(f"__old_{n}") for n in self.totals))
            add = lambda n: F.coalesce(F.col(n) + F.col(f"__old_{n}"), n, f"__old_{n}").alias(n)
            new = new.join(old, self.keys, "left").select(*self.keys, *map(add, self.totals), *self.labels)
        new.write.mode("overwrite").parquet(f"{self.table}/batch_id={batch_id}")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        # kept, as the steps that give the batch, such as a state store's, would else run for every use
        new = self.of_batch(batch).persist()
        try:
            self.write(new, batch_id, self.before(new, batch_id))
        finally:
            new.unpersist()
