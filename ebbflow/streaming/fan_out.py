"""One read, two sinks: archive each raw micro-batch and emit running totals.

``KeyedRunningTotals`` is a ``foreachBatch`` function. For micro-batch ``b``
it writes the raw rows to ``<raw>/batch_id=b``, computes each row's running
total per key inside the batch with the blocked prefix (so a hot key is not
one task), adds the key's total after batch ``b - 1``, writes the rows to ``<out>/batch_id=b`` and the
new totals of the batch's keys to ``<state>/batch_id=b`` (see ``changes``). Every write overwrites its batch folder, so
replaying a batch after a restart gives the same result.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import running_sum
from .changes import ChangedTotals


class KeyedRunningTotals:
    """``foreachBatch`` function: raw archive plus per-key running totals from one read.

    ``where`` selects the rows that get totals (all rows are archived); it must
    leave the keys non-null, since carried totals are matched on key equality.
    """

    def __init__(self, *, keys: Sequence[str], order: str, value: str, out_col: str,
                 keep: Sequence[str], raw: str, out: str, state: str,
                 where: str | None = None):
        self.keys, self.order, self.value, self.out_col = list(keys), order, value, out_col
        self.keep, self.where = list(keep), where
        self.raw, self.out = raw.rstrip("/"), out.rstrip("/")
        self.totals = ChangedTotals(keys=keys, totals={"total": F.sum(value)}, table=state)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            batch.write.mode("overwrite").parquet(f"{self.raw}/batch_id={batch_id}")
            rows = batch.where(self.where) if self.where else batch
            ran = running_sum(rows, self.value, order=self.order, out="__in_batch", keys=self.keys)
            new = self.totals.of_batch(rows)
            carried = self.totals.before(new, batch_id)
            if carried is not None:
                ran = ran.join(carried.withColumnRenamed("total", "__carried"), on=self.keys, how="left")
                total = F.coalesce(F.col("__carried"), F.lit(0)) + F.col("__in_batch")
            else:
                total = F.col("__in_batch")
            ran.select(*self.keep, total.alias(self.out_col)) \
                .write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")
            self.totals.write(new, batch_id, carried)
        finally:
            batch.unpersist()
