"""Split a stream into on-time and late rows with each row's own watermark.

Spark's watermark advances once per micro-batch. ``LateRowSplit`` is a
``foreachBatch`` function that instead gives every row the watermark it met
on arrival: the largest event time of all earlier rows (the maximum carried
from earlier batches, and the blocked prefix maximum inside the batch), minus
the delay. Rows whose window had closed go to ``<late>/batch_id=b`` with that
watermark, and whether a window that follows the watermark of whole batches drops
them too; the rest go to ``<on_time>/batch_id=b``. The carried maximum is
saved under ``<state>/batch_id=b`` with the number of late rows; every write overwrites its batch folder, so
a replayed batch gives the same split. Batches must arrive in feed order.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import max_before


class LateRowSplit:
    """``foreachBatch`` function splitting each batch into on-time and late rows."""

    def __init__(self, *, event_time: str, order: str, delay_ms: int,
                 window_end: Callable[[Column], Column], late: str, state: str, on_time: str | None = None,
                 ties: Sequence[str] = (), prepare: Callable[[DataFrame], DataFrame] | None = None):
        self.event_time, self.order, self.delay_ms = event_time, order, delay_ms
        self.window_end, self.prepare = window_end, prepare
        self.ties, self.on_time = ties, on_time and on_time.rstrip("/")
        self.late, self.state = late.rstrip("/"), state.rstrip("/")

    def _carried(self, batch: DataFrame, batch_id: int):
        if batch_id == 0:
            return None
        try:
            return batch.sparkSession.read.parquet(f"{self.state}/batch_id={batch_id - 1}").first()["max_us"]
        except AnalysisException as missing:
            # batch b - 1 always writes its maximum before it commits
            raise RuntimeError(f"state of batch {batch_id - 1} is missing under {self.state}") from missing

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        rows = self.prepare(batch) if self.prepare else batch
        rows = rows.withColumn("event_us", F.unix_micros(self.event_time)).persist()
        try:
            carried = self._carried(batch, batch_id)
            marked = max_before(rows, "event_us", order=self.order, ties=self.ties, out="prior_us")
            prior = F.greatest(F.col("prior_us"), F.lit(carried).cast("long")) if carried is not None \
                else F.col("prior_us")
            marked = marked.withColumn(
                "watermark", F.timestamp_micros(prior - F.lit(self.delay_ms * 1000)))
            end = self.window_end(F.col(self.event_time))
            closed = F.col("watermark").isNotNull() & (end <= F.col("watermark"))
            before_batch = F.timestamp_micros(F.lit(carried).cast("long") - F.lit(self.delay_ms * 1000))
            marked.where(closed).withColumn("dropped", F.coalesce(end <= before_batch, F.lit(False))) \
                .drop("event_us", "prior_us").write.mode("overwrite").parquet(f"{self.late}/batch_id={batch_id}")
            if self.on_time:
                marked.where(~closed).drop("event_us", "prior_us", "watermark") \
                    .write.mode("overwrite").parquet(f"{self.on_time}/batch_id={batch_id}")
            top = rows.agg(F.max("event_us").alias("m")).first()["m"]
            seen = [x for x in (carried, top) if x is not None]
            new_max = max(seen) if seen else None
            late = batch.sparkSession.read.parquet(f"{self.late}/batch_id={batch_id}").count()
            batch.sparkSession.createDataFrame([(new_max, late)], "max_us long, late_rows long") \
                .write.mode("overwrite").parquet(f"{self.state}/batch_id={batch_id}")
        finally:
            rows.unpersist()
