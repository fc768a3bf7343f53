"""Global count windows on a stream, without moving all rows to one task.

Runs as a ``foreachBatch`` function. For micro-batch ``b`` it reads what
batch ``b - 1`` left behind (the next window number and the fewer than
``size`` rows of an unfinished window), numbers the leftovers plus the new
rows with the blocked prefix count, writes the complete windows to
``<out>/batch_id=b`` and saves the new leftovers under ``<state>/batch_id=b``.
Both writes overwrite their batch folder, so a replayed batch after a restart
gives the same answer.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.ordered import running_count


class GlobalCountWindows:
    """``foreachBatch`` function numbering rows across batches into windows of ``size``."""

    def __init__(self, *, size: int, order: str, value: str, out: str, state: str):
        self.size, self.order, self.value = size, order, value
        self.out, self.state = out.rstrip("/"), state.rstrip("/")

    def _previous(self, batch: DataFrame, batch_id: int) -> tuple[DataFrame | None, int]:
        spark = batch.sparkSession
        folder = f"{self.state}/batch_id={batch_id - 1}"
        if batch_id == 0:
            return None, 0
        try:
            meta = spark.read.parquet(f"{folder}/next").first()
        except AnalysisException as missing:
            # batch b - 1 always writes its state before it commits
            raise RuntimeError(f"state of batch {batch_id - 1} is missing under {self.state}") from missing
        rest = spark.read.parquet(f"{folder}/rows")
        return rest, int(meta["next_window_no"])

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        rows = batch.select(self.order, self.value)
        rest, next_no = self._previous(batch, batch_id)
        if rest is not None:
            rows = rest.unionByName(rows)
        numbered = running_count(rows, order=self.order, out="row_no")
        numbered = numbered.withColumn(
            "window_no", F.lit(next_no) + F.floor((F.col("row_no") - 1) / self.size).cast("long"))
        sized = numbered.groupBy("window_no").agg(
            F.count(F.lit(1)).alias("rows"), F.min(self.order).alias("first_seq"),
            F.max(self.order).alias("last_seq"),
            F.sum(F.coalesce(F.col(self.value).cast("long"), F.lit(0))).alias("total"))
        complete = sized.where(F.col("rows") == self.size).drop("rows")
        complete.write.mode("overwrite").parquet(f"{self.out}/batch_id={batch_id}")
        total_rows = numbered.count()
        done = total_rows // self.size
        leftover = numbered.where(F.col("row_no") > done * self.size).select(self.order, self.value)
        folder = f"{self.state}/batch_id={batch_id}"
        leftover.write.mode("overwrite").parquet(f"{folder}/rows")
        spark.createDataFrame([(next_no + done,)], "next_window_no long") \
            .write.mode("overwrite").parquet(f"{folder}/next")
