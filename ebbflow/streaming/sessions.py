"""User sessions of a live feed, each published once, when no event can change it any more.

``SessionLog`` is a ``foreachBatch`` function. An event is late, and dropped, if its session would have
ended by the largest event time of the batches before its own. Batch ``b`` takes the events of all open sessions
and its own, and cuts them into sessions anew, so an event that arrives late can join two sessions into one.
Sessions that no accepted event can reach any more go to ``<sessions>/batch_id=b``; the events of the others wait in
``<state>/events/batch_id=b``. Every write overwrites its batch folder, so a replayed batch gives the same
sessions. What is kept follows the open sessions, not the feed.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedupe import drop_copies
from ..operators.ordered import order_bounds
from ..operators.windows import sessionize
from ..plans.behavior import SESSION_GAP_MS, session_events, session_report


class SessionLog:
    """``foreachBatch`` function that appends every closed session of the behaviour feed to a table."""

    def __init__(self, *, sessions: str, state: str):
        self.sessions, self.state = sessions.rstrip("/"), state.rstrip("/")

    def _carried(self, batch: DataFrame, batch_id: int) -> tuple[int | None, DataFrame | None]:
        """The largest event time so far, and the events of open sessions."""
        if batch_id == 0:
            return None, None
        read = batch.sparkSession.read
        try:
            latest = read.schema("latest long").parquet(f"{self.state}/latest/batch_id={batch_id - 1}").first()["latest"]
            return latest, read.schema(session_events(batch).schema).parquet(f"{self.state}/events/batch_id={batch_id - 1}")
        except AnalysisException as missing:
            # batch b - 1 always writes its state before it commits
            raise RuntimeError(f"state of batch {batch_id - 1} is missing under {self.state}") from missing

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        latest, waiting = self._carried(batch, batch_id)
        rows = session_events(batch)
        if latest is not None:
            rows = rows.where(F.col("ts_ms") + SESSION_GAP_MS > latest).unionByName(waiting)
        # kept, as every use would else read the batch and the waiting events again
        rows.persist()
        tagged = None
        try:
            # events left out as late are older than the latest one
            seen = [t for t in (latest, rows.agg(F.max("ts_ms")).first()[0]) if t is not None]
            now = F.lit(max(seen, default=None)).cast("long")
            # a copy that comes in a later batch is late, or its first copy still waits
            tagged = sessionize(drop_copies(rows, "event_id"), keys=["user_id"], time_col="ts_ms", gap=SESSION_GAP_MS,
                                out="session", bounds=order_bounds(rows, "ts_ms")).persist()
            # the next batch accepts events after now - gap, and they reach sessions up to a gap before them
            still_open = tagged.where(F.col("ts_ms") + 2 * SESSION_GAP_MS > now).select("user_id", "session").distinct()
            part = lambda how: tagged.join(still_open, ["user_id", "session"], how)
            session_report(part("left_anti")).write.mode("overwrite").parquet(f"{self.sessions}/batch_id={batch_id}")
            part("left_semi").drop("session").write.mode("overwrite").parquet(f"{self.state}/events/batch_id={batch_id}")
            batch.sparkSession.range(1).select(now.alias("latest")) \
                .write.mode("overwrite").parquet(f"{self.state}/latest/batch_id={batch_id}")
        finally:
            rows.unpersist()
            if tagged is not None:
                tagged.unpersist()
