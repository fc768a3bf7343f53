"""Logs that grow batch by batch, also when a batch is replayed after a stop."""

from pyspark.sql import functions as F
from ebbflow.sources.schemas import TABLES
from ebbflow.streaming.changes import ChangedTotals
from ebbflow.streaming.sessions import SessionLog

START, MINUTE = 1_772_409_600_000, 60_000


def test_totals_are_written_for_changed_keys_only(spark, tmp_path):
    log = ChangedTotals(keys=["k"], totals={"n": F.sum("v")}, labels={"top": F.max("v")}, table=str(tmp_path / "log"),
                        batches_per_snapshot=2)
    batches = [[("a", 1), ("b", 2)], [("a", 3)], [("b", 1), ("c", None)], [("a", 1), ("c", 5)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(1 + batch_id // 2):  # the last two are replayed
            log(spark.createDataFrame(rows, "k string, v long"), batch_id)
    got = {tuple(r) for r in spark.read.parquet(log.table).select("batch_id", "k", "n", "top").collect()}
    assert got == {(0, "a", 1, 1), (0, "b", 2, 2), (1, "a", 4, 3), (2, "b", 3, 1), (2, "c", None, None),
                   (3, "a", 5, 1), (3, "c", 5, 5)}


def event(k, user, minute, what="pv"):
    values = {"event_id": k, "user_id": user, "item_id": f"i{k % 2}", "behavior": what, "ts_ms": START + minute * MINUTE}
    return tuple(values.get(f.name) for f in TABLES["behavior_events"])


def test_a_late_event_joins_two_open_sessions(spark, tmp_path):
    log = SessionLog(sessions=str(tmp_path / "sessions"), state=str(tmp_path / "state"))
    batches = [[event(1, "u", 0), event(2, "u", 50), event(2, "u", 50)],
               [event(3, "u", 25, " Buy"), event(2, "u", 50), event(4, "v", 200), event(5, None, 900)],
               [event(6, "u", 170), event(7, "v", 171), event(8, "w", 400)]]
    for batch_id, rows in enumerate(batches):
        for _ in range(1 + batch_id % 2):  # the second is replayed
            log(spark.createDataFrame(rows, TABLES["behavior_events"]), batch_id)
    bounds = [((F.unix_millis(c) - START) / MINUTE).cast("int") for c in ("session_start", "session_end")]
    got = spark.read.parquet(log.sessions).select("batch_id", "user_id", *bounds, "events", "items", "buys")
    assert {tuple(r) for r in got.collect()} == {(1, "u", 0, 80, 3, 2, 1), (2, "v", 171, 230, 2, 2, 0)}


def test_session_log_reads_every_event_once(spark, tmp_path):
    log = SessionLog(sessions=str(tmp_path / "sessions"), state=str(tmp_path / "state"))
    reads = spark.sparkContext.accumulator(0)
    seen = F.udf(lambda t: reads.add(1) or t, "long").asNondeterministic()
    batches = [[], [event(1, "u", 0), event(1, "u", 0), event(2, None, 5), event(3, "v", -START // MINUTE)],
               [event(4, "u", 20, None), event(5, "w", 500)], [event(6, "u", 30)], []]
    for batch_id, rows in enumerate(batches):
        log(spark.createDataFrame(rows, TABLES["behavior_events"]).withColumn("ts_ms", seen("ts_ms")), batch_id)
    assert reads.value == 7
    got = spark.read.parquet(log.sessions).select("batch_id", "user_id", "events", "items", "buys")
    assert [tuple(r) for r in got.collect()] == [(2, "u", 2, 2, 0)]
    waiting = spark.read.parquet(f"{log.state}/events").where("batch_id = 4")
    assert [r.event_id for r in waiting.collect()] == [5]


def test_long_logs_are_summed_up_before_square_batches(spark, tmp_path):
    log = ChangedTotals(keys=["k"], totals={"n": F.sum("v")}, table=str(tmp_path / "log"))
    for batch_id in range(10):
        log(spark.createDataFrame([("a", 1), (f"b{batch_id % 3}", 1)], "k string, v long"), batch_id)
    got = {tuple(r) for r in spark.read.parquet(log.table).select("batch_id", "k", "n").collect()}
    assert got == {(b, "a", b + 1) for b in range(10)} | {(b, f"b{b % 3}", b // 3 + 1) for b in range(10)}
    sums = spark.read.parquet(f"{log.table}.snapshots")
    assert {tuple(r) for r in sums.groupBy("upto").count().collect()} == {(3, 4), (8, 4)}
