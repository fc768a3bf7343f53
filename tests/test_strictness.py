"""Odd input and odd orders: strict parsers, balanced blocks, late copies. All rows are made up."""

from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ebbflow.operators import ingest, ordered
from ebbflow.sinks import keyed_table


def test_only_one_whole_json_object_is_kept(spark):
    good = ['{"event":"startup"}', ' {event:"a{b"} ', '{"product":{"name":"x}"}}', "{}"]
    bad = ['{"event":"startup"}{"x":1}', '{"event":"startup"} junk }', '{"event":"startup"},}',
           "{'event':'startup'}", '{"nu":NaN}', '{"event":"a"}, {"event":"b"}', '{"event":']
    lines = spark.createDataFrame(list(enumerate(good + bad)), "line_id long, value string")
    assert {r.line_id for r in ingest.ingest_access_json(lines).collect()} == set(range(len(good)))
    rejects = {r.line_id: r.reason for r in ingest.access_json_rejects(lines).collect()}
    assert rejects == {k: "malformed" for k in range(len(good), len(good + bad))}


def test_numbers_are_whole_texts(spark):
    lines = ["s1,5,36.5", "s1,-5,NaN", "s1,5,1e1", "s1,5,36.5f", "s1,5,0x1p3", "s1,5,Infinity", "s1,5\n,1.0", "s1,5,"]
    df = spark.createDataFrame(list(enumerate(lines)), "line_id long, value string")
    assert {r.line_id for r in ingest.ingest_sensor_readings(df).collect()} == {0, 1, 2}
    log = "a\tb\tE\t2026-03-03 10:00:00\t1.1.1.1\td\t"
    df = spark.createDataFrame([(0, log + "123\t"), (1, log + "123\r"), (2, log + "\t"), (3, log + "12\n\t")],
                               "line_id long, value string")
    assert [r.line_id for r in ingest.clean_traffic_log(df).collect()] == [0]
    rejects = {r.line_id: r.reason for r in ingest.traffic_log_rejects(df, keep=("line_id",)).collect()}
    assert rejects == {1: "bad_traffic", 2: "short_line", 3: "bad_traffic"}


@pytest.mark.parametrize("shape", ["dense", "gaps", "bursts", "outliers", "many"])
def test_blocks_are_balanced_and_ordered(spark, shape):
    ids = F.col("id")
    seq = {"dense": ids, "gaps": ids + F.floor(ids / 5000) * 10**12,
           "bursts": F.when(ids % 10 == 0, ids * 10**6).otherwise(ids + 10**9),
           "outliers": F.when(ids == 7, -2**63).when(ids == 8, 2**63 - 1).otherwise(ids), "many": ids * 3}[shape]
    rows, size = (200_000, 20) if shape == "many" else (20_000, 500)
    df, count = ordered.with_order_block(spark.range(rows).select(seq.cast("long").alias("seq")), "seq", size)
    blocks = df.groupBy(ordered.BLOCK).agg(F.count("*").alias("n"), F.min("seq").alias("lo"),
                                           F.max("seq").alias("hi")).orderBy(ordered.BLOCK).collect()
    assert max(b.n for b in blocks) <= size
    assert rows / size <= len(blocks) == count <= 2 * rows / size + 2
    assert all(a.hi < b.lo for a, b in zip(blocks, blocks[1:], strict=False))


def test_null_keys_of_any_type_run_over_several_blocks(spark):
    rows = [(k, None if k % 3 else Decimal("1.50"), None if k % 2 else datetime(2026, 3, 2)) for k in range(60)]
    df = spark.createDataFrame(rows, "seq long, price decimal(10,2), day timestamp_ntz")
    out = ordered.running_count(df, order="seq", out="n", keys=["price", "day"], rows_per_block=10)
    seen = {}
    for row in sorted(out.collect(), key=lambda r: r.seq):
        key = (row.price, row.day)
        seen[key] = seen.get(key, 0) + 1
        assert row.n == seen[key]


def test_a_batch_that_lands_during_compaction_is_not_lost(spark, tmp_path, monkeypatch):
    table = str(tmp_path / "totals")
    write = keyed_table.upsert_batches(table)
    batch = lambda *rows: spark.createDataFrame(rows, "k string, v long")
    write(batch(("a", 1), ("b", 1)), 0)
    real = keyed_table._current_with_batch

    def slow(*args, **kwargs):
        write(batch(("a", 2), ("c", 2)), 1)
        return real(*args, **kwargs)

    monkeypatch.setattr(keyed_table, "_current_with_batch", slow)
    assert keyed_table.compact(spark, table, ["k"]) == 0
    monkeypatch.undo()
    assert {(r.k, r.v) for r in keyed_table.read_current(spark, table, ["k"]).collect()} == {("a", 2), ("b", 1), ("c", 2)}
