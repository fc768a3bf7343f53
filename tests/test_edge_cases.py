"""Edge cases of tokens, log cleaning, JSON, windows and sessions on rows built here."""

from pyspark.sql import functions as F

from ebbflow.operators.ingest import (access_json_checked, ingest_sensor_readings, sensor_keys,
                                      traffic_log_checked)
from ebbflow.operators.tokens import tokenize
from ebbflow.operators.windows import session_totals, window_aggregate, with_watermark_ms


def test_raw_tokens_follow_line_split_rules(spark):
    # made-up word lines
    df = spark.createDataFrame([(1, "a,,b,,"), (2, ",,"), (3, "")], "line_id long, value string")
    got = sorted((r.line_id, r.pos, r.token) for r in tokenize(df, "raw").collect())
    assert got == [(1, 0, "a"), (1, 1, ""), (1, 2, "b"), (3, 0, "")]


def test_clean_and_upper_tokens_use_full_unicode_mapping(spark):
    # a made-up line with mixed case, padding, a control character and a ligature
    df = spark.createDataFrame([(1, " İx ,\tStraße\x01, ,ﬁn")], "line_id long, value string")
    clean = [r.token for r in tokenize(df, "clean").orderBy("pos").collect()]
    assert clean == ["i̇x", "straße", "ﬁn"]
    upper = [r.token for r in tokenize(df, "upper").orderBy("pos").collect()]
    assert upper == [" İX ", "\tSTRASSE\x01", " ", "FIN"]


def test_traffic_lines_are_checked_strictly(spark):
    # made-up CDN log lines, one per kind of defect
    lines = [
        (1, "s\tc\tE\t2026-03-03 00:01:14\tip\td.example\t12\t"),
        (2, "s\tc\tE\t2026-03-03 25:01:14\tip\td.example\t12\t"),
        (3, "s\tc\tE\t2026-03-03T00:01:14\tip\td.example\t12\t"),
        (4, "s\tc\tE\t2026-03-03 00:01:14\tip\td.example\t1e3\t"),
        (5, "s\tc\tE\t2026-03-03 00:01:14\tip\td.example\t 12\t"),
        (6, "s\tc\te\t2026-03-03 00:01:14\tip\td.example\t12\t"),
        (7, "s\tc\tM\tbad\tip\td.example\tx\t"),
        (8, "s\tc\t"),
        (9, ""),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r.line_id: (r.kept, r.reason) for r in traffic_log_checked(df).collect()}
    assert got == {1: (True, None), 2: (False, "bad_time"), 3: (False, "bad_time"),
                   4: (False, "bad_traffic"), 5: (False, "bad_traffic"), 6: (False, None),
                   7: (False, None), 8: (False, "short_line"), 9: (False, "short_line")}


def test_access_json_reasons_and_defaults(spark):
    # made-up access lines: unquoted keys, quoted numbers, truncation, junk
    lines = [
        (1, '  {os:"iOS",event:"startup","nu":"1","time":"5"}  '),
        (2, "{}"),
        (3, '{"os":"iOS","event":"sta'),
        (4, ""),
        (5, "null"),
        (6, '{"os":"a"} trailing'),
        (7, '{"product":{"category":"c","name":"n"},"nu":1}'),
    ]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r.line_id: r for r in access_json_checked(df).collect()}
    assert [got[i].reason for i in range(1, 8)] == [
        None, None, "malformed", "empty", "not_object", "malformed", None]
    assert (got[1].rec.os, got[1].rec.nu, got[1].rec.time_ms) == ("iOS", 1, 5)
    assert (got[2].rec.nu, got[2].rec.time_ms, got[2].rec.product) == (0, 0, None)
    assert got[7].rec.product.category == "c"


def test_sensor_lines(spark):
    # made-up sensor readings with bad ids, times and temperatures
    lines = [(1, "1,1000,36.5"), (2, " 12,1000,NaN"), (3, "s3,1000,1"), (4, "4,1000.0,1"),
             (5, "5,1000,"), (6, "6,1000"), (7, "99999999999,-5,1,extra")]
    df = spark.createDataFrame(lines, "line_id long, value string")
    readings = ingest_sensor_readings(df)
    assert sorted(r.line_id for r in readings.collect()) == [1, 2, 3, 7]
    keys = {r.line_id: r.sensor_key for r in sensor_keys(readings).collect()}
    assert keys == {1: 1, 2: None, 3: None, 7: None}


def test_late_rows_follow_the_arrival_order_watermark(spark):
    # five arrivals of one key: 1000:1, 18000:2, 2000:10, 3000:100, 11000:1000
    rows = [(1, 1000, 1), (2, 18000, 2), (3, 2000, 10), (4, 3000, 100), (5, 11000, 1000)]
    df = spark.createDataFrame(rows, "seq long, ts_ms long, n long")
    df = with_watermark_ms(df, event_ms="ts_ms", order="seq", rows_per_block=2)
    out = window_aggregate(df, keys=[], event_time=F.timestamp_millis("ts_ms"), size="10 seconds",
                           watermark=F.timestamp_millis("watermark_ms"),
                           aggs=[F.sum("n").alias("total")])
    got = sorted((r.window_start.second, r.total) for r in out.collect())
    # 2000:10 arrives after 18000 but [0, 10 s) is still open at watermark 18000? no:
    # its window ends at 10000 <= 18000, so it is late, as is 3000:100.
    assert got == [(0, 1), (10, 1002)]


def test_sessions_split_only_beyond_the_gap(spark):
    rows = [("a", 0, 1), ("a", 10000, 1), ("a", 20001, 1), ("b", 5, 2)]
    df = spark.createDataFrame(rows, "k string, t long, n long")
    out = session_totals(df, keys=["k"], time_col="t", gap=10000,
                         aggs=[F.count(F.lit(1)).alias("rows")], rows_per_block=1)
    got = sorted((r.k, r.session_first, r.session_last, r.rows) for r in out.collect())
    assert got == [("a", 0, 10000, 2), ("a", 20001, 20001, 1), ("b", 5, 5, 1)]


def test_routed_output_has_one_folder_per_tag_and_empty_main(spark, tmp_path):
    import os

    from ebbflow.operators.tokens import route
    from ebbflow.sinks.tables import write_routed
    # made-up tokens: two match a tag ignoring case, one matches none
    df = spark.createDataFrame([(1, "GIBRASA"), (2, "other"), (3, "Miwenrenul")], "id long, w string")
    tags = {t: F.lower(F.col("w")) == t for t in ("gibrasa", "miwenrenul")}
    write_routed(route(df, tags), str(tmp_path / "routed"))
    assert spark.read.parquet(str(tmp_path / "routed" / "main")).count() == 0
    folders = sorted(f for f in os.listdir(tmp_path / "routed" / "by_tag") if f.startswith("tag="))
    assert folders == ["tag=gibrasa", "tag=miwenrenul"]
    by_tag = spark.read.parquet(str(tmp_path / "routed" / "by_tag"))
    assert sorted((r.tag, r.id) for r in by_tag.collect()) == [("gibrasa", 1), ("miwenrenul", 3)]


def test_sessions_match_a_scan_with_many_blocks(spark):
    import random
    rnd = random.Random(5)
    # made-up activity: one key with most rows, repeated times, gaps near the limit
    rows = []
    for k in ("hot", "a", "b", None):
        t = 0
        for _ in range(150 if k == "hot" else 25):
            t += rnd.choice([0, 3, 10, 10, 11, 40])
            rows.append((k, t))
    df = spark.createDataFrame(rows, "k string, t long")
    got = {(r.k, r.session_first, r.session_last, r.n) for r in session_totals(
        df, keys=["k"], time_col="t", gap=10, aggs=[F.count(F.lit(1)).alias("n")],
        rows_per_block=7).collect()}
    want = set()
    for k in ("hot", "a", "b", None):
        ts = sorted(t for kk, t in rows if kk == k)
        first, last, n = ts[0], ts[0], 0
        for x in ts:
            if x - last > 10:
                want.add((k, first, last, n))
                first, n = x, 0
            last, n = x, n + 1
        want.add((k, first, last, n))
    assert got == want


def test_access_objects_with_odd_field_shapes_are_kept(spark):
    # made-up lines: well-formed objects whose fields have unexpected shapes
    lines = [(1, '{"os":"a","product":"x"}'), (2, '{"os":"a","product":5}'),
             (3, '{"os":"a","nu":"abc"}'), (4, '{"os":"a","product":{"category":1,"name":"n"}}'),
             (5, '{"os":"a","os":"b"}')]
    df = spark.createDataFrame(lines, "line_id long, value string")
    got = {r.line_id: r for r in access_json_checked(df).collect()}
    assert all(got[i].reason is None for i in range(1, 6))
    assert got[1].rec.product is None and got[2].rec.product is None
    assert got[3].rec.nu == 0
    assert got[4].rec.product.category == "1"
