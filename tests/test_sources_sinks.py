"""Line parsing layouts, number ranges and row callbacks on rows built here."""

from pyspark.sql import functions as F

from ebbflow.operators.ingest import parse_delimited
from ebbflow.sinks.callbacks import callback_sink
from ebbflow.sources.feeds import number_range, read_lines


def test_number_range_is_inclusive_and_filters(spark):
    got = [r.id for r in number_range(spark, 1, 10, partitions=3).where(F.col("id") > 5).collect()]
    assert sorted(got) == [6, 7, 8, 9, 10]


def test_delimited_layouts(spark):
    lines = spark.createDataFrame(
        [("7",), ("a,3",), ("1000,a,3",), ("u1,view",), ("甲省,乙市,20",), ("1,1000,36.5,extra",),
         ("short",), ("x,notanumber",)], "value string")
    single = parse_delimited(lines.where(F.col("value") == "7"), [("n", "int")])
    assert [r.n for r in single.collect()] == [7]
    pair = parse_delimited(lines, [("word", "string"), ("n", "int")])
    assert ("a", 3) in [(r.word, r.n) for r in pair.collect()]
    timed = parse_delimited(lines, [("ts_ms", "bigint"), ("word", "string"), ("n", "int")])
    assert [(r.ts_ms, r.word, r.n) for r in timed.collect()] == [(1000, "a", 3)]
    amounts = parse_delimited(lines, [("province", "string"), ("city", "string"), ("amount", "double")])
    assert ("甲省", "乙市", 20.0) in [(r.province, r.city, r.amount) for r in amounts.collect()]
    readings = parse_delimited(lines, [("sensor_id", "string"), ("ts", "bigint"), ("temperature", "double")])
    assert ("1", 1000, 36.5) in [(r.sensor_id, r.ts, r.temperature) for r in readings.collect()]
    kept_nulls = parse_delimited(lines, [("word", "string"), ("n", "int")], on_error="null")
    assert kept_nulls.count() == lines.count()


def test_callback_sink_sees_every_row(spark, tmp_path):
    folder = tmp_path / "seen"
    folder.mkdir()

    def remember(row):
        (folder / f"{row.id}.txt").write_text(str(row.id))

    callback_sink(spark.range(0, 25, numPartitions=4), remember)
    assert sorted(int(p.stem) for p in folder.iterdir()) == list(range(25))


def test_read_lines_gives_one_row_per_line(spark, tmp_path):
    path = tmp_path / "wc.txt"
    # made-up word lines, two identical, with no final newline
    path.write_text("a,a,a,b\na,a,a,b")
    assert [r.value for r in read_lines(spark, str(path)).collect()] == ["a,a,a,b", "a,a,a,b"]


def test_job_runner_lists_every_job():
    from ebbflow.__main__ import available_jobs
    from ebbflow.plans.reference_sql import reference_sql
    jobs = available_jobs()
    assert set(reference_sql()) <= set(jobs)
    assert {"tail_files", "resumable_ingest", "wall_clock_window_sums", "approx_distinct_words"} <= set(jobs)
    assert "merge_feed_and_files" not in jobs and "startup_counts" not in jobs


def test_batch_fan_out_writes_raw_rows_and_result(spark, tmp_path, data_root):
    from compare import normalise
    from ebbflow.operators.ordered import running_sum
    from ebbflow.sinks.tables import write_fan_out
    data = f"{data_root}/sf0.001"
    orders = spark.read.parquet(f"{data}/order_events.parquet")

    def totals(df):
        rows = df.where(F.col("category").isNotNull() & F.col("amount").isNotNull())
        return running_sum(rows, "amount", order="seq", out="running_total", keys=["category"]) \
            .select("seq", "category", "amount", "running_total")

    write_fan_out(orders, str(tmp_path / "raw"), str(tmp_path / "totals"), totals)
    assert normalise(spark.read.parquet(str(tmp_path / "raw")).collect()) == normalise(orders.collect())
    from ebbflow.plans.orders import category_running_totals
    want = category_running_totals(spark, data)
    assert normalise(spark.read.parquet(str(tmp_path / "totals")).collect()) == normalise(want.collect())


def test_job_runner_writes_a_result(spark, tmp_path, data_root):
    import os
    import subprocess
    import sys
    out = tmp_path / "traffic_positions"
    env = dict(os.environ, PYTHONPATH=os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    subprocess.run([sys.executable, "-m", "ebbflow", "traffic_feed_positions", f"{data_root}/sf0.001",
                    str(out), "--master", "local[2]"], check=True, env=env, timeout=300,
                   capture_output=True)
    from ebbflow.plans.traffic import traffic_feed_positions
    want = traffic_feed_positions(spark, f"{data_root}/sf0.001")
    got = spark.read.parquet(str(out))
    assert sorted(map(tuple, got.select(*want.columns).collect())) == sorted(map(tuple, want.collect()))


def test_invalid_modes_are_rejected(spark):
    import pytest

    from ebbflow.operators.ordered import running_aggregate
    from ebbflow.operators.tokens import tokenize
    df = spark.createDataFrame([(1, "a")], "line_id long, value string")
    with pytest.raises(ValueError):
        tokenize(df, "sideways")
    with pytest.raises(ValueError):
        parse_delimited(df, [("a", "string")], on_error="ignore")
    with pytest.raises(ValueError):
        running_aggregate(df, order="line_id", out="x", how="median")
