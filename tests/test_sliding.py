"""Sliding windows: totals equal a plain count, in tasks of a bounded size."""

import pytest
from pyspark.sql import functions as F
from ebbflow.operators.windows import sliding_totals, window_aggregate, with_watermark_ms
from ebbflow.sources.schemas import TABLES


@pytest.fixture(scope="module")
def rows(spark):
    """Made-up rows around the epoch, with null keys and watermarks before, in and after their windows."""
    return spark.range(3000).select(
        F.when(F.col("id") % 7 > 0, F.concat(F.lit("i"), F.col("id") % 7)).alias("k"), (F.col("id") % 5).alias("v"),
        (F.col("id") * 7919 % 3_000_000 - 900_000).alias("t"),
        F.when(F.col("id") % 11 > 0, F.col("id") * 104_729 % 4_000_000 - 1_000_000).alias("w")).persist()


def totals(rows, **options):
    return sliding_totals(rows, keys=["k"], event_ms="t", size_ms=600_000, slide_ms=60_000, value=F.col("v"), out="n",
                          watermark_ms="w", n_rows=3000, **options)


def test_totals_equal_plain_windows(rows):
    plain = window_aggregate(rows, keys=["k"], event_time=F.timestamp_millis("t"), size="10 minutes", slide="1 minute",
                             watermark=F.timestamp_millis("w"), aggs=[F.sum("v").alias("n")])
    got = totals(rows).select(plain.columns)
    assert got.count() == plain.count() > 300
    assert got.exceptAll(plain).isEmpty()


def test_more_rows_give_more_tasks(rows):
    assert totals(rows, rows_per_task=100).rdd.getNumPartitions() == 30


def test_more_rows_give_more_tasks_in_every_step(spark, rows):
    # rows are summed up by slide and then by stretch, in 30 tasks each
    plan = totals(rows, rows_per_task=100)._jdf.queryExecution().executedPlan().toString()
    assert plan.count(", 30), REPARTITION_BY_NUM") == 2
    got = with_watermark_ms(spark.range(3000).withColumn("t", F.col("id") * 7 % 1000), event_ms="t", order="id",
                            rows_per_block=100, few_blocks_per_task=True)
    assert max(r["count"] for r in got.groupBy(F.spark_partition_id()).count().collect()) <= 600
    assert {r.id: r.watermark_ms for r in got.where("id < 3 OR id = 2999").collect()} == {0: None, 1: 0, 2: 7, 2999: 999}


def feed(spark, path, rows):
    """Writes made-up events, given as item, minute and weight, in order of arrival."""
    events = [tuple({"event_id": k, "item_id": item, "behavior": "pv", "ts_ms": minute * 60_000, "counts": weight}.get(f.name)
                    for f in TABLES["behavior_events"]) for k, (item, minute, weight) in enumerate(rows)]
    spark.createDataFrame(events, TABLES["behavior_events"]).write.parquet(f"{path}/behavior_events.parquet")
    return str(path)
