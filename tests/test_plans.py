"""Physical plans: built-in jobs stay in the JVM, scans are pruned, and raw rows
never move to a single partition."""

import pytest

PANDAS_JOBS = {"tail_files", "resumable_ingest"}
PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")


def test_blocked_prefix_join_reuses_the_window_partitioning(spark):
    from ebbflow.operators.ordered import running_sum
    rows = [(i, f"k{i % 3}" if i % 7 else None, i) for i in range(1, 200)]
    df = spark.createDataFrame(rows, "seq long, k string, v long")
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        out = running_sum(df, "v", order="seq", out="s", keys=["k"], rows_per_block=20)
        plan = out._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)
    lines = plan.splitlines()
    join = next(i for i, ln in enumerate(lines) if "SortMergeJoin" in ln)
    depth = lines[join].index("SortMergeJoin")
    # the large (left) side: lines after the join until its right child starts
    left = []
    for ln in lines[join + 1:]:
        if ln[depth:].startswith("+-"):
            break
        left.append(ln)
    assert left and "Window" in "\n".join(left), plan
    # one shuffle feeds both the window and the join; no second one above the window
    assert "\n".join(left).count("Exchange") == 1, plan
