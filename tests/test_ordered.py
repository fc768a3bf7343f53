"""Blocked prefix operators equal a brute-force scan, with many small blocks."""

import random

from ebbflow.operators.count_windows import count_window_sums
from ebbflow.operators.ordered import max_before, running_count, running_list, running_sum


def _rows(n=300, seed=7):
    """Made-up keyed rows in arrival order."""
    rnd = random.Random(seed)
    rows = []
    for seq in range(1, n + 1):
        # one hot key with about a third of the rows, a null key, odd values
        key = "hot" if rnd.random() < 0.34 else rnd.choice(["a", "b", "c", None, ""])
        val = rnd.choice([None, -3, 0, 1, 5, 10])
        rows.append((seq * 3 + rnd.randint(0, 2), key, val))
    return rows


def _df(spark, rows):
    return spark.createDataFrame(rows, "seq long, k string, v int")


def test_running_sum_and_count_match_scan(spark):
    rows = _rows()
    df = _df(spark, rows)
    got_sum = {r.seq: r.s for r in running_sum(df, "v", order="seq", out="s", keys=["k"],
                                               rows_per_block=17).collect()}
    got_cnt = {r.seq: r.c for r in running_count(df, order="seq", out="c", keys=["k"],
                                                 rows_per_block=17).collect()}
    totals, counts = {}, {}
    for seq, k, v in sorted(rows):
        counts[k] = counts.get(k, 0) + 1
        if v is not None:
            totals[k] = totals.get(k, 0) + v
        assert got_cnt[seq] == counts[k]
        assert got_sum[seq] == totals.get(k)


def test_max_before_is_strict_and_global(spark):
    rows = _rows(200, seed=3)
    # repeated positions: copies are not "before" each other
    rows += [(rows[10][0], rows[10][1], 999)]
    df = _df(spark, rows)
    got = max_before(df, "v", order="seq", out="w", rows_per_block=11).collect()
    for r in got:
        earlier = [v for s, _, v in rows if s < r.seq and v is not None]
        assert r.w == (max(earlier) if earlier else None)


def test_running_list_keeps_nulls_and_order(spark):
    rows = [(i, "u" if i % 3 else "w", None if i % 5 == 0 else f"x{i}") for i in range(1, 60)]
    df = spark.createDataFrame(rows, "seq long, k string, v string")
    got = {r.seq: r.h for r in running_list(df, "v", order="seq", out="h", keys=["k"],
                                            rows_per_block=7).collect()}
    hist = {}
    for seq, k, v in rows:
        hist.setdefault(k, []).append(v)
        assert got[seq] == hist[k]


def test_count_windows_drop_incomplete_tail(spark):
    df = spark.createDataFrame([(i, i) for i in range(1, 13)], "seq long, v int")
    got = sorted((r.window_no, r.total) for r in
                 count_window_sums(df, 5, value="v", order="seq", rows_per_block=4).collect())
    assert got == [(0, 15), (1, 40)]


def test_count_window_apply_with_pandas_function(spark):
    import pandas as pd

    from ebbflow.operators.count_windows import count_window_apply_pandas

    def values_and_sum(pdf):
        return pd.DataFrame({"window_no": [int(pdf["window_no"].iloc[0])],
                             "values": [[None if pd.isna(v) else int(v) for v in pdf["v"]]],
                             "total": [int(pdf["v"].fillna(0).sum())]})

    rows = [(i, None if i % 4 == 0 else i) for i in range(1, 13)]
    df = spark.createDataFrame(rows, "seq long, v int")
    out = count_window_apply_pandas(df, 5, order="seq", fn=values_and_sum,
                                    schema="window_no long, values array<int>, total long",
                                    rows_per_block=3)
    got = sorted((r.window_no, r["values"], r.total) for r in out.collect())
    assert got == [(0, [1, 2, 3, None, 5], 11), (1, [6, 7, None, 9, 10], 32)]


def test_outliers_do_not_change_results(spark):
    # made-up positions: a dense run plus two far outliers at both ends
    rows = [(s, "k" if s % 2 else "j", 1) for s in range(1000, 1300)] + [(-10**15, "k", 5), (10**15, "j", 7)]
    df = _df(spark, rows)
    got = {r.seq: r.s for r in running_sum(df, "v", order="seq", out="s", keys=["k"],
                                           rows_per_block=25).collect()}
    totals = {}
    for seq, k, v in sorted(rows):
        totals[k] = totals.get(k, 0) + v
        assert got[seq] == totals[k]
