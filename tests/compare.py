"""Helpers to compare a Spark result with DuckDB reference SQL as multisets."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("behavior_events", "tallies", "order_events", "access_lines", "traffic_lines",
          "edge_hits", "word_lines", "reading_lines", "file_appends")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


class Approx(float):
    """A float that compares equal within a relative tolerance."""

    def __eq__(self, other):
        return isinstance(other, float) and math.isclose(self, other, rel_tol=1e-9, abs_tol=1e-6)

    def __hash__(self):
        return 0


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return Approx(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bytes | bytearray):
        return bytes(v)
    return v


def _key(row) -> str:
    return repr(tuple("~" if isinstance(x, float) else x for x in row))


def normalise(rows) -> list:
    return sorted((tuple(_norm(x) for x in r) for r in rows), key=_key)


def _same(got: list, want: list) -> bool:
    if len(got) != len(want):
        return False
    pending: dict[str, list] = {}
    for r in want:
        pending.setdefault(_key(r), []).append(r)
    for r in got:
        bucket = pending.get(_key(r))
        if not bucket:
            return False
        for i, w in enumerate(bucket):
            if w == r:
                del bucket[i]
                break
        else:
            return False
    return True


def compare(spark_df, con, sql: str) -> tuple[bool, str]:
    """True when both sides hold the same rows (columns by position)."""
    got = normalise(spark_df.collect())
    rel = con.sql(sql)
    want = normalise(rel.fetchall())
    cols_s = [f.name for f in spark_df.schema.fields]
    cols_d = list(rel.columns)
    if cols_s != cols_d:
        return False, f"columns differ: {cols_s} vs {cols_d}"
    if _same(got, want):
        return True, f"{len(got)} rows"
    cg, cw = Counter(map(_key, got)), Counter(map(_key, want))
    extra = list((cg - cw).items())[:5]
    missing = list((cw - cg).items())[:5]
    return False, (f"spark {len(got)} rows, sql {len(want)} rows; "
                   f"only in spark {extra}; only in sql {missing}")
