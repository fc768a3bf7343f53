"""Shop and user reports, with results worked out by hand from made-up rows."""

from datetime import date

from ebbflow.plans import  orders
from ebbflow.sources.schemas import TABLES

DAY = 86_400_000
START = 20_514 * DAY  # 2026-03-02


def _table(spark, folder, name, columns, rows):
    full = [tuple(dict(zip(columns, row, strict=True)).get(f.name) for f in TABLES[name]) for row in rows]
    spark.createDataFrame(full, TABLES[name]).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def test_daily_sales_report(spark, tmp_path):
    data = _table(spark, tmp_path, "order_events", ("seq", "order_id", "user_id", "province", "city", "amount", "create_ms"), [
        (1, "a", 7, "P", "X", 10.0, START), (2, "a", 7, "P", "X", 10.0, START), (3, "b", 7, "P", "Y", -4.0, START + 1),
        (4, "c", None, None, None, 5.0, START + DAY - 1), (5, "d", 8, "P", "X", None, START), (6, "d", 8, "P", "X", 3.0, START)])
    day = date(2026, 3, 2)
    assert {tuple(r) for r in orders.daily_sales_report(spark, data).collect()} == {
        (day, "city", "P", "X", 1, 1, 10.0, 0.0), (day, "city", "P", "Y", 1, 1, 0.0, -4.0),
        (day, "city", None, None, 1, 0, 5.0, 0.0), (day, "province", "P", None, 2, 1, 10.0, -4.0),
        (day, "province", None, None, 1, 0, 5.0, 0.0), (day, "day", None, None, 3, 1, 15.0, -4.0)}
