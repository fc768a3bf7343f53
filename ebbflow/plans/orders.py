"""Order jobs (``order_events``): running totals, keyed upserts and dedupe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.dedupe import first_per_key
from ..operators.ordered import running_sum
from ..session import use_utc
from ..sources.tables import read_table


def _orders(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "order_events")


def category_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the running amount total of its category in feed order."""
    rows = _orders(spark, data_dir).where(F.col("category").isNotNull() & F.col("amount").isNotNull())
    out = running_sum(rows, "amount", order="seq", out="running_total", keys=["category"])
    return out.select("seq", "category", "amount", "running_total")


def city_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order, the running amount total of its (province, city) in feed order."""
    rows = _orders(spark, data_dir).where(
        F.col("province").isNotNull() & F.col("city").isNotNull() & F.col("amount").isNotNull())
    out = running_sum(rows, "amount", order="seq", out="running_total", keys=["province", "city"])
    return out.select("seq", "province", "city", "amount", "running_total")


def city_totals(orders: DataFrame) -> DataFrame:
    """Total, order count and last seq per (province, city). Works on streams."""
    rows = orders.where(
        F.col("province").isNotNull() & F.col("city").isNotNull() & F.col("amount").isNotNull())
    return rows.groupBy("province", "city").agg(
        F.sum("amount").alias("total"), F.count(F.lit(1)).alias("orders"),
        F.max("seq").alias("last_seq"))


def city_totals_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final state of the keyed (province, city) totals table."""
    return city_totals(_orders(spark, data_dir))


def dedupe_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """First submission (smallest seq) of every order_id, all columns unchanged."""
    return first_per_key(_orders(spark, data_dir), ["order_id"], "seq")


def daily_sales_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, buyers, sales and refunds per day and city, with province and day subtotals.

    An order counts once, as first submitted, and only with an amount. Every order is
    repeated for its three levels and combined before the shuffle. ``level`` tells a
    subtotal from a group whose province or city is null.
    """
    orders = first_per_key(_orders(spark, data_dir), ["order_id"], "seq").where(F.col("amount").isNotNull())
    none = F.lit(None).cast("string")
    level = lambda name, province, city: F.struct(
        F.lit(name).alias("level"), province.alias("province"), city.alias("city"))
    rows = orders.select(
        F.to_date(F.timestamp_millis("create_ms")).alias("day"), "user_id", "amount",
        F.inline(F.array(level("city", F.col("province"), F.col("city")),
                         level("province", F.col("province"), none), level("day", none, none))))
    total = lambda rows_of: F.coalesce(F.sum(F.when(rows_of, F.col("amount"))), F.lit(0.0))
    return rows.groupBy("day", "level", "province", "city").agg(
        F.count(F.lit(1)).alias("orders"), F.count_distinct("user_id").alias("buyers"),
        total(F.col("amount") > 0).alias("sales"), total(F.col("amount") < 0).alias("refunds"))
