"""CDN traffic jobs over the log topic's lines (``traffic_lines``).

Each line has seven tab-terminated fields: site, country, level, time, ip,
domain, traffic. Only level-``E`` lines with a strict time and an all-digit
traffic value are used; the rest are filtered or quarantined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.times import window_label
from ..operators.ingest import clean_traffic_log as _clean
from ..operators.ingest import encode_traffic_log, traffic_log_checked, traffic_log_rejects
from ..operators.ordered import order_bounds
from ..operators.windows import open_for, window_aggregate, with_watermark_ts
from ..session import use_utc
from ..sources.tables import read_table

#: Disorder tolerated by the per-minute domain job.
TRAFFIC_DELAY_MS = 10_000
#: Window of the per-minute domain job.
TRAFFIC_WINDOW = "60 seconds"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, "traffic_lines")


def clean_traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed level-E rows: line_id, event_time, domain, traffic."""
    return _clean(_lines(spark, data_dir))


def quarantine_traffic_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unparseable lines with the first reason found (short_line, bad_time, bad_traffic)."""
    return traffic_log_rejects(_lines(spark, data_dir))


def _with_traffic_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = _lines(spark, data_dir)
    # block bounds from the raw line ids: one column scan, no parsing
    bounds = order_bounds(lines, "line_id")
    return with_watermark_ts(_clean(lines), event_time="event_time", order="line_id",
                             delay_ms=TRAFFIC_DELAY_MS, out="watermark", bounds=bounds)


def domain_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Traffic per domain per minute of event time, late lines dropped.

    A line counts while its minute is open: its window ends after the largest
    event time seen on earlier lines minus 10 s.
    """
    rows = _with_traffic_watermark(spark, data_dir)
    out = window_aggregate(rows, keys=["domain"], event_time=F.col("event_time"),
                           size=TRAFFIC_WINDOW, watermark=F.col("watermark"),
                           aggs=[F.sum("traffic").alias("traffic")])
    return out.select("window_start", "window_end",
                      window_label(F.col("window_start"), F.col("window_end")).alias("label"),
                      "domain", "traffic")


def late_traffic_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The kept lines the per-minute job drops as late, with the watermark they missed."""
    rows = _with_traffic_watermark(spark, data_dir)
    window_end = F.window("event_time", TRAFFIC_WINDOW).end
    return rows.where(~open_for(window_end, F.col("watermark"))).select(
        "line_id", "event_time", "domain", "traffic", "watermark")


def traffic_feed_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic partition: lines read, first and last offset, and the resume offset."""
    lines = _lines(spark, data_dir)
    return lines.groupBy("partition").agg(
        F.count(F.lit(1)).alias("lines"), F.min("offset").alias("first_offset"),
        F.max("offset").alias("last_offset")) \
        .withColumn("next_offset", F.col("last_offset") + 1)


def traffic_feed_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per hour of arrival, how many lines were rejected, filtered, late or counted.

    Each hour is a batch of the live job, whose watermark is the largest time of all earlier
    batches less 10 s. Lines are first counted per batch and window, so the watermarks come
    from that small table, not from another pass over the lines.
    """
    checked = traffic_log_checked(_lines(spark, data_dir))
    outcome = F.when(F.col("reason").isNotNull(), "rejected").when(~F.col("kept"), "filtered").otherwise("kept")
    rows = checked.select(F.date_trunc("hour", "arrival_ts").alias("batch_start"), outcome.alias("outcome"),
                          F.when(outcome == "kept", F.col("event_time")).alias("event_time"))
    window_end = F.date_trunc("minute", "event_time") + F.expr(f"interval {TRAFFIC_WINDOW}")  # null for lines without a time
    counts = rows.groupBy("batch_start", "outcome", window_end.alias("window_end")).agg(
        F.count(F.lit(1)).alias("lines"), F.max("event_time").alias("latest"))
    earlier = Window.orderBy(F.unix_seconds("batch_start")).rangeBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("watermark", F.max("latest").over(earlier) - F.expr(f"interval {TRAFFIC_DELAY_MS // 1000} seconds"))
    is_open = open_for(F.col("window_end"), F.col("watermark"))
    went = F.col("outcome")
    total = lambda test: F.coalesce(F.sum(F.when(test, F.col("lines"))), F.lit(0))
    return counts.groupBy("batch_start").agg(
        F.sum("lines").alias("lines"), total(went == "rejected").alias("rejected"), total(went == "filtered").alias("filtered"),
        total((went == "kept") & ~is_open).alias("late"), total((went == "kept") & is_open).alias("counted"),
        F.max("watermark").alias("watermark"))


#: Slots of a day for capacity planning, and the rank of the slot value that bills the day (the top 5% are set aside).
PEAK_SLOT, SLOTS_PER_DAY, BILLED_RANK = "5 minutes", 288, 15


def domain_peak_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per domain and day: total traffic, the busiest five minutes, and the 95th percentile of all slots.

    Slots without lines count as zero. Only the filled ones are gathered, at most 288 numbers for a
    domain and day, after lines are summed.
    """
    slot = F.window("event_time", PEAK_SLOT).start
    slots = _clean(_lines(spark, data_dir)).groupBy("domain", slot.alias("slot")).agg(F.sum("traffic").alias("traffic"))
    days = slots.groupBy("domain", F.to_date("slot").alias("day")).agg(
        F.sum("traffic").alias("total"), F.max("traffic").alias("peak"),
        F.max_by("slot", F.struct("traffic", -F.unix_seconds("slot"))).alias("busiest"),
        F.sort_array(F.collect_list("traffic"), asc=False).alias("values"))
    # on a day without traffic the first of the equal slots is midnight's
    start = F.when(F.col("peak") > 0, F.col("busiest")).otherwise(F.col("day").cast("timestamp"))
    return days.select("domain", "day", "total", "peak", start.alias("peak_start"),
                       F.coalesce(F.get("values", F.lit(BILLED_RANK - 1)), F.lit(0)).alias("p95"))


def publish_traffic_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed hits encoded as tab-terminated log lines, ready to publish."""
    use_utc(spark)
    return encode_traffic_log(read_table(spark, data_dir, "edge_hits"))


#: Quantiles reported per domain, and the sketch accuracy (rank error ~ 1/accuracy).
TRAFFIC_QUANTILES = (0.5, 0.95, 0.99)
QUANTILE_ACCURACY = 10_000


def approx_domain_traffic_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p95 and p99 of per-line traffic per domain.

    Quantile sketches merge map-side, so a hot domain costs one sketch per task.
    """
    kept = _clean(_lines(spark, data_dir))
    q = F.percentile_approx("traffic", list(TRAFFIC_QUANTILES), QUANTILE_ACCURACY)
    out = kept.groupBy("domain").agg(F.count(F.lit(1)).alias("lines"), q.alias("__q"))
    return out.select("domain", "lines",
                      *[F.col("__q")[i].cast("double").alias(name)
                        for i, name in enumerate(("p50", "p95", "p99"))])
