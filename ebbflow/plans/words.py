"""Word jobs over comma-separated text lines (``word_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import first_code_point
from ..operators.tokens import count_tokens, route, tokenize
from ..session import parallelism
from ..sources.tables import read_table

#: Tags of the token routing job, matched ignoring case.
ROUTE_TAGS = ("gibrasa", "miwenrenul")
#: Running counts are generated in slices of this many rows, so one very
#: frequent word is spread over many tasks.
RUNNING_SLICE = 1 << 16


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "word_lines")


def tokens_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw tokens per line: line_id, pos, token (trailing empty pieces removed)."""
    return tokenize(_lines(spark, data_dir), "raw")


def tokens_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokens of the upper-cased line: line_id, pos, token."""
    return tokenize(_lines(spark, data_dir), "upper")


def tokens_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lower-cased, trimmed, non-empty tokens: line_id, pos, token."""
    return tokenize(_lines(spark, data_dir), "clean")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per cleaned word."""
    return count_tokens(tokens_clean(spark, data_dir))


def word_count_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per raw token (the empty token included)."""
    return count_tokens(tokens_raw(spark, data_dir))


def word_count_upper(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final count per upper-cased token."""
    return count_tokens(tokens_upper(spark, data_dir))


def running_counts_from_totals(counts: DataFrame, word: str = "word",
                               count: str = "count") -> DataFrame:
    """Expand each word's total c into rows (word, 1) .. (word, c).

    Equal tokens are interchangeable, so these are exactly the running counts
    a per-token stream emits, whatever the order. Totals are combined
    map-side; each word's range is then cut into slices that are spread over
    tasks before they are expanded.
    """
    slices = counts.select(word, count, F.explode(F.sequence(
        F.lit(0).cast("long"), F.floor((F.col(count) - 1) / RUNNING_SLICE).cast("long"))).alias("__s"))
    lo = F.col("__s") * RUNNING_SLICE + 1
    hi = F.least(F.col(count), (F.col("__s") + 1) * RUNNING_SLICE)
    # An explicit partition count: the slice table is tiny, and adaptive
    # execution would otherwise coalesce it into a single expanding task.
    spark = counts.sparkSession
    parts = max(parallelism(spark), int(spark.conf.get("spark.sql.shuffle.partitions")))
    spread = slices.repartition(parts, word, "__s")
    return spread.select(F.col(word).alias("word"),
                         F.explode(F.sequence(lo, hi)).alias("running_count"))


def running_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every cleaned token, its word's running count so far."""
    return running_counts_from_totals(word_count(spark, data_dir))


def route_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upper-cased tokens routed to the tags they equal ignoring case."""
    toks = tokens_upper(spark, data_dir)
    tagged = route(toks, {t: F.lower(F.col("token")) == F.lower(F.lit(t)) for t in ROUTE_TAGS})
    return tagged.select("tag", "line_id", "pos", F.col("token").alias("word"),
                         F.lit(1).alias("n"))


def approx_distinct_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct cleaned words per first letter, plus one overall row (initial null).

    Rare initials hold few words, where a sketch's error exceeds 5%, so the
    counts are exact: a two-phase distinct aggregation over (initial, word)
    pairs, deduplicated map-side before the shuffle.
    """
    toks = tokens_clean(spark, data_dir).select("token", first_code_point(F.col("token")).alias("initial"))
    out = toks.rollup("initial").agg(F.count_distinct("token").cast("double").alias("distinct_words"))
    return out.select("initial", "distinct_words")
