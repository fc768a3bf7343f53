"""Mixing sources by temperature, realised as repeats of documents in permuted blocks.

A source's weight is its token share to the power of an exponent: 1 keeps the corpus
as it is, 0 gives all sources the same weight. The exponent is searched so that the
mixture reaches an entropy, or repeats no source more often than allowed. The largest
source is read once and smaller ones as often as their weights ask; a fraction of a
repeat is filled block by block, from a permutation of each block, up to its budget.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm.storage import stored

#: Mean number of documents in a block that is permuted together.
DOCUMENTS_PER_BLOCK = 1000
#: Exponents tried at once, and rounds that each narrow the range as many times.
TRIED, ROUNDS = 15, 5


def word_estimate(text: Column) -> Column:
    """Words of a text, as its number of spaces and line breaks plus one; 0 if null or empty."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    spaces = F.length(text) - F.length(F.translate(text, " \n", ""))
    return F.when(text == "", 0).otherwise(spaces + 1).cast("long")


def source_totals(docs: DataFrame, tokens: Column) -> DataFrame:
    """source, documents and tokens per source; null is a source of its own."""
    return docs.groupBy("source").agg(F.count("*").alias("documents"), F.sum(tokens).alias("tokens"))


def fit_exponent(totals: DataFrame, max_repeats: float | None = None, min_entropy: float | None = None
                 ) -> float:
    """The exponent in [0, 1] that meets the target over the sources of ``totals``.

    With ``max_repeats``, the smallest one by which no source is read more often than that.
    With ``min_entropy`` (in nats), the largest one whose weights reach it, or 0 if none does.
    The sums over all sources are taken on the cluster for several exponents at once.
    """
    if (max_repeats is None) == (min_entropy is None):
        raise ValueError("give either max_repeats or min_entropy")
    sources = totals.where("tokens > 0")
    whole, least, most = sources.agg(F.sum("tokens"), F.min("tokens"), F.max("tokens")).first()
    if not whole:
        return 1.0
    low, high = 0.0, 1.0
    for _ in range(ROUNDS):
        tried = [low + (high - low) * k / (TRIED + 1) for k in range(TRIED + 2)]
        if max_repeats is not None:
            reached = [(most / least) ** (1 - x) > max_repeats for x in tried]
        else:
            share = F.col("tokens") / F.lit(float(whole))
            sums = sources.agg(*(F.sum(f) for x in tried for f in
                                 (F.pow(share, F.lit(x)), F.pow(share, F.lit(x)) * F.log(share)))).first()
            entropy = [math.log(z) - x * s / z for x, z, s in zip(tried, sums[::2], sums[1::2], strict=True)]
            reached = [h >= min_entropy - 1e-12 for h in entropy]
        last = max((k for k, r in enumerate(reached) if r), default=None)
        if last is None:
            return low
        if last == TRIED + 1:
            return high
        low, high = tried[last], tried[last + 1]
    return low if min_entropy is not None else high


def mix_sources(docs: DataFrame, tokens: Column | None = None, max_repeats: float | None = None,
                min_entropy: float | None = None) -> DataFrame:
    """Repeat the rows of ``docs`` (doc_id, text, source, any others) to reach target weights.

    Returns ``row`` (all columns of a document) with copy (from 1), repeats (how often its
    source is read on average), block and place (its rank in the permutation of its block). Every
    document is there at least once. ``tokens`` defaults to a word count. Documents without
    tokens never repeat for their fraction's sake; a null source is mixed like any other.
    """
    tokens = word_estimate(F.col("text")) if tokens is None else tokens
    totals = stored(source_totals(docs, tokens), "source-totals")
    exponent = fit_exponent(totals, max_repeats, min_entropy)
    most = totals.agg(F.max("tokens")).first()[0] or 1
    share = F.greatest(F.col("tokens"), F.lit(1)) / F.lit(float(most))
    weights = totals.select(
        F.col("source").alias("of"), F.ceil(F.col("documents") / DOCUMENTS_PER_BLOCK).alias("blocks"),
        F.when(F.col("tokens") > 0, F.pow(share, F.lit(exponent - 1))).otherwise(1.0).alias("repeats"))
    rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), tokens.alias("tokens"))
    rows = (rows.join(weights, F.col("row.source").eqNullSafe(F.col("of")))
                .withColumn("block", F.pmod(F.xxhash64("row.doc_id"), F.col("blocks"))))
    block = Window.partitionBy("of", "block")
    permuted = block.orderBy(F.xxhash64("row.doc_id", F.lit("place")), "row.doc_id")
    before = F.sum("tokens").over(permuted.rowsBetween(Window.unboundedPreceding, 0)) - F.col("tokens")
    budget = (F.col("repeats") - F.floor("repeats")) * F.sum("tokens").over(block)
    extra = (F.col("tokens") > 0) & (before + F.col("tokens") / 2 <= budget)
    return (rows.withColumns({"place": F.row_number().over(permuted), "extra": extra.cast("int")})
                .withColumn("copies", (F.floor("repeats") + F.col("extra")).cast("int"))
                .select("row", F.explode(F.sequence(F.lit(1), "copies")).alias("copy"), "repeats", "block", "place"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixture of ``documents`` in which no source is read more than twice."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    slim = docs.select("doc_id", "source", word_estimate(F.col("text")).alias("words"))
    return mix_sources(slim, tokens=F.col("words"), max_repeats=2.0).select(
        "row.doc_id", "row.source", "row.words", "copy", "repeats", "block", "place")
