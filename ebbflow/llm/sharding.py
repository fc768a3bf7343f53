"""Placement of documents on a weighted tree of regions, racks and shards.

A document descends the tree: at each level every child draws a number for it from a hash,
scaled by the weight of all shards below, and the least draw wins. A change of weights therefore
moves documents only into or out of the subtrees whose weights change, and within those. A shard that
is added later gets a region of its own, so it takes documents only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: region -> rack -> shard -> weight
Tree = dict[str, dict[str, dict[int, float]]]

#: Documents of one shard that are numbered together.
DOCUMENTS_PER_BLOCK = 50_000


def even_tree(shards: int, shards_per_rack: int = 4, racks_per_region: int = 3) -> Tree:
    """A tree of ``shards`` equal shards."""
    tree: Tree = {}
    for shard in range(shards):
        rack = shard // shards_per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def with_shard(tree: Tree, shard: int, weight: float = 1.0) -> Tree:
    """``tree`` and one more shard, in a region of its own."""
    return {**tree, f"region-of-{shard}": {f"rack-of-{shard}": {shard: weight}}}


def _weight(tree: dict | float) -> float:
    return sum(map(_weight, tree.values())) if isinstance(tree, dict) else tree


def place(key: Column, tree: dict) -> Column:
    """The shard of ``tree`` that ``key`` descends to. A null key is a key like any other."""
    children = [(name, below) for name, below in tree.items() if _weight(below) > 0]

    def draw(number: int, name: str | int, below: dict | float) -> Column:
        share = (F.xxhash64(key, F.lit(name)).bitwiseAND((1 << 53) - 1) + 1) / F.lit(2.0 ** 53)
        return F.struct((-F.log(share) / _weight(below)).alias("draw"), F.lit(number).alias("child"))

    draws = [draw(k, name, below) for k, (name, below) in enumerate(children)]
    child = (F.least(*draws) if len(draws) > 1 else draws[0])["child"]
    found = [place(key, below) if isinstance(below, dict) else F.lit(name) for name, below in children]
    places = F.when(child == 0, found[0])
    for k, shard in enumerate(found[1:], 1):
        places = places.when(child == k, shard)
    return places


def number_within(rows: DataFrame, count: int) -> DataFrame:
    """``rows`` (doc_id, shard, ...) with slot: gapless numbers from 0 within each shard.

    Each shard is cut into blocks by a hash of doc_id; blocks are numbered on their own and
    begin where the ones before them end, so no shard is sorted in one task.
    """
    blocks = max(1, -(-count // DOCUMENTS_PER_BLOCK))
    rows = rows.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(blocks)))
    before = Window.partitionBy("shard").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
                  .select("shard", "block", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")))
    own = F.row_number().over(Window.partitionBy("shard", "block").orderBy("doc_id"))
    return (rows.withColumn("rank", own).join(starts, ["shard", "block"])
                .withColumn("slot", F.col("start") + F.col("rank") - 1).drop("rank", "start", "block"))


def shard_documents(docs: DataFrame, shards: int) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) on one of ``shards`` equal shards.

    Returns doc_id, size (UTF-8 bytes of the text plus 8), text_crc32, law (``key``: doc_id and
    the number of shards decide), shard, slot, and grown_shard, its place with one more shard.
    A null text has no bytes. Equal doc_ids share a shard; other columns are ignored.
    """
    data = F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary")
    rows = docs.select("doc_id", (F.octet_length(data) + 8).cast("long").alias("size"),
                       F.crc32(data).alias("text_crc32"), F.lit("key").alias("law"),
                       place(F.col("doc_id"), even_tree(shards)).alias("shard"),
                       place(F.col("doc_id"), with_shard(even_tree(shards), shards)).alias("grown_shard"))
    return number_within(rows, docs.count()).select(
        "doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All ``documents`` on 24 shards."""
    return shard_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), 24)
