"""Near-duplicate groups of documents by HyperMinHash banding and exact confirmation.

A document is the set of its distinct word shingles. Each set is sketched into 256
buckets that keep only the leading-zero count and a few mantissa bits of their
smallest hash. Bands of registers bring similar documents together; an estimate
corrected for chance collisions of the short registers, then the exact similarity of
the whole texts, decide about each link. Documents are linked transitively.

Documents with equal sets are merged first. Inside a band's bucket, documents are
compared with one random member rather than with each other. Only documents that are
still apart from the rest of their bucket after that meet all of its members: pair by
pair in small buckets, and as a query set against blocks of members in large ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.components import components
from ebbflow.llm.storage import stored
from ebbflow.llm.words import mix, word_hashes

BUCKETS = 256
ROWS_PER_BAND = 6
#: Buckets of up to this many documents are compared pair by pair.
SMALL_BUCKET = 16
#: Documents of a large group that are compared in one task, on either side.
BLOCK_DOCUMENTS = 1000
MANTISSA_BITS = 10
#: Standard deviations by which an estimate may fall short before the exact check is spared.
ESTIMATE_MARGIN = 5

_BUCKET_BITS = BUCKETS.bit_length() - 1
_EDGES = (np.arange(BUCKETS + 1, dtype=object) << (64 - _BUCKET_BITS))
_STARTS = np.array(_EDGES[:-1], np.uint64)
#: For each bucket, the order in which it looks for a filled one when it is empty itself.
_LENDERS = np.argsort(mix(np.arange(BUCKETS * BUCKETS, dtype=np.uint64)).reshape(BUCKETS, BUCKETS), 1)


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """For every text, the sorted distinct hashes of its shingles of ``size`` words.

    A text with fewer words has its whole word sequence as the only shingle; a text
    without words has an empty set.
    """
    for _, words, bounds in word_hashes(texts):
        grams = words[:max(len(words) - size + 1, 0)].copy()
        for k in range(1, size):
            grams = mix(grams * np.uint64(0x9E3779B97F4A7C15) + words[k:len(grams) + k])
        for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
            if end - start >= size:
                yield np.unique(grams[start:end - size + 1])
            elif end > start:
                whole = np.uint64(end - start)
                for word in words[start:end]:
                    whole = mix(np.array([whole]) * np.uint64(0x9E3779B97F4A7C15) + word)[0]
                yield np.array([whole])
            else:
                yield words[:0]


def registers(shingles: np.ndarray) -> np.ndarray:
    """The compressed registers of a set: leading zeros and mantissa of each bucket's minimum.

    0 marks an empty bucket.
    """
    at = np.searchsorted(shingles, _STARTS)
    ends = np.append(at[1:], len(shingles))
    filled = at < ends
    low = shingles[at[filled]] << np.uint64(_BUCKET_BITS) | np.uint64(1)
    zeros = 63 - np.frexp(low.astype(np.float64))[1] + 1
    mantissa = (low << zeros.astype(np.uint64) << np.uint64(1)) >> np.uint64(64 - MANTISSA_BITS)
    out = np.zeros(BUCKETS, np.uint16)
    out[filled] = ((zeros + 1) << MANTISSA_BITS) + mantissa.astype(np.int64)
    return out


def band_keys(own: np.ndarray) -> np.ndarray:
    """One 64-bit key per band; empty buckets borrow from a filled one chosen by their place."""
    if not own.all():
        filled = own > 0
        lender = _LENDERS[np.arange(BUCKETS), np.argmax(filled[_LENDERS], 1)]
        own = np.where(filled, own, own[lender] ^ np.uint16(1 << 15))
    bands = BUCKETS // ROWS_PER_BAND
    keys = np.arange(bands, dtype=np.uint64) + np.uint64(1)
    for row in own[:bands * ROWS_PER_BAND].reshape(bands, ROWS_PER_BAND).T:
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + row)
    return keys.view(np.int64)


def estimate(a: np.ndarray, b: np.ndarray, size_a: int, size_b: int) -> float:
    """Jaccard similarity from two register rows, less the matches that chance explains."""
    used = (a > 0) | (b > 0)
    equal = np.count_nonzero((a == b) & used) / max(np.count_nonzero(used), 1)
    level = np.arange(1, 58)
    share = lambda n: ((1 - 2.0 ** -level) ** (n / BUCKETS) - (1 - 2.0 ** (1 - level)) ** (n / BUCKETS))
    chance = float((share(size_a) * share(size_b)).sum()) / 2 ** MANTISSA_BITS
    return max(0.0, (equal - chance) / (1 - chance))


def _sketched(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, digest of the set, and the keys of its bands."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, keys = [], [], []
            for shingles in shingle_sets(batch.column(1), size):
                counts.append(len(shingles))
                digests.append(np.bitwise_xor.reduce(mix(shingles + np.uint64(1))).tobytes()
                               + np.add.reduce(mix(shingles)).tobytes())
                keys.append(band_keys(registers(shingles)) if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])

    return docs.mapInArrow(sketch, "doc_id long, n_shingles long, digest binary, bands array<long>")


def _texts(docs: DataFrame, name: str) -> DataFrame:
    """Ids and texts as columns ``name`` and ``text_name``.

    With both columns renamed, every join with texts in one query has the same plan on this
    side, and Spark shuffles the texts once for all of them.
    """
    return docs.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))


def _confirmed(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose whole texts are at least ``percent`` similar."""
    least = percent / 100 - ESTIMATE_MARGIN * (percent / 100 * (1 - percent / 100) / BUCKETS) ** 0.5

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for x, y in zip(shingle_sets(batch.column(2), size), shingle_sets(batch.column(3), size),
                            strict=True):
                small, large = sorted((len(x), len(y)))
                if 100 * small < percent * large:
                    keep.append(False)
                elif large > BUCKETS and estimate(registers(x), registers(y), len(x), len(y)) < least:
                    keep.append(False)
                else:
                    common = len(np.intersect1d(x, y, assume_unique=True))
                    keep.append(100 * common >= percent * (small + large - common))
            yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))

    return (pairs.join(_texts(docs, "a"), "a").join(_texts(docs, "b"), "b")
                 .select("a", "b", "text_a", "text_b")
                 .mapInArrow(check, "a long, b long"))


def _links_to_apart(groups: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Links of the documents that are apart from their group's main component.

    ``groups`` has ``(main, id, c)``: group, document and its component. Every document with
    another component than ``main`` meets every document of the group, in tasks of one block of
    either side. One link to each component is enough.
    """
    def linked(rows: pa.Table) -> pa.Table:
        sets = list(shingle_sets(rows["text_id"].combine_chunks(), size))
        ids, parts = rows["id"].to_numpy(), rows["c"].to_numpy()
        asks = rows["asks"].to_numpy()
        members = np.flatnonzero(~asks)
        sizes = np.array([len(sets[k]) for k in members], np.int64)
        shingles = np.concatenate([sets[k] for k in members] or [np.zeros(0, np.uint64)])
        order = np.argsort(shingles, kind="stable")
        shingles, owner = shingles[order], np.repeat(np.arange(len(members)), sizes)[order]
        found = []
        for k in np.flatnonzero(asks):
            low, high = np.searchsorted(shingles, sets[k]), np.searchsorted(shingles, sets[k], "right")
            count = high - low
            at = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
            common = np.bincount(owner[at], minlength=len(members))
            near = 100 * common >= percent * (len(sets[k]) + sizes - common)
            near = members[near & (parts[members] != parts[k])]
            found += [(ids[k], ids[near[j]]) for j in np.unique(parts[near], return_index=True)[1]]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    apart = F.col("c") != F.col("main")
    blocks = lambda n: F.greatest(F.ceil(n / BLOCK_DOCUMENTS), F.lit(1))
    sizes = groups.groupBy("main").agg(blocks(F.count("*")).alias("blocks"),
                                       blocks(F.count_if(apart)).alias("ask_blocks"))
    rows = groups.join(_texts(docs, "id"), "id").join(sizes, "main")
    own = lambda n: F.pmod(F.xxhash64("id"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), (F.col(n) - 1).cast("int")))
    columns = ("main", "id", "c", "text_id")
    asks = rows.where(apart).select(*columns, F.lit(True).alias("asks"), own("ask_blocks").alias("i"),
                                    every("blocks").alias("j"))
    members = rows.select(*columns, F.lit(False).alias("asks"), own("blocks").alias("j"),
                          every("ask_blocks").alias("i"))
    return asks.unionByName(members).groupBy("main", "i", "j").applyInArrow(linked, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-equal text.

    Returns doc_id, n_shingles, component_id (the smallest doc_id reachable over links)
    and kept (doc_id is component_id), one row per input row. Two documents are linked if
    their shingle sets share at least ``percent`` of their union. Null and empty texts are
    linked with nothing. A null doc_id is a component of its own; rows that repeat a doc_id
    share a component. Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.col("text").cast("string").alias("text"))
    sketches = stored(_sketched(docs, shingle_words), "sketches")
    classes = (sketches.where("n_shingles > 0 and doc_id is not null").groupBy("n_shingles", "digest")
                       .agg(F.min(F.struct("doc_id", "bands")).alias("first"))
                       .select("n_shingles", "digest", "first.*"))
    classes = stored(classes, "classes")
    places = classes.select(F.col("doc_id").alias("id"), F.explode("bands").alias("key"))

    centre = F.min(F.struct(F.xxhash64("id", "key").alias("priority"), "id"))["id"]
    buckets = (places.groupBy("key").agg(F.count("*").alias("n"), centre.alias("centre"))
                     .where("n > 1").select("key", "centre"))
    shared = stored(places.join(buckets, "key"), "buckets")
    pairs = shared.where("id <> centre").select(F.least("id", "centre").alias("a"),
                                                F.greatest("id", "centre").alias("b")).distinct()
    pairs = stored(pairs, "pairs")
    links = stored(_confirmed(pairs, docs, shingle_words, percent), "links")
    owner = components(links)

    placed = (shared.join(owner.withColumnRenamed("component", "c"), "id", "left")
                    .select("key", "id", F.coalesce("c", "id").alias("c")))
    placed = stored(placed, "placed")
    divided = (placed.groupBy("key", "c").agg(F.count("*").alias("n"))
                     .groupBy("key").agg(F.max_by("c", F.struct("n", "c")).alias("main"),
                                         F.sum("n").alias("n"), F.count("*").alias("parts"))
                     .where("parts > 1"))
    divided = stored(placed.join(divided, "key").select("key", "id", "c", "main", "n"), "divided")
    small = divided.where(F.col("n") <= SMALL_BUCKET).select("key", "id", "c")
    rest = (small.select("key", F.col("id").alias("a"), F.col("c").alias("ca"))
                 .join(small.select("key", F.col("id").alias("b"), F.col("c").alias("cb")), "key")
                 .where("a < b and ca <> cb").select("a", "b").distinct()
                 .join(pairs, ["a", "b"], "left_anti"))
    large = divided.where(F.col("n") > SMALL_BUCKET).select("main", "id", "c").distinct()
    links = (links.unionByName(_confirmed(rest, docs, shingle_words, percent))
                  .unionByName(_links_to_apart(large, docs, shingle_words, percent)))
    owner = components(stored(links, "links"))

    owner = classes.join(owner.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "n_shingles", "digest", F.coalesce("component", "doc_id").alias("component"))
    return (sketches.drop("bands").join(owner, ["n_shingles", "digest"], "left")
                    .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))
                    .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True))))


def without_near_duplicates(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` (doc_id, text, any others) with one row of each near-duplicate group.

    The row with the smallest doc_id stays. Rows are numbered first, so those that share a doc_id or have
    none are each judged by their own text. Rows without words all stay.
    """
    rows = stored(docs.select(F.monotonically_increasing_id().alias("number"),
                              F.struct(*(docs[c] for c in docs.columns)).alias("row")), "numbered")
    groups = near_duplicates(rows.select(F.col("number").alias("doc_id"), "row.text"), shingle_words, percent)
    groups = groups.select(F.col("doc_id").alias("number"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "number"))["number"]
    kept = (groups.join(rows.select("number", "row.doc_id"), "number")
                  .groupBy("component_id").agg(first.alias("number")).select("number"))
    return rows.join(kept, "number", "left_semi").select("row.*")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents`` over two-word shingles, at 80 percent similarity."""
    return near_duplicates(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle_words=2)
