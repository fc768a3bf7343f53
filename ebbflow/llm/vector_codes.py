"""Short codes for vectors: exact product quantisation over Hilbert-sorted blocks.

Vectors are cut into four parts; each part is replaced by the index of its nearest
entry in a codebook that a few rounds of k-means have fitted. Components are whole
numbers (1024ths), so results don't depend on how the rows are spread.

Vectors are sorted along a Hilbert curve within each input partition and packed into flat
blocks with the bounding box and the sum of every part. In each round, the distances
between a block's box and the entries leave a shortlist. A block with one entry on its
shortlist is counted by its sum alone; the others compare their vectors with the shortlist.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.storage import stored

PARTS, ENTRIES, ROUNDS = 4, 256, 4
#: Components are counted in this fraction of one.
SCALE = 1024
#: Vectors in a block.
BLOCK_VECTORS = 256
#: Scaled components must stay below this, so that squared distances fit 64 bits.
MAX_COMPONENT = 1 << 25
#: Directions and bits per direction of the Hilbert curve.
CURVE_AXES, CURVE_BITS = 8, 7

_BLOCK_SCHEMA = "rows array<struct<vec_id:long,label:string>>, vectors binary, low binary, high binary, sums binary"


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Place along a Hilbert curve of every row of ``places`` (whole numbers below ``2 ** bits``)."""
    axes = [places[:, k].astype(np.int64) for k in range(places.shape[1])]
    for bit in range(bits - 1, 0, -1):  # turn and mirror the cells inside each cell
        low = (1 << bit) - 1
        for k, axis in enumerate(axes):
            mirror = (axis >> bit & 1).astype(bool)
            swap = np.where(mirror, 0, (axes[0] ^ axis) & low)
            axes[0] = np.where(mirror, axes[0] ^ low, axes[0] ^ swap)
            axes[k] = axes[k] ^ swap if k else axes[0]
    for k in range(1, len(axes)):
        axes[k] = axes[k] ^ axes[k - 1]
    turn = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0)
    key = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            key = key << 1 | ((axis ^ turn) >> bit & 1)
    return key


def _matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Scaled whole components, a row for every vector; shorter vectors end in zeros."""
    values = np.floor(vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64) * SCALE)
    if len(values) and np.abs(values).max() >= MAX_COMPONENT:
        raise ValueError(f"vector components must stay below {MAX_COMPONENT // SCALE}")
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    rows = np.zeros((len(vectors), width), np.int32)
    rows[np.arange(width) < sizes[:, None]] = values
    return rows


def _curve(vector: Column, width: int) -> Column:
    """Where a vector lies on the Hilbert curve through a few fixed directions, on a logarithmic scale."""
    signs = np.random.default_rng(1).choice([-1.0, 1.0], (width, CURVE_AXES))

    @F.arrow_udf("long")
    def key(vectors: pa.Array) -> pa.Array:
        along = _matrix(vectors, width) @ signs
        steps = np.sign(along) * np.log2(1 + np.abs(along)) * (1 << CURVE_BITS - 1) / 40
        return pa.array(hilbert_keys(np.floor(steps).astype(np.int64) + (1 << CURVE_BITS - 1), CURVE_BITS))

    return key(vector)


def _packed(width: int):
    """Function that packs the sorted vectors of a partition into blocks."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = _matrix(batch.column("vector"), width)
            for first in range(0, len(vectors), BLOCK_VECTORS):
                block = vectors[first:first + BLOCK_VECTORS]
                rows = batch.slice(first, len(block)).select(["vec_id", "label"]).to_struct_array()
                arrays = (block, block.min(0), block.max(0), block.sum(0, dtype=np.int64))
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays([0, len(rows)], rows), *(pa.array([x.tobytes()]) for x in arrays)],
                    ["rows", "vectors", "low", "high", "sums"])
    return pack


class Nearest(NamedTuple):
    """The nearest entry for one part of a block's vectors."""

    #: Index of the one entry that is nearest to all of them, or None.
    common: int | None
    #: Index and squared distance for each vector; None if ``common`` is set and they weren't asked for.
    entries: np.ndarray | None
    distances: np.ndarray | None


def nearest_entries(part: np.ndarray, low: np.ndarray, high: np.ndarray, codebook: np.ndarray,
                    distances: bool = True) -> Nearest:
    """Nearest ``codebook`` entry of every row of ``part``, which lies between ``low`` and ``high``.

    Ties go to the lower index.
    """
    low, high = low.astype(np.int64), high.astype(np.int64)
    outside = np.maximum(np.maximum(low - codebook, codebook - high), 0)
    across = np.maximum(np.abs(codebook - low), np.abs(codebook - high))
    least, most = (outside * outside).sum(1), (across * across).sum(1)
    shortlist = np.flatnonzero(least <= most.min())
    if len(shortlist) == 1 and not distances:
        return Nearest(int(shortlist[0]), None, None)
    entries = codebook[shortlist]
    reach = max(int(np.abs(x).max(initial=0)) for x in (low, high, entries))
    # floats hold these whole numbers exactly up to 2 ** 53, and multiply faster
    kind = np.float64 if part.shape[1] * 4 * reach * reach < 1 << 53 else np.int64
    rows, entries = part.astype(kind), entries.astype(kind)
    apart = (entries * entries).sum(1) - 2 * (rows @ entries.T)
    best = apart.argmin(1)
    found = apart[np.arange(len(rows)), best] + (rows * rows).sum(1)
    return Nearest(int(shortlist[0]) if len(shortlist) == 1 else None, shortlist[best], found.astype(np.int64))


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[list[dict], np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    for rows, vectors, *box in zip(*(batch.column(k) for k in ("rows", "vectors", "low", "high", "sums")), strict=True):
        low, high = (np.frombuffer(x.as_py(), np.int32) for x in box[:2])
        yield (rows, np.frombuffer(vectors.as_py(), np.int32).reshape(-1, len(low)), low, high,
               np.frombuffer(box[2].as_py(), np.int64))


def _part_slices(width: int) -> list[slice]:
    return [slice(k * width // PARTS, (k + 1) * width // PARTS) for k in range(PARTS)]


def _refined(blocks: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """``codebooks`` after one round: every entry is the mean, rounded down, of the parts nearest to it."""
    size, width = codebooks.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((PARTS, size), np.int64), np.zeros((PARTS, size, width // PARTS), np.int64)
        for batch in batches:
            for _, vectors, low, high, total in _blocks(batch):
                for k, cut in enumerate(_part_slices(width)):
                    near = nearest_entries(vectors[:, cut], low[cut], high[cut], codebooks[:, cut], distances=False)
                    if near.common is not None:
                        counts[k, near.common] += len(vectors)
                        sums[k, near.common] += total[cut]
                    else:
                        counts[k] += np.bincount(near.entries, minlength=size)
                        order = np.argsort(near.entries, kind="stable")
                        used, starts = np.unique(near.entries[order], return_index=True)
                        sums[k, used] += np.add.reduceat(vectors[order, cut], starts, dtype=np.int64)
        part, entry = np.nonzero(counts)
        columns = [part, entry, counts[part, entry], *sums[part, entry].T]
        yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in columns], names)

    names = ["part", "entry", "n", *(f"s{k}" for k in range(width // PARTS))]
    rows = (blocks.mapInArrow(summed, ", ".join(f"{x} long" for x in names)).groupBy("part", "entry")
                  .agg(*(F.sum(x).alias(x) for x in names[2:])).collect())  # one row per entry at most
    codebooks = codebooks.copy()
    for part, entry, n, *sums in rows:
        codebooks[entry, _part_slices(width)[part]] = np.array(sums, np.int64) // n
    return codebooks


def _coded(blocks: DataFrame, codebooks: np.ndarray) -> DataFrame:
    """vec_id, label, code and error of every vector."""
    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, vectors, low, high, _ in _blocks(batch):
                near = [nearest_entries(vectors[:, cut], low[cut], high[cut], codebooks[:, cut])
                        for cut in _part_slices(codebooks.shape[1])]
                codes = np.stack([x.entries for x in near], 1).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [rows.values.field("vec_id"), rows.values.field("label"),
                     pa.array([code.tobytes().hex() for code in codes], pa.string()),
                     pa.array(sum(x.distances for x in near))], ["vec_id", "label", "code", "error"])

    return blocks.mapInArrow(coded, "vec_id long, label string, code string, error long")


def vector_codes(vectors: DataFrame) -> DataFrame:
    """Codes for every usable row of ``vectors`` (vec_id, embedding, label).

    Returns vec_id; code, two hex digits for each of four parts; error, the squared
    distance between the vector and what its code stands for, in 1024ths; label_error, the sum of
    error over equal labels (null is a label too); and codebooks_sha256.

    Rows without a vector, or with a null or non-finite component, are left out. Repeated
    rows are each returned. A vector whose length differs from the longest one, or isn't a
    multiple of four, counts as if it ended in zeros. Components must stay below 32,768, or the
    job fails. Codebooks start from the vectors with the 256 smallest ids, or all if there are
    fewer. Other columns are ignored.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("label").cast("string"),
                          F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where(F.col("vector").isNotNull() & F.forall("vector", finite))
    first = rows.orderBy("vec_id", "vector").limit(ENTRIES).select("vector").toArrow()["vector"].combine_chunks()
    longest = rows.agg(F.max(F.size("vector"))).first()[0] or 0
    width = max(PARTS, -(-longest // PARTS) * PARTS)
    codebooks = _matrix(first, width).astype(np.int64)
    if len(codebooks):
        blocks = stored(rows.withColumn("curve", _curve(F.col("vector"), width)).sortWithinPartitions("curve")
                            .mapInArrow(_packed(width), _BLOCK_SCHEMA), "vector-blocks")
        for _ in range(ROUNDS):
            codebooks = _refined(blocks, codebooks)
        coded = stored(_coded(blocks, codebooks), "vector-codes")
    else:
        coded = rows.select("vec_id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error"))
    entries = ",".join(str(x) for cut in _part_slices(width) for x in codebooks[:, cut].ravel())
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    return (coded.join(labels, F.col("label").eqNullSafe(F.col("of")))
                 .select("vec_id", "code", "error", "label_error",
                         F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256")))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Codes for every row of ``embeddings``."""
    return vector_codes(spark.read.parquet(f"{data_dir}/embeddings.parquet"))
