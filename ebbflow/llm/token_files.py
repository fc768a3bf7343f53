"""Token ids of a corpus in entropy-coded blocks, in document order.

Documents are tokenised and written to a Parquet folder whose rows are blocks of
whole documents. The ids of a block are coded with a range asymmetric numeral
system (``rans``) under a frequency table that the blocks of one group share. A
block carries a checksum, and checkpoints from which it can be decoded in parts,
so blocks and parts of blocks can be read in parallel.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ebbflow.llm import rans
from ebbflow.llm.storage import run_folder

#: Ids after which a block ends; a document is never split over blocks.
BLOCK_IDS = 1 << 20
#: Blocks that share a frequency table.
GROUP_BLOCKS = 8
#: Words whose ids a worker remembers; others are encoded anew each time.
KNOWN_WORDS = 500_000

BLOCK_SCHEMA = ("part int, block int, part_start long, n_ids long, doc_ids array<long>, "
                "lengths array<long>, frequencies binary, words binary, checkpoints binary, "
                "checksum long")

#: Letters that have no other composed form, and the marks after them; the splitter parts them just so.
_PLAIN = re.compile(r"([A-Za-zÀ-ÖØ-öø-ÿ]+)([!-/:-@\[-`{-~]*)")
#: The normaliser and splitter under which a text's ids are those of its words in lower case.
_WORD_NORMALIZER = {"type": "Sequence", "normalizers": [
    {"type": "NFC"}, {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "}, {"type": "Lowercase"}]}
_WORD_SPLITTER = {"type": "Sequence", "pretokenizers": [
    {"type": "Split", "behavior": "Removed", "invert": True,
     "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"}},
    {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True, "use_regex": False}]}


def splits_into_words(tokenizer_file: str) -> bool:
    """Whether a tokenizer drops white space and letter case, so that words can be encoded one by one."""
    with open(tokenizer_file, encoding="utf-8") as file:
        parts = json.load(file)
    marks = [t["content"] for t in parts.get("added_tokens") or []]
    return (parts.get("normalizer") == _WORD_NORMALIZER and parts.get("pre_tokenizer") == _WORD_SPLITTER
            and all(re.fullmatch(r"<\|\w+\|>", m) for m in marks)
            and not any(t[k] for t in parts.get("added_tokens") or [] for k in ("lstrip", "rstrip", "single_word")))


class WordIds(dict):
    """Little-endian 32-bit ids of the pieces between spaces, filled as they are met.

    If the tokenizer drops white space and never joins text across it, the ids of a
    text are those of its pieces one after another. Western words then skip the
    normaliser and the splitter, which change only their case and the form of accented letters.
    Any other tokenizer encodes every text whole, and nothing is remembered.
    """

    def __init__(self, tokenizer_file: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.by_word = splits_into_words(tokenizer_file)
        self.model = self.tokenizer.model
        #: Accented letters as the vocabulary writes them.
        self.accented = {k: self.tokenizer.pre_tokenizer.pre_tokenize_str(chr(k))[0][0]
                         for k in range(0xDF, 0x100) if k != 0xF7} if self.by_word else {}

    def __missing__(self, piece: str) -> bytes:
        plain = _PLAIN.fullmatch(piece)
        if plain:
            word, marks = plain[1].lower(), plain[2]
            found = self.get(word)
            if found is None:
                ids = [t.id for t in self.model.tokenize(word if word.isascii() else word.translate(self.accented))]
                found = pack(f"<{len(ids)}I", *ids)
            if marks:
                found += self[marks]
        else:
            found = self._encoded(piece)
        if len(self) < KNOWN_WORDS:
            self[piece] = found
        return found

    def _encoded(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def of_text(self, text: str | None) -> bytes:
        if not self.by_word:
            return self._encoded(text or "")
        return b"".join(map(self.__getitem__, (text or "").replace("\n", " ").split(" ")))


@lru_cache(maxsize=1)
def word_ids(tokenizer_file: str) -> WordIds:
    """The worker's own memory of word ids, kept from task to task."""
    return WordIds(tokenizer_file)


def encode_blocks(batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int
                  ) -> Iterator[pa.RecordBatch]:
    """Blocks of one partition of ``(doc_id, text)`` rows, in the order of the rows."""
    known = word_ids(tokenizer_file)
    end, part = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId()
    group, doc_ids, lengths, texts, size = [], [], [], [], 0
    block = start = 0

    def coded() -> Iterator[pa.RecordBatch]:
        nonlocal block, start
        width = max(int(ids.max()) for ids, _, _ in group) + 1
        table = rans.Table.of_counts(sum(np.bincount(ids, minlength=width) for ids, _, _ in group))
        frequencies = table.to_bytes()
        for ids, docs, counts in group:
            words, checkpoints = rans.encode(ids, table)
            row = {"part": part, "block": block, "part_start": start, "n_ids": len(ids),
                   "doc_ids": docs, "lengths": counts, "frequencies": frequencies, "words": words,
                   "checkpoints": checkpoints, "checksum": zlib.crc32(ids.astype("<u4").tobytes())}
            yield pa.RecordBatch.from_pylist([row], _ARROW_BLOCK)
            block, start = block + 1, start + len(ids)
        group.clear()

    def close() -> None:
        nonlocal doc_ids, lengths, texts, size
        group.append((np.frombuffer(b"".join(texts), "<u4"), doc_ids, lengths))
        doc_ids, lengths, texts, size = [], [], [], 0

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            ids = known.of_text(text.as_py()) + end
            doc_ids.append(doc_id)
            lengths.append(len(ids) // 4)
            texts.append(ids)
            size += len(ids) // 4
            if size >= BLOCK_IDS:
                close()
                if len(group) == GROUP_BLOCKS:
                    yield from coded()
    if doc_ids:
        close()
    if group:
        yield from coded()


_ARROW_BLOCK = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("part_start", pa.int64()), ("n_ids", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())),
    ("frequencies", pa.binary()), ("words", pa.binary()), ("checkpoints", pa.binary()),
    ("checksum", pa.int64())])


def write_token_files(docs: DataFrame, path: str, tokenizer_file: str, end_id: int = 1,
                      order: Column | None = None) -> None:
    """Tokenise ``docs`` (doc_id, text) and write their ids to the new folder ``path``.

    Documents lie in ascending doc_id order, or in that of ``order`` if given, each followed by ``end_id``. A null text
    is empty and holds only the end id; rows that repeat a doc_id stay side by side, and
    a null doc_id comes first. Other columns are ignored. No rows give an empty folder.
    """
    columns = [F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")]
    by = "doc_id" if order is None else "place"
    (docs.select(*columns, *([] if order is None else [order.alias(by)]))
         .repartitionByRange(by).sortWithinPartitions(by).select("doc_id", "text")
         .mapInArrow(lambda batches: encode_blocks(batches, tokenizer_file, end_id), BLOCK_SCHEMA)
         .write.option("parquet.block.size", 16 << 20).option("compression", "none").parquet(path))


def decode_block(row: dict) -> np.ndarray:
    """All ids of a block, held against its checksum."""
    ids = rans.decode(row["words"], row["checkpoints"], rans.Table.from_bytes(row["frequencies"]),
                      row["n_ids"]).astype("<u4")
    if zlib.crc32(ids.tobytes()) != row["checksum"]:
        raise ValueError(f"block {row['part']}/{row['block']} is damaged")
    return ids


def read_blocks(spark: SparkSession, path: str) -> DataFrame:
    """The blocks of a folder with ``start``, the number of ids in all blocks before."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (blocks.groupBy("part").agg(F.sum("n_ids").alias("ids"))
                   .select("part", F.coalesce(F.sum("ids").over(before), F.lit(0)).alias("earlier")))
    return (blocks.join(parts, "part")
                  .withColumn("start", F.col("earlier") + F.col("part_start")).drop("earlier"))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: doc_id, start, n_tokens, ids (little-endian 32-bit)."""
    return _documents(read_blocks(spark, path), lambda ids: ids, "ids binary", pa.binary())


def token_digests(spark: SparkSession, path: str) -> DataFrame:
    """Every document of a folder: doc_id, start, n_tokens and ids_crc32 of its decoded ids."""
    return _documents(read_blocks(spark, path), zlib.crc32, "ids_crc32 long", pa.int64())


def _documents(blocks: DataFrame, of_ids, column: str, kind: pa.DataType) -> DataFrame:
    name = column.split()[0]

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = {c: batch.column(c)[k].as_py() for c in batch.schema.names}
                ids, lengths = decode_block(row).tobytes(), np.array(row["lengths"], np.int64)
                ends = np.cumsum(lengths)
                own = [of_ids(ids[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"], pa.int64()), pa.array(row["start"] + ends - lengths),
                     pa.array(lengths), pa.array(own, kind)],
                    ["doc_id", "start", "n_tokens", name])

    return blocks.mapInArrow(decoded, f"doc_id long, start long, n_tokens long, {column}")


def tokenizer_path(name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of ``documents`` and report each document as read back from them."""
    return encoded_digests(spark, spark.read.parquet(f"{data_dir}/documents.parquet"))


def encoded_digests(spark: SparkSession, docs: DataFrame, order: Column | None = None) -> DataFrame:
    """Write the token files of ``docs`` to a new shared folder and read their digests back."""
    path = run_folder(spark, "token-files")
    write_token_files(docs, path, tokenizer_path(), order=order)
    return token_digests(spark, path)
