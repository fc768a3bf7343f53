"""Spelling variants: words of a corpus that differ by one letter, grouped by their commonest form.

Two words are near if one inserted, deleted or replaced letter parts them. The longer of them
can then be cut in two so that one piece stands unchanged in both; words are only compared within
groups that share such a piece. A task keeps its groups in a bit-sliced index: for every position
and letter, a bitset of the words with that letter there. A word is looked up letter by letter
with bitwise operations that follow the sets of words without an error and with one
error so far, for all words of the index at once.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.storage import stored

#: Letters that words are made of, as a character class.
LETTERS = "[A-Za-zÀ-ÿ]"
#: Shorter and rarer words are left out.
MIN_LETTERS, MIN_OCCURRENCES = 6, 5
#: A form must be so many times as frequent as the word.
FORM_RATIO = 5
#: Words in one index, and words looked up in it at once.
INDEX_WORDS = 2048
#: One in so many tokens loses a letter, to plant misspellings for measuring.
SLIP_EVERY = 199

#: Bytes of text that are split into words at once; a longer text is handled alone, whole.
SLICE_BYTES = 1 << 22


def _words(texts: pa.Array, ids: pa.Array, slips: bool) -> pa.Array:
    """All long enough words of ``texts`` in order; only A-Z are lower-cased."""
    lists = pc.split_pattern_regex(pc.ascii_lower(texts), f"[^{LETTERS[1:-1]}]+")
    long = pc.greater_equal(pc.utf8_length(lists.flatten()), MIN_LETTERS)
    words = lists.flatten().filter(long)
    if not slips:
        return words
    of_text = pc.list_parent_indices(lists).filter(long).to_numpy()
    starts = np.array([zlib.crc32(f"{x}:".encode()) for x in ids.to_pylist()], np.int64)[of_text].tolist()
    spelt = words.to_pylist()
    marks = np.array([zlib.crc32(w.encode(), start) for w, start in zip(spelt, starts, strict=True)], np.int64)
    for k in np.flatnonzero(marks % SLIP_EVERY == 0).tolist():
        at = int(marks[k]) % len(spelt[k])
        spelt[k] = spelt[k][:at] + spelt[k][at + 1:]
    words = pa.array(spelt, pa.large_string())
    return words.filter(pc.greater_equal(pc.utf8_length(words), MIN_LETTERS))


def word_counts(docs: DataFrame, slips: bool = False) -> DataFrame:
    """word and n: how often each word stands in the texts of ``docs`` (doc_id, text), if often enough.

    Words are counted before they are shuffled. With ``slips``, about one in ``SLIP_EVERY`` pairs of
    document and word loses a letter, which depends on the two alone. A null text has no words,
    and a null doc_id counts as an empty one.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").cast(pa.large_string())
            ends = np.cumsum(pc.binary_length(texts).to_numpy())
            first = 0
            while first < len(texts):
                done = ends[first - 1] if first else 0
                last = max(first + 1, int(np.searchsorted(ends, done + SLICE_BYTES, "right")))
                words = _words(texts.slice(first, last - first), batch.column("doc_id").slice(first, last - first), slips)
                counts = words.value_counts()
                yield pa.RecordBatch.from_arrays([counts.field("values").cast(pa.string()), counts.field("counts")],
                                                 ["word", "n"])
                first = last

    texts = docs.select(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("doc_id"),
                        F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return (texts.mapInArrow(counted, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
                 .where(F.col("n") >= MIN_OCCURRENCES))


def _by_shared_piece(words: DataFrame) -> DataFrame:
    """Every word once for each piece it may share with a near one: piece, longest, cut, word, n.

    ``longest`` is the length of the longer word of a pair, this one's or one more. It is cut
    after half of its letters: before the error, the first piece is unchanged, after it the second.
    """
    longest = F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("longest")
    words = words.select("word", "n", longest).withColumn("half", (F.col("longest") / 2).cast("int"))
    end = F.col("longest") - F.col("half")
    pieces = F.array(F.struct(F.lit(0).alias("from_end"), F.expr("left(word, half)").alias("piece")),
                     F.struct(F.lit(1).alias("from_end"), F.right(F.col("word"), end).alias("piece")))
    return words.select("word", "n", "longest", F.explode(pieces).alias("at")).select(
        "word", "n", "longest", "at.from_end", "at.piece")


def _letters(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Letters of every word as numbers, a row for each, and the words' lengths; 0 follows the last letter."""
    lengths = pc.utf8_length(words).to_numpy()
    codes = np.frombuffer("".join(words.to_pylist()).encode("latin-1"), np.uint8)
    rows = np.zeros((len(words), int(lengths.max(initial=0)) + 2), np.uint8)
    rows[np.arange(rows.shape[1]) < lengths[:, None]] = codes
    return rows, lengths


def _bits(marks: np.ndarray) -> np.ndarray:
    """Rows of truth values as rows of 64-bit words, the first value in the highest bit."""
    packed = np.packbits(marks, axis=-1)
    pad = -packed.shape[-1] % 8
    return np.pad(packed, [(0, 0)] * (packed.ndim - 1) + [(0, pad)]).view(">u8").astype(np.uint64)


class PositionIndex:
    """For every position and letter, the set of words that have the letter there."""

    def __init__(self, words: np.ndarray, lengths: np.ndarray) -> None:
        """``words`` holds a row of letters for every word, closed by zeros."""
        self.alphabet = np.unique(words)
        self.of_letter = np.full(256, len(self.alphabet))
        self.of_letter[self.alphabet] = np.arange(len(self.alphabet))
        known = np.append(self.alphabet, 0)[:, None]
        self.sets = [_bits((known == column) & (known > 0)) for column in words.T]
        self.lengths = {int(n): _bits(lengths == n) for n in np.unique(lengths)}
        self.none = np.zeros_like(self.sets[0][0])

    def having(self, position: int, letters: np.ndarray) -> np.ndarray:
        """The words with each of ``letters`` at ``position``, a set for every letter."""
        if not 0 <= position < len(self.sets):
            return np.zeros((len(letters), len(self.none)), np.uint64)
        return self.sets[position][self.of_letter[letters]]

    def near(self, words: np.ndarray, length: int, same_start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """For all ``words`` of one ``length``, the indexed words one error away.

        Returns the sets of words with a letter replaced, with one more and with one less, and
        those whose first ``same_start`` letters are the same.
        """
        right = np.broadcast_to(~self.none, (len(words), len(self.none)))
        replaced, longer, shorter, start = (np.zeros_like(right) for _ in range(4))
        for k in range(length):
            if k == same_start:
                start = right
            letters = words[:, k]
            here = self.having(k, letters)
            # a word with one more letter is read one place ahead, one with a letter less one behind
            longer = (longer | right) & self.having(k + 1, letters)
            shorter = shorter & self.having(k - 1, letters) | right
            replaced = replaced & here | right & ~here
            right = right & here
        of_length = lambda n: self.lengths.get(n, self.none)
        return replaced & of_length(length), (longer | right) & of_length(length + 1), shorter & of_length(length - 1), start


def _near_in_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every word of an index, how many indexed words of its group are near, and the commonest of them."""
    for table, groups in _groups(batches):
        words, lengths = _letters(table["word"])
        # rows come by falling frequency, so the first bit of a set is its commonest word
        indexed = np.flatnonzero(table["indexed"].to_numpy(zero_copy_only=False))
        index = PositionIndex(words[indexed], lengths[indexed])
        members = {g: _bits(groups[indexed] == g) for g in np.unique(groups)}
        longest, from_end = table["longest"].to_numpy(), table["from_end"].to_numpy()
        for length, most, end in np.unique(np.stack([lengths, longest, from_end]), axis=1).T.tolist():
            alike = np.flatnonzero((lengths == length) & (longest == most) & (from_end == end))
            for first in range(0, len(alike), INDEX_WORDS):
                asked = alike[first:first + INDEX_WORDS]
                replaced, longer, shorter, start = index.near(words[asked], length, most // 2)
                found = replaced | shorter if length == most else longer
                if end:  # pairs that share their start too are found there
                    found = found & ~start
                found = found & np.stack([members[g] for g in groups[asked]])
                some = found.any(1)
                found, asked = found[some], asked[some]
                block = (found != 0).argmax(1)
                bits = found[np.arange(len(found)), block].tolist()
                best = indexed[block * 64 + 64 - np.array([b.bit_length() for b in bits], np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [table["word"].take(pa.array(asked)), pa.array(np.bitwise_count(found).sum(1, dtype=np.int64)),
                     table["n"].take(pa.array(best)), table["word"].take(pa.array(best))],
                    ["word", "n_near", "form_n", "form"])


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[dict[str, pa.Array], np.ndarray]]:
    """Rows of whole groups, about ``INDEX_WORDS`` at once, and the number of each row's group.

    ``batches`` are sorted by group (key and part). What is returned is sorted by falling frequency.
    """
    def whole(rows: pa.Table, last: bool) -> tuple[np.ndarray, np.ndarray]:
        """Where groups start and end; the last group may go on in the next batch."""
        keys = np.stack([rows[c].to_numpy() for c in ("key", "part")])
        starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(0)))
        return starts, np.append(starts[1:], len(rows)) if last else starts[1:]

    def cut(rows: pa.Table, last: bool) -> Iterator[tuple[dict[str, pa.Array], np.ndarray]]:
        starts, ends = whole(rows, last)
        done = 0
        while done < ends[-1]:
            end = int(ends[max(np.searchsorted(ends, done + INDEX_WORDS, "right") - 1, np.searchsorted(ends, done, "right"))])
            part = rows.slice(done, end - done)
            order = pc.sort_indices(part, [("n", "descending"), ("word", "ascending")])
            groups = np.searchsorted(starts, np.arange(done, end), "right")[order.to_numpy()]
            yield {c: part[c].combine_chunks().take(order) for c in part.column_names}, groups
            done = end

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        rows = pa.Table.from_batches(held)
        if len(rows) >= INDEX_WORDS and len(ends := whole(rows, last=False)[1]):
            yield from cut(rows, last=False)
            held = rows.slice(int(ends[-1])).to_batches()
    if sum(map(len, held)):
        yield from cut(pa.Table.from_batches(held), last=True)


def near_words(words: DataFrame) -> DataFrame:
    """word, n_near, form_n, form: how many of ``words`` (word, n) are near, and the commonest of them.

    Words without a near one are left out. Groups of more than ``INDEX_WORDS`` words are split over
    several indexes, and their words are looked up in each.
    """
    rows = stored(_by_shared_piece(words).withColumn("key", F.xxhash64("longest", "from_end", "piece")), "word-pieces")
    sizes = rows.groupBy("key").agg(F.count("*").alias("size")).where("size > 1").select(
        "key", F.ceil(F.col("size") / INDEX_WORDS).cast("int").alias("parts"))
    own = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int")
    rows = rows.join(sizes, "key").withColumn("own", own).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    rows = rows.select("key", "part", "word", "n", "longest", "from_end", (F.col("own") == F.col("part")).alias("indexed"))
    found = rows.repartition("key", "part").sortWithinPartitions("key", "part").mapInArrow(
        _near_in_groups, "word string, n_near long, form_n long, form string")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", (-F.col("best.n")).alias("form_n"), "best.form")


def spelling_forms(words: DataFrame) -> DataFrame:
    """The form and root of every row of ``words`` (word, n).

    Returns word, form, root, n, n_near and form_n. A word's form is its near word that occurs most
    (ties: the first in code-point order), if that occurs at least ``FORM_RATIO`` times as often; else
    form and form_n are null. The root is found by following forms to the last. Words
    must be distinct and made of ``LETTERS``; with an empty table the result is empty.
    """
    words = stored(words.select("word", "n"), "word-counts")
    near = words.join(near_words(words), "word", "left").withColumn("n_near", F.coalesce("n_near", F.lit(0)))
    far = F.coalesce(F.col("form_n") < F.col("n") * FORM_RATIO, F.lit(True))
    near = stored(near.select("word", "n", "n_near", *(F.when(~far, F.col(c)).alias(c) for c in ("form", "form_n"))),
                  "near-words")
    # A form is FORM_RATIO times as frequent as its word, so chains are short; each step doubles their reach.
    roots = near.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = stored(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "word-roots")
        if roots.where("moved").isEmpty():
            break
        roots = roots.drop("moved")
    return near.join(roots.drop("moved"), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forms and roots of all words of ``documents``, with planted slips."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return spelling_forms(word_counts(docs, slips=True))
