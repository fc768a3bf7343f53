"""Benchmark passages inside corpus documents, found in spite of small edits.

A random walk reads a passage word by word. At each step it stays or moves on, by a bit drawn for the
step and the word it stands on, so walks over two versions of a passage soon fall into step again
after an edit: few edits become few places at which the walks differ (the CGK embedding of edit distance
into Hamming distance). The words at a few sampled steps make a key, and versions that differ at few
steps share one of several such keys almost surely. Walks begin at every word of a document and of
each item. A shared key tells where the item-sized window lies, which is then held against the item by
exact word edit distance.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.storage import stored
from ebbflow.llm.words import mix, word_hashes

#: Share of an item's words that edits may touch.
MAX_EDITS = 0.2
#: Items of fewer words would match by chance if edited, and only match unchanged.
MIN_EDITED_WORDS = 8
#: Items of fewer words stand in many documents by chance and tell nothing; ``decontaminate`` leaves them out.
MIN_TELLING_WORDS = 4
#: Items held in memory at once; a larger benchmark is searched block by block.
ITEMS_PER_BLOCK = 5_000

#: Random walks from every word, the most steps of one, and the sampled steps that make its key.
WALKS, STEPS, SAMPLED = 24, 12, 6
#: Words that a key must hold; a walk may linger on one, and fewer words stand everywhere by chance.
KEY_WORDS = 4
#: Sampled steps from which on a walk ends unless a walk over an item began alike.
BEGINNING = 3

_SAMPLES = [sorted(np.random.default_rng(walk).choice(STEPS, SAMPLED, replace=False).tolist())
            for walk in range(WALKS)]
_STEP = np.uint64(0x9E3779B97F4A7C15)
_SEEDS = np.arange(1, WALKS + 1, dtype=np.uint64) * _STEP


def allowed_edits(n: int) -> int:
    """Word edits by which a passage may differ from an item of ``n`` words."""
    return int(MAX_EDITS * n) if n >= MIN_EDITED_WORDS else 0


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of the ``length`` words from every word with room for them."""
    n = max(len(words) - length + 1, 0)
    key = words[:n].copy()
    for step in range(1, length):
        key = key * _STEP + words[step:step + n]
    return mix(key)


def walk_keys(words: np.ndarray, begun: KeySet | None = None) -> Iterator[tuple]:
    """Take every random walk from every word: yield their first and last places, keys and beginnings.

    Walks with too few words are left out. With ``begun``, so are those that begin like none in it, and
    beginnings aren't yielded.
    """
    starts = np.arange(len(words))
    words = np.append(words, np.zeros(STEPS, np.uint64))
    for walk, samples in enumerate(_SAMPLES):
        turn = walk % (64 // STEPS)  # one hash of a word gives the draws of several walks
        if not turn:
            draws = mix(words + _SEEDS[walk])
        start = at = last = starts
        key, seen, beginnings = _SEEDS[walk:walk + 1], np.ones(len(starts), np.int8), []
        for step in range(samples[-1] + 1):
            if step in samples:
                key = key * _STEP + words.take(at)
                if step > samples[0]:
                    seen = seen + (at != last)
                last = at
                left = SAMPLED - 1 - samples.index(step)
                if left <= SAMPLED - BEGINNING:
                    alive = seen >= KEY_WORDS - left
                    if begun is None:
                        beginnings.append(key)
                    else:
                        alive = np.flatnonzero(alive & begun.may_hold(key) if left else alive)
                        start, at, last, seen, key = (x.take(alive) for x in (start, at, last, seen, key))
            at = at + (draws.take(at) >> np.uint64(turn * STEPS + step) & np.uint64(1)).view(np.int64)
        told = seen >= KEY_WORDS
        yield start[told], last[told], key[told], [x[told] for x in beginnings]


class KeySet:
    """Sorted keys, each with a row of numbers, and which leading bits occur among them."""

    def __init__(self, keys: np.ndarray, rows: np.ndarray | None = None) -> None:
        order = np.argsort(keys)
        self.keys, self.rows = keys[order], None if rows is None else rows[order]
        self.shift = np.uint64(64 - min(max(16, (len(keys) * 3).bit_length()), 26))
        self.leading = np.zeros(1 << 64 - int(self.shift), bool)
        self.leading[keys >> self.shift] = True

    def may_hold(self, keys: np.ndarray) -> np.ndarray:
        """False where a key surely isn't in the set."""
        return self.leading.take((keys >> self.shift).view(np.int64))

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``keys`` of those in the set, each with a row of the set."""
        at = np.flatnonzero(self.may_hold(keys))
        low, high = np.searchsorted(self.keys, keys[at]), np.searchsorted(self.keys, keys[at], "right")
        count = high - low
        row = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        return np.repeat(at, count), self.rows[row]


def word_places(item: np.ndarray) -> dict[int, int]:
    """For every word of an item, the places where it stands, as bits."""
    places: dict[int, int] = {}
    for k, word in enumerate(item.tolist()):
        places[word] = places.get(word, 0) | 1 << k
    return places


def nearest_window(places: dict[int, int], n: int, words: np.ndarray) -> tuple[int, int]:
    """Least word edit distance of an item of ``n`` words to any stretch of ``words``, and its end.

    Bit-parallel dynamic programming: one step per word, whatever the item's length.
    """
    top, ones = 1 << (n - 1), (1 << n) - 1
    more, less, distance, best = ones, 0, n, (n, 0)
    for k, word in enumerate(words.tolist(), 1):
        equal = places.get(word, 0)
        diagonal = (((equal & more) + more) ^ more) | equal | less
        up, down = less | ones & ~(diagonal | more), more & diagonal
        distance += (1 if up & top else 0) - (1 if down & top else 0)
        up, down = up << 1 & ones, down << 1 & ones
        more, less = down | ones & ~(equal | less | up), up & (equal | less)
        best = min(best, (distance, k))
    return best


class ItemIndex:
    """The walk keys of a block of benchmark items, sorted for lookup.

    Items that must stand unchanged are looked up as whole word sequences.
    """

    def __init__(self, ids: list, texts: list[str | None]) -> None:
        self.ids: list = []
        self.words: list[np.ndarray] = []
        for first, words, bounds in word_hashes(pc.utf8_lower(pa.array(texts, pa.large_string())), False):
            for k in range(len(bounds) - 1):
                own = words[bounds[k]:bounds[k + 1]]
                if len(own):
                    self.ids.append(ids[first + k])
                    self.words.append(own.copy())
        self.places = [word_places(w) for w in self.words]
        whole: dict[int, list[int]] = {}
        for item, words in enumerate(self.words):
            if not allowed_edits(len(words)):
                whole.setdefault(len(words), []).append(item)
        self.whole = {n: KeySet(np.concatenate([run_hashes(self.words[k], n) for k in items]),
                                np.array([(k, 0) for k in items], np.int32)) for n, items in whole.items()}
        self._index_walks([k for k, words in enumerate(self.words) if allowed_edits(len(words))])

    def _index_walks(self, items: list[int]) -> None:
        words = np.concatenate([self.words[k] for k in items] or [np.zeros(0, np.uint64)])
        bounds = np.cumsum([0, *(len(self.words[k]) for k in items)])
        begun, keys, rows = [], [], []
        for start, last, key, beginnings in walk_keys(words):
            own = np.searchsorted(bounds, start, "right") - 1
            inside = last < bounds[own + 1]
            begun += [x[inside] for x in beginnings]
            keys.append(key[inside])
            rows.append(np.column_stack([np.array(items, np.int32)[own], start - bounds[own]])[inside].astype(np.int32))
        self.begun, self.walks = KeySet(np.unique(np.concatenate(begun))), KeySet(np.concatenate(keys), np.concatenate(rows))

    def windows(self, words: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Distinct rows ``(text, item, first word)`` of the windows that may hold an item."""
        found = [np.zeros((0, 3), np.int64)]

        def add(start: np.ndarray, rows: np.ndarray) -> None:
            text = np.searchsorted(bounds, start, "right") - 1
            found.append(np.unique(np.column_stack([text, rows[:, 0], start - rows[:, 1]]), axis=0))

        for n, items in self.whole.items():
            add(*items.find(run_hashes(words, n)))
        for start, _, key, _ in walk_keys(words, self.begun) if len(self.walks.keys) else ():
            at, rows = self.walks.find(key)
            add(start[at], rows)
        return np.unique(np.concatenate(found), axis=0)

    def matches(self, texts: pa.Array) -> Iterator[list[dict]]:
        """For every text, the items found in it: the nearest window of each."""
        texts = pc.utf8_lower(texts.cast(pa.large_string()))
        for _, words, bounds in word_hashes(texts, punctuation=False):
            found: list[dict] = [{} for _ in bounds[1:]]
            windows = self.windows(words, bounds)
            reach = 0
            for k, (text, item, start) in enumerate(windows.tolist()):
                n = len(self.words[item])
                edits = allowed_edits(n)
                slack = edits + 1
                if item in found[text] and found[text][item][0] == 0:
                    continue  # an earlier unchanged copy is the nearest window
                if k and windows[k - 1, 0] == text and windows[k - 1, 1] == item and start < reach:
                    continue  # lies within the window just checked
                reach = start + slack
                low = max(start - slack, int(bounds[text]))
                stretch = words[low:min(start + n + 2 * slack, int(bounds[text + 1]))]
                places = self.places[item]
                if sum(map(places.__contains__, stretch.tolist())) < n - edits:
                    continue  # too few words in common
                distance, end = nearest_window(places, n, stretch)
                if distance <= edits:
                    hit = (distance, low + end - int(bounds[text]), n)
                    found[text][item] = min(hit, found[text].get(item, hit))
            for own in found:
                yield [{"item_id": self.ids[item], "edits": d, "item_words": n, "end_word": end}
                       for item, (d, end, n) in sorted(own.items())]


def item_matcher(items: list, id_type: str) -> Callable[[Column], Column]:
    """A column function: the benchmark items that a text contains, with their edit distance."""
    index = ItemIndex([r[0] for r in items], [r[1] for r in items])

    @F.arrow_udf(f"array<struct<item_id:{id_type},edits:int,item_words:int,end_word:int>>")
    def contained(texts: pa.Array) -> pa.Array:
        return pa.array(list(index.matches(texts)), _match_type(id_type))

    return contained


def _match_type(id_type: str) -> pa.DataType:
    own = pa.int64() if id_type == "bigint" else pa.string()
    return pa.list_(pa.struct([("item_id", own), ("edits", pa.int32()), ("item_words", pa.int32()),
                               ("end_word", pa.int32())]))


def matchers(benchmark: DataFrame) -> Iterator[Callable[[Column], Column]]:
    """A column function per block of at most about ``ITEMS_PER_BLOCK`` items, made one at a time."""
    id_type = "bigint" if dict(benchmark.dtypes)["item_id"] in ("int", "bigint") else "string"
    items = benchmark.select(F.col("item_id").cast(id_type), F.col("text").cast("string"))
    blocks = -(-items.count() // ITEMS_PER_BLOCK)
    for k in range(blocks):
        own = items if blocks == 1 else items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)
        yield item_matcher(own.collect(), id_type)


def contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Which benchmark items (item_id, text) each document (doc_id, text) contains.

    One row per document and item: doc_id, item_id, edits (word edit distance of the
    nearest window), item_words, end_word (words of the document up to the window's end).
    Letter case and punctuation don't count. Up to a fifth of an item's words may be edited;
    items under ``MIN_EDITED_WORDS`` words must stand there unchanged. Unchanged items are always
    found, edited ones with a chance of over 99 percent, least for short items. Null and empty texts
    contain nothing, as does any document if the benchmark is empty; repeated items and
    documents are each reported.
    """
    out = None
    docs = docs.select("doc_id", "text")
    for contains in matchers(benchmark):
        rows = (docs.select("doc_id", F.explode(contains(F.col("text").cast("string"))).alias("hit"))
                    .select("doc_id", "hit.*"))
        out = rows if out is None else stored(out, "matches").unionByName(rows)
    return out if out is not None else docs.select(
        "doc_id", *(F.lit(0).alias(c) for c in ("item_id", "edits", "item_words", "end_word"))).limit(0)


def decontaminate(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents that contain a benchmark item.

    Items under ``MIN_TELLING_WORDS`` words don't count here; ``contaminated`` reports them too.
    """
    first = True
    for contains in matchers(benchmark):
        docs = docs if first else stored(docs, "cleaned")
        docs, first = docs.where(~F.exists(
            contains(F.col("text").cast("string")), lambda hit: hit["item_words"] >= MIN_TELLING_WORDS)), False
    return docs


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items of ``benchmark`` contained in ``documents``."""
    return contaminated(spark.read.parquet(f"{data_dir}/documents.parquet"),
                        spark.read.parquet(f"{data_dir}/benchmark.parquet"))
