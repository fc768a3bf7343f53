"""Language spans of texts by Viterbi decoding over per-word scores.

Every word is scored for every learnt language from the bytes it begins and ends
with. Languages that were hardly ever seen with the word's script are ruled out.
The best labelling of all words under a fixed cost per change of language gives the
spans; the language of most words is that of the text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.learning import held_out, training_rows
from ebbflow.llm.words import first_characters, word_hashes

#: Documents that the model learns from at most.
MAX_TRAINING_ROWS = 20_000
#: Bytes at the start or end (negative) of a word that are scored next to the whole word.
PIECES = (2, 4, -3)
SLOT_BITS = 16
#: Log-likelihood that a change of language costs.
SWITCH_COST = 12.0
#: Least share of a language's words in a script for the script to belong to it.
SCRIPT_SHARE = 0.001

#: First code point of each range of letters, in order, and its script.
SCRIPTS = [(0x0000, "latin"), (0x0370, "greek"), (0x0400, "cyrillic"), (0x0530, "armenian"),
           (0x0590, "hebrew"), (0x0600, "arabic"), (0x0900, "indic"), (0x0E00, "thai"),
           (0x0F00, "tibetan"), (0x10A0, "georgian"), (0x1100, "hangul"), (0x1200, "other"),
           (0x1E00, "latin"), (0x1F00, "greek"), (0x2000, "other"), (0x3040, "kana"),
           (0x3100, "other"), (0x3400, "han"), (0xA000, "other"), (0xAC00, "hangul"),
           (0xD7B0, "other"), (0xF900, "han"), (0xFB00, "other")]
SCRIPT_NAMES = sorted({name for _, name in SCRIPTS})


def word_scripts(texts: pa.Array) -> np.ndarray:
    """The script of the first character of every word."""
    names = np.array([SCRIPT_NAMES.index(name) for _, name in SCRIPTS])
    return names[np.searchsorted([first for first, _ in SCRIPTS], first_characters(texts), "right") - 1]


def _slots(words: np.ndarray) -> np.ndarray:
    return (words >> np.uint64(64 - SLOT_BITS)).astype(np.int64)


def _lower(texts: pa.Array) -> pa.Array:
    return pc.utf8_lower(pc.fill_null(texts, "").cast(pa.large_string()))


def best_labels(scores: np.ndarray, cost: float) -> np.ndarray:
    """The labelling of the rows of ``scores`` with the highest sum less ``cost`` per change."""
    rows = scores.tolist()
    total, back = rows[0], []
    for row in rows[1:]:
        top = max(total)
        changed = top - cost
        back.append((total.index(top), [t < changed for t in total]))
        total = [(changed if t < changed else t) + x for t, x in zip(total, row, strict=True)]
    label = total.index(max(total))
    labels = [label]
    for best, change in reversed(back):
        label = best if change[label] else label
        labels.append(label)
    return np.array(labels[::-1])


def never_switches(scores: np.ndarray, best: int, cost: float) -> bool:
    """Whether the best labelling is surely ``best``, the language with the highest sum, throughout.

    That is so if no stretch of words favours another language by more than one change costs,
    nor the best prefix and the best suffix for others together. Each stretch of another
    language then costs at least as much in changes as it gains.
    """
    lead = np.cumsum(scores - scores[:, [best]], axis=0)
    least = np.minimum(np.minimum.accumulate(lead, axis=0), 0)
    stretch = max((lead[1:] - least[:-1]).max(initial=0), lead[0].max())
    ends = max(lead.max(), 0) + max((lead[-1] - least.min(0)).max(), 0)
    return bool(max(stretch, ends) <= cost)


class LanguageModel:
    """Scores of word pieces for every language that was learnt."""

    def __init__(self, labelled: DataFrame) -> None:
        """Learn from the rows of ``labelled`` (doc_id, text, lang) that have a lang and aren't held out."""
        rows = training_rows(labelled.where("lang is not null and text is not null")
                             .select("doc_id", "text", F.col("lang").cast("string")), MAX_TRAINING_ROWS)
        counts = (rows.select("text", "lang").repartition(8)
                      .mapInArrow(_counted, "lang string, kind int, slot int, n long")
                      .groupBy("lang", "kind", "slot").agg(F.sum("n").alias("n")).toArrow())
        lang = counts["lang"].to_pylist()
        self.names = sorted(set(lang))
        table = np.zeros((len(PIECES) + 2, 1 << SLOT_BITS, len(self.names)), np.float32)
        table[counts["kind"].to_numpy(), counts["slot"].to_numpy(),
              np.array([self.names.index(x) for x in lang], np.int64)] = counts["n"].to_numpy()
        scripts = table[-1, :len(SCRIPT_NAMES)]
        used = scripts >= SCRIPT_SHARE * np.maximum(scripts.sum(0), 1)
        self.ruled_out = np.where(used | ~used.any(1, keepdims=True), 0, -SWITCH_COST).astype(np.float32)
        table = table[:-1] + 0.1
        self.table = np.log(table / table.sum(1, keepdims=True))

    def scores(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For every text, a row per word and a column per language."""
        for first, words, bounds in word_hashes(texts, False, PIECES):
            total = sum(self.table[k][_slots(row)] for k, row in enumerate(words))
            total = total + self.ruled_out[word_scripts(texts.slice(first, len(bounds) - 1))]
            for start, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                yield total[start:end]

    def labels(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """For every text, the language number of each word."""
        for scores in self.scores(_lower(texts)):
            if not len(scores) or not self.names:
                yield np.zeros(0, np.int64)
                continue
            best = int(scores.sum(0).argmax())
            if never_switches(scores, best, SWITCH_COST):
                yield np.full(len(scores), best)
            else:
                yield best_labels(scores, SWITCH_COST)

    def spans(self, text: Column) -> Column:
        """Spans ``(lang, first_word, n_words)`` that cover all words of a text, in order."""
        model = self

        @F.arrow_udf("array<struct<lang:string,first_word:long,n_words:long>>")
        def spans_of(texts: pa.Array) -> pa.Array:
            rows = []
            for labels in model.labels(texts):
                starts = np.flatnonzero(np.diff(labels, prepend=-1))
                sizes = np.diff(np.append(starts, len(labels)))
                rows.append([{"lang": model.names[labels[a]], "first_word": a, "n_words": n}
                             for a, n in zip(starts.tolist(), sizes.tolist(), strict=True)])
            return pa.array(rows, pa.list_(pa.struct([
                ("lang", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())])))

        return spans_of(text.cast("string"))


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language has each piece and each script, summed over a batch."""
    for batch in batches:
        langs = batch.column(1).dictionary_encode()
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            texts = _lower(batch.column(0).filter(pc.equal(batch.column(1), lang)))
            counts = np.zeros((len(PIECES) + 2, 1 << SLOT_BITS), np.int64)
            for first, words, bounds in word_hashes(texts, False, PIECES):
                for kind, row in enumerate(words):
                    counts[kind] += np.bincount(_slots(row), minlength=1 << SLOT_BITS)
                counts[-1] += np.bincount(word_scripts(texts.slice(first, len(bounds) - 1)), minlength=1 << SLOT_BITS)
            kind, slot = np.nonzero(counts)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(kind), pa.string()), pa.array(kind, pa.int32()),
                 pa.array(slot, pa.int32()), pa.array(counts[kind, slot])], ["lang", "kind", "slot", "n"])


def text_language(spans: Column, text: Column) -> Column:
    """``(lang, score)``: the language of most words and its share of them.

    ``und`` with score 0 for a text that is null or has no letter, or if no language was learnt.
    """
    words = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["n_words"])
    per_lang = F.transform(F.array_distinct(spans["lang"]), lambda lang: F.struct(
        F.aggregate(F.filter(spans, lambda s: s["lang"] == lang), F.lit(0).cast("long"),
                    lambda n, s: n + s["n_words"]).alias("n"), lang.alias("lang")))
    known = text.isNotNull() & text.rlike(r"\p{L}") & (F.size(spans) > 0)
    most = F.array_max(per_lang)
    return F.when(known, F.struct(most["lang"].alias("lang"), (most["n"] / words).alias("score"))).otherwise(
        F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score")))


def label_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """doc_id, the language spans of each text, and its ``language`` (lang, score)."""
    spanned = docs.select("doc_id", F.col("text").cast("string").alias("text")).withColumn(
        "spans", model.spans(F.col("text")))
    return spanned.select("doc_id", "spans", text_language(F.col("spans"), F.col("text")).alias("language"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document: doc_id, held_out, lang_pred and score."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return label_languages(docs, LanguageModel(docs)).select(
        "doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")
