"""Toxicity scores from gradient-boosted trees over dense text features.

The features are densities of insults (a small fixed list and terms learnt from
labelled documents), how close they stand to second-person words, and rates of
capitals, exclamation marks and obfuscated words. Isotonic regression turns the
trees' output into a probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.learning import held_out, rows_of, training_rows
from ebbflow.llm.storage import stored
from ebbflow.llm.words import word_hashes

#: Labelled documents that a model learns from at most.
MAX_TRAINING_ROWS = 30_000
#: Documents with this score or more are toxic.
THRESHOLD = 0.7
#: A learnt term must mark so many toxic documents, and do so clearly.
MIN_TOXIC_DOCUMENTS, MIN_DEVIATIONS = 5, 6.0
#: Share of toxic documents among all with a learnt term, from which the term counts as sure.
SURE_SHARE = 0.9
#: Words between an insult and a second-person word that still count as addressed.
NEARBY_WORDS = 5
#: Terms are whole words and their first bytes, so that inflected forms are learnt together.
PIECES = (4, 5, 6, 7, 8)

INSULTS = """asshole bastard bitch clown crap cretin disgusting dumb fool garbage idiot imbecile
jerk loser moron pathetic scum shit stupid trash ugly vermin worthless
abschaum arschloch dumm dummkopf trottel versager widerlich
abruti connard crétin débile imbécile minable ordure salaud
asqueroso basura cabrón estúpido gilipollas idiota imbécil patético""".split()
SECOND_PERSON = """you your yours yourself du dich dir dein deine ihr euch tu te toi ton ta tes vous
votre vos tú ti tus usted ustedes vosotros""".split()


def _hashes_of(words: list[str]) -> np.ndarray:
    return np.sort(np.concatenate([h for _, h, _ in word_hashes(pa.array([" ".join(words)]), False)]))


def _contains(known: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(known):
        return np.zeros(values.shape, bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def text_features(texts: pa.Array, terms: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """A row of features for every text; ``terms`` are the sorted hashes of all and of sure learnt terms."""
    insults, persons = _hashes_of(INSULTS), _hashes_of(SECOND_PERSON)
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
    size = np.maximum(pc.utf8_length(texts).to_numpy(zero_copy_only=False), 1)
    style = np.stack([count("[A-Z]") / size, count("[!?]") / size,
                      count(r"\pL[0-9@$*]+\pL") / size], 1)
    rows = []
    for _, words, bounds in word_hashes(pc.utf8_lower(texts), False, PIECES):
        n = np.maximum(np.diff(bounds), 1)
        total = lambda mark: np.diff(np.concatenate([[0], np.cumsum(mark)])[bounds])
        listed = _contains(insults, words[0])
        learnt, sure = (_contains(known, words).any(0) for known in terms)
        person = np.concatenate([[0], np.cumsum(_contains(persons, words[0]))])
        place = np.arange(words.shape[1])
        text = np.searchsorted(bounds, place, "right") - 1
        around = (person[np.minimum(place + NEARBY_WORDS + 1, bounds[text + 1])]
                  - person[np.maximum(place - NEARBY_WORDS, bounds[text])])
        hits = listed | learnt
        rows.append(np.stack([total(listed), total(listed) / n, total(learnt), total(learnt) / n,
                              total(sure), total(sure) / n, total(hits & (around > 0)) / n, np.log(n)], 1))
    return np.concatenate([np.concatenate(rows), style], 1) if rows else np.zeros((0, 11))


def features(text: Column, terms: tuple[np.ndarray, np.ndarray]) -> Column:
    @F.arrow_udf("array<double>")
    def computed(texts: pa.Array) -> pa.Array:
        rows = text_features(texts, terms)
        return pa.array(list(rows), pa.list_(pa.float64()))

    return computed(text.cast("string"))


def learn_terms(labelled: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms that stand in far more toxic documents (text, toxic) than chance explains.

    The second array holds those that hardly ever stand in others.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False)
            for first, words, bounds in word_hashes(pc.utf8_lower(batch.column(0)), False, PIECES):
                own = [np.unique(words[:, a:b]) for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
                term, of = np.unique(np.concatenate(own), return_inverse=True)
                marks = np.repeat(toxic[first:first + len(own)], [len(x) for x in own])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(term.view(np.int64)), pa.array(np.bincount(of, minlength=len(term))),
                     pa.array(np.bincount(of, marks, len(term)).astype(np.int64))], ["term", "n", "toxic"])

    share = labelled.agg(F.avg("toxic")).first()[0] or 0.0
    if not 0 < share < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    spread = F.sqrt(F.col("n") * share * (1 - share))
    rows = (labelled.select(F.col("text").cast("string"), F.col("toxic").cast("int"))
                    .mapInArrow(counted, "term long, n long, toxic long")
                    .groupBy("term").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
                    .withColumn("deviations", (F.col("toxic") - F.col("n") * share) / spread)
                    .where((F.col("toxic") >= MIN_TOXIC_DOCUMENTS) & (F.col("deviations") >= MIN_DEVIATIONS))
                    .select("term", F.col("toxic") >= SURE_SHARE * F.col("n")).collect())
    hashes = lambda terms: np.sort(np.array(terms, np.int64).view(np.uint64))
    return hashes([term for term, _ in rows]), hashes([term for term, sure in rows if sure])


class ToxicityModel:
    """Learnt terms, trees and calibration; ``score`` turns a text column into a probability."""

    def __init__(self, docs: DataFrame, labels: DataFrame) -> None:
        """Learn from ``docs`` (doc_id, text) and ``labels`` (doc_id, toxic) that aren't held out.

        Rows without a label are left out; a null text is empty. A third of the rows each
        teach terms, trees and calibration. With labels of one kind only, every text
        gets the share of toxic rows.
        """
        rows = training_rows(labels.where("toxic is not null").select("doc_id", "toxic"), MAX_TRAINING_ROWS)
        rows = rows_of(docs.select("doc_id", "text"), rows).withColumn(
            "part", F.pmod(F.xxhash64("text", F.lit("part")), F.lit(5)))
        rows = stored(rows.repartition(8), "toxicity-training")
        self.terms = learn_terms(rows.where("part < 2"))
        rows = stored(rows.where("part >= 2").select(
            "part", F.col("toxic").cast("double").alias("label"),
            array_to_vector(features(F.col("text"), self.terms)).alias("features")), "toxicity-features")
        kinds = rows.where("part < 4").agg(F.countDistinct("label"), F.avg("label")).first()
        self.share, self.trees = float(kinds[1] or 0.0), None
        if kinds[0] > 1:
            self.trees = GBTClassifier(maxIter=15, maxDepth=3, seed=1).fit(rows.where("part < 4").coalesce(4))
            judged = self._chance(rows.where("part = 4"))
            self.calibration = None
            if not judged.isEmpty():
                self.calibration = IsotonicRegression(featuresCol="chance").fit(judged.coalesce(4))

    def _chance(self, rows: DataFrame) -> DataFrame:
        scored = self.trees.transform(rows).withColumn("chance", vector_to_array("probability")[1])
        return scored.select(*(c for c in ("row", "label") if c in rows.columns), "chance")

    def score(self, docs: DataFrame) -> DataFrame:
        """``(row, score)``: every row of ``docs`` (text and any other columns) with its score, 0 to 1."""
        rows = docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"))
        if self.trees is None:
            return rows.withColumn("score", F.lit(self.share))
        rows = self._chance(rows.withColumn("features", array_to_vector(features(F.col("row.text"), self.terms))))
        if self.calibration is None:
            return rows.select("row", F.col("chance").alias("score"))
        rows = self.calibration.transform(rows)
        # a trace of the trees' own order parts texts that calibration puts level
        return rows.select("row", (0.99 * F.col("prediction") + 0.01 * F.col("chance")).alias("score"))


def without_toxic(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with all its columns, without the documents whose score reaches ``THRESHOLD``."""
    return ToxicityModel(docs, labels).score(docs).where(F.col("score") < THRESHOLD).select("row.*")


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document: doc_id, held_out, score, and predicted (1 from ``THRESHOLD`` on)."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    model = ToxicityModel(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return model.score(docs).select("row.doc_id", held_out("row.doc_id").alias("held_out"), "score",
                                    (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
