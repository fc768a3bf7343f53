"""Quality rules for documents: a table of thresholds compiled into one Spark projection."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

STOP_WORDS = """a and are as be by for from in is it of on or that the this to was with
auf das dem den der des die ein eine für ist mit nicht sich und von zu
au avec dans de du en est et la le les par pas pour que qui sur un une
como con del el es la las los más no para por que se su una y""".split()

SPACE = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Rule:
    """Bounds, inclusive, that a measure of a document must keep."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


#: Ratios are per word, but for duplicate lines, which are per line that has a word.
RULES = (
    Rule("word_length", 2.0, 12.0),
    Rule("symbol_ratio", most=0.1),
    Rule("stop_word_ratio", least=0.02),
    Rule("duplicate_line_ratio", most=0.3),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column) -> Column:
    """Words that lie in a window of three words found twice or more in ``words``.

    Windows are sorted by hash, so equal ones are neighbours; the places of those are
    sorted again, and each adds the words that the next one doesn't cover.
    """
    windows = lambda w: F.transform(F.sequence(F.lit(1), F.size(w) - 2), lambda i: F.struct(
        F.xxhash64(F.element_at(w, i), F.element_at(w, i + 1), F.element_at(w, i + 2)).alias("hash"),
        i.alias("at")))
    after = lambda s: F.slice(s, 2, F.size(s))
    twice = lambda s: F.zip_with(s, after(s), lambda a, b: F.when(a["hash"] == b["hash"], F.array(a["at"], b["at"])))
    places = lambda s: F.array_sort(F.array_distinct(F.flatten(F.filter(twice(s), lambda p: p.isNotNull()))))
    added = lambda p: F.aggregate(
        F.zip_with(p, after(p), lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3))),
        F.lit(0), lambda n, x: n + x)
    return F.when(F.size(words) < 4, 0).otherwise(let(F.array_sort(windows(words)), lambda s: let(places(s), added)))


def measures(text: Column) -> Column:
    """Counts of a text as one struct; a null text has none of anything."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    words = F.filter(F.split(text, SPACE), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return let(words, lambda w: F.struct(
        F.size(w).alias("n_words"),
        F.aggregate(w, F.lit(0), lambda n, x: n + F.length(x)).alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).alias("n_symbols"),
        F.size(F.filter(w, lambda x: F.lower(x).isin(*STOP_WORDS))).alias("n_stop_words"),
        let(lines, lambda x: F.struct(F.size(x).alias("n"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup")))
        .alias("lines"),
        repeated_words(w).alias("n_repeat_words")))


def judge(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Counts and verdict for every row of ``docs`` (doc_id, text).

    ``base_failed``: fewer than 50 words, or over half of them in repeated three-word windows.
    ``kept``: that isn't so, and every rule's measure lies within its bounds. Null and empty
    texts fail. Repeated rows are judged alike; other columns are ignored.
    """
    count = lambda c: F.col(f"m.{c}").cast("long")
    ratio = {
        "word_length": count("word_chars") / F.greatest(count("n_words"), F.lit(1)),
        "symbol_ratio": count("n_symbols") / F.greatest(count("n_words"), F.lit(1)),
        "stop_word_ratio": count("n_stop_words") / F.greatest(count("n_words"), F.lit(1)),
        "duplicate_line_ratio": count("lines.dup") / F.greatest(count("lines.n"), F.lit(1)),
    }
    failed = (count("n_words") < 50) | (100 * count("n_repeat_words") > 50 * count("n_words"))
    kept = ~failed
    for rule in rules:
        kept &= ratio[rule.measure].between(rule.least, rule.most)
    return docs.select("doc_id", measures(F.col("text")).alias("m")).select(
        "doc_id", count("n_words").alias("n_words"), count("word_chars").alias("word_chars"),
        count("n_symbols").alias("n_symbols"), count("lines.dup").alias("n_dup_lines"),
        count("n_repeat_words").alias("n_repeat_words"), failed.alias("base_failed"), kept.alias("kept"))


def judge_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge(spark.read.parquet(f"{data_dir}/documents.parquet"))
