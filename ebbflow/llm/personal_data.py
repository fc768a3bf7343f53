"""Personal data in texts, and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by their form; they are the
protected entities. The corpus then tells which words reveal them: a word that mostly stands
near one entity leaves little doubt about it. What a word tells is measured in bits, from how often both
stand together and how often each stands anywhere. Words that leave hardly any doubt are removed,
those that leave a little are cut to their first letter.

Everything runs in Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ebbflow.llm.storage import stored

#: Characters on either side of an entity whose words are said to stand near it.
NEARBY_CHARACTERS = 100
#: A word is removed if it leaves at most so many bits of doubt about an entity ...
REMOVE_BITS = 1.0
#: ... and cut to its first letter if it leaves at most so many.
GENERALISE_BITS = 2.0
#: It must also tell at least so many bits, so that an address on every page doesn't make all words suspicious.
TOLD_BITS = 3.0
#: Different settings in which word and entity must stand together; copies of a text count as one.
MIN_SETTINGS = 3.0

#: Array elements that are added up one by one; longer arrays are handled in runs of this length.
_RUN = 256
_WORD = r"\p{L}{3,}+"


class Kind(NamedTuple):
    """A kind of personal data: its name, the form of a match and what else must hold for it."""

    name: str
    #: Finds the leftmost longest matches in time that grows with the text, however long a run of digits or letters.
    pattern: str
    #: A character without which a text has no match, if there is one.
    needs: str
    valid: Callable[[Column], Column]


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


KINDS = (
    Kind("email", r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@",
         lambda match: F.lit(True)),
    Kind("ip", r"(?:(?<![0-9])|\G)[0-9]++(?:\.[0-9]++){3}", ".",
         lambda match: match.rlike(r"^(?:0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]|(?<=0))(?:\.|$)){4}$")),
    Kind("card", r"[0-9](?:[\x20-]?[0-9]){11,}+", "",
         lambda match: F.length(_digits(match)).between(12, 19) & F.call_function("luhn_check", _digits(match))),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+", lambda match: F.length(_digits(match)).between(9, 15)),
)


def _matches(text: Column, pattern: str, needs: str = "") -> Column:
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    return F.when(F.contains(text, F.lit(needs)), found).otherwise(F.array().cast("array<string>")) if needs else found


def _with_spans(docs: DataFrame, patterns: dict[str, str]) -> DataFrame:
    """``docs`` with ``(start, end, match)``, in code points, in place of each column of matches of a pattern.

    Lengths are added up in runs, so that the time grows with the number of matches. Each step
    has a column of its own, since Spark would compute it anew wherever it is used.
    """
    span = "array<struct<start:int,end:int,match:string>>"

    def steps(name: str) -> Column:
        found = F.zip_with(F.split(F.col("text"), patterns[name], -1), name, lambda before, match: F.struct(
            F.length(before).alias("before"), F.length(match).alias("size"), match.alias("match")))
        return F.when(F.size(name) > 0, F.slice(found, F.lit(1), F.size(name)))

    def runs(name: str) -> Column:
        count = F.floor((F.size(name) - 1) / _RUN).cast("int")
        return F.transform(F.sequence(F.lit(0), count), lambda k: F.slice(name, k * _RUN + 1, F.lit(_RUN)))

    def placed(run: Column, start: Column) -> Column:
        return F.aggregate(
            run, F.struct(start.alias("at"), F.array().cast(span).alias("spans")),
            lambda done, s: F.struct(
                (done["at"] + s["before"] + s["size"]).alias("at"),
                F.concat(done["spans"], F.array(F.struct(
                    (done["at"] + s["before"]).alias("start"), (done["at"] + s["before"] + s["size"]).alias("end"),
                    s["match"].alias("match")))).alias("spans")))["spans"]

    def spans(name: str) -> Column:
        length = lambda run: F.aggregate(run, F.lit(0), lambda n, s: n + s["before"] + s["size"])
        starts = F.aggregate(name, F.array(F.lit(0)), lambda found, run: F.concat(
            found, F.array(F.element_at(found, -1) + length(run))))
        found = F.flatten(F.zip_with(name, F.slice(starts, F.lit(1), F.size(name)), placed))
        return F.coalesce(found, F.array().cast(span))

    for step in (steps, runs, spans):
        docs = docs.withColumns({name: step(name) for name in patterns})
    return docs


def with_entities(docs: DataFrame) -> DataFrame:
    """``docs`` (with a text that isn't null) and the spans of each kind of personal data in it.

    Adds a column for each of ``KINDS``: an array of ``(start, end, match)`` in text order, in code
    points, the end exclusive. Matches of one kind don't overlap; those of different kinds may.
    """
    found = docs.withColumns({k.name: _matches(F.col("text"), k.pattern, k.needs) for k in KINDS})
    found = _with_spans(found, {k.name: k.pattern for k in KINDS})
    return found.withColumns({k.name: F.filter(k.name, lambda span: k.valid(span["match"])) for k in KINDS})


def _mentions(docs: DataFrame) -> DataFrame:
    """mentions: the entities of every text that has any, with the characters around them."""
    size = F.lit(NEARBY_CHARACTERS)

    def of_kind(kind: Kind) -> Column:
        between = F.split(F.col("text"), kind.pattern, -1)
        around = F.zip_with(between, F.slice(between, F.lit(2), F.size(between)), lambda a, b: F.struct(
            F.right(a, size).alias("before"), F.left(b, size).alias("after")))
        found = F.filter(F.zip_with(kind.name, around, lambda match, sides: F.struct(match.alias("entity"), sides.alias("sides"))),
                         lambda m: m["entity"].isNotNull() & kind.valid(m["entity"]))
        return F.when(F.size(kind.name) > 0, found)

    rows = docs.select("text", *(_matches(F.col("text"), k.pattern, k.needs).alias(k.name) for k in KINDS))
    rows = rows.select(F.flatten(F.array_compact(F.array(*map(of_kind, KINDS)))).alias("mentions"))
    return stored(rows.where(F.size("mentions") > 0), "mentions")


def _nearby(mentions: DataFrame) -> DataFrame:
    """entity, term and setting: the words near every entity, once for each mention.

    The setting stands for the text around both. Copies of a text have the same, and
    nearly equal ones mostly.
    """
    rows = mentions.select(F.explode("mentions").alias("m")).select("m.entity", "m.sides.*")
    # words that the edge of the window may cut are left out
    full = lambda side: F.length(side) == NEARBY_CHARACTERS
    around = F.concat(F.when(full("before"), F.regexp_replace("before", r"^\p{L}++", "")).otherwise(F.col("before")), F.lit(" . "),
                      F.when(full("after"), F.regexp_replace("after", r"(?<!\p{L})\p{L}++$", "")).otherwise(F.col("after")))
    rows = rows.select("entity", F.transform(_matches(around, _WORD), F.lower).alias("words"))
    pairs = F.zip_with(F.slice("words", F.lit(1), F.greatest(F.size("words") - 1, F.lit(0))),
                       F.slice("words", F.lit(2), F.size("words")), lambda a, b: F.xxhash64(a, b))
    return rows.select("entity", F.array_min(pairs).alias("setting"), F.explode(F.array_distinct("words")).alias("term"))


def revealing_words(docs: DataFrame) -> tuple[DataFrame, DataFrame] | None:
    """Which words reveal an entity, and where they stand; None if there are none.

    The first table has term and generalise (whether cutting the word to its first letter is enough),
    the second text_hash and term, for every text with such a word.
    """
    found = _mentions(docs)
    together = (_nearby(found).groupBy("entity", "term", "setting").agg(F.count("*").alias("n"))
                              .groupBy("entity", "term").agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("n")).alias("squares"))
                              .where(F.col("n") * F.col("n") >= MIN_SETTINGS * F.col("squares")))
    together = stored(together.select("entity", "term", "n"), "words-near-entities")
    if together.isEmpty():
        return None
    words = docs.select(F.xxhash64("text").alias("text_hash"), F.explode(
        F.array_distinct(F.transform(_matches(F.col("text"), _WORD), F.lower))).alias("term"))
    words = stored(words.join(together.select("term").distinct(), "term"), "places-of-words")
    mentions = (found.select(F.explode(F.array_distinct(F.transform("mentions", lambda m: m["entity"]))).alias("entity"))
                     .groupBy("entity").agg(F.count("*").alias("texts")))
    total = docs.count()
    seen = words.groupBy("term").agg(F.count("*").alias("seen"))
    # a word can stand near several mentions in one text
    chance = F.least(F.col("n") / F.col("seen"), F.lit(1.0))
    doubt = (together.join(seen, "term").join(mentions, "entity")
             .withColumns({"left": -F.log2(chance), "told": F.log2(chance * total / F.col("texts"))})
             .where((F.col("left") <= GENERALISE_BITS) & (F.col("told") >= TOLD_BITS))
             .groupBy("term").agg((F.min("left") > REMOVE_BITS).alias("generalise")))
    doubt = stored(doubt, "revealing-words")
    return (doubt, words.join(doubt.select("term"), "term")) if not doubt.isEmpty() else None


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``docs`` with the personal data in each text, as ``with_entities`` does, and the revealing words.

    The added column ``word`` holds ``(start, end, match, generalise)`` for every revealing word.
    A null text is empty. Every row is returned, repeated ones too. A column of ``docs`` that has
    the name of an added one is replaced. Statistics cover all texts, and an empty table is fine.
    """
    docs = docs.withColumn("text", F.coalesce(F.col("text").cast("string"), F.lit("")))
    found = with_entities(docs)
    revealing = revealing_words(docs.select("text"))
    if revealing is None:
        return found.withColumn("word", F.array().cast("array<struct<start:int,end:int,match:string,generalise:boolean>>"))
    words, places = revealing
    own = places.join(words, "term").groupBy("text_hash").agg(
        F.map_from_entries(F.collect_set(F.struct("term", "generalise"))).alias("revealing"))
    # once its size is known, whole texts needn't move to meet it unless it is large
    own = stored(own, "texts-with-revealing-words")
    rows = found.withColumn("text_hash", F.xxhash64("text")).join(own, "text_hash", "left")
    rows = rows.withColumn("word", F.when(F.col("revealing").isNotNull(), _matches(F.col("text"), _WORD)).otherwise(
        F.array().cast("array<string>")))
    rows = _with_spans(rows, {"word": _WORD})
    spans = F.transform("word", lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), s["match"].alias("match"),
        F.try_element_at(F.col("revealing"), F.lower(s["match"])).alias("generalise")))
    return rows.withColumn("word", F.filter(spans, lambda s: s["generalise"].isNotNull())).drop("text_hash", "revealing")


def _cut_out(text: Column, spans: Column) -> Column:
    """``text`` with another text in place of each of the ``spans``, which don't overlap and are in order."""
    ends = F.concat(F.array(F.lit(0)), F.transform(spans, lambda s: s["end"]))
    starts = F.concat(F.transform(spans, lambda s: s["start"]), F.array(F.length(text)))
    kept = F.zip_with(ends, starts, lambda a, b: F.substring(text, a + 1, b - a))
    return F.concat(F.array_join(F.zip_with(F.slice(kept, F.lit(1), F.size(spans)), spans,
                                            lambda before, s: F.concat(before, s["instead"])), ""), F.element_at(kept, -1))


def sanitise(docs: DataFrame) -> DataFrame:
    """``docs`` with its own columns, and texts without personal data.

    Entities are replaced by their kind, as in ``[email]``. Revealing words are removed, or cut to
    their first letter and a full stop. Where spans overlap, the one that starts first counts, and
    what the other adds goes with it. A null text becomes empty.
    """
    rows = find_personal_data(docs.select(F.struct(*(docs[c] for c in docs.columns)).alias("row"), "text"))
    spans = F.concat(*(F.transform(k.name, lambda s: F.struct(
        s["start"].alias("start"), s["end"].alias("end"), F.lit(f"[{k.name}]").alias("instead"))) for k in KINDS),
        F.transform("word", lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), F.when(
            s["generalise"], F.concat(F.substring(s["match"], 1, 1), F.lit("."))).otherwise("").alias("instead"))))
    none = F.array().cast("array<struct<start:int,end:int,instead:string>>")
    joined = F.aggregate(F.array_sort(spans), none, lambda done, s: F.when(
        (F.size(done) > 0) & (s["start"] < F.try_element_at(done, F.lit(-1))["end"]),
        F.concat(F.slice(done, F.lit(1), F.size(done) - 1), F.array(F.struct(
            F.try_element_at(done, F.lit(-1))["start"].alias("start"),
            F.greatest(F.try_element_at(done, F.lit(-1))["end"], s["end"]).alias("end"),
            F.try_element_at(done, F.lit(-1))["instead"].alias("instead"))))).otherwise(F.concat(done, F.array(s))))
    rows = rows.select("row", "text", joined.alias("spans"))
    clean = F.when(F.size("spans") > 0, _cut_out(F.col("text"), F.col("spans"))).otherwise(F.col("text"))
    return rows.select("row", clean.alias("text")).select(
        *(F.col("text") if c == "text" else F.col("row")[c].alias(c) for c in docs.columns))


def _listed(kinds: tuple[str, ...]) -> Column:
    """``kind:start:end`` of all spans of ``kinds``, by start and then in the order of ``kinds``."""
    spans = F.concat(*(F.transform(kind, lambda s: F.struct(
        s["start"].alias("start"), F.lit(k).alias("k"), s["end"].alias("end"), F.lit(kind).alias("kind")))
        for k, kind in enumerate(kinds)))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every text of ``documents``: counts by kind, a digest of the entities, and all spans."""
    found = find_personal_data(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    names = tuple(k.name for k in KINDS)
    return found.select("doc_id", *(F.size(n).cast("long").alias(f"n_{n}") for n in names),
                        F.sha2(_listed(names).cast("binary"), 256).alias("base_sha256"), _listed((*names, "word")).alias("spans"))
