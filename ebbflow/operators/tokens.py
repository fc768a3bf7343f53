"""Comma-separated lines to tokens, in the three modes the word jobs use.

``raw``   pieces exactly as written (trailing empty pieces removed);
``upper`` the whole line upper-cased first (full Unicode mapping, ß -> SS);
``clean`` each piece lower-cased and trimmed of characters up to U+0020,
          empty results dropped.

Each mode keeps ``pos``, the piece's 0-based index in the split line, so a
token can be traced back to its line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.text import split_drop_trailing, trim_control

MODES = ("raw", "upper", "clean")


def tokenize(lines: DataFrame, mode: str = "clean", value: str = "value",
             delimiter: str = ",", keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """One row per token: ``keep`` columns, ``pos`` and ``token``."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    text: Column = F.col(value)
    if mode == "upper":
        text = F.upper(text)
    pieces = split_drop_trailing(text, delimiter)
    exploded = lines.select(*keep, F.posexplode(pieces).alias("pos", "token"))
    if mode == "clean":
        exploded = exploded.withColumn("token", trim_control(F.lower(F.col("token")))) \
            .where(F.length("token") > 0)
    return exploded.withColumn("pos", F.col("pos").cast("int"))


def count_tokens(tokens: DataFrame, token: str = "token", out: str = "count") -> DataFrame:
    """Final count per distinct token (``word``), combined map-side before the shuffle."""
    return tokens.groupBy(F.col(token).alias("word")).agg(F.count(F.lit(1)).alias(out))


def route(df: DataFrame, tags: dict[str, Column]) -> DataFrame:
    """Tag each row with every tag whose predicate holds; unmatched rows vanish.

    A row matching several tags appears once per tag. The result can be
    written with ``partitionBy("tag")`` to give one output per tag.
    """
    tagged = F.array_compact(F.array(*[F.when(p, F.lit(t)) for t, p in tags.items()]))
    return df.select(F.explode(tagged).alias("tag"), "*")
