"""Text splitting and cleaning with the conventions of line-oriented feeds."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Control characters and space (U+0000 to U+0020): the set a classic ``trim``
#: removes at both ends of a token. U+00A0 and full-width spaces are kept.
_EDGE_CONTROL = r"\A[\x{0000}-\x{0020}]+|[\x{0000}-\x{0020}]+\z"


def trim_control(col: Column) -> Column:
    """Remove every character up to U+0020 from both ends (spaces, tabs, controls)."""
    return F.regexp_replace(col, _EDGE_CONTROL, "")


def split_drop_trailing(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter and drop trailing empty pieces.

    ``"a,,b,,"`` gives ``[a, "", b]``; a value of only delimiters gives no
    pieces; the empty value gives one empty piece. Inner empty pieces stay.
    """
    d = re.escape(delimiter)
    stripped = F.regexp_replace(col, f"(?:{d})+\\z", "")
    only_delims = (F.length(stripped) == 0) & (F.length(col) > 0)
    return F.when(col.isNull(), F.lit(None)) \
        .when(only_delims, F.array().cast("array<string>")) \
        .otherwise(F.split(stripped, d, -1))


def split_all(col: Column, delimiter: str) -> Column:
    """Split on a literal delimiter keeping every piece, trailing empties included."""
    return F.split(col, re.escape(delimiter), -1)


def piece(pieces: Column, index: int) -> Column:
    """The 0-based ``index``-th piece, or null when the line is shorter."""
    return F.get(pieces, index)


def first_code_point(col: Column) -> Column:
    """The first Unicode code point of a non-empty string."""
    return F.substring(col, 1, 1)
