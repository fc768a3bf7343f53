"""Lines of growing text files, rebuilt from the chunks written to them.

A file is the concatenation of its chunks in byte-offset order; chunks may cut
a line, or a multi-byte character, anywhere. Lines are rebuilt without ever
gathering a whole file in one place:

1. per chunk, the position of the last newline written before it (a prefix
   maximum per file, computed with the blocked operator of ``ordered``);
2. each chunk is cut at its newlines into segments, and every segment learns
   the start offset of the line it belongs to;
3. segments are grouped by (file, line start) and joined in offset order; a
   group is a complete line once one of its segments ends with a newline.

Bytes travel as ISO-8859-1 text (one character per byte), so cutting and
joining never breaks a multi-byte character; the joined line is then read as
UTF-8.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from .ordered import DEFAULT_ROWS_PER_BLOCK, max_before

SEGMENT_SCHEMA = StructType([
    StructField("file_name", StringType()),
    StructField("line_start", LongType()),
    StructField("seg_start", LongType()),
    StructField("seg", StringType()),
    StructField("ends_line", BooleanType()),
])


def _cut_segments(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Cut each chunk at its newlines; one output row per non-empty segment."""
    for pdf in batches:
        files, starts, seg_starts, segs, ends = [], [], [], [], []
        for name, offset, chunk, prev_nl in zip(pdf["file_name"], pdf["byte_offset"],
                                                pdf["chunk"], pdf["prev_nl"]):
            parts = bytes(chunk).split(b"\n")
            last = len(parts) - 1
            pos = int(offset)
            for i, part in enumerate(parts):
                if i == last and not part:
                    break
                if i == 0:
                    line_start = 0 if pd.isna(prev_nl) else int(prev_nl) + 1
                else:
                    line_start = pos
                files.append(name)
                starts.append(line_start)
                seg_starts.append(pos)
                segs.append(part.decode("latin-1"))
                ends.append(i < last)
                pos += len(part) + 1
        yield pd.DataFrame({"file_name": files, "line_start": starts, "seg_start": seg_starts,
                            "seg": segs, "ends_line": ends},
                           columns=["file_name", "line_start", "seg_start", "seg", "ends_line"])


def file_lines(chunks: DataFrame, *, file_col: str = "file_name", offset_col: str = "byte_offset",
               chunk_col: str = "chunk", skip_empty: bool = True,
               rows_per_block: int = DEFAULT_ROWS_PER_BLOCK) -> DataFrame:
    """Complete lines of each file: ``file_name``, ``byte_offset`` (line start), ``line``.

    A line ends at ``\\n``; a ``\\r`` just before it is dropped; bytes after a
    file's last newline are held back as not yet a line. Empty lines are
    skipped unless ``skip_empty`` is false.
    """
    latin = F.decode(F.col(chunk_col), "ISO-8859-1")
    from_end = F.instr(F.reverse(latin), "\n")
    last_nl = F.when(from_end > 0, F.col(offset_col) + F.length(latin) - from_end)
    meta = chunks.select(F.col(file_col).alias("file_name"), F.col(offset_col).alias("byte_offset"),
                         F.col(chunk_col).alias("chunk"), last_nl.cast("long").alias("last_nl"))
    with_prev = max_before(meta, "last_nl", order="byte_offset", out="prev_nl", keys=["file_name"],
                           rows_per_block=rows_per_block)
    segments = with_prev.select("file_name", "byte_offset", "chunk", "prev_nl") \
        .mapInPandas(_cut_segments, SEGMENT_SCHEMA)
    lines = segments.groupBy("file_name", "line_start").agg(
        F.sort_array(F.collect_list(F.struct("seg_start", "seg"))).alias("parts"),
        F.max(F.col("ends_line").cast("int")).alias("complete"))
    text = F.array_join(F.transform("parts", lambda p: p["seg"]), "")
    text = F.regexp_replace(text, "\r\\z", "")
    line = F.encode(text, "ISO-8859-1").cast("string")
    out = lines.where(F.col("complete") == 1).select(
        "file_name", F.col("line_start").alias("byte_offset"), line.alias("line"))
    if skip_empty:
        out = out.where(F.length("line") > 0)
    return out


def prefixed(lines: DataFrame) -> DataFrame:
    """Add ``value = file_name + ': ' + line``, the form the file tailer emits."""
    return lines.withColumn("value", F.concat(F.col("file_name"), F.lit(": "), F.col("line")))
