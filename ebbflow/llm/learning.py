"""Which labelled rows a model may learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """Whether a document is kept for testing: a third of all, chosen by its id."""
    doc_id = F.col(doc_id) if isinstance(doc_id, str) else doc_id
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_rows(labelled: DataFrame, most: int) -> DataFrame:
    """At most ``most`` rows of ``labelled`` that aren't held out, one for each doc_id.

    They are chosen by a hash of doc_id. The ids are chosen alone and then sent to the rows, so that
    only the chosen rows are moved, however long their texts are. Rows without doc_id are left out.
    """
    ids = (labelled.select("doc_id").where(~held_out() & F.col("doc_id").isNotNull())
                   .orderBy(F.xxhash64("doc_id"), "doc_id").limit(most).distinct())
    return rows_of(labelled, ids)


def rows_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """One row of ``docs`` for each row of ``ids`` (doc_id and other columns), which must be few."""
    return docs.join(F.broadcast(ids), "doc_id").dropDuplicates(["doc_id"])
