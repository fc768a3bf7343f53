"""Tables kept between steps on the cluster's shared storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from ebbflow.session import checkpoint_root


def _shared_root(spark: SparkSession) -> str:
    """The configured shared folder; a session in one process may do without and gets its own."""
    context = spark.sparkContext
    local = context.master.startswith("local") and not context.master.startswith("local-cluster")
    if local and not spark.conf.get("spark.checkpoint.dir", None) and not context.getCheckpointDir():
        context.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
    return checkpoint_root(spark)


def run_folder(spark: SparkSession, name: str) -> str:
    """A new folder path of its own under the shared checkpoint folder."""
    return f"{_shared_root(spark)}/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to shared storage and read it back, cutting its lineage.

    Later steps then neither recompute it nor depend on the executors that made
    it. Column names may be anything Parquet can hold.
    """
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
