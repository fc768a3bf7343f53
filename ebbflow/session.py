"""Session settings shared by every job."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

#: Settings every job relies on: UTC times and adaptive query execution, so
#: shuffle partitions are coalesced and skewed partitions split at run time.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(app_name: str = "ebbflow", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the job defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Log times are parsed and formatted as UTC wall-clock text, and Spark binds
    the zone when an expression is analysed, so jobs call this before they build
    their plan.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and lineage cuts.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder) so a
    cluster's configured shared storage is used. Only a session that runs in one
    process may do without and gets a folder of its own.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
            master = spark.sparkContext.master
            if not root and master.startswith("local") and not master.startswith("local-cluster"):
                spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="checkpoints-"))
                root = spark.sparkContext.getCheckpointDir()
        except (AttributeError, NotImplementedError):  # no local context (Spark Connect)
            root = None
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at shared storage")
    return root.rstrip("/")


def parallelism(spark: SparkSession) -> int:
    """Cores available to the session, or the shuffle partition count without a local context."""
    try:
        return int(spark.sparkContext.defaultParallelism)
    except (AttributeError, NotImplementedError):  # no local context (Spark Connect)
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
