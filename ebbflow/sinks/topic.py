"""Publishing log lines to a message topic without a key."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(df: DataFrame, servers: str, topic: str, value: str = "value",
            checkpoint: str | None = None):
    """Send each ``value`` as one message with no key; batch or stream.

    Needs the Kafka connector on the classpath.
    """
    out = df.selectExpr(f"CAST({value} AS STRING) AS value")
    if df.isStreaming:
        return (out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
                .option("topic", topic).option("checkpointLocation", checkpoint).start())
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None
