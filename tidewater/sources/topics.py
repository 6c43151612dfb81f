"""Topics: records of a message log, consumed and published through Spark's Kafka source and sink.

Jobs work on a DataFrame of messages with the consumer's columns
(``topic``, ``topic_partition``, ``topic_offset``, ``msg_key``, ``msg_value``,
``msg_ts``), whether it comes from a live topic (``read_topic``) or from a
table of recorded messages (``recorded_messages``).  Publishing writes a
``value`` column (and no key) with ``write_topic``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.sources.tables import read_table


def recorded_messages(spark: SparkSession, base_dir: str, topic: str) -> DataFrame:
    """Messages of one topic from the recorded message table."""
    return read_table(spark, base_dir, "topic_records").where(F.col("topic") == topic)


def read_topic(
    spark: SparkSession, servers: str, topic: str, group_id: str | None = None,
    starting_offsets: str = "earliest",
) -> DataFrame:
    """Subscribe to ``topic`` as a stream, with an optional consumer group.

    Needs the Kafka connector on the classpath.  Values are decoded as UTF-8
    text into the same columns as ``recorded_messages``.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if group_id:
        reader = reader.option("kafka.group.id", group_id)
    raw = reader.load()
    return raw.select(
        F.col("topic"), F.col("partition").cast("int").alias("topic_partition"),
        F.col("offset").alias("topic_offset"), F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"), F.col("timestamp").alias("msg_ts"),
    )


def write_topic(messages: DataFrame, servers: str, topic: str, checkpoint: str, value_col: str = "msg_value"):
    """Publish ``value_col`` as keyless messages (a stream query, or a batch write)."""
    out = messages.select(F.col(value_col).cast("string").alias("value"))
    if out.isStreaming:
        return (
            out.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
            .option("topic", topic).option("checkpointLocation", checkpoint).start()
        )
    out.write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save()
    return None


def read_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Lines from a TCP endpoint as a stream (column ``line``); for demos, not fault tolerant."""
    raw = spark.readStream.format("socket").option("host", host).option("port", port).load()
    return raw.select(F.col("value").alias("line"))
