"""One edge table from several topics, each message known by topic, partition and offset.

Offsets recur across partitions and topics, so only all three together name a
message.  The topics are read as one stream with one checkpoint, which holds how
far each has been read: a stopped job goes on from there.  Repeated deliveries
keep their offset and are removed by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import social as so
from edgestream.operators import trips as tr
from edgestream.sinks.batches import publish_batch, read_published
from edgestream.streaming.windows import stream_settings

POSITION = ["topic", "log_partition", "log_offset"]
POSITION_SCHEMA = "topic STRING, log_partition INT, log_offset BIGINT"
EDGE_SCHEMA = (f"{POSITION_SCHEMA}, edge_label STRING, edge_id STRING, ts TIMESTAMP, edge_count BIGINT, "
               "src_id STRING, src_label STRING, dst_id STRING, dst_label STRING")
QUARANTINE_SCHEMA = f"{POSITION_SCHEMA}, log_time TIMESTAMP, reason STRING, value STRING"
MESSAGE_SCHEMA = f"{POSITION_SCHEMA}, log_time TIMESTAMP, value STRING"
EDGE = ["edge_label", "edge_id", "ts", "edge_count", "src_id", "src_label", "dst_id", "dst_label"]


def _social(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = so.parse_social(messages)
    return parsed.where(F.col("reason").isNull()), parsed


def _trips(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    parsed = tr.parse_trips(messages)
    # A tombstone has no text to find fields in.
    parsed = parsed.withColumn("reason", F.when(F.col("value").isNull(), "null_value").otherwise(F.col("reason")))
    return tr.trip_edges(parsed.where(F.col("reason").isNull())), parsed


#: What turns each topic's messages into edges and into parsed rows with a reason where they fail.
DECODERS = {"social": _social, "trip": _trips}


def decode_messages(messages: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edges and quarantine rows of distinct ``messages`` (``topic, log_partition, log_offset, log_time, value``).

    Ids that a decoder makes up depend on the message's position alone.  A
    message of a topic without decoder is quarantined.
    """
    rows = messages.select(F.struct(*POSITION).alias("record_id"), "log_time", "value")
    other = rows.where(~F.col("record_id.topic").isin(*DECODERS)).withColumn("reason", F.lit("unknown_topic"))
    edges, failed = None, other.select("record_id.*", "log_time", "reason", "value")
    for topic, decode in DECODERS.items():
        good, parsed = decode(rows.where(F.col("record_id.topic") == topic))
        good = good.select("record_id.*", *EDGE)
        edges = good if edges is None else edges.unionByName(good)
        failed = failed.unionByName(parsed.where(F.col("reason").isNotNull()).select("record_id.*", "log_time", "reason", "value"))
    return edges, failed


def ingest_topics(messages: DataFrame, tables: str, checkpoint: str, state_partitions: int | None = None) -> DataFrame:
    """Write the stream ``messages`` into ``tables/edges`` and ``tables/quarantine``; return the edges.

    Everything available now is read.  A micro-batch that runs again after a
    stop skips what it had published.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            edges, failed = decode_messages(batch)
            publish_batch(edges, f"{tables}/edges", batch_id)
            publish_batch(failed, f"{tables}/quarantine", batch_id)
        finally:
            batch.unpersist()

    spark = messages.sparkSession
    with stream_settings(spark, state_partitions):
        query = (messages.dropDuplicates(POSITION).writeStream.foreachBatch(publish)
                 .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
        query.awaitTermination()
    return read_published(spark, f"{tables}/edges", EDGE_SCHEMA)


def quarantined_messages(spark: SparkSession, tables: str) -> DataFrame:
    return read_published(spark, f"{tables}/quarantine", QUARANTINE_SCHEMA)
