"""Declared-schema readers for the message logs and the flattened edge feed.

Every log is read with an explicit schema: nothing is inferred, so a scan
touches only the columns a plan selects and a schema drift fails loudly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SOCIAL_LOG_SCHEMA = ("record_id BIGINT, log_partition INT, log_offset BIGINT, "
                     "log_time TIMESTAMP, msg_key STRING, value STRING")
TRIP_LOG_SCHEMA = ("record_id BIGINT, log_partition INT, log_offset BIGINT, "
                   "log_time TIMESTAMP, value STRING")
CONTROL_LOG_SCHEMA = "record_id BIGINT, log_time TIMESTAMP, value STRING"
EDGE_FEED_SCHEMA = ("edge_id STRING, edge_label STRING, ts TIMESTAMP, edge_count BIGINT, "
                    "src_id STRING, src_label STRING, dst_id STRING, dst_label STRING, "
                    "remark STRING")

LOG_COLUMNS = ["record_id", "log_partition", "log_offset", "log_time", "value"]


def table_path(root: str, name: str) -> str:
    """Location of table ``name`` (one Parquet dataset) inside folder ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_social_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "social_log"), SOCIAL_LOG_SCHEMA)


def read_trip_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "trip_log"), TRIP_LOG_SCHEMA)


def read_control_log(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "control_log"), CONTROL_LOG_SCHEMA)


def read_edge_feed(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, table_path(root, "edge_feed"), EDGE_FEED_SCHEMA)


def log_records(log: DataFrame) -> DataFrame:
    """A topic as delivered: every message with its position, keys dropped.

    Repeated deliveries and null (tombstone) values are kept; the value stays
    text exactly as delivered.
    """
    return log.select(*LOG_COLUMNS)


def stream_log(spark: SparkSession, folder: str, schema: str,
               files_per_trigger: int | None = 1) -> DataFrame:
    """Stream a folder of Parquet log slices, oldest file first."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def read_kafka(spark: SparkSession, servers: str, topic: str,
               starting_offsets: str = "earliest") -> DataFrame:
    """Stream a Kafka topic in the log layout used by every decoder.

    Message keys are ignored; the value is read as UTF-8 text.  Needs the
    spark-sql-kafka package on the classpath.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting_offsets)
           .load())
    return kafka_records(raw)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Kafka's columns in the log layout; ``record_id`` joins partition and offset, as offsets repeat across partitions."""
    return raw.select(
        F.shiftleft(F.col("partition").cast("bigint"), 48).bitwiseOR(F.col("offset")).alias("record_id"),
        F.col("partition").alias("log_partition"),
        F.col("offset").alias("log_offset"),
        F.col("timestamp").alias("log_time"),
        F.col("value").cast("string").alias("value"),
    )


def kafka_messages(raw: DataFrame) -> DataFrame:
    """Kafka's columns as messages of one or more topics, each known by topic, partition and offset."""
    return raw.select("topic", F.col("partition").alias("log_partition"), F.col("offset").alias("log_offset"),
                      F.col("timestamp").alias("log_time"), F.col("value").cast("string").alias("value"))
