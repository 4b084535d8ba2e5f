"""Apply control messages to a running social stream without restarting it.

Every micro-batch re-reads the control log.  A row is stamped with the
settings timeline built from the messages that had arrived when its arrival
hour ended -- so a message arriving later never restates rows already
processed -- then filtered by that setting's exact label lists and copied
into the windows of its size and slide.  Windows of earlier settings keep
their own keys and simply continue.

Each micro-batch publishes its partial counts atomically under its batch id
(a retried batch is skipped), and the result is the sum of all published
partial counts.  Repeated deliveries are removed before the batch logic by
a streaming ``dropDuplicates`` on the record id.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import control as co
from edgestream.operators import social as so
from edgestream.operators.subgraph import exact_checks
from edgestream.operators.windows import with_dynamic_windows
from edgestream.sinks.batches import read_published
from edgestream.sources.logs import SOCIAL_LOG_SCHEMA, stream_log
from edgestream.streaming.windows import run_to_batches

MAX_BROADCAST_ROWS = 50_000
KEY = ["window_start", "window_end", "version", "src_label", "edge_label", "dst_label"]
PARTIAL_SCHEMA = ("window_start TIMESTAMP, window_end TIMESTAMP, version STRING, src_label STRING, "
                  "edge_label STRING, dst_label STRING, kept_edges BIGINT")


def _small(df: DataFrame) -> DataFrame:
    """Broadcast ``df`` only when its row count is within the broadcast bound."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def _epoch_timelines(control_log: DataFrame, hours: DataFrame) -> tuple[DataFrame, DataFrame]:
    """For each arrival hour, the settings timeline of the messages known at its end.

    An epoch is the arrival time of the newest known message; every message
    arrived by then belongs to it.  All epochs' timelines come from one plan
    over (epoch, message) pairs: at most (hours in the micro-batch) x
    (messages + 1) rows.  Each side is broadcast only after its size is checked.
    """
    ends = hours.select("batch_hour", (F.col("batch_hour") + F.expr("INTERVAL 1 HOUR")).alias("hour_end"))
    arrivals = control_log.select(F.col("log_time").alias("arrived")).distinct()
    known = (ends.join(_small(arrivals), F.col("arrived") < F.col("hour_end"), "left")
             .groupBy("batch_hour").agg(F.max("arrived").alias("epoch")))
    epochs = known.select("epoch").where(F.col("epoch").isNotNull()).distinct()
    members = control_log.join(_small(epochs), F.col("log_time") <= F.col("epoch"))
    timelines = co.settings_timeline(members, by="epoch").select("epoch", *co.SETTINGS_COLUMNS)
    none_known = co.settings_timeline(control_log.where(F.lit(False))).select(
        F.lit(None).cast("timestamp").alias("epoch"), *co.SETTINGS_COLUMNS)
    return known, timelines.unionByName(none_known)


def process_batch(edges: DataFrame, control_log: DataFrame) -> DataFrame:
    """Partial kept-edge counts of one micro-batch of decoded edges (with ``batch_hour``)."""
    hours = edges.select("batch_hour").distinct()
    known, timelines = _epoch_timelines(control_log, hours)
    e = edges.join(_small(known), "batch_hour")
    key = F.coalesce(F.col("epoch"), F.lit("1970-01-01").cast("timestamp"))
    e = e.withColumn("_ek", key)
    t = timelines.withColumn("_tk", F.coalesce(F.col("epoch"), F.lit("1970-01-01").cast("timestamp"))).drop("epoch")
    cond = ((F.col("_ek") == F.col("_tk"))
            & (F.col("valid_from").isNull() | (F.col("valid_from") <= F.col("ts")))
            & (F.col("valid_to").isNull() | (F.col("ts") < F.col("valid_to"))))
    stamped = e.join(_small(t), cond)
    v_ok, e_ok = exact_checks()
    kept = stamped.where(v_ok & e_ok)
    windowed = with_dynamic_windows(kept, "size_ms", "slide_ms")
    return windowed.groupBy(*KEY).agg(F.count(F.lit(1)).alias("kept_edges"))


def live_reconfigure_stream(spark: SparkSession, source: str, read_control: Callable[[], DataFrame], out: str,
                            checkpoint: str, files_per_trigger: int | None = None,
                            state_partitions: int | None = None) -> DataFrame:
    """Kept edges per window, setting and label triple.

    ``read_control`` is called for every micro-batch, so it sees control files
    that arrive while the stream runs.
    """
    log = stream_log(spark, source, SOCIAL_LOG_SCHEMA, files_per_trigger)
    parsed = so.parse_social(log).where(F.col("reason").isNull())
    edges = (parsed.select(*so.EDGE_COLUMNS, F.date_trunc("hour", "log_time").alias("batch_hour"))
             .dropDuplicates(["record_id"]))
    run_to_batches(edges, lambda batch: process_batch(batch, read_control()), out, checkpoint, state_partitions)
    return (read_published(spark, out, PARTIAL_SCHEMA)
            .groupBy(*KEY).agg(F.sum("kept_edges").cast("bigint").alias("kept_edges")))
