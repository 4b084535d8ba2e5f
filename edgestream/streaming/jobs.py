"""Runnable streaming jobs over folders of log slices.

Each job reads a folder as a file stream (``files_per_trigger`` slices per
micro-batch, oldest first), keeps its progress in ``checkpoint`` and appends results as
published batches at ``out``, beside the rows whose windows are still open.  Rerunning with the same checkpoint resumes
where the last run stopped; slices added meanwhile are picked up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgestream.sources.logs import SOCIAL_LOG_SCHEMA, TRIP_LOG_SCHEMA, stream_log
from edgestream.streaming.decode import social_edge_stream, trip_edge_stream
from edgestream.sinks.batches import publish_batch, read_published
from edgestream.streaming.windows import COUNT_SCHEMA, TRIPLE, WaitingRows, follow_windows, relation_counts

HOUR_MS = 3_600_000


def _count_windows(edges: DataFrame, key: list[str], out: str, checkpoint: str, size_ms: int, slide_ms: int,
                   delay_ms: int) -> DataFrame:
    spark = edges.sparkSession
    rows = edges.select("ts", *dict.fromkeys([*key, *TRIPLE]))
    waiting = WaitingRows(spark, f"{out}/_waiting", rows.schema, size_ms, slide_ms, delay_ms)
    follow_windows(edges.select("log_time", *rows.columns), waiting, checkpoint,
                   lambda closed, batch_id: publish_batch(relation_counts(closed, key), out, batch_id))
    return read_published(spark, out, COUNT_SCHEMA)


def social_window_summary(spark: SparkSession, source: str, out: str, checkpoint: str,
                          size_ms: int = 6 * HOUR_MS, slide_ms: int = 2 * HOUR_MS,
                          delay_ms: int = HOUR_MS, files_per_trigger: int = 1) -> DataFrame:
    """Relation counts per closed window of the social stream (append mode)."""
    edges = social_edge_stream(stream_log(spark, source, SOCIAL_LOG_SCHEMA, files_per_trigger))
    return _count_windows(edges, ["record_id"], out, checkpoint, size_ms, slide_ms, delay_ms)


def trip_window_summary(spark: SparkSession, source: str, out: str, checkpoint: str,
                        size_ms: int = 6 * HOUR_MS, slide_ms: int = 2 * HOUR_MS,
                        delay_ms: int = 72 * HOUR_MS, files_per_trigger: int = 1) -> DataFrame:
    """Trip relation counts per closed window; the delay covers the longest trip.

    Trips are published when they end, so start-time edges arrive behind the
    stop-time edges of the same trip; the five edges of a record are told
    apart by relation when removing repeated deliveries.
    """
    edges = trip_edge_stream(stream_log(spark, source, TRIP_LOG_SCHEMA, files_per_trigger))
    return _count_windows(edges, ["record_id", "edge_label"], out, checkpoint, size_ms, slide_ms, delay_ms)
