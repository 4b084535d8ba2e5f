"""Ingest and maintenance jobs: clean tables, quarantines, layouts and registries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import control as co
from edgestream.operators import feed as fd
from edgestream.operators import registry as rg
from edgestream.operators import social as so
from edgestream.operators import summary as su
from edgestream.operators import trips as tr
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS
from edgestream.session import source_dir
from edgestream.sinks import publish_table
from edgestream.sinks.tables import current_path, publish_together
from edgestream.sources.logs import read_control_log, read_edge_feed, read_social_log, read_trip_log


def feed_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    feed = read_edge_feed(spark, root)
    publish_table(spark, fd.feed_rejects(feed), "feed_quarantine")
    return publish_table(spark, fd.feed_edges(feed), "feed_edges")


def feed_window_summary_job(spark: SparkSession, root: str) -> DataFrame:
    e = fd.feed_edges(read_edge_feed(spark, root))
    return su.window_edge_summary(e, REPORT_SIZE_MS, REPORT_SLIDE_MS, count_col="edge_count",
                                  out_col="total_count")


def control_ingest_job(spark: SparkSession, root: str) -> DataFrame:
    """Rebuild the whole settings timeline (a late message can shorten earlier ranges)."""
    log = read_control_log(spark, root)
    publish_table(spark, co.control_rejects(log), "control_quarantine")
    return publish_table(spark, co.control_normalize(log), "control_settings")


def edges_by_label_layout_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish social edges partitioned by relation; a read of one relation prunes to its folder.

    Relations with many edges are written by several tasks.
    """
    edges = so.social_edges(read_social_log(spark, root))
    back = publish_table(spark, edges.hint("rebalance", "edge_label"), "edges_by_label", partition_by=["edge_label"])
    return back.select(*so.EDGE_COLUMNS)


def _outcomes(parsed: DataFrame, source: str) -> DataFrame:
    """Per outcome: distinct records and deliveries (repeats included)."""
    outcome = F.coalesce(F.col("reason"), F.lit("ok")).alias("outcome")
    per_record = parsed.groupBy("record_id", outcome).agg(F.count(F.lit(1)).alias("n"))
    return (per_record.groupBy("outcome")
            .agg(F.count(F.lit(1)).alias("records"), F.sum("n").cast("bigint").alias("deliveries"))
            .select(F.lit(source).alias("source"), "outcome", "records", "deliveries"))


def ingest_quality_report_job(spark: SparkSession, root: str) -> DataFrame:
    return (_outcomes(so.parse_social(read_social_log(spark, root)), "social")
            .unionByName(_outcomes(tr.parse_trips(read_trip_log(spark, root)), "trip"))
            .unionByName(_outcomes(co.parse_control(read_control_log(spark, root)), "control")))


def _merged(spark: SparkSession, root: str, name: str, occurrences: DataFrame, merge: Callable) -> DataFrame:
    """Merge ``occurrences`` into the registry kept for the log in ``root``; return the new registry.

    The registry and the keys merged so far are stored as one version.
    """
    folder = source_dir(spark, name, root)
    stored = current_path(spark, name, folder)
    old = [spark.read.parquet(f"{stored}/{part}") if stored else None for part in ("registry", "merged")]
    registry, merged = merge(*old, occurrences.checkpoint())
    return publish_together(spark, {"registry": registry, "merged": merged}, folder)["registry"]


def vertex_registry_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the social log's vertices into the stored registry; records merged before add nothing."""
    vertices = so.social_vertices(read_social_log(spark, root), with_edge=True)
    return rg.vertex_table(_merged(spark, root, "vertex_registry", vertices, rg.merge_vertices))


def edge_registry_merge_job(spark: SparkSession, root: str) -> DataFrame:
    """Upsert the social log's edges into the stored registry; records merged before add nothing."""
    edges = so.social_edges(read_social_log(spark, root))
    return rg.edge_table(_merged(spark, root, "edge_registry", edges, rg.merge_edges))


def reply_thread_roots_job(spark: SparkSession, root: str) -> DataFrame:
    from edgestream.operators.threads import thread_roots
    return thread_roots(so.social_edges(read_social_log(spark, root)))


def stream_late_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Edge-window pairs (30 s windows, 10 s slide, no delay) an hourly replay drops as late."""
    from edgestream.streaming.analysis import late_edge_windows
    return late_edge_windows(read_social_log(spark, root), 30_000, 10_000, 0)


def stream_watermark_job(spark: SparkSession, root: str) -> DataFrame:
    from edgestream.streaming.analysis import watermark_progress
    return watermark_progress(read_social_log(spark, root))
