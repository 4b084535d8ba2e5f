"""Jobs over the trip log: tokenising, validation, the five-edge trip graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import summary as su
from edgestream.operators import trips as tr
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS
from edgestream.sources.logs import read_trip_log


def valid(spark: SparkSession, root: str) -> DataFrame:
    return tr.valid_trips(read_trip_log(spark, root), tr.TRIP_COLUMNS)


def edges(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_edges(valid(spark, root))


def trip_records_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_records(read_trip_log(spark, root))


def trip_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return edges(spark, root)


def trip_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_vertices(valid(spark, root))


def trip_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_rejects(read_trip_log(spark, root))


def trip_timestamps_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_timestamps(trip_records_job(spark, root))


def rider_gender_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_gender(trip_records_job(spark, root))


def trip_ids_job(spark: SparkSession, root: str) -> DataFrame:
    return tr.trip_ids(valid(spark, root).select("record_id"))


def vertex_stream_job(spark: SparkSession, root: str) -> DataFrame:
    """Source and target endpoints of every trip edge (a bag union)."""
    e = edges(spark, root)
    return e.select(F.inline(F.array(
        F.struct("record_id", "edge_label", F.lit("source").alias("role"),
                 F.col("src_id").alias("vertex_id"), F.col("src_label").alias("vertex_label"), "ts"),
        F.struct("record_id", "edge_label", F.lit("target").alias("role"),
                 F.col("dst_id").alias("vertex_id"), F.col("dst_label").alias("vertex_label"), "ts"))))


def trip_window_summary_job(spark: SparkSession, root: str) -> DataFrame:
    return su.window_edge_summary(edges(spark, root), REPORT_SIZE_MS, REPORT_SLIDE_MS)
