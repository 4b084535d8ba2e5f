"""Reports for people who watch and run the graph streams: users, tags, stations, delays and changes."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import interactions as ia
from edgestream.operators import social as so
from edgestream.operators import trips as tr
from edgestream.operators.bikes import relocations
from edgestream.operators.changes import snapshot_changes
from edgestream.operators.communities import communities
from edgestream.operators.custom import filter_results
from edgestream.operators.demand import demand_forecast
from edgestream.operators.follows import follow_suggestions
from edgestream.operators.reach import post_reach
from edgestream.operators.stations import station_balance
from edgestream.operators.subgraph import passes_raw_filters
from edgestream.operators.throughput import throughput_report
from edgestream.operators.trends import trending_tags
from edgestream.plans.control import last_ms, settings
from edgestream.plans.snapshots import report_spans
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS, edges, summary_union_job
from edgestream.sinks import current_table, publish_table
from edgestream.sources.logs import read_social_log, read_trip_log

#: The day whose departures are forecast unless a caller names another.
FORECAST_DAY = datetime.date(2026, 3, 8)


def user_interactions_job(spark: SparkSession, root: str) -> DataFrame:
    """Follows, mentions, replies and shares between users, counted per pair and relation."""
    return ia.user_interactions(edges(spark, root, ia.INPUT).checkpoint())


def user_influence_job(spark: SparkSession, root: str) -> DataFrame:
    """Each user's influence: attention from influential users counts more."""
    pairs = user_interactions_job(spark, root).where("from_user <> to_user")
    return ia.influence(pairs.groupBy("from_user", "to_user").agg(F.sum("interactions").alias("weight")).checkpoint())


def user_communities_job(spark: SparkSession, root: str) -> DataFrame:
    """Communities whose members interact mostly with each other."""
    return communities(user_interactions_job(spark, root).withColumnRenamed("interactions", "weight"))


def follow_suggestions_job(spark: SparkSession, root: str) -> DataFrame:
    """Up to ten accounts that each user may want to follow, since those they follow do."""
    return follow_suggestions(edges(spark, root, ["edge_label", "src_id", "dst_id"]))


def post_reach_job(spark: SparkSession, root: str) -> DataFrame:
    """How far each post travels by replies and mentions, and how many people take part."""
    return post_reach(edges(spark, root, ia.INPUT).checkpoint())


def trending_tags_job(spark: SparkSession, root: str) -> DataFrame:
    """The ten most used tags of each window, for a board of current topics."""
    uses = so.valid_records(read_social_log(spark, root), [
        "record_id", "ts", "edge_label", F.col("src_id").alias("post"), F.col("dst_id").alias("tag_id"), F.col("dst.name").alias("name")])
    return trending_tags(uses.where("edge_label = 'BelongTo'").drop("edge_label"), REPORT_SIZE_MS, REPORT_SLIDE_MS)


def throughput_latency_report_job(spark: SparkSession, root: str) -> DataFrame:
    """How much arrives per hour in both logs and how late, to size the system and choose stream delays."""
    social, trips = read_social_log(spark, root), read_trip_log(spark, root)
    # A trip's five edges: three date from its end, two from its start.
    of_trip = F.array("stop_ts", "stop_ts", "stop_ts", "start_ts", "start_ts")
    return throughput_report(social, so.parse_social(social), F.array("ts"), "social").unionByName(
        throughput_report(trips, tr.parse_trips(trips), of_trip, "trip"))


def station_balance_job(spark: SparkSession, root: str) -> DataFrame:
    """Every station's hourly balance of bikes, to plan where bikes must be moved."""
    return station_balance(tr.valid_trips(read_trip_log(spark, root), tr.TRIP_COLUMNS))


def bike_relocations_job(spark: SparkSession, root: str) -> DataFrame:
    """Every move of a bike between two trips, to see where vans take bikes away and bring them."""
    return relocations(tr.valid_trips(read_trip_log(spark, root), [
        "record_id", "bike_id", "start_ts", "stop_ts", "start_station_id", "end_station_id"]))


def station_demand_forecast_job(spark: SparkSession, root: str, day: datetime.date = FORECAST_DAY) -> DataFrame:
    """How many bikes will leave each station in every hour of ``day``, beside how many did."""
    return demand_forecast(tr.valid_trips(read_trip_log(spark, root), ["record_id", "start_station_id", "start_ts"]), day)


def snapshot_changes_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish what changed from window to window, in a folder per window, and return it.

    Subscribers who apply the changes in order hold the whole snapshot at every window.
    """
    found = snapshot_changes(report_spans(edges(spark, root)), REPORT_SIZE_MS, REPORT_SLIDE_MS)
    by_window = found.withColumn("starts_ms", F.unix_millis("window_start")).hint("rebalance", "starts_ms")
    return publish_table(spark, by_window, "snapshot_changes", partition_by=["starts_ms"]).select(*found.columns)


def relation_passes(row: Column, setting: Column) -> Column:
    """Keep relation counts whose labels occur in the raw filter texts of the setting."""
    return (row["kind"] == "edge") & passes_raw_filters(row, setting["vertex_label"], setting["edge_label_filter"])


def custom_window_filter_job(spark: SparkSession, root: str) -> DataFrame:
    """A user's predicate over window results and the setting at their close, and a user's sink for what it keeps."""
    def store(kept: DataFrame) -> None:
        rows = kept.select("window_start", "window_end", "src_label", "edge_label", "dst_label", F.col("cnt").alias("edge_count"),
                           F.col("setting.seq").alias("seq"))
        publish_table(spark, rows, "kept_window_results")

    filter_results(summary_union_job(spark, root), settings(spark, root), last_ms(), relation_passes, store)
    return current_table(spark, "kept_window_results")
