"""Jobs over the control log and over social edges stamped with its settings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import control as co
from edgestream.operators import social as so
from edgestream.operators import summary as su
from edgestream.operators.asof import stamp
from edgestream.operators.subgraph import exact_checks, substring_checks
from edgestream.operators.windows import with_dynamic_windows
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS, edges
from edgestream.sources.logs import read_control_log



def last_ms(window_end: str = "window_end"):
    """The last millisecond of a window: its end minus 1 ms."""
    return F.timestamp_millis(F.unix_millis(F.col(window_end)) - 1)


def settings(spark: SparkSession, root: str) -> DataFrame:
    return co.settings_timeline(read_control_log(spark, root))


def control_normalize_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_normalize(read_control_log(spark, root))


def control_durations_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_durations(read_control_log(spark, root))


def control_label_lists_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_label_lists(read_control_log(spark, root))


def control_version_job(spark: SparkSession, root: str) -> DataFrame:
    return settings(spark, root).select("seq", "version")


def control_json_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_json(settings(spark, root))


def control_latest_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_latest(settings(spark, root))


def control_changes_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_changes(settings(spark, root))


def control_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return co.control_rejects(read_control_log(spark, root))


def stamped_edges(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Social edges with the setting in force at their event time."""
    return stamp(edges(spark, root), settings(spark, root), F.col("ts"), columns)


def control_asof_edge_job(spark: SparkSession, root: str) -> DataFrame:
    return stamped_edges(spark, root, ["version"]).select("record_id", "ts", "seq", "version")


def control_asof_window_job(spark: SparkSession, root: str) -> DataFrame:
    summary = su.window_edge_summary(edges(spark, root), REPORT_SIZE_MS, REPORT_SLIDE_MS)
    return stamp(summary, settings(spark, root), last_ms(), ["version"])


def kept_by_exact_filters(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Stamped edges that pass the exact label filters of their setting."""
    s = stamped_edges(spark, root, ["vertex_labels", "edge_labels"] + columns)
    v_ok, e_ok = exact_checks()
    return s.where(v_ok & e_ok)


def subgraph_job(spark: SparkSession, root: str) -> DataFrame:
    return kept_by_exact_filters(spark, root, []).select(
        "record_id", "seq", "edge_label", "src_label", "dst_label")


def subgraph_substring_job(spark: SparkSession, root: str) -> DataFrame:
    s = stamped_edges(spark, root, ["vertex_label", "edge_label_filter"])
    v_ok, e_ok = substring_checks()
    return s.where(v_ok & e_ok).select("record_id", "seq", "edge_label", "src_label", "dst_label")


def excluded_edges_job(spark: SparkSession, root: str) -> DataFrame:
    s = stamped_edges(spark, root, ["vertex_labels", "edge_labels"])
    v_ok, e_ok = exact_checks()
    return (s.select("record_id", "seq", (~v_ok).alias("vertex_fail"), (~e_ok).alias("edge_fail"))
            .where(F.col("vertex_fail") | F.col("edge_fail")))


def label_projection(df: DataFrame) -> DataFrame:
    """Summary mode replaces ids by labels; detail mode passes edges through."""
    g = F.coalesce(F.col("with_grouping"), F.lit(False))
    return df.withColumns({
        "edge_id": F.when(g, F.col("edge_label")).otherwise(F.col("edge_id")),
        "src_id": F.when(g, F.col("src_label")).otherwise(F.col("src_id")),
        "dst_id": F.when(g, F.col("dst_label")).otherwise(F.col("dst_id")),
        "remark": F.when(g, F.lit(None).cast("string")).otherwise(F.col("remark")),
        "edge_count": F.lit(1).cast("bigint"),
    })


def label_projection_job(spark: SparkSession, root: str) -> DataFrame:
    s = stamped_edges(spark, root, ["with_grouping"])
    return label_projection(s).select(
        "record_id", "seq", "with_grouping", "edge_id", "edge_label", "src_id", "src_label",
        "dst_id", "dst_label", "remark", "ts", "edge_count")


def dynamic_window_edges_job(spark: SparkSession, root: str) -> DataFrame:
    s = stamped_edges(spark, root, ["size_ms", "slide_ms"]).select("record_id", "ts", "seq", "size_ms", "slide_ms")
    return with_dynamic_windows(s, "size_ms", "slide_ms").select("record_id", "seq", "window_start", "window_end")


def windowed_kept_edges(spark: SparkSession, root: str) -> DataFrame:
    """Kept edges copied into every window of their own setting (before projection)."""
    kept = kept_by_exact_filters(spark, root, ["size_ms", "slide_ms", "version", "with_grouping"])
    return with_dynamic_windows(kept, "size_ms", "slide_ms")


def controlled_window_summary_job(spark: SparkSession, root: str) -> DataFrame:
    w = windowed_kept_edges(spark, root)
    return (w.groupBy("window_start", "window_end", "version", "src_label", "edge_label", "dst_label")
            .agg(F.count(F.lit(1)).alias("kept_edges")))
