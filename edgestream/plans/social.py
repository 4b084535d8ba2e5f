"""Jobs over the social log: decoding, endpoints and fixed-window summaries.

Each job takes ``(spark, root)`` where ``root`` is the folder holding the
Parquet tables, and returns a DataFrame without collecting it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from edgestream.operators import social as so
from edgestream.operators import summary as su
from edgestream.operators.windows import HOUR_MS, with_fixed_windows
from edgestream.sources.logs import log_records, read_social_log

# Report windows of the summary jobs: 6 hours sliding by 2 hours.
REPORT_SIZE_MS = 6 * HOUR_MS
REPORT_SLIDE_MS = 2 * HOUR_MS
# The default control setting: 30-second windows sliding by 10 seconds.
DEFAULT_SIZE_MS = 30_000
DEFAULT_SLIDE_MS = 10_000


def edges(spark: SparkSession, root: str, columns: list[str] | None = None) -> DataFrame:
    """Distinct valid social edges; ``columns`` narrows the rows before deduplication.

    Every edge column depends on ``record_id`` alone, so deduplicating the
    narrow projection (which keeps ``record_id``) gives the same rows and
    shuffles only what the caller needs.
    """
    log = read_social_log(spark, root)
    if columns is None:
        return so.social_edges(log)
    return so.valid_records(log, ["record_id"] + [c for c in columns if c != "record_id"])


def log_records_job(spark: SparkSession, root: str) -> DataFrame:
    return log_records(read_social_log(spark, root))


def social_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return edges(spark, root)


def social_rejects_job(spark: SparkSession, root: str) -> DataFrame:
    return so.social_rejects(read_social_log(spark, root))


def social_endpoint_types_job(spark: SparkSession, root: str) -> DataFrame:
    return so.social_endpoint_types(read_social_log(spark, root))


def social_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    return so.social_vertices(read_social_log(spark, root))


def flat_edges_job(spark: SparkSession, root: str) -> DataFrame:
    return so.flat_edges(edges(spark, root))


def edge_endpoints_job(spark: SparkSession, root: str) -> DataFrame:
    return so.edge_endpoints(edges(spark, root))


def filter_vertex_labels_job(spark: SparkSession, root: str) -> DataFrame:
    from edgestream.operators.subgraph import filter_vertex_labels
    kept = filter_vertex_labels(edges(spark, root), ["Tag", "Comment"])
    return kept.select("record_id", "edge_label", "src_label", "dst_label")


def filter_edge_labels_job(spark: SparkSession, root: str) -> DataFrame:
    from edgestream.operators.subgraph import filter_edge_labels
    kept = filter_edge_labels(edges(spark, root), ["At", "Author", "Fans"])
    return kept.select("record_id", "edge_label", "src_label", "dst_label")


def window_edge_summary_job(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root, ["ts", "src_label", "edge_label", "dst_label"])
    return su.window_edge_summary(e, REPORT_SIZE_MS, REPORT_SLIDE_MS)


def window_vertex_summary_job(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root, ["edge_id", "ts", "src_id", "src_label", "dst_id", "dst_label"])
    return su.window_vertex_summary(so.edge_endpoints(e), REPORT_SIZE_MS, REPORT_SLIDE_MS)


def window_distinct_vertices_approx_job(spark: SparkSession, root: str) -> DataFrame:
    return su.window_distinct_vertices(so.edge_endpoints(edges(spark, root)),
                                       REPORT_SIZE_MS, REPORT_SLIDE_MS)


def summary_union_job(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root)
    return su.summary_union(su.window_edge_summary(e, REPORT_SIZE_MS, REPORT_SLIDE_MS),
                            su.window_vertex_summary(so.edge_endpoints(e), REPORT_SIZE_MS, REPORT_SLIDE_MS))


def summary_edges_only_job(spark: SparkSession, root: str) -> DataFrame:
    return su.summary_edges_only(summary_union_job(spark, root))


def merge_relations_job(spark: SparkSession, root: str) -> DataFrame:
    return su.merge_relations(window_edge_summary_job(spark, root))


def split_self_loops_job(spark: SparkSession, root: str) -> DataFrame:
    return su.split_self_loops(merge_relations_job(spark, root))


def summary_graph_job(spark: SparkSession, root: str) -> DataFrame:
    return su.summary_graph(split_self_loops_job(spark, root))


def sliding_window_edges_job(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root).select("record_id", "edge_id", "ts")
    return with_fixed_windows(e, DEFAULT_SIZE_MS, DEFAULT_SLIDE_MS)
