"""Take a table of already-flattened edges as a graph stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.operators.social import RELATIONS, endpoint_types

FEED_COLUMNS = ["edge_id", "edge_label", "ts", "edge_count", "src_id", "src_label", "dst_id", "dst_label",
                "remark"]


def feed_reason():
    return (F.when(~F.coalesce(F.col("edge_label").isin(RELATIONS), F.lit(False)), "unknown_relation")
            .when(F.col("ts").isNull(), "missing_time"))


def feed_edges(feed: DataFrame) -> DataFrame:
    """Valid feed rows in canonical form: count defaults to 1, missing labels by relation."""
    src_type, dst_type = endpoint_types(F.col("edge_label"), F.col("remark"))
    return (feed.where(feed_reason().isNull())
            .select("edge_id", "edge_label", "ts",
                    F.coalesce(F.col("edge_count"), F.lit(1)).cast("bigint").alias("edge_count"),
                    "src_id", F.coalesce(F.col("src_label"), src_type).alias("src_label"),
                    "dst_id", F.coalesce(F.col("dst_label"), dst_type).alias("dst_label"), "remark"))


def feed_rejects(feed: DataFrame) -> DataFrame:
    return feed.select(*FEED_COLUMNS, feed_reason().alias("reason")).where(F.col("reason").isNotNull())
