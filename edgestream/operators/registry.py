"""Idempotent upserts of per-slice graph data into keyed vertex and edge tables.

A registry is maintained with a log of merged occurrence keys: a slice is
first anti-joined against that log, so re-merging a slice (or an
overlapping one) adds nothing.  Only the new occurrences are aggregated and
combined with the existing rows by key.  Attributes use a latest-wins
order, first/last seen use min/max and counts add up -- all associative, so
any split or order of slices gives the table of one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VERTEX_KEY = ["vertex_label", "vertex_id"]
VERTEX_ATTRS = ["vertex_type", "name", "city", "age", "gender", "agent", "des"]
EDGE_ATTRS = ["record_id", "ts", "edge_label", "remark", "src_id", "src_label", "dst_id", "dst_label"]


def _fresh(slice_df: DataFrame, seen: DataFrame | None, occ_key: list[str]) -> DataFrame:
    new = slice_df.dropDuplicates(occ_key)
    return new if seen is None else new.join(seen, occ_key, "left_anti")


def merge_vertices(registry: DataFrame | None, seen: DataFrame | None,
                   slice_vertices: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a slice of endpoint occurrences; returns (registry, merged occurrence keys)."""
    occ_key = ["record_id", "role"]
    new = _fresh(slice_vertices, seen, occ_key)
    order = F.struct("ts", "edge_id", F.when(F.col("role") == "target", 1).otherwise(0).alias("r"), "record_id")
    upd = new.groupBy(*VERTEX_KEY).agg(
        F.max_by(F.struct(*VERTEX_ATTRS), order).alias("_a"), F.max(order).alias("_o"),
        F.min("ts").alias("first_seen"), F.max("ts").alias("last_seen"),
        F.count(F.lit(1)).alias("occurrences"))
    if registry is not None:
        upd = upd.unionByName(registry).groupBy(*VERTEX_KEY).agg(
            F.max_by("_a", "_o").alias("_a"), F.max("_o").alias("_o"),
            F.min("first_seen").alias("first_seen"), F.max("last_seen").alias("last_seen"),
            F.sum("occurrences").cast("bigint").alias("occurrences"))
    keys = new.select(*occ_key)
    seen = keys if seen is None else seen.unionByName(keys)
    return upd, seen


def vertex_table(registry: DataFrame) -> DataFrame:
    return registry.select(*VERTEX_KEY, "_a.*", "first_seen", "last_seen", "occurrences")


def merge_edges(registry: DataFrame | None, seen: DataFrame | None,
                slice_edges: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Upsert a slice of edges keyed by edge id (latest by ts, then record_id)."""
    occ_key = ["record_id"]
    new = _fresh(slice_edges, seen, occ_key)
    order = F.struct("ts", "record_id")
    upd = new.groupBy("edge_id").agg(
        F.max_by(F.struct(*EDGE_ATTRS), order).alias("_a"), F.max(order).alias("_o"),
        F.count(F.lit(1)).alias("versions"), F.min("ts").alias("first_ts"))
    if registry is not None:
        upd = upd.unionByName(registry).groupBy("edge_id").agg(
            F.max_by("_a", "_o").alias("_a"), F.max("_o").alias("_o"),
            F.sum("versions").cast("bigint").alias("versions"), F.min("first_ts").alias("first_ts"))
    keys = new.select(*occ_key)
    seen = keys if seen is None else seen.unionByName(keys)
    return upd, seen


def edge_table(registry: DataFrame) -> DataFrame:
    return registry.select("edge_id", "_a.*", "versions", "first_ts")
