"""Label-level summaries of windowed edges.

Counts are plain ``groupBy`` aggregates: Spark computes partial counts on
each input partition before the shuffle, so a label that holds a third of
all edges costs no more than any other.  The label graph steps (merge,
split, vertex weights) run on these counts, which are tiny next to the
edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.operators.windows import with_fixed_windows

WINDOW_KEY = ["window_start", "window_end"]
TRIPLE = ["src_label", "edge_label", "dst_label"]

# Relation merge rules for display: 'At' edges are reversed, then 'At' and
# 'Author' become one relation.
MERGED_RELATION = "At | Author"
REVERSED_RELATIONS = ["At"]
MERGED_RELATIONS = ["At", "Author"]


def window_edge_summary(edges: DataFrame, size_ms: int, slide_ms: int,
                        count_col: str | None = None, out_col: str = "edge_count") -> DataFrame:
    """Edges per window and label triple; ``count_col`` sums a multiplicity instead."""
    windowed = with_fixed_windows(edges.select("ts", *TRIPLE, *([count_col] if count_col else [])),
                                  size_ms, slide_ms)
    agg = F.sum(count_col) if count_col else F.count(F.lit(1))
    return windowed.groupBy(*WINDOW_KEY, *TRIPLE).agg(agg.cast("bigint").alias(out_col))


def window_vertex_summary(endpoints: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Endpoint occurrences (not distinct vertices) per window and vertex label."""
    windowed = with_fixed_windows(endpoints.select("ts", "vertex_label"), size_ms, slide_ms)
    return windowed.groupBy(*WINDOW_KEY, "vertex_label").agg(F.count(F.lit(1)).alias("occurrences"))


def window_distinct_vertices(endpoints: DataFrame, size_ms: int, slide_ms: int,
                             precision: int = 14) -> DataFrame:
    """HyperLogLog estimate of distinct vertex ids per window and label.

    With ``precision`` 14 the standard error is 0.8%.  Small groups are kept as
    lists of hashes and so are counted exactly.  A sketch takes at most some
    sixteen kilobytes and is merged map-side before the shuffle.
    """
    windowed = with_fixed_windows(endpoints.select("ts", "vertex_label", "vertex_id"), size_ms, slide_ms)
    sketch = F.hll_sketch_agg("vertex_id", precision)
    return (windowed.groupBy(*WINDOW_KEY, "vertex_label")
            .agg(F.hll_sketch_estimate(sketch).cast("double").alias("distinct_vertices")))


def summary_union(edge_summary: DataFrame, vertex_summary: DataFrame) -> DataFrame:
    """Relation counts and vertex counts in one stream, told apart by ``kind``."""
    e = edge_summary.select(F.lit("edge").alias("kind"), *WINDOW_KEY, *TRIPLE,
                            F.lit(None).cast("string").alias("vertex_label"),
                            F.col("edge_count").alias("cnt"))
    v = vertex_summary.select(F.lit("vertex").alias("kind"), *WINDOW_KEY,
                              *[F.lit(None).cast("string").alias(c) for c in TRIPLE],
                              "vertex_label", F.col("occurrences").alias("cnt"))
    return e.unionByName(v)


def summary_edges_only(mixed: DataFrame) -> DataFrame:
    """Keep the relation-count rows of a mixed summary stream."""
    return (mixed.where(F.col("kind") == "edge")
            .select(*WINDOW_KEY, *TRIPLE, F.col("cnt").alias("edge_count")))


def merge_relations(summary: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Reverse 'At', rename 'At' and 'Author' to 'At | Author' and add up counts."""
    keys = list(extra_keys or [])
    rev = F.col("edge_label").isin(REVERSED_RELATIONS)
    renamed = summary.select(
        *WINDOW_KEY, *keys,
        F.when(rev, F.col("dst_label")).otherwise(F.col("src_label")).alias("src_label"),
        F.when(F.col("edge_label").isin(MERGED_RELATIONS), F.lit(MERGED_RELATION))
         .otherwise(F.col("edge_label")).alias("edge_label"),
        F.when(rev, F.col("src_label")).otherwise(F.col("dst_label")).alias("dst_label"),
        "edge_count")
    return renamed.groupBy(*WINDOW_KEY, *keys, *TRIPLE).agg(F.sum("edge_count").cast("bigint").alias("edge_count"))


def split_self_loops(merged: DataFrame) -> DataFrame:
    """Give the source of 'Fans' and of post-to-post 'Mentioned' a twin vertex id."""
    twin = ((F.col("edge_label") == "Fans")
            | ((F.col("edge_label") == "Mentioned") & (F.col("src_label") == "Weibo")))
    return merged.select(
        *[c for c in merged.columns if c not in TRIPLE + ["edge_count"]],
        F.when(F.coalesce(twin, F.lit(False)), F.concat(F.col("src_label"), F.lit("1")))
         .otherwise(F.col("src_label")).alias("src_id"),
        "src_label", "edge_label",
        F.col("dst_label").alias("dst_id"), "dst_label", "edge_count")


def summary_graph(split: DataFrame, extra_keys: list[str] | None = None) -> DataFrame:
    """Vertex weights of the label graph: summed counts of incident edges."""
    keys = list(extra_keys or [])
    ends = split.select(*WINDOW_KEY, *keys, F.inline(F.array(
        F.struct(F.col("src_id").alias("vertex_id"), F.col("src_label").alias("vertex_label"),
                 F.col("edge_count").alias("w")),
        F.struct(F.col("dst_id").alias("vertex_id"), F.col("dst_label").alias("vertex_label"),
                 F.col("edge_count").alias("w")))))
    return (ends.groupBy(*WINDOW_KEY, *keys, "vertex_id", "vertex_label")
            .agg(F.sum("w").cast("bigint").alias("weight")))
