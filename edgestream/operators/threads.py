"""Reply threads: the root post of every comment, by pointer doubling.

Each comment points to the target of its latest reply edge.  Following
pointers one hop per step would need as many joins as the longest thread;
doubling composes each pointer with the pointer it reaches, so after k
rounds every comment has looked 2^k hops ahead and ``log2(#comments) + 1``
rounds settle every chain; the work ends as soon as no comment moves.  A comment
still unresolved then sits on a cycle.  Each round is one self-join on the comment id, checkpointed to cut
lineage.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.session import work_dir


def latest_parents(edges: DataFrame) -> DataFrame:
    """Parent of each replying comment: target of its latest ReplyOf edge by (ts, record_id)."""
    replies = edges.where((F.col("edge_label") == "ReplyOf") & (F.col("src_label") == "Comment"))
    best = F.max_by(F.struct("dst_id", "dst_label"), F.struct("ts", "record_id"))
    return (replies.groupBy(F.col("src_id").alias("comment_id")).agg(best.alias("p"))
            .select("comment_id", F.col("p.dst_id").alias("parent_id"), F.col("p.dst_label").alias("parent_label")))


def thread_roots(edges: DataFrame) -> DataFrame:
    parents = latest_parents(edges)
    spark = edges.sparkSession
    n = parents.count()
    rounds = max(1, math.ceil(math.log2(max(n, 2))) + 1)
    work_dir(spark)
    # state: the node reached, its label, hops so far; ``open`` while it is a comment with a parent.
    state = parents.select("comment_id", F.col("parent_id").alias("node"), F.col("parent_label").alias("label"),
                           F.lit(1).cast("bigint").alias("hops"))
    for _ in range(rounds):
        ahead = state.select(F.col("comment_id").alias("node"), F.col("node").alias("n2"),
                             F.col("label").alias("l2"), F.col("hops").alias("h2"))
        moving = F.col("label") == "Comment"
        joined = state.join(ahead, "node", "left")
        state = joined.select(
            "comment_id",
            F.when(moving & F.col("n2").isNotNull(), F.col("n2")).otherwise(F.col("node")).alias("node"),
            F.when(moving & F.col("n2").isNotNull(), F.col("l2")).otherwise(F.col("label")).alias("label"),
            F.when(moving & F.col("n2").isNotNull(), F.col("hops") + F.col("h2")).otherwise(F.col("hops")).alias("hops"),
            (moving & F.col("n2").isNotNull()).alias("moved")).checkpoint()
        if state.where("moved").isEmpty():
            break
    resolved = state.where(F.col("label") == "Weibo")
    return (parents.join(resolved, "comment_id", "left")
            .select("comment_id", "parent_id", "parent_label",
                    F.col("node").alias("root_id"), F.col("hops").cast("int").alias("depth")))
