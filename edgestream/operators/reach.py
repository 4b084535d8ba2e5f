"""How far posts travel: replies at any depth, mentions, and the people behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.operators.interactions import authors
from edgestream.operators.threads import thread_roots


def post_reach(edges: DataFrame) -> DataFrame:
    """One row per post with a reply or mention, from written social edges.

    ``people`` counts the known authors of both.  Rows are summed per post and
    author first, so that a post that everybody answers is counted in parts.
    """
    replied = (edges.where((F.col("edge_label") == "ReplyOf") & (F.col("src_label") == "Comment"))
               .groupBy(F.col("src_id").alias("comment_id")).agg(F.max("ts").alias("ts")))
    replies = thread_roots(edges).where(F.col("root_id").isNotNull()).join(replied, "comment_id").select(
        F.col("root_id").alias("post_id"), F.lit("Comment").alias("label"), F.col("comment_id").alias("id"), "depth",
        F.lit(0).alias("mention"), F.col("ts").alias("first_ts"), F.col("ts").alias("last_ts"))
    mentions = (edges.where((F.col("edge_label") == "Mentioned") & (F.col("dst_label") == "Weibo"))
                .groupBy(F.col("dst_id").alias("post_id"), F.col("src_label").alias("label"), F.col("src_id").alias("id"))
                .agg(F.lit(None).cast("int").alias("depth"), F.lit(1).alias("mention"), F.min("ts").alias("first_ts"),
                     F.max("ts").alias("last_ts")))
    found = replies.unionByName(mentions).join(authors(edges), ["label", "id"], "left")
    times = [F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts")]
    by_author = found.groupBy("post_id", "author").agg(
        F.sum(1 - F.col("mention")).alias("replies"), F.max("depth").alias("depth"), F.sum("mention").alias("mentions"), *times)
    return by_author.groupBy("post_id").agg(
        F.sum("replies").alias("replies"), F.max("depth").alias("depth"), F.sum("mentions").alias("mentions"),
        F.count("author").alias("people"), *times)
