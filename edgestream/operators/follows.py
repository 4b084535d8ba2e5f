"""Accounts that users may want to follow, because those they follow do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PLACES = 10


def follow_suggestions(edges: DataFrame, places: int = PLACES) -> DataFrame:
    """Up to ``places`` accounts per user, from social edges: first those that most of the accounts they follow follow.

    Who is followed already is known from rows in the same grouping, which saves
    a second join of all candidates.  Follower counts are attached to the links before
    these are paired, so that both sides of the large join are written tables, whose
    popular accounts adaptive execution can split over tasks.
    """
    follows = (edges.where((F.col("edge_label") == "Fans") & (F.col("src_id") != F.col("dst_id")))
               .select(F.col("src_id").alias("user_id"), F.col("dst_id").alias("followed")).distinct().checkpoint())
    counts = follows.groupBy(F.col("followed").alias("suggested_id")).agg(F.count(F.lit(1)).alias("followers")).checkpoint()
    onward = (follows.select(F.col("user_id").alias("via"), F.col("followed").alias("suggested_id"))
              .join(counts, "suggested_id").checkpoint())
    reached = (follows.join(onward, F.col("followed") == F.col("via")).where(F.col("user_id") != F.col("suggested_id"))
               .select("user_id", "suggested_id", "followers", F.lit(1).alias("step")))
    known = follows.select("user_id", F.col("followed").alias("suggested_id"), F.lit(0).cast("long").alias("followers"), F.lit(0).alias("step"))
    candidates = reached.unionByName(known).groupBy("user_id", "suggested_id").agg(
        F.min("step").alias("new"), F.sum("step").alias("common"), F.max("followers").alias("followers")).where("new = 1")
    best = Window.partitionBy("user_id").orderBy(F.desc("common"), F.desc("followers"), "suggested_id")
    return (candidates.withColumn("position", F.row_number().over(best)).where(F.col("position") <= places)
            .select("user_id", "position", "suggested_id", "common", "followers"))
