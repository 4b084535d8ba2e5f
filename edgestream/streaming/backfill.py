"""Correct a published streaming summary by the late edges that its closed windows missed.

A correction holds all counts of the windows that were wrong and stands in for
what was published for them before, by the stream or by an earlier correction.  The
stream's own output is never rewritten, and may go on meanwhile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators.summary import TRIPLE, WINDOW_KEY, window_edge_summary
from edgestream.sinks.batches import publish_batch, read_published
from edgestream.streaming.windows import COUNT_SCHEMA

CORRECTION_SCHEMA = f"{COUNT_SCHEMA}, published_count BIGINT, missed BIGINT, microbatch BIGINT"
COLUMNS = [*WINDOW_KEY, *TRIPLE, "published_count", "edge_count", "missed"]


def _corrections(spark: SparkSession, out: str) -> DataFrame:
    return read_published(spark, f"{out}/_corrections", CORRECTION_SCHEMA)


def corrected_summary(spark: SparkSession, out: str) -> DataFrame:
    """The summary published at ``out``, each window as it was last corrected."""
    fixed = _corrections(spark, out)
    newest = fixed.groupBy(*WINDOW_KEY).agg(F.max("microbatch").alias("microbatch"))
    right = fixed.join(newest, [*WINDOW_KEY, "microbatch"])
    streamed = read_published(spark, out, COUNT_SCHEMA).join(newest, WINDOW_KEY, "left_anti")
    columns = [*WINDOW_KEY, *TRIPLE, "edge_count"]
    return streamed.select(*columns).unionByName(right.select(*columns))


def backfill_summary(edges: DataFrame, out: str, size_ms: int, slide_ms: int, delay_ms: int) -> DataFrame:
    """Compare the closed windows published at ``out`` with all ``edges``, store and return the corrected counts.

    A window is closed once the latest edge is ``delay_ms`` past its end.  A run
    that finds nothing wrong stores nothing.
    """
    spark = edges.sparkSession
    closed = edges.agg(F.max(F.unix_millis("ts")) - delay_ms).first()[0]
    true = window_edge_summary(edges, size_ms, slide_ms).where(F.unix_millis("window_end") <= F.lit(closed).cast("bigint"))
    zero = F.lit(0).cast("bigint")
    both = (true.withColumn("published_count", zero)
            .unionByName(corrected_summary(spark, out).withColumnRenamed("edge_count", "published_count").withColumn("edge_count", zero)))
    counts = both.groupBy(*WINDOW_KEY, *TRIPLE).agg(F.sum("edge_count").alias("edge_count"), F.sum("published_count").alias("published_count"))
    counts = counts.withColumn("missed", F.col("edge_count") - F.col("published_count")).checkpoint()
    wrong = counts.where("missed <> 0").select(*WINDOW_KEY).distinct()
    run = 1 + (_corrections(spark, out).agg(F.max("microbatch")).first()[0] or 0)
    if not wrong.isEmpty():
        publish_batch(counts.join(wrong, WINDOW_KEY, "left_semi"), f"{out}/_corrections", run)
    return _corrections(spark, out).where((F.col("microbatch") == run) & (F.col("missed") != 0)).select(*COLUMNS)
