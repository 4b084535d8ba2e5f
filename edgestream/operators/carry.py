"""Carry the last seen control stamp forward to unstamped edges of the same relation.

A running ``last(..., ignorenulls)`` partitioned by relation alone would put
every edge of a relation into one task.  Instead rows are cut into time
buckets: the last stamp of each (relation, bucket) is found by a keyed
aggregate, carried across buckets over that small table, and each bucket
is then filled in its own partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_MS = 3_600_000


def carry_forward(df: DataFrame, stamp: str, key: str, order: list[str], ts_col: str = "ts",
                  default=0, bucket_ms: int = BUCKET_MS, out: str = "carried") -> DataFrame:
    """Fill null ``stamp`` values from the nearest earlier row with the same ``key``.

    ``order`` must start with ``ts_col`` so that buckets follow the order.
    """
    keyed = df.withColumn("_cb", F.floor(F.unix_millis(F.col(ts_col)) / bucket_ms).cast("bigint"))
    last_in_bucket = (keyed.where(F.col(stamp).isNotNull())
                      .groupBy(key, "_cb").agg(F.max_by(F.col(stamp), F.struct(*order)).alias("_last")))
    buckets = keyed.select(key, "_cb").distinct().join(last_in_bucket, [key, "_cb"], "left")
    before = Window.partitionBy(key).orderBy("_cb").rowsBetween(Window.unboundedPreceding, -1)
    incoming = buckets.select(key, "_cb", F.last("_last", ignorenulls=True).over(before).alias("_in"))
    inner = Window.partitionBy(key, "_cb").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    value = F.coalesce(F.last(F.col(stamp), ignorenulls=True).over(inner), F.col("_in"), F.lit(default))
    return keyed.join(incoming, [key, "_cb"], "left").withColumn(out, value).drop("_cb", "_in")
