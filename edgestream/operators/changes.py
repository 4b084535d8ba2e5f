"""What changed from one window's snapshot to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW = ["window_start", "window_end"]
VALUES = ["record_id", "ts", "edge_label", "src_id", "src_label", "dst_id", "dst_label"]


def snapshot_changes(spans: DataFrame, size_ms: int, slide_ms: int) -> DataFrame:
    """Edges 'added', 'updated' and 'removed' in each window, against the one a slide earlier.

    ``spans`` has one row per version of an edge: ``edge_id``, its ``VALUES``, and the
    starts of the first and the last window that hold it, ``first_ms`` and ``last_ms``.
    A version can only change a snapshot in its first window and in the one after its
    last, so it is never copied into the windows between.
    """
    by_time = Window.partitionBy("edge_id").orderBy("ts", "record_id")
    after = F.col("last_ms") + slide_ms
    near = spans.withColumns({"_before": F.lag(after).over(by_time), "_next": F.lead("first_ms").over(by_time)})
    came = F.when(F.col("_before") == F.col("first_ms"), "updated").otherwise("added")
    # Where the next version takes over at once, that one's row tells it.
    left = F.when(F.col("_next").isNull() | (F.col("_next") != after), "removed")
    both = near.select("edge_id", *VALUES, F.inline(F.array(
        F.struct(F.col("first_ms").alias("_start"), came.alias("change")), F.struct(after.alias("_start"), left.alias("change")))))
    bounds = [F.timestamp_millis(F.col("_start") + ms).alias(c) for c, ms in zip(WINDOW, (0, size_ms))]
    return both.where(F.col("change").isNotNull()).select(*bounds, "edge_id", "change", *VALUES)
