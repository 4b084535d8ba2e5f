"""What a micro-batch replay of a log does with late data, computed as batch jobs.

A replay cuts the log into micro-batches by arrival hour.  The watermark at
the start of batch k is the largest event time of batches before k minus a
delay; a pair (edge, window) is dropped when the window has closed by then.
The per-batch maxima form a table with one row per hour -- tiny next to the
log -- whose running maximum gives every batch's watermark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestream.operators import social as so
from edgestream.operators.windows import with_fixed_windows


def arrivals(log: DataFrame) -> DataFrame:
    """``record_id, ts, batch_hour`` of each valid edge; later copies of a record are ignored."""
    valid = so.parse_social(log).where(F.col("reason").isNull())
    return valid.groupBy("record_id", "ts").agg(F.date_trunc("hour", F.min("log_time")).alias("batch_hour"))


def batch_watermarks(log: DataFrame, arrived: DataFrame, delay_ms: int) -> DataFrame:
    """Per batch hour: largest event time so far and the watermark at its start."""
    hours = log.select(F.date_trunc("hour", "log_time").alias("batch_hour")).distinct()
    maxima = arrived.groupBy("batch_hour").agg(F.max("ts").alias("batch_max"))
    order = Window.orderBy("batch_hour")
    running = hours.join(maxima, "batch_hour", "left")
    return running.select(
        "batch_hour",
        F.max("batch_max").over(order.rowsBetween(Window.unboundedPreceding, 0)).alias("max_ts"),
        F.max("batch_max").over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("_prev"),
    ).select("batch_hour", "max_ts",
             F.timestamp_millis(F.unix_millis("_prev") - delay_ms).alias("start_watermark"))


def watermark_progress(log: DataFrame) -> DataFrame:
    """Largest event time seen per batch and the watermark one millisecond behind it."""
    w = batch_watermarks(log, arrivals(log), 0)
    return w.select("batch_hour", "max_ts", F.timestamp_millis(F.unix_millis("max_ts") - 1).alias("watermark"))


def late_edge_windows(log: DataFrame, size_ms: int, slide_ms: int, delay_ms: int) -> DataFrame:
    """Edge-window pairs dropped because the window had closed when the edge's batch began."""
    arrived = arrivals(log)
    wm = batch_watermarks(log, arrived, delay_ms).select("batch_hour", "start_watermark")
    windowed = with_fixed_windows(arrived.join(wm, "batch_hour"), size_ms, slide_ms)
    return (windowed.where(F.col("window_end") <= F.col("start_watermark"))
            .select("record_id", "window_start", "window_end", "ts"))
