"""Sliding event-time windows: fixed settings and per-edge (dynamic) settings.

Windows are half-open ``[s, s + size)`` with ``s`` a whole multiple of the
slide counted from the epoch.  Fixed windows use Spark's ``window`` (an
``Expand`` inside whole-stage codegen); dynamic windows, whose size and
slide come from each row's control stamp, compute their starts with
``sequence`` and ``explode`` -- still one narrow step, no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOUR_MS = 3_600_000


def duration(ms: int) -> str:
    return f"{int(ms)} milliseconds"


def with_fixed_windows(df: DataFrame, size_ms: int, slide_ms: int, ts_col: str = "ts") -> DataFrame:
    """Copy each row into every window ``[s, s + size)`` containing its time.

    ``slide_ms`` larger than ``size_ms`` leaves gaps: rows there get no window.
    """
    if slide_ms > size_ms:
        return with_dynamic_windows(df.withColumn("_size", F.lit(size_ms)).withColumn("_slide", F.lit(slide_ms)),
                                    "_size", "_slide", ts_col).drop("_size", "_slide")
    w = F.window(F.col(ts_col), duration(size_ms), duration(slide_ms))
    return (df.select("*", w.alias("_w"))
            .withColumn("window_start", F.col("_w.start"))
            .withColumn("window_end", F.col("_w.end"))
            .drop("_w"))


def window_starts(t_ms: Column, size_ms: Column, slide_ms: Column) -> Column:
    """Array of window starts ``s`` (multiples of slide) with ``t - size < s <= t``.

    Empty when the slide exceeds the size and ``t`` falls in a gap.
    """
    hi = t_ms - F.pmod(t_ms, slide_ms)
    lo_base = t_ms - size_ms
    lo = lo_base - F.pmod(lo_base, slide_ms) + slide_ms
    return F.when(lo <= hi, F.sequence(lo, hi, slide_ms)).otherwise(F.array().cast("array<bigint>"))


def with_dynamic_windows(df: DataFrame, size_col: str, slide_col: str, ts_col: str = "ts") -> DataFrame:
    """Copy each row into every window of its own size and slide (milliseconds)."""
    t = F.unix_millis(F.col(ts_col))
    starts = window_starts(t, F.col(size_col).cast("bigint"), F.col(slide_col).cast("bigint"))
    return (df.select("*", F.explode(starts).alias("_s"))
            .withColumn("window_start", F.timestamp_millis(F.col("_s")))
            .withColumn("window_end", F.timestamp_millis(F.col("_s") + F.col(size_col)))
            .drop("_s"))
