"""Where bikes were moved between trips, as vans do that take them from full stations to empty ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def relocations(trips: DataFrame) -> DataFrame:
    """One row per trip that starts elsewhere than its bike's previous trip ended, from valid trips.

    A bike's trips go by start time, then ``record_id``.  Trips that overlap say
    nothing about where the bike was, so a trip that starts before the previous
    one ended gives no row.  A window holds one bike's trips, of which there can be
    only as many as one bike can make.
    """
    before = F.lag(F.struct("end_station_id", "stop_ts")).over(Window.partitionBy("bike_id").orderBy("start_ts", "record_id"))
    moved = (F.col("before.end_station_id") != F.col("start_station_id")) & (F.col("before.stop_ts") <= F.col("start_ts"))
    return trips.withColumn("before", before).where(moved).select(
        "record_id", "bike_id", F.col("before.end_station_id").alias("from_station"), F.col("before.stop_ts").alias("left_at"),
        F.col("start_station_id").alias("to_station"), F.col("start_ts").alias("found_at"))
