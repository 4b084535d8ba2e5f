"""Hourly departures, arrivals and running bike balance of stations.

Trips are summed per station and hour before anything is ordered, so the running
balance walks over one row per hour however busy a station is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def station_balance(trips: DataFrame) -> DataFrame:
    """One row per station and UTC hour with departures or arrivals, from valid trips.

    ``balance`` is the sum of all arrivals minus departures up to the hour's
    end.  ``name`` is the one in the station's latest event of all.
    """
    def event(side: str, time: str, arrival: int) -> F.Column:
        return F.struct(F.col(f"{side}_station_id").alias("station_id"), F.date_trunc("hour", time).alias("hour"),
                        F.lit(arrival).alias("arrival"),
                        F.struct(F.col(time).alias("ts"), "record_id", F.lit(arrival).alias("arrival"),
                                 F.col(f"{side}_station_name").alias("name")).alias("latest"))

    events = trips.select(F.inline(F.array(event("start", "start_ts", 0), event("end", "stop_ts", 1))))
    hourly = events.groupBy("station_id", "hour").agg(
        F.sum(1 - F.col("arrival")).alias("departures"), F.sum("arrival").alias("arrivals"), F.max("latest").alias("latest"))
    station = Window.partitionBy("station_id")
    so_far = station.orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hourly.select(
        "station_id", "hour", F.max("latest").over(station)["name"].alias("name"), "departures", "arrivals",
        F.sum(F.col("arrivals") - F.col("departures")).over(so_far).alias("balance"))
