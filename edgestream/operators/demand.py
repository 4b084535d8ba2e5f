"""Forecast of the bikes that leave each station in every hour of a day.

Most stations see few departures in one hour of the day, so a plain average of that
hour is mostly noise.  The forecast starts from what the station's total and the
daily cycle of all stations suggest, and trusts the station's own count as far as
counts were found to differ from that suggestion by more than chance.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HISTORY_DAYS = 6


def demand_forecast(trips: DataFrame, day: datetime.date, history_days: int = HISTORY_DAYS) -> DataFrame:
    """``station_id, hour, forecast, actual`` for the 24 UTC hours of ``day``, from valid trips.

    It covers stations with a departure before that day and learns from the
    ``history_days`` days before it alone; a station without departures in these is
    forecast none.  Trips are first reduced to one row per station.
    """
    def start(days: int) -> F.Column:
        return F.lit(datetime.datetime.combine(day + datetime.timedelta(days), datetime.time(), datetime.timezone.utc))

    at = F.col("start_ts")

    def by_hour(since: F.Column, until: F.Column) -> F.Column:
        return F.array(*[F.count_if((at >= since) & (at < until) & (F.hour(at) == hour)) for hour in range(24)])

    stations = trips.groupBy(F.col("start_station_id").alias("station_id")).agg(
        F.count_if(at < start(0)).alias("earlier"), by_hour(start(-history_days), start(0)).alias("seen"),
        by_hour(start(0), start(1)).alias("actual")).where("earlier > 0").checkpoint()
    of_all = [n or 0 for n in stations.agg(*[F.sum(F.col("seen")[hour]) for hour in range(24)]).first()]
    shares = F.array(*[F.lit(n / max(sum(of_all), 1)) for n in of_all])
    total = F.aggregate("seen", F.lit(0).cast("long"), lambda a, n: a + n)
    cells = stations.select("station_id", total.alias("total"), F.posexplode(F.arrays_zip("seen", "actual", shares.alias("share"))))
    cells = cells.select("station_id", F.col("pos"), F.col("col.seen").alias("seen"), F.col("col.actual").alias("actual"),
                         (F.col("total") * F.col("col.share")).alias("suggested"))
    # By chance alone, a count's squared distance from what is expected averages what is expected.
    excess, scale = cells.agg(F.sum(F.pow(F.col("seen") - F.col("suggested"), 2) - F.col("suggested")),
                              F.sum(F.pow("suggested", 2))).first()
    spread = max(excess / scale, 0.0) if scale else 0.0
    expected = F.col("suggested") * (1 + spread * F.col("seen")) / (1 + spread * F.col("suggested"))
    return cells.select("station_id", (start(0) + F.make_dt_interval(hours="pos")).alias("hour"),
                        (expected / history_days).alias("forecast"), "actual")
