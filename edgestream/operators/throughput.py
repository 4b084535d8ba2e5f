"""Hourly throughput of a log and the delay between an event and its arrival."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Quantile sketches are off by at most one rank in so many.
ACCURACY = 10_000


def throughput_report(log: DataFrame, parsed: DataFrame, times: Column, source: str) -> DataFrame:
    """One row per hour of arrival with deliveries, from ``log`` and its ``parsed`` rows.

    ``times`` is an array of the times of each valid record's edges.  Rates come
    from the arrival times alone; records, edges and latencies count a repeated
    delivery once.  Latencies are in milliseconds, negative for events dated
    ahead.
    """
    hour = F.date_trunc("hour", "log_time")
    seconds = log.groupBy(F.date_trunc("second", "log_time").alias("log_time")).agg(F.count(F.lit(1)).alias("n"))
    rates = seconds.groupBy(hour.alias("hour")).agg(F.sum("n").alias("deliveries"), F.max("n").alias("peak_per_second"))

    valid = F.when(F.col("reason").isNull(), times)
    records = parsed.select("record_id", "log_time", valid.alias("times")).distinct()
    edges = records.select("log_time", F.posexplode_outer("times").alias("place", "ts"))
    micros = [F.unix_micros(c).cast("decimal(20,0)") for c in ("log_time", "ts")]
    latency = ((micros[0] - micros[1]) / 1000).cast("double")
    near = F.percentile_approx("latency", F.array(F.lit(0.5), F.lit(0.95)), F.lit(ACCURACY))
    delays = edges.withColumn("latency", latency).groupBy(hour.alias("hour")).agg(
        F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("records"), F.count("ts").alias("edges"),
        near.alias("near"), F.max("latency").alias("max_ms"))
    return rates.join(delays, "hour").select(
        F.lit(source).alias("source"), "hour", "deliveries", "peak_per_second", "records", "edges",
        F.get("near", F.lit(0)).alias("p50_ms"), F.get("near", F.lit(1)).alias("p95_ms"), "max_ms")
