"""Streaming-safe decoders: the batch decoders without whole-table deduplication."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.operators import social as so
from edgestream.operators import trips as tr


def social_edge_stream(log_stream: DataFrame) -> DataFrame:
    """Valid social edges of a log stream (repeated deliveries still present)."""
    return so.parse_social(log_stream).where(F.col("reason").isNull()).select("log_time", *so.EDGE_COLUMNS)


def trip_edge_stream(log_stream: DataFrame) -> DataFrame:
    p = tr.parse_trips(log_stream).where(F.col("reason").isNull()).select("log_time", *tr.TRIP_COLUMNS)
    return tr.trip_edges(p, keep=["log_time"])
