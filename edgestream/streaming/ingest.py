"""Resumable ingest of raw logs into clean tables and quarantines.

Each output is its own streaming query with its own checkpoint and a file
sink, whose commit log makes every micro-batch visible once and atomically;
a stopped job resumes from its checkpoint with no duplicates or gaps.
Repeated deliveries are removed with ``dropDuplicates`` on the record id,
whose keys live in the state store; where redeliveries are known
to arrive within a bounded delay, ``dropDuplicatesWithinWatermark`` on the
arrival time bounds that state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators import social as so
from edgestream.operators import trips as tr
from edgestream.sources.logs import SOCIAL_LOG_SCHEMA, TRIP_LOG_SCHEMA, stream_log
from edgestream.streaming.windows import run_to_table


def ingest_social(spark: SparkSession, source: str, tables: str, checkpoints: str,
                  files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Decode a social log folder into ``tables/edges`` and ``tables/quarantine``."""
    parsed = so.parse_social(stream_log(spark, source, SOCIAL_LOG_SCHEMA, files_per_trigger))
    edges = parsed.where(F.col("reason").isNull()).select(*so.EDGE_COLUMNS).dropDuplicates(["record_id"])
    rejects = (parsed.where(F.col("reason").isNotNull())
               .select("record_id", "log_time", "reason", "value").dropDuplicates(["record_id"]))
    run_to_table(edges, f"{tables}/edges", f"{checkpoints}/edges", state_partitions=state_partitions)
    run_to_table(rejects, f"{tables}/quarantine", f"{checkpoints}/quarantine", state_partitions=state_partitions)
    return spark.read.parquet(f"{tables}/edges")


def ingest_trips(spark: SparkSession, source: str, tables: str, checkpoints: str,
                 files_per_trigger: int | None = None, state_partitions: int | None = None) -> DataFrame:
    """Decode a trip log folder into edge, vertex and quarantine tables."""
    parsed = tr.parse_trips(stream_log(spark, source, TRIP_LOG_SCHEMA, files_per_trigger))
    trips = parsed.where(F.col("reason").isNull()).select(*tr.TRIP_COLUMNS).dropDuplicates(["record_id"])
    rejects = (parsed.where(F.col("reason").isNotNull())
               .select("record_id", "log_time", "reason", "value").dropDuplicates(["record_id"]))
    run_to_table(tr.trip_edges(trips), f"{tables}/edges", f"{checkpoints}/edges", state_partitions=state_partitions)
    run_to_table(tr.trip_vertices(trips), f"{tables}/vertices", f"{checkpoints}/vertices",
                 state_partitions=state_partitions)
    run_to_table(rejects, f"{tables}/quarantine", f"{checkpoints}/quarantine", state_partitions=state_partitions)
    return spark.read.parquet(f"{tables}/edges")
