"""Timed flushing of buffered snapshot edges, driven by arriving rows.

Edges are buffered per setting version.  When rows arrive at least one slide of
processing time (here: log arrival time) after the last flush, the buffer --
including those rows -- is flushed as one batch; the check runs only as rows
arrive, so a quiet key keeps its buffer.  Size-triggered flushes do not reset
this clock.

The clock moves in ticks: rows of one tick are buffered together, and each task
sends on one row per version and tick.  So a version that holds for the whole
log costs its group one row per tick, however many edges arrive.  The state per
version is four numbers, kept by ``applyInPandasWithState``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from edgestream.operators import social as so
from edgestream.operators.asof import stamp
from edgestream.sources.logs import SOCIAL_LOG_SCHEMA, stream_log
from edgestream.streaming.windows import run_to_table

OUTPUT_SCHEMA = ("version STRING, flush BIGINT, n_edges BIGINT, first_arrival TIMESTAMP, "
                 "flushed_at TIMESTAMP")
TICK_SCHEMA = "version STRING, tick BIGINT, slide_us BIGINT, n_edges BIGINT, first_us BIGINT, last_us BIGINT"
TICK_COLUMNS = [c.split()[0] for c in TICK_SCHEMA.split(", ")]
#: Rows that a task holds before it merges those of the same tick.
MERGE_ROWS = 500_000
STATE_SCHEMA = "last_flush_us LONG, buffered LONG, flush LONG, first_us LONG"


def merge_ticks(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """One row per version and tick: edges, first and last arrival.  Merges as it reads, so it holds few rows a tick."""
    parts, held, most = [], 0, MERGE_ROWS
    for frame in frames:
        parts.append(frame)
        held += len(frame)
        if held > most:
            parts = [_merged(parts)]
            held = len(parts[0])
            most = max(MERGE_ROWS, 2 * held)
    return _merged(parts) if parts else pd.DataFrame(columns=TICK_COLUMNS)


def _merged(parts: list[pd.DataFrame]) -> pd.DataFrame:
    return pd.concat(parts).groupby(["version", "tick"], as_index=False, dropna=False).agg(
        {"slide_us": "max", "n_edges": "sum", "first_us": "min", "last_us": "max"})


def reduce_rows(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    merged = merge_ticks(frames)
    if len(merged):
        yield merged


def flush_groups(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Walk one version's new ticks in order and emit a row per flush."""
    last, buffered, flush, first = state.get if state.exists else (None, 0, 0, None)
    out = []
    ticks = merge_ticks(frames).sort_values("tick")
    for slide_us, n, begin, end in zip(*(ticks[c].tolist() for c in ("slide_us", "n_edges", "first_us", "last_us"))):
        if last is None:
            last = begin
        if first is None:
            first = begin
        buffered += n
        if end - last >= slide_us:
            out.append((key[0], flush, buffered, first, end))
            flush, buffered, last, first = flush + 1, 0, end, None
    state.update((last, buffered, flush, first))
    if out:
        df = pd.DataFrame(out, columns=["version", "flush", "n_edges", "first_us", "at_us"])
        yield pd.DataFrame({
            "version": df["version"], "flush": df["flush"], "n_edges": df["n_edges"],
            "first_arrival": pd.to_datetime(df["first_us"], unit="us", utc=True),
            "flushed_at": pd.to_datetime(df["at_us"], unit="us", utc=True)})


def timed_flush_stream(spark: SparkSession, source: str, settings: DataFrame, out: str, checkpoint: str,
                       files_per_trigger: int | None = None, state_partitions: int | None = None,
                       tick_ms: int = 1000) -> DataFrame:
    """``version, flush, n_edges, first_arrival, flushed_at``, a row per flush.

    Flushes are late by less than ``tick_ms``.  A row without arrival time arrives at its event time.
    """
    from edgestream.operators.custom import _ship_by_value
    _ship_by_value(flush_groups)
    log = stream_log(spark, source, SOCIAL_LOG_SCHEMA, files_per_trigger)
    edges = (so.parse_social(log).where(F.col("reason").isNull())
             .select("record_id", "ts", "log_time").dropDuplicates(["record_id"]))
    stamped = stamp(edges, settings, F.col("ts"), ["version", "slide_ms"])
    arrival = F.unix_micros(F.coalesce("log_time", F.col("ts")))
    rows = stamped.select("version", F.floor(arrival / (tick_ms * 1000)).alias("tick"), (F.col("slide_ms") * 1000).alias("slide_us"),
                          F.lit(1).cast("bigint").alias("n_edges"), arrival.alias("first_us"), arrival.alias("last_us"))
    flushed = rows.mapInPandas(reduce_rows, TICK_SCHEMA).groupBy("version").applyInPandasWithState(
        flush_groups, OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)
    run_to_table(flushed, out, checkpoint, state_partitions=state_partitions)
    return spark.read.parquet(out)
