"""A running stream follows control messages that arrive between its micro-batches."""

import json
import tempfile

from pyspark.sql import functions as F

from edgestream.sources.logs import CONTROL_LOG_SCHEMA, SOCIAL_LOG_SCHEMA
from edgestream.streaming.reconfigure import live_reconfigure_stream

NOON = 1_772_452_800  # 2026-03-02 12:00 UTC, in seconds


def _rows(spark, rows, schema, folder, name):
    df = spark.createDataFrame(rows, "record_id LONG, s LONG, value STRING").withColumn("log_time", F.timestamp_seconds("s"))
    for column in ("log_partition INT", "log_offset BIGINT", "msg_key STRING"):
        n, t = column.split()
        df = df.withColumn(n, F.lit(None).cast(t))
    columns = [c.split()[0] for c in schema.split(", ")]
    df.select(*columns).coalesce(1).write.mode("append").parquet(f"{folder}/{name}")


def _edge(n, second):
    # Made-up record for the test.
    return json.dumps({"id": f"e{n}", "label": "Fans", "timestamp": second * 1000,
                       "source": {"id": "1", "label": "User"}, "target": {"id": "2", "label": "User"}})


def test_later_message_rules_the_next_batch(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for hour in range(2):
        at = NOON + 3600 * hour
        _rows(spark, [(hour, at, _edge(hour, at))], SOCIAL_LOG_SCHEMA, folder, "source")
    first = json.dumps({"windowSize": "1.hours", "slideSize": "1.hours", "timestamp": (NOON - 60) * 1000})
    later = json.dumps({"windowSize": "2.hours", "slideSize": "2.hours", "timestamp": (NOON + 1800) * 1000})
    _rows(spark, [(1, NOON - 60, first)], CONTROL_LOG_SCHEMA, folder, "control")
    reads = []

    def read_control():
        if reads:  # the second message arrives only after the first micro-batch
            _rows(spark, [(2, NOON + 1800, later)], CONTROL_LOG_SCHEMA, folder, "control")
        reads.append(1)
        return spark.read.schema(CONTROL_LOG_SCHEMA).parquet(f"{folder}/control")

    got = live_reconfigure_stream(spark, f"{folder}/source", read_control, f"{folder}/out", f"{folder}/checkpoint",
                                  files_per_trigger=1, state_partitions=2)
    size = F.unix_seconds("window_end") - F.unix_seconds("window_start")
    assert len(reads) == 2
    assert sorted(map(tuple, got.select(size, "kept_edges").collect())) == [(3600, 1), (7200, 1)]
