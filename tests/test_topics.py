"""Two topics in one edge table, read on after a stop."""

import datetime
import json
import re
import tempfile

from edgestream.sources.logs import kafka_messages, stream_log
from edgestream.streaming.topics import MESSAGE_SCHEMA, ingest_topics, quarantined_messages

TIME = datetime.datetime(2026, 3, 2)
# Made-up records for the test.
EDGE = json.dumps({"id": "e", "label": "Fans", "timestamp": 5, "source": {"id": "1"}, "target": {"id": "2"}})
TRIP = '600,"2024-01-01 08:00:00","2024-01-01 08:10:00",7,"A",1,2,9,"B",1,2,7,"Subscriber",1990,2'


def test_positions_name_messages_across_stops(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    first = [("social", 0, 0, EDGE), ("social", 1, 0, EDGE), ("social", 0, 0, EDGE), ("trip", 0, 0, TRIP), ("trip", 0, 1, "x"),
             ("other", 0, 0, "?")]
    second = [("social", 0, 0, EDGE), ("trip", 0, 0, TRIP), ("trip", 1, 0, TRIP), ("social", 0, 1, None), ("trip", 1, 1, None)]
    for rows in (first, second, []):
        df = spark.createDataFrame([(t, p, o, TIME, v) for t, p, o, v in rows], MESSAGE_SCHEMA)
        df.write.mode("append").parquet(f"{folder}/in")
        messages = stream_log(spark, f"{folder}/in", MESSAGE_SCHEMA, 1)
        edges = ingest_topics(messages, f"{folder}/tables", f"{folder}/checkpoint", 2).collect()
    assert sorted((r.topic, r.log_partition, r.log_offset) for r in edges) == (
        [("social", 0, 0), ("social", 1, 0)] + [("trip", 0, 0)] * 5 + [("trip", 1, 0)] * 5)
    trips = [r for r in edges if r.topic == "trip"]
    made = {r.edge_id for r in trips} | {r.src_id for r in trips if r.src_label == "User"}
    assert len(made) == 12 and all(re.fullmatch("[0-9A-F]{32}", i) for i in made)
    failed = {(r.topic, r.log_partition, r.log_offset, r.reason) for r in quarantined_messages(spark, f"{folder}/tables").collect()}
    assert failed == {("trip", 0, 1, "short_row"), ("other", 0, 0, "unknown_topic"), ("social", 0, 1, "null_value"),
                      ("trip", 1, 1, "null_value")}


def test_kafka_columns_become_messages(spark):
    raw = spark.createDataFrame([("social", 3, 17, TIME, bytearray(b"k"), bytearray("é".encode()))],
                                "topic string, partition int, offset long, timestamp timestamp, key binary, value binary")
    assert [tuple(r)[:3] + (r.value,) for r in kafka_messages(raw).collect()] == [("social", 3, 17, "é")]
