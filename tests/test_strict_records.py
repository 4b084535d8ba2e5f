"""Decoding of records that only nearly follow the format; all records are made up."""
import json
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from edgestream.operators import control, social
from edgestream.operators.asof import stamp
from edgestream.operators.custom import map_records
from edgestream.plans import pipelines
from edgestream.sources.logs import kafka_records

GOOD = {"id": "1", "label": "At", "remark": "Weibo", "source": {"id": "2"}, "target": {"id": "3"},
        "timestamp": "1772400000000"}
LOG = "record_id long, log_time timestamp, value string"


def log(spark, values):
    return spark.createDataFrame([(i, datetime(2026, 3, 2), v) for i, v in enumerate(values)], LOG)


def reasons(spark, values):
    rows = social.parse_social(log(spark, values)).select("record_id", "reason").collect()
    return [r.reason for r in sorted(rows)]


def test_only_whole_json_objects_with_text_ids_are_edges(spark):
    good = json.dumps(GOOD)
    assert reasons(spark, [
        good, f" {good}\n", json.dumps(GOOD | {"source": json.dumps({"id": "2"})}), f"{good}]", f"{good}] junk", good[:-1],
        good.replace('"', "'"), f"{good},{good}", f"[{good}]", "5", json.dumps(GOOD | {"id": 5}),
        json.dumps(GOOD | {"id": {"a": 1}}), json.dumps(GOOD | {"target": {"id": 3}}),
        json.dumps(GOOD | {"timestamp": "1772400000000\n"})]) == [
        None, None, None, *["bad_json"] * 7, "missing_id", "missing_id", "bad_endpoint", "bad_timestamp"]


def test_far_off_times_are_kept(spark):
    far = 1_772_400_000_000_000
    row = social.parse_social(log(spark, [json.dumps(GOOD | {"timestamp": far})])).select(
        "reason", F.unix_millis("ts").alias("ms")).first()
    assert row == (None, far)
    assert reasons(spark, [json.dumps(GOOD | {"timestamp": 10 ** 18})]) == ["bad_timestamp"]


def test_control_messages_are_whole_objects(spark):
    texts = ['{"windowSize":"30.seconds"}', '{"windowSize":"30.seconds"}]', "{'windowSize':'30.seconds'}",
             '{"windowSize":"30.seconds\\n"}']
    rows = control.parse_control(log(spark, texts)).select("record_id", "reason", "size_ms").collect()
    assert [tuple(r) for r in sorted(rows)] == [(0, None, 30_000), (1, "bad_json", None), (2, "bad_json", None),
                                                (3, "bad_duration", None)]


def test_stamps_of_a_long_timeline(spark, tmp_path):
    start = datetime(2026, 3, 2)
    moments = [start + timedelta(seconds=(i * i * 37) % 5_000_000) for i in range(1500)]
    edges = sorted(set(moments))
    bounds = [None, *edges, None]
    settings = spark.createDataFrame([(i, a, b) for i, (a, b) in enumerate(zip(bounds, bounds[1:]))],
                                     "seq int, valid_from timestamp, valid_to timestamp")
    times = [start - timedelta(days=9), start + timedelta(days=900), *(m + timedelta(milliseconds=d) for m in edges[::50] for d in (-1, 0, 1))]
    rows = spark.createDataFrame([(t,) for t in times], "t timestamp")
    expected = {t: sum(e <= t for e in edges) for t in times}
    assert {r.t: r.seq for r in stamp(rows, settings, F.col("t")).collect()} == expected

    rows.write.parquet(f"{tmp_path}/rows")
    stream = spark.readStream.schema(rows.schema).parquet(f"{tmp_path}/rows")
    query = (stamp(stream, settings, F.col("t")).writeStream.trigger(availableNow=True)
             .option("checkpointLocation", f"{tmp_path}/chk").start(f"{tmp_path}/out", format="parquet"))
    query.awaitTermination(120)
    assert {r.t: r.seq for r in spark.read.parquet(f"{tmp_path}/out").collect()} == expected


def test_messages_always_have_properties(spark, tiny):
    for rows in (pipelines.social_edge_messages(spark, tiny), pipelines.trip_edge_messages(spark, tiny)):
        for row in rows.select("with_grouping", "message").sample(0.2, 1).limit(400).collect():
            message = json.loads(row.message)
            (edge,), vertices = message["edges"], message["vertices"]
            assert set(edge) == {"id", "label", "count", "source", "target", "timestamp", "properties"}
            assert set(edge["properties"]) <= {"remark"}
            for vertex in vertices:
                assert set(vertex) == {"id", "label", "count", "properties"}
                assert not (row.with_grouping or vertex["label"] == "Bike") or vertex["properties"] == {}


def test_kafka_offsets_repeat_across_partitions(spark):
    raw = spark.createDataFrame([(p, 7, datetime(2026, 3, 2), bytearray(b"x")) for p in (0, 1)],
                                "partition int, offset long, timestamp timestamp, value binary")
    assert kafka_records(raw).select("record_id").distinct().count() == 2


def far_mapper(text):
    yield {"edge_id": text, "ts": 16_725_225_600_000}


def test_mapper_takes_times_after_2262(spark):
    rows = map_records(spark.createDataFrame([("a",), (None,)], "value string"), far_mapper)
    assert rows.select(F.year("ts")).collect() == [(2500,)]
