import datetime
import json
from collections import defaultdict
from edgestream.plans import pipelines, snapshots


def test_snapshot_documents_partition_each_window(spark, tiny):
    docs = snapshots.snapshot_json_job(spark, tiny).collect()
    latest = snapshots.snapshot_edges_job(spark, tiny).collect()
    want = defaultdict(set)
    for r in latest:
        want[r.window_start].add(r.edge_id)
    got = defaultdict(list)
    for r in docs:
        d = json.loads(r.document)
        assert set(d) >= {"vertices", "edges", "version", "styles", "timestamp", "windowStart", "windowEnd", "batch"}
        assert 0 < len(d["edges"]) <= 100 and d["batch"] == r.batch
        ends = {(e["source"]) for e in d["edges"]} | {(e["target"]) for e in d["edges"]}
        assert {v["id"] for v in d["vertices"]} == ends
        assert d["timestamp"] == d["windowEnd"]
        got[r.window_start].extend(e["id"] for e in d["edges"])
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}


def test_edge_message_documents(spark, tiny):
    rows = pipelines.edge_messages_job(spark, tiny).collect()
    assert rows
    for r in rows:
        d = json.loads(r.doc)
        assert len(d["edges"]) == 1 and 1 <= len(d["vertices"]) <= 2 and d["version"] == r.version
        assert d["timestamp"] == d["edges"][0]["timestamp"]


def test_summary_documents_weight_law(spark, tiny):
    rows = pipelines.summary_window_snapshots(spark, tiny).collect()
    for r in rows:
        d = json.loads(r.document)
        counts = sum(e["count"] for e in d["edges"])
        assert counts == r.total_count and len(d["edges"]) == r.n_edges
        assert sum(v["count"] for v in d["vertices"]) == 2 * counts


def test_detail_window_documents_batches(spark, tiny):
    rows = pipelines.detail_window_snapshots(spark, tiny).collect()
    for r in rows:
        d = json.loads(r.document)
        assert len(d["edges"]) == r.n_edges <= 50
        ends = {(e["source"]) for e in d["edges"]} | {(e["target"]) for e in d["edges"]}
        assert len(d["vertices"]) == r.n_vertices and {v["id"] for v in d["vertices"]} == ends


def _log(spark, root, seconds):
    """Made-up records that send one edge again at each of ``seconds``, and no settings."""
    def value(s):
        return json.dumps({"id": "e", "label": "Fans", "source": {"id": "a"}, "target": {"id": "b", "name": f"at {s}"},
                           "timestamp": 1_772_412_600_000 + 1000 * s})
    now = datetime.datetime(2026, 3, 2)
    columns = "record_id long, log_partition int, log_offset long, log_time timestamp, msg_key string, value string"
    spark.createDataFrame([(n, 0, n, now, None, value(s)) for n, s in enumerate(seconds)], columns).write.parquet(f"{root}/social_log.parquet")
    spark.createDataFrame([], "record_id long, log_time timestamp, value string").write.parquet(f"{root}/control_log.parquet")


def test_batches_store_each_edge_once_and_hold_its_latest_record(spark, tmp_path, monkeypatch):
    _log(spark, tmp_path, [5, 15, 95])
    stored = []
    monkeypatch.setattr(pipelines, "written_once", lambda rows, name: stored.append(rows.count()) or rows)
    docs = [json.loads(r.document) for r in pipelines.social_snapshot_batches(spark, str(tmp_path)).collect()]
    assert stored == [3]  # not once per window
    start = 1_772_412_600_000
    found = {(d["windowStart"] - start) // 1000: [(e["timestamp"] - start) // 1000 for e in d["edges"]] for d in docs}
    assert found == {-20: [5], -10: [15], 0: [15], 10: [15], 70: [95], 80: [95], 90: [95]}
    assert all(v["properties"].get("name") in (None, f"at {found[(d['windowStart'] - start) // 1000][0]}") for d in docs for v in d["vertices"])
