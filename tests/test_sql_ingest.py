import pytest

from edgestream.plans import ingest, snapshots, social
from edgestream.plans import ingest_sql as q
from tests.sqlcheck import bag, duck_rows

CASES = [
    ("log_records", social.log_records_job, q.LOG_RECORDS),
    ("summary_union", social.summary_union_job, q.SUMMARY_UNION),
    ("summary_edges_only", social.summary_edges_only_job, q.SUMMARY_EDGES_ONLY),
    ("vertex_registry_merge", ingest.vertex_registry_merge_job, q.VERTEX_REGISTRY_MERGE),
    ("edge_registry_merge", ingest.edge_registry_merge_job, q.EDGE_REGISTRY_MERGE),
    ("snapshot_vertices", snapshots.snapshot_vertices_job, q.SNAPSHOT_VERTICES),
    ("snapshot_batches", snapshots.snapshot_batches_job, q.SNAPSHOT_BATCHES),
    ("reply_thread_roots", ingest.reply_thread_roots_job, q.REPLY_THREAD_ROOTS),
    ("stream_watermark", ingest.stream_watermark_job, q.STREAM_WATERMARK),
    ("stream_late_edges", ingest.stream_late_edges_job, q.STREAM_LATE_EDGES),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert bag(job(spark, root).collect()) == bag(duck_rows(root, sql))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_quality_report(spark, request, which):
    root = request.getfixturevalue(which)
    want = bag(duck_rows(root, q.INGEST_QUALITY_REPORT) + duck_rows(root, q.INGEST_QUALITY_TRIPS))
    assert bag(ingest.ingest_quality_report_job(spark, root).collect()) == want
