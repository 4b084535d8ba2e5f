import pytest

from edgestream.plans import snapshots, social
from edgestream.plans import social_sql as q
from tests.sqlcheck import bag, duck_rows

CASES = [
    ("social_edges", social.social_edges_job, q.SOCIAL_EDGES),
    ("social_rejects", social.social_rejects_job, q.SOCIAL_REJECTS),
    ("social_endpoint_types", social.social_endpoint_types_job, q.SOCIAL_ENDPOINT_TYPES),
    ("social_vertices", social.social_vertices_job, q.SOCIAL_VERTICES),
    ("flat_edges", social.flat_edges_job, q.FLAT_EDGES),
    ("edge_endpoints", social.edge_endpoints_job, q.EDGE_ENDPOINTS),
    ("filter_vertex_labels", social.filter_vertex_labels_job, q.FILTER_VERTEX_LABELS),
    ("filter_edge_labels", social.filter_edge_labels_job, q.FILTER_EDGE_LABELS),
    ("window_edge_summary", social.window_edge_summary_job, q.WINDOW_EDGE_SUMMARY),
    ("window_vertex_summary", social.window_vertex_summary_job, q.WINDOW_VERTEX_SUMMARY),
    ("sliding_window_edges", social.sliding_window_edges_job, q.SLIDING_WINDOW_EDGES),
    ("merge_relations", social.merge_relations_job, q.MERGE_RELATIONS),
    ("split_self_loops", social.split_self_loops_job, q.SPLIT_SELF_LOOPS),
    ("summary_graph", social.summary_graph_job, q.SUMMARY_GRAPH),
    ("snapshot_edges", snapshots.snapshot_edges_job, q.SNAPSHOT_EDGES),
    ("snapshot_size", snapshots.snapshot_size_job, q.SNAPSHOT_SIZE),
    ("weighted_batches", snapshots.weighted_batches_job, q.WEIGHTED_BATCHES),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    got = bag(job(spark, root).collect())
    want = bag(duck_rows(root, sql))
    assert got == want
