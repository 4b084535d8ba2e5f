import pytest

from edgestream.plans import control
from edgestream.plans import control_sql as q
from tests.sqlcheck import bag, duck_rows

CASES = [
    ("control_normalize", control.control_normalize_job, q.CONTROL_NORMALIZE),
    ("control_durations", control.control_durations_job, q.CONTROL_DURATIONS),
    ("control_label_lists", control.control_label_lists_job, q.CONTROL_LABEL_LISTS),
    ("control_version", control.control_version_job, q.CONTROL_VERSION),
    ("control_rejects", control.control_rejects_job, q.CONTROL_REJECTS),
    ("control_latest", control.control_latest_job, q.CONTROL_LATEST),
    ("control_changes", control.control_changes_job, q.CONTROL_CHANGES),
    ("control_asof_edge", control.control_asof_edge_job, q.CONTROL_ASOF_EDGE),
    ("subgraph", control.subgraph_job, q.SUBGRAPH),
    ("subgraph_substring", control.subgraph_substring_job, q.SUBGRAPH_SUBSTRING),
    ("excluded_edges", control.excluded_edges_job, q.EXCLUDED_EDGES),
    ("label_projection", control.label_projection_job, q.LABEL_PROJECTION),
    ("dynamic_window_edges", control.dynamic_window_edges_job, q.DYNAMIC_WINDOW_EDGES),
    ("controlled_window_summary", control.controlled_window_summary_job, q.CONTROLLED_WINDOW_SUMMARY),
    ("control_asof_window", control.control_asof_window_job, q.CONTROL_ASOF_WINDOW),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert bag(job(spark, root).collect()) == bag(duck_rows(root, sql))
