"""Latest rows per report window, and rows that wait for their windows to close."""

import datetime
import tempfile

from edgestream.operators.windows import with_fixed_windows
from edgestream.plans import snapshots
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS

HOUR_MS = 3_600_000


def at(hour):
    return datetime.datetime(2026, 3, 2) + datetime.timedelta(hours=hour)


def shuffles_of_copies(df):
    """Whether rows are shuffled after they were copied into windows."""
    above = df._jdf.queryExecution().executedPlan().toString().partition("Generate")[0]
    return "Exchange" in above


def test_latest_edges_per_window_equal_a_plain_grouping(spark):
    rows = [(r, f"e{r % 7}", at(r * 37 % 50 / 2)) for r in range(200)]
    edges = spark.createDataFrame(rows, "record_id long, edge_id string, ts timestamp")
    found = snapshots.report_edges(edges)
    assert not shuffles_of_copies(found)
    windowed = with_fixed_windows(edges, REPORT_SIZE_MS, REPORT_SLIDE_MS)
    plain = windowed.selectExpr("window_start", "edge_id", "struct(ts, record_id) as v").groupBy("window_start", "edge_id").agg({"v": "max"})
    assert sorted((r.window_start, r.edge_id, r.record_id) for r in found.collect()) == sorted(
        (r[0], r[1], r[2].record_id) for r in plain.collect())


def test_vertices_are_not_shuffled_once_per_window(spark):
    rows = [(1, "e1", at(1), "source", "v", "User", "first"), (2, "e2", at(3), "source", "v", "User", "second"),
            (3, "e3", at(3), "target", "v", "User", "third")]
    seen = spark.createDataFrame(rows, "record_id long, edge_id string, ts timestamp, role string, vertex_id string, vertex_label string, name string")
    seen = seen.selectExpr("*", "'User' as vertex_type", "'' as city", "1 as age", "'' as gender", "'' as agent", "'' as des")
    found = snapshots.report_vertices(seen)
    assert not shuffles_of_copies(found)
    assert {r.window_start: r.name for r in found.collect()} == {at(-4): "first", at(-2): "third", at(0): "third", at(2): "third"}
