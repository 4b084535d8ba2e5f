import pytest

from edgestream.plans import ingest, trips
from edgestream.plans import trips_sql as q
from tests.sqlcheck import bag, duck_rows

CASES = [
    ("trip_records", trips.trip_records_job, q.TRIP_RECORDS),
    ("trip_timestamps", trips.trip_timestamps_job, q.TRIP_TIMESTAMPS),
    ("rider_gender", trips.rider_gender_job, q.RIDER_GENDER),
    ("trip_rejects", trips.trip_rejects_job, q.TRIP_REJECTS),
    ("trip_edges", trips.trip_edges_job, q.TRIP_EDGES),
    ("trip_ids", trips.trip_ids_job, q.TRIP_IDS),
    ("trip_vertices", trips.trip_vertices_job, q.TRIP_VERTICES),
    ("vertex_stream", trips.vertex_stream_job, q.VERTEX_STREAM),
    ("trip_window_summary", trips.trip_window_summary_job, q.TRIP_WINDOW_SUMMARY),
    ("feed_window_summary", ingest.feed_window_summary_job, q.FEED_WINDOW_SUMMARY),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, name, job, sql):
    root = request.getfixturevalue(which)
    assert bag(job(spark, root).collect()) == bag(duck_rows(root, sql))


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_feed_ingest_matches_reference_sql(spark, request, which):
    root = request.getfixturevalue(which)
    assert bag(ingest.feed_ingest_job(spark, root).collect()) == bag(duck_rows(root, q.FEED_INGEST))
