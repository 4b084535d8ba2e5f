import pytest
from pyspark.sql import functions as F

from edgestream.operators import trips as tr
from edgestream.sources.logs import TRIP_LOG_SCHEMA, read_trip_log
from tests.reference import trip_reference


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_trip_parse_matches_python_csv(spark, request, which):
    log = read_trip_log(spark, request.getfixturevalue(which))
    want, want_rej = trip_reference([(r.record_id, r.value) for r in log.select("record_id", "value").collect()])
    valid = tr.valid_trips(log, ["record_id"] + tr.FIELDS)
    got = {r.record_id: tuple(r)[1:] for r in valid.collect()}
    assert got == want
    assert {r.record_id: r.reason for r in tr.trip_rejects(log).collect()} == want_rej
    assert tr.trip_edges(tr.valid_trips(log, tr.TRIP_COLUMNS)).count() == 5 * len(want)


def test_times_with_anything_behind_them_are_rejected(spark):
    texts = ["2024-01-01 08:00:00", "2024-01-01 08:00:00\n", "2024-01-01 08:00:00.5 "]
    df = spark.createDataFrame([(t,) for t in texts], "t string").select(tr.trip_time(F.col("t")).isNotNull().alias("ok"))
    assert [r.ok for r in df.collect()] == [True, False, False]


def test_hand_written_trip(spark):
    # Made-up trip lines for the test.
    line = ('600,"2024-01-01 08:00:00.1230","2024-01-01 08:10:00.1230",7,"Pier 4, North",40.70,-74.01,9,'
            '"The ""Old"" Mill",40.72,-73.99,7,"Subscriber",1990,2')
    rows = [(1, 0, 1, None, line), (2, 0, 2, None, line.replace(",2", ",7")[:-1] + "7"),
            (3, 0, 3, None, '"tripduration","a"'), (4, 0, 4, None, "1,2,3"),
            (5, 0, 5, None, line.replace("2024-01-01 08:00:00.1230", "2024/01/01 08:00:00")),
            (6, 0, 6, None, line[:-1] + "M")]
    log = spark.createDataFrame(rows, TRIP_LOG_SCHEMA)
    trips = tr.valid_trips(log, tr.TRIP_COLUMNS)
    edges = {(r.record_id, r.edge_label): r for r in tr.trip_edges(trips).collect()}
    assert len(edges) == 10
    ride = edges[(1, "Ride")]
    assert ride.dst_label == "Bike" and ride.dst_id == "7" and ride.trip_duration == "600"
    assert edges[(1, "RiddenTo")].dst_id == "9" and edges[(1, "RiddenTo")].src_label == "Bike"
    assert edges[(1, "TripTo")].ride_id == ride.edge_id
    assert len(ride.edge_id) == 32 and ride.edge_id.upper() == ride.edge_id
    ts = edges[(1, "TripFrom")].ts
    assert (ts.hour, ts.minute, ts.microsecond) == (8, 0, 123000)
    verts = {(r.record_id, r.role): r for r in tr.trip_vertices(trips).collect()}
    assert verts[(1, "rider")].gender == "Female" and verts[(2, "rider")].gender == "Unknown"
    assert verts[(1, "end_station")].name == 'The "Old" Mill'
    reasons = {r.record_id: r.reason for r in tr.trip_rejects(log).collect()}
    assert reasons == {3: "header", 4: "short_row", 5: "bad_time", 6: "bad_gender"}
    ids = tr.trip_ids(trips).collect()
    assert len({v for r in ids for v in tuple(r)[1:]}) == 12
