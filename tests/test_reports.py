import datetime
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from edgestream.operators import control as co
from edgestream.operators import interactions as ia
from edgestream.operators.changes import VALUES, snapshot_changes
from edgestream.operators.custom import filter_results
from edgestream.operators.demand import demand_forecast
from edgestream.operators.trips import valid_trips
from edgestream.plans import reports
from edgestream.plans import reports_sql as q
from edgestream.plans.snapshots import report_spans, snapshot_edges_job
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS
from edgestream.sources.logs import CONTROL_LOG_SCHEMA, read_social_log, read_trip_log
from tests.reference import social_reference, trip_reference, trip_time
from tests.sqlcheck import bag, duck_rows

CASES = [
    (reports.user_interactions_job, q.USER_INTERACTIONS),
    (reports.trending_tags_job, q.TRENDING_TAGS),
    (reports.station_balance_job, q.STATION_BALANCE),
    (reports.snapshot_changes_job, q.SNAPSHOT_CHANGES),
    (reports.custom_window_filter_job, q.CUSTOM_WINDOW_FILTER),
    (reports.bike_relocations_job, q.BIKE_RELOCATIONS),
    (reports.follow_suggestions_job, q.FOLLOW_SUGGESTIONS),
    (reports.post_reach_job, q.POST_REACH),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_reference_sql(spark, request, which, job, sql):
    root = request.getfixturevalue(which)
    want = bag(duck_rows(root, sql))
    assert bag(job(spark, root).collect()) == want and want


def direct_scores(links):
    users = sorted({u for a, b, _ in links for u in (a, b)})
    at = {u: i for i, u in enumerate(users)}
    n, moves = len(users), np.zeros((len(users), len(users)))
    for a, b, w in links:
        moves[at[b], at[a]] += w
    total = moves.sum(axis=0)
    moves = np.where(total > 0, moves / np.where(total > 0, total, 1), 1 / n)
    return dict(zip(users, np.linalg.solve(np.eye(n) - 0.85 * moves, np.full(n, 0.15 / n))))


GRAPHS = {
    "chain": [(f"{i:03}", f"{i + 1:03}", 1) for i in range(60)],
    "star": [(f"{i}", "hub", i + 1) for i in range(40)] + [("hub", "7", 2), ("hub", "x", 3)],
    "pair": [("a", "b", 5), ("b", "a", 1)],
    "two parts": [("a", "b", 1), ("b", "c", 1), ("c", "a", 1), ("c", "b", 9), ("x", "y", 1), ("z", "y", 4)],
}


@pytest.mark.parametrize("name", GRAPHS)
def test_influence_is_near_the_direct_solution(spark, monkeypatch, name):
    monkeypatch.setattr(ia, "LINKS_PER_PART", 1)
    links = spark.createDataFrame(GRAPHS[name], "from_user string, to_user string, weight long")
    found = dict(ia.influence(links).collect())
    want = direct_scores(GRAPHS[name])
    assert found.keys() == want.keys() and sum(found.values()) == pytest.approx(1)
    assert all(abs(found[u] - want[u]) < 0.01 * want[u] for u in want)


def test_influence_of_the_log_and_of_nobody(spark, tiny):
    pairs = defaultdict(int)
    for r in reports.user_interactions_job(spark, tiny).collect():
        pairs[r.from_user, r.to_user] += r.interactions * (r.from_user != r.to_user)
    want = direct_scores([(a, b, w) for (a, b), w in pairs.items() if w])
    found = dict(reports.user_influence_job(spark, tiny).collect())
    assert found.keys() == want.keys() and all(abs(found[u] - want[u]) < 0.01 * want[u] for u in want)
    assert ia.influence(spark.createDataFrame([], "from_user string, to_user string, weight long")).count() == 0


def test_applying_changes_rebuilds_each_snapshot(spark, tiny):
    snapshots, changes, graph = defaultdict(set), defaultdict(list), {}
    for r in snapshot_edges_job(spark, tiny).collect():
        snapshots[r.window_start].add((r.edge_id, r.record_id))
    for r in reports.snapshot_changes_job(spark, tiny).collect():
        changes[r.window_start].append(r)
    for window in sorted({*changes, *snapshots}):
        for r in changes[window]:
            assert (r.change == "added") == (r.edge_id not in graph)
            if r.change == "removed":
                del graph[r.edge_id]
            else:
                graph[r.edge_id] = r.record_id
        assert set(graph.items()) == snapshots[window]
    assert not graph


def test_changes_come_from_one_row_per_version(spark):
    at = lambda day, hour: datetime.datetime(2026, 3, day, hour, 30)
    versions = [(1, "a", at(2, 6)), (2, "a", at(2, 7)), (3, "a", at(2, 10)), (4, "a", at(5, 1)), (5, "b", at(2, 6))]
    rows = spark.createDataFrame(versions, "record_id long, edge_id string, ts timestamp")
    spans = report_spans(rows.withColumns({c: F.lit("x") for c in VALUES[2:]}))
    # The first version only counts in windows that end by the second's time, of which there is none.
    assert sorted(r.record_id for r in spans.select("record_id").collect()) == [2, 3, 4, 5]
    found = snapshot_changes(spans, REPORT_SIZE_MS, REPORT_SLIDE_MS).collect()
    assert sorted((r.edge_id, r.window_start.day, r.window_start.hour, r.change, r.record_id) for r in found) == [
        ("a", 2, 2, "added", 2), ("a", 2, 6, "updated", 3), ("a", 2, 12, "removed", 3), ("a", 4, 20, "added", 4), ("a", 5, 2, "removed", 4),
        ("b", 2, 2, "added", 5), ("b", 2, 8, "removed", 5)]
    assert all((r.window_end - r.window_start).total_seconds() * 1000 == REPORT_SIZE_MS for r in found)


def test_stations_keep_all_bikes(spark, tiny):
    last = reports.station_balance_job(spark, tiny).groupBy("station_id").agg(F.max_by("balance", "hour").alias("b"))
    assert last.agg(F.sum("b")).first()[0] == 0


def test_forecast_beats_the_plain_average(spark, data_dir):
    root = f"{data_dir}/sf0.01"
    day, hour = reports.FORECAST_DAY, datetime.timedelta(hours=1)
    start = datetime.datetime.combine(day, datetime.time())
    seen, stations = defaultdict(int), set()
    for r in valid_trips(read_trip_log(spark, root), ["record_id", "start_station_id", "start_ts"]).collect():
        seen[r.start_station_id, r.start_ts.replace(minute=0, second=0, microsecond=0)] += 1
        stations |= {r.start_station_id} if r.start_ts < start else set()
    found = {(r.station_id, r.hour): r for r in reports.station_demand_forecast_job(spark, root).collect()}
    assert found.keys() == {(s, start + h * hour) for s in stations for h in range(24)}
    assert all(r.actual == seen[key] and r.forecast >= 0 for key, r in found.items())
    plain = sum((sum(seen[s, h - d * 24 * hour] for d in range(1, 7)) / 6 - r.actual) ** 2 for (s, h), r in found.items())
    assert sum((r.forecast - r.actual) ** 2 for r in found.values()) < plain


def test_forecast_learns_from_earlier_days_alone(spark):
    day = datetime.date(2026, 3, 8)
    trips = [("a", datetime.datetime(2026, 3, d, 8, 30)) for d in range(2, 8)] * 3 + [("b", datetime.datetime(2026, 2, 1))]
    later = [("a", datetime.datetime(2026, 3, 8, 9)), ("c", datetime.datetime(2026, 3, 8, 9)), ("a", datetime.datetime(2026, 3, 9))]
    schema = "start_station_id string, start_ts timestamp"
    before = {(r.station_id, r.hour.hour): r for r in demand_forecast(spark.createDataFrame(trips, schema), day).collect()}
    after = {(r.station_id, r.hour.hour): r for r in demand_forecast(spark.createDataFrame(trips + later, schema), day).collect()}
    assert before.keys() == after.keys() == {(s, h) for s in "ab" for h in range(24)}
    assert all(before[k].forecast == after[k].forecast for k in before)
    assert before["a", 8].forecast == pytest.approx(3) and before["b", 8].forecast == 0
    assert after["a", 9].actual == 1 and sum(r.actual for r in after.values()) == 1
    assert demand_forecast(spark.createDataFrame([], schema), day).count() == 0


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_throughput_and_delays(spark, request, which):
    root = request.getfixturevalue(which)
    want = {}
    for source, log in (("social", read_social_log(spark, root)), ("trip", read_trip_log(spark, root))):
        rows = log.select("record_id", F.unix_micros("log_time"), "value").collect()
        good = (social_reference if source == "social" else trip_reference)([(r[0], r[2]) for r in rows])[0]
        hours = defaultdict(lambda: (defaultdict(int), {}))
        for record, at, _ in rows:
            seconds, delays = hours[at // 3_600_000_000]
            seconds[at // 1_000_000] += 1
            if source == "social":
                times = [good[record][3]] if record in good else []
            else:
                times = [trip_time(good[record][i]).replace(tzinfo=datetime.timezone.utc).timestamp() * 1000 for i in (1, 1, 2, 2, 2)] if record in good else []
            delays[record] = [at / 1000 - t for t in times]
        want |= {(source, h): v for h, v in hours.items()}
    found = reports.throughput_latency_report_job(spark, root).withColumn("h", F.unix_seconds("hour") / 3600).collect()
    assert {(r.source, r.h) for r in found} == want.keys() and len(found) == len(want)
    for r in found:
        seconds, records = want[r.source, r.h]
        delays = np.array([d for each in records.values() for d in each])
        assert tuple(r[2:6]) == (sum(seconds.values()), max(seconds.values()), len(records), len(delays))
        if not len(delays):
            assert (r.p50_ms, r.p95_ms, r.max_ms) == (None, None, None)
            continue
        assert r.max_ms == pytest.approx(delays.max(), abs=0.01)
        for p, value in ((50, r.p50_ms), (95, r.p95_ms)):
            assert (delays <= value + 0.01).mean() >= (p - 1) / 100 and (delays >= value - 0.01).mean() >= (99 - p) / 100


def test_users_choose_predicate_and_sink(spark):
    hour = datetime.datetime(2026, 3, 2, 12)
    results = spark.createDataFrame([(hour, "a", 1), (hour, "b", 2), (hour, None, 3)], "window_end timestamp, label string, cnt long")
    settings = co.settings_timeline(spark.createDataFrame([], CONTROL_LOG_SCHEMA))
    twice = F.udf(lambda label, size: None if label is None else label * (size // 30_000) == "a", "boolean")
    got = []
    filter_results(results, settings, F.col("window_end"), lambda row, setting: twice(row["label"], setting["size_ms"]),
                   lambda kept: got.extend(kept.collect()))
    assert [(r.label, r.cnt, r.setting.seq) for r in got] == [("a", 1, 0)]


def test_a_rerun_holds_each_kept_row_once(spark, tiny):
    first = bag(reports.custom_window_filter_job(spark, tiny).collect())
    assert bag(reports.custom_window_filter_job(spark, tiny).collect()) == first
