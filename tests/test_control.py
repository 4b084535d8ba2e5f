from pyspark.sql import functions as F

from edgestream.operators import control as co
from edgestream.sources.logs import CONTROL_LOG_SCHEMA, read_control_log


def _log(spark, values):
    import datetime
    t0 = datetime.datetime(2026, 3, 2)
    rows = [(i + 1, t0 + datetime.timedelta(hours=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, CONTROL_LOG_SCHEMA)


def test_duration_laws(spark):
    texts = ["60.seconds", "1.minutes", "1.MINUTES", "1.minute", "1.5.hours", "30 seconds", "-5.minutes",
             "0.seconds", "500.milliseconds", "1500.microseconds", "1.days", "9007199254740993000.microseconds"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = dict(df.select("t", co.duration_ms(F.col("t")).alias("ms")).collect())
    assert got == {"60.seconds": 60000, "1.minutes": 60000, "1.MINUTES": 60000, "1.minute": None,
                   "1.5.hours": None, "30 seconds": None, "-5.minutes": None, "0.seconds": 0,
                   "500.milliseconds": 500, "1500.microseconds": 1, "1.days": 86400000,
                   "9007199254740993000.microseconds": 9007199254740993}


def test_label_lists(spark):
    texts = ["Tag,Comment", "Tag, User", ",", "At|Author", ",User", "", "null", "a,,b,,", "User,\n"]
    df = spark.createDataFrame([(t,) for t in texts] + [(None,)], "t string")
    got = {r.t: r.l for r in df.select("t", co.label_list(F.col("t")).alias("l")).collect()}
    assert got == {"Tag,Comment": ["Tag", "Comment"], "Tag, User": ["Tag", " User"], ",": [],
                   "At|Author": ["At|Author"], ",User": ["", "User"], "": [], "null": [], "a,,b,,": ["a", "", "b"],
                   "User,\n": ["User", "\n"],
                   None: []}


def test_timeline_and_round_trip(spark, tiny):
    log = read_control_log(spark, tiny)
    settings = co.settings_timeline(log)
    norm = co.control_normalize(log)
    rejects = co.control_rejects(log)
    ids = {r.seq for r in norm.collect()} | {r.record_id for r in rejects.collect()}
    assert ids == {r.record_id for r in log.collect()} | {0}
    assert norm.where("seq = 0").first().version == "10.seconds-30.seconds-null-null-NoGrouping"
    msgs = co.control_json(settings).where("seq > 0")
    back = co.settings_timeline(msgs.select(F.col("seq").alias("record_id"),
                                            F.current_timestamp().alias("log_time"),
                                            F.col("message").alias("value")))
    cols = ["seq", "size_ms", "slide_ms", "vertex_label", "edge_label_filter", "vertex_labels", "edge_labels",
            "with_grouping"]
    def rows(df):
        return {tuple(tuple(v) if isinstance(v, list) else v for v in r)
                for r in df.where("seq > 0").select(*cols).collect()}
    assert rows(back) == rows(settings)
    latest = co.control_latest(settings).collect()
    assert len(latest) == 1 and latest[0].seq == max(r.seq for r in norm.collect())


def test_hand_written_messages(spark):
    # Made-up control messages for the test.
    log = _log(spark, [
        '{"windowSize":"6.hours","slideSize":"2.hours","vertexLabel":"","edgeLabel":"","withGrouping":"false"}',
        '{"windowSize":"1.minute"}', '{"withGrouping":"yes"}', '{"timestamp":"12x"}', '{"windowSize":',
        '{"windowSize":"60.seconds","slideSize":"20.seconds","withGrouping":"TRUE","timestamp":1000}',
        '{"windowSize":"1.minutes","slideSize":"20.seconds","withGrouping":true,"vertexLabel":"null"}',
        '{"windowSize":30}'])
    reasons = {r.record_id: r.reason for r in co.control_rejects(log).collect()}
    assert reasons == {2: "bad_duration", 3: "bad_grouping", 4: "bad_timestamp", 5: "bad_json", 8: "bad_duration"}
    s = {r.seq: r for r in co.settings_timeline(log).collect()}
    assert s[1].version == "2.hours-6.hours---NoGrouping"
    assert s[7].vertex_label is None and s[7].with_grouping
    changes = {r.seq: (r.restarts, r.run) for r in co.control_changes(co.settings_timeline(log)).collect()}
    assert changes[0] == (False, 0) and changes[7] == (False, changes[6][1])
