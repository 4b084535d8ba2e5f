from pyspark.sql import functions as F
from edgestream.operators import summary as su
from edgestream.operators.windows import with_dynamic_windows, with_fixed_windows
from edgestream.plans import social


def test_dynamic_equals_fixed_under_constant_settings(spark, tiny):
    e = social.edges(spark, tiny).select("record_id", "ts")
    fixed = with_fixed_windows(e, 5 * 3600_000, 2 * 3600_000).select("record_id", "window_start", "window_end")
    dyn = with_dynamic_windows(e.withColumn("size", F.lit(5 * 3600_000)).withColumn("slide", F.lit(2 * 3600_000)),
                               "size", "slide").select("record_id", "window_start", "window_end")
    assert fixed.exceptAll(dyn).count() == 0 and dyn.exceptAll(fixed).count() == 0


def test_gap_windows(spark):
    df = spark.createDataFrame([(0, 1_000), (1, 3_500), (2, 2_999)], "id int, ms long").withColumn(
        "ts", F.timestamp_millis("ms"))
    w = with_fixed_windows(df, 1_000, 3_000)
    got = sorted((r.id, r.window_start.timestamp()) for r in w.collect())
    assert [g[0] for g in got] == [1]


def test_merge_split_weights(spark):
    rows = [("Author", "User", "Weibo", 3), ("At", "Weibo", "User", 2), ("Author", "User", "Comment", 1),
            ("Fans", "User", "User", 4), ("ReplyOf", "Comment", "Comment", 2)]
    df = spark.createDataFrame([(0, 1, r[1], r[0], r[2], r[3]) for r in rows],
                               "ws long, we long, src_label string, edge_label string, dst_label string, edge_count long")
    df = df.select(F.timestamp_millis("ws").alias("window_start"), F.timestamp_millis("we").alias("window_end"),
                   "src_label", "edge_label", "dst_label", "edge_count")
    merged = su.merge_relations(df)
    got = {(r.src_label, r.edge_label, r.dst_label): r.edge_count for r in merged.collect()}
    assert got[("User", "At | Author", "Weibo")] == 5 and sum(got.values()) == 12
    weights = {(r.vertex_id): r.weight for r in su.summary_graph(su.split_self_loops(merged)).collect()}
    assert weights == {"User": 10, "User1": 4, "Weibo": 5, "Comment": 5}


def test_summary_union_round_trip(spark, tiny):
    only = social.summary_edges_only_job(spark, tiny)
    direct = social.window_edge_summary_job(spark, tiny)
    assert only.exceptAll(direct.select(*only.columns)).count() == 0
    assert direct.count() == only.count()
