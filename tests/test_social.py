import os

import pytest
from pyspark.sql import functions as F

from edgestream.operators import social as so
from edgestream.plans import social
from edgestream.sources.logs import SOCIAL_LOG_SCHEMA, read_social_log
from tests.reference import social_reference


def _ms(ts):
    return None if ts is None else int(ts.timestamp() * 1000 + 0.5)


@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_decoder_matches_python_json(spark, request, which):
    root = request.getfixturevalue(which)
    log = read_social_log(spark, root)
    want, want_rej = social_reference([(r.record_id, r.value) for r in log.select("record_id", "value").collect()])
    got = {r.record_id: (r.edge_id, r.edge_label, r.remark, _ms(r.ts), r.src_id, r.src_label, r.dst_id, r.dst_label)
           for r in so.social_edges(log).collect()}
    got_rej = {r.record_id: r.reason for r in so.social_rejects(log).collect()}
    assert got == want
    assert got_rej == want_rej


def _log(spark, values):
    rows = [(i, 0, i, None, None, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, SOCIAL_LOG_SCHEMA)


def test_hand_written_records(spark):
    # Made-up records for the test.
    ok = ('{"id":"e1","label":"Author","remark":"Weibo","source":{"id":"u1","label":"User","name":"Lin",'
          '"city":"Harbor","age":31,"gender":"female"},"target":{"id":"w1","label":"Weibo","name":"first post",'
          '"agent":"web"},"timestamp":"1704067225000"}')
    no_remark = '{"id":"e2","label":"At","source":{"id":"c1","label":"Comment"},"target":{"id":"u1"},"timestamp":5}'
    as_string = ('{"id":"e3","label":"Fans","source":"{\\"id\\":\\"u2\\",\\"age\\":\\"7\\"}",'
                 '"target":{"id":"u1","label":"User"},"timestamp":1}')
    bad = ['{"id":"e4","label":"author","source":{"id":"a"},"target":{"id":"b"},"timestamp":1}',
           '{"id":"e5","label":"At","source":{"id":"a"},"target":{"id":"b"},"timestamp":"1.5"}',
           '{"id":"e6","label":"At","source":{"id":"a"},"target":null,"timestamp":1}',
           '{"id":"e7","label":"At","source":{"id":"a"},"target":{"id":"b"},"timestamp":1} tail',
           '{"label":"At","source":{"id":"a"},"target":{"id":"b"},"timestamp":1}', None]
    log = _log(spark, [ok, no_remark, as_string] + bad)
    edges = {r.edge_id: r for r in so.social_edges(log).collect()}
    assert set(edges) == {"e1", "e2", "e3"}
    assert edges["e2"].src_label == "Comment" and edges["e2"].dst_label == "User"
    assert edges["e3"].src_label == "User"
    reasons = {r.record_id: r.reason for r in so.social_rejects(log).collect()}
    assert reasons == {3: "unknown_relation", 4: "bad_timestamp", 5: "bad_endpoint", 6: "bad_json",
                       7: "missing_id", 8: "null_value"}
    verts = {(r.record_id, r.role): r for r in so.social_vertices(log).collect()}
    assert verts[(0, "source")].age == 31 and verts[(0, "target")].agent == "web"
    assert verts[(0, "target")].city is None
    assert verts[(2, "source")].age == 7
    types = {r.record_id: (r.src_type, r.dst_type) for r in so.social_endpoint_types(log).collect()}
    assert types[1] == ("Comment", "User")


def test_window_summary_laws(spark, tiny):
    edges = social.edges(spark, tiny)
    n = edges.count()
    summary = social.window_edge_summary_job(spark, tiny)
    assert summary.agg(F.sum("edge_count")).first()[0] == 3 * n
    verts = social.window_vertex_summary_job(spark, tiny)
    per_e = summary.groupBy("window_start").agg(F.sum("edge_count").alias("e"))
    per_v = verts.groupBy("window_start").agg(F.sum("occurrences").alias("v"))
    assert per_e.join(per_v, "window_start").where(F.col("v") != 2 * F.col("e")).count() == 0
    approx = social.window_distinct_vertices_approx_job(spark, tiny)
    exact = (so.edge_endpoints(edges).transform(lambda d: d)
             .select("ts", "vertex_label", "vertex_id"))
    from edgestream.operators.windows import with_fixed_windows
    exact = (with_fixed_windows(exact, social.REPORT_SIZE_MS, social.REPORT_SLIDE_MS)
             .groupBy("window_start", "vertex_label").agg(F.countDistinct("vertex_id").alias("x")))
    j = approx.join(exact, ["window_start", "vertex_label"])
    assert j.where(F.abs(F.col("distinct_vertices") - F.col("x")) > 0.05 * F.col("x")).count() == 0


def test_log_records_keep_every_delivery(spark, tiny):
    log = read_social_log(spark, tiny)
    assert social.log_records_job(spark, tiny).count() == log.count()
    assert "msg_key" not in social.log_records_job(spark, tiny).columns


def test_data_dir_is_set():
    assert os.environ["TEST_DATA_DIR"]
