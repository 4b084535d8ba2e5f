from pyspark.sql import functions as F

from edgestream.operators import registry as rg
from edgestream.operators import social as so
from edgestream.operators.threads import thread_roots
from edgestream.sources.logs import read_social_log


def test_edge_registry_is_idempotent_and_order_free(spark, tiny):
    log = read_social_log(spark, tiny)
    one_pass = rg.edge_table(rg.merge_edges(None, None, so.social_edges(log))[0])
    reg = seen = None
    for part in [3, 1, 1, 0, 2, 4, 5, 6, 7, 3]:
        reg, seen = rg.merge_edges(reg, seen, so.social_edges(log.where(F.col("log_partition") == part)))
        reg, seen = reg.checkpoint(), seen.checkpoint()
    sliced = rg.edge_table(reg)
    assert sorted(map(tuple, sliced.collect())) == sorted(map(tuple, one_pass.collect()))


def test_thread_roots(spark):
    # Made-up reply edges for the test: a chain, a cycle and a dangling comment.
    rows = [(1, "c1", "Comment", "c2", "Comment"), (2, "c2", "Comment", "w1", "Weibo"),
            (3, "c3", "Comment", "c1", "Comment"), (4, "c4", "Comment", "c5", "Comment"),
            (5, "c5", "Comment", "c4", "Comment"), (6, "c6", "Comment", "c9", "Comment"),
            (7, "c7", "Comment", "u1", "User")]
    edges = spark.createDataFrame(rows, "record_id long, src_id string, src_label string, dst_id string, dst_label string")
    edges = edges.withColumn("edge_label", F.lit("ReplyOf")).withColumn("ts", F.timestamp_millis(F.col("record_id")))
    got = {r.comment_id: (r.root_id, r.depth) for r in thread_roots(edges).collect()}
    assert got == {"c1": ("w1", 2), "c2": ("w1", 1), "c3": ("w1", 3), "c4": (None, None), "c5": (None, None),
                   "c6": (None, None), "c7": (None, None)}
