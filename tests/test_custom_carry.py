from pyspark.sql import Window
from pyspark.sql import functions as F

from edgestream.operators import social as so
from edgestream.operators import trips as tr
from edgestream.operators.carry import carry_forward
from edgestream.operators.custom import CANONICAL_COLUMNS, apply_transforms, map_records
from edgestream.plans.custom import reverse_relation, social_record_edges, trip_line_edges
from edgestream.sources.logs import read_social_log, read_trip_log


def test_python_mapper_matches_column_decoder(spark, odd):
    log = read_social_log(spark, odd)
    mapped = map_records(log.dropDuplicates(["record_id"]), social_record_edges)
    builtin = so.social_edges(log).select(*CANONICAL_COLUMNS)
    assert mapped.exceptAll(builtin).count() == 0 and builtin.exceptAll(mapped).count() == 0


def test_trip_mapper_matches_column_decoder_up_to_ids(spark, odd):
    log = read_trip_log(spark, odd)
    cols = ["edge_label", "ts", "src_label", "dst_label"]
    mapped = map_records(log.dropDuplicates(["record_id"]), trip_line_edges).select(*cols)
    builtin = tr.trip_edges(tr.valid_trips(log, tr.TRIP_COLUMNS)).select(*cols)
    assert mapped.exceptAll(builtin).count() == 0 and builtin.exceptAll(mapped).count() == 0


def test_transforms_chain_in_order(spark, tiny):
    edges = so.social_edges(read_social_log(spark, tiny))
    out = apply_transforms(edges, lambda df: df.where(F.col("edge_label") == "At"), reverse_relation("At"))
    flipped = out.where(F.col("src_label") == "User").count()
    assert flipped == edges.where((F.col("edge_label") == "At") & (F.col("dst_label") == "User")).count()


def test_bucketed_carry_forward_matches_running_window(spark, tiny):
    edges = so.social_edges(read_social_log(spark, tiny))
    partly = edges.withColumn("stamp", F.when(F.col("record_id") % 7 == 0, F.col("record_id")))
    got = carry_forward(partly, "stamp", "edge_label", ["ts", "edge_id", "record_id"], default=0,
                        bucket_ms=1_800_000, out="carried")
    w = Window.partitionBy("edge_label").orderBy("ts", "edge_id", "record_id").rowsBetween(
        Window.unboundedPreceding, 0)
    want = partly.withColumn("carried", F.coalesce(F.last("stamp", ignorenulls=True).over(w), F.lit(0)))
    key = ["record_id", "carried"]
    assert got.select(*key).exceptAll(want.select(*key)).count() == 0
    assert got.count() == edges.count()
