"""End-to-end controlled graph jobs: per-edge messages and snapshot documents.

Two ways of applying control settings are offered:

* *per edge* (``social_edge_messages``, ``social_snapshot_batches``): each
  edge takes the setting in force at its own event time, passes its exact
  label filters and is windowed with its size and slide;
* *at window close* (``detail_window_snapshots``, ``summary_window_snapshots``):
  edges are windowed with the setting at their time, and each window's
  content is filtered by the setting in force when the window closes,
  matching labels as substrings of the raw filter texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgestream.functions import render
from edgestream.operators import snapshot as sn
from edgestream.operators import social as so
from edgestream.operators import summary as su
from edgestream.operators import trips as tr
from edgestream.operators.asof import stamp
from edgestream.operators.subgraph import exact_checks, substring_checks
from edgestream.operators.windows import with_dynamic_windows
from edgestream.plans import snapshots as snp
from edgestream.plans.control import label_projection, last_ms, settings
from edgestream.sources.logs import read_social_log, read_trip_log
from edgestream.sinks import publish_table, written_once

WINDOW = ["window_start", "window_end"]
SNAPSHOT_KEY = WINDOW + ["version"]
MESSAGE_BATCH = 100
DETAIL_BATCH = 50
SUMMARY_WEIGHT = 100


def _shown(rows: DataFrame, props: str, hidden: Column) -> Column:
    """The property struct ``props``, never null: hidden or missing properties are written as ``{}``."""
    return F.struct(*[F.when(~hidden, F.col(f"{props}.{n}")).alias(n) for n in rows.schema[props].dataType.names])


def edge_message(rows: DataFrame) -> Column:
    """One graph document for one (projected) edge row.

    Detail mode sends both endpoints with their properties; summary mode
    sends label vertices (id = label) without properties.  A self-loop sends
    one vertex.
    """
    g = F.coalesce(F.col("with_grouping"), F.lit(False))
    edge = F.struct(F.col("edge_id").alias("id"), F.col("edge_label").alias("label"),
                    F.lit(1).cast("bigint").alias("count"), F.col("src_id").alias("source"),
                    F.col("dst_id").alias("target"), F.unix_millis("ts").alias("timestamp"),
                    F.struct(F.when(~g, F.col("remark")).alias("remark")).alias("properties"))
    src = render.vertex_object(F.col("src_id"), F.col("src_label"), F.lit(1), _shown(rows, "src_props", g))
    dst = render.vertex_object(F.col("dst_id"), F.col("dst_label"), F.lit(1), _shown(rows, "dst_props", g))
    same = F.coalesce((F.col("src_id") == F.col("dst_id")) & (F.col("src_label") == F.col("dst_label")),
                      F.lit(False))
    vertices = F.when(same, F.array(src)).otherwise(F.array(src, dst))
    return render.document(vertices, F.array(edge), F.col("version"), F.unix_millis("ts"))


def _social_stamped(spark: SparkSession, root: str, columns: list[str]) -> DataFrame:
    """Social edges with properties, stamped with the setting in force at their time."""
    return stamp(so.edges_with_properties(read_social_log(spark, root)), settings(spark, root), F.col("ts"), columns)


def _stamped_by_edge(spark: SparkSession, root: str, columns: list[str], kept: Column) -> DataFrame:
    """The edges of ``_social_stamped`` that are ``kept``, those of an edge id together.

    Only kept edges are shuffled, and later steps can compare those of one id without another shuffle.
    """
    s = stamp(so.delivered_edges(read_social_log(spark, root)), settings(spark, root), F.col("ts"), columns)
    return s.where(kept).drop("seq", "vertex_labels", "edge_labels", "src_type", "dst_type").repartition("edge_id").distinct()


def edge_messages_job(spark: SparkSession, root: str) -> DataFrame:
    s = _social_stamped(spark, root, ["with_grouping", "version"])
    rows = label_projection(s)
    return rows.select("record_id", "version", edge_message(rows).alias("doc"))


def kept_windowed(stamped: DataFrame) -> DataFrame:
    """Stamped edges that pass their setting's exact label filters, in every window of that setting."""
    v_ok, e_ok = exact_checks()
    return with_dynamic_windows(stamped.where(v_ok & e_ok), "size_ms", "slide_ms")


MESSAGE_COLUMNS = ["record_id", "window_start", "window_end", "version", "with_grouping", "edge_id",
                   "edge_label", "src_id", "src_label", "dst_id", "dst_label", "edge_count"]
CONTROL_COLUMNS = ["vertex_labels", "edge_labels", "size_ms", "slide_ms", "with_grouping", "version"]


def windowed_messages(stamped: DataFrame) -> DataFrame:
    """A message for each kept edge, projected by mode and written once, then copied into its windows."""
    v_ok, e_ok = exact_checks()
    rows = label_projection(stamped.where(v_ok & e_ok))
    kept = [c for c in MESSAGE_COLUMNS if c not in WINDOW]
    rows = rows.select(*kept, "ts", "size_ms", "slide_ms", edge_message(rows).alias("message"))
    return with_dynamic_windows(rows, "size_ms", "slide_ms")


def social_edge_messages(spark: SparkSession, root: str) -> DataFrame:
    return windowed_messages(_social_stamped(spark, root, CONTROL_COLUMNS)).select(*MESSAGE_COLUMNS, "message")


def social_edge_messages_job(spark: SparkSession, root: str) -> DataFrame:
    """Publish the messages and the quarantine, then return the published messages."""
    quarantine = so.social_rejects(read_social_log(spark, root))
    publish_table(spark, quarantine, "social_quarantine")
    return publish_table(spark, social_edge_messages(spark, root), "social_edge_messages")


def trip_edge_messages(spark: SparkSession, root: str) -> DataFrame:
    trips = tr.valid_trips(read_trip_log(spark, root), tr.TRIP_COLUMNS)
    e = tr.trip_edges(trips, with_properties=True)
    s = stamp(e, settings(spark, root), F.col("ts"), CONTROL_COLUMNS).withColumn("remark", F.lit(None).cast("string"))
    cols = ["record_id", "edge_label"] + [c for c in MESSAGE_COLUMNS if c not in ("record_id", "edge_label")]
    return windowed_messages(s).select(*cols, "message")


def trip_edge_messages_job(spark: SparkSession, root: str) -> DataFrame:
    publish_table(spark, tr.trip_rejects(read_trip_log(spark, root)), "trip_quarantine")
    return publish_table(spark, trip_edge_messages(spark, root), "trip_edge_messages")


def social_snapshot_batches(spark: SparkSession, root: str) -> DataFrame:
    """Per window and setting, one document per batch of up to 100 edges.

    Detail keys keep the latest occurrence of each edge id; summary keys count
    windowed edges per label triple.  The mode is part of the version, so a
    key holds one kind only.
    """
    v_ok, e_ok = exact_checks()
    kept = _stamped_by_edge(spark, root, CONTROL_COLUMNS, v_ok & e_ok)
    # A version names its window and slide, so an edge is the latest in each window that ends before the next one comes.
    later = F.lead("ts").over(Window.partitionBy("edge_id", "version").orderBy("ts", "record_id"))
    once = written_once(kept.withColumn("later", later), "stamped_edges")
    w = with_dynamic_windows(once, "size_ms", "slide_ms")
    return snapshot_batches(w.withColumn("latest", F.col("later").isNull() | (F.col("later") >= F.col("window_end"))))


def snapshot_batches(w: DataFrame) -> DataFrame:
    """The documents of ``social_snapshot_batches`` for stamped, filtered and windowed edges.

    ``latest`` marks the last occurrence of each edge id in its snapshot.
    """
    detail = w.where(~F.col("with_grouping"))
    summary = w.where(F.col("with_grouping"))

    d_edges = detail.where("latest").select(*SNAPSHOT_KEY, "edge_id", *snp.EDGE_KEEP)
    d_batches = snp.batched(d_edges, SNAPSHOT_KEY, MESSAGE_BATCH)
    verts = detail.select(*SNAPSHOT_KEY, F.inline(F.array(
        F.struct("record_id", "edge_id", "ts", F.lit(0).alias("_r"), F.col("src_id").alias("vertex_id"),
                 F.col("src_label").alias("vertex_label"), F.col("src_props").alias("p")),
        F.struct("record_id", "edge_id", "ts", F.lit(1).alias("_r"), F.col("dst_id").alias("vertex_id"),
                 F.col("dst_label").alias("vertex_label"), F.col("dst_props").alias("p")))))
    latest_v = sn.latest_per_key(verts, SNAPSHOT_KEY + ["vertex_label", "vertex_id"],
                                 ["ts", "edge_id", "_r", "record_id"], ["p"]).select("*", "p.*").drop("p")
    d_docs = snp.detail_documents(d_batches, latest_v, SNAPSHOT_KEY, SNAPSHOT_KEY, "version")
    d_out = d_docs.withColumn("total_count", F.col("n_edges"))

    triples = (summary.groupBy(*SNAPSHOT_KEY, "src_label", "edge_label", "dst_label")
               .agg(F.count(F.lit(1)).alias("edge_count")))
    s_out = summary_documents(triples, SNAPSHOT_KEY, position_batches=MESSAGE_BATCH)
    cols = [*SNAPSHOT_KEY, "batch", "n_edges", "total_count", "document"]
    return d_out.select(*cols).unionByName(s_out.select(*cols))


def social_snapshot_batches_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(spark, social_snapshot_batches(spark, root), "social_snapshot_batches")


def summary_documents(rows: DataFrame, keys: list[str], position_batches: int | None = None,
                      weight_threshold: int | None = None) -> DataFrame:
    """Label-graph documents from summary rows (``src_label, edge_label, dst_label, edge_count``).

    Rows may carry ``src_id`` / ``dst_id`` (split twin vertices); otherwise ids
    are the labels.  Batches are fixed-size by label-triple order, or close
    once their counts reach ``weight_threshold``.
    """
    if "src_id" not in rows.columns:
        rows = rows.withColumn("src_id", F.col("src_label")).withColumn("dst_id", F.col("dst_label"))
    if weight_threshold is not None:
        b = sn.weighted_batches(rows, keys, ["src_label", "edge_label", "dst_label"], "edge_count",
                                weight_threshold, ["src_id", "dst_id"])
    else:
        order = ["src_label", "edge_label", "dst_label"]
        pos = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        b = rows.withColumn("batch", sn.batch_number(pos, position_batches))
    edge = F.struct(F.col("edge_label").alias("id"), F.col("edge_label").alias("label"),
                    F.col("edge_count").alias("count"), F.col("src_id").alias("source"),
                    F.col("dst_id").alias("target"), F.unix_millis("window_end").alias("timestamp"),
                    render.empty_properties().alias("properties"))
    e_docs = b.groupBy(*keys, "batch").agg(F.collect_list(edge).alias("edges"),
                                           F.count(F.lit(1)).alias("n_edges"),
                                           F.sum("edge_count").cast("bigint").alias("total_count"))
    weights = su.summary_graph(b.select(*keys, "batch", "src_id", "src_label", "edge_label", "dst_id",
                                        "dst_label", "edge_count"),
                               extra_keys=[k for k in keys if k not in WINDOW] + ["batch"])
    v = render.vertex_object(F.col("vertex_id"), F.col("vertex_label"), F.col("weight"),
                             render.empty_properties())
    v_docs = weights.groupBy(*keys, "batch").agg(F.collect_list(v).alias("vertices"))
    j = e_docs.join(v_docs, keys + ["batch"])
    doc = render.document(F.col("vertices"), F.col("edges"),
                          F.col("version") if "version" in j.columns else F.lit(None),
                          F.unix_millis("window_end"),
                          {"windowStart": F.unix_millis("window_start"),
                           "windowEnd": F.unix_millis("window_end"), "batch": F.col("batch")})
    return j.withColumn("document", doc)


def _kept_at_close(windowed: DataFrame, spark: SparkSession, root: str) -> DataFrame:
    """Rows that pass the filters of the setting in force at their window's last millisecond."""
    closing = stamp(windowed, settings(spark, root), last_ms(), ["vertex_label", "edge_label_filter", "version"])
    v_ok, e_ok = substring_checks()
    return closing.where(v_ok & e_ok)


def detail_window_edges(spark: SparkSession, root: str) -> DataFrame:
    """Edges of detail mode in every window that keeps them at its close; ``latest`` marks the last one of its edge id."""
    s = _stamped_by_edge(spark, root, ["size_ms", "slide_ms", "with_grouping"], ~F.col("with_grouping"))
    w = with_dynamic_windows(s, "size_ms", "slide_ms").drop("size_ms", "slide_ms", "with_grouping")
    kept = _kept_at_close(w, spark, root).drop("seq", "vertex_label", "edge_label_filter")
    return sn.mark_latest(kept, [*SNAPSHOT_KEY, "edge_id"], ["ts", "record_id"])


def detail_window_documents(kept: DataFrame) -> DataFrame:
    """One document per window and batch of 50 edges, from the rows of ``detail_window_edges``."""
    key = WINDOW + ["version"]
    latest = kept.where("latest").select(*key, "edge_id", *snp.EDGE_KEEP)
    b = snp.batched(latest, key, DETAIL_BATCH)
    verts = kept.select(*key, F.inline(F.array(
        F.struct("record_id", "edge_id", "ts", F.lit(0).alias("_r"), F.col("src_id").alias("vertex_id"),
                 F.col("src_label").alias("vertex_label"), F.col("src_props").alias("p")),
        F.struct("record_id", "edge_id", "ts", F.lit(1).alias("_r"), F.col("dst_id").alias("vertex_id"),
                 F.col("dst_label").alias("vertex_label"), F.col("dst_props").alias("p")))))
    latest_v = sn.latest_per_key(verts, key + ["vertex_label", "vertex_id"],
                                 ["ts", "edge_id", "_r", "record_id"], ["p"]).select("*", "p.*").drop("p")
    docs = snp.detail_documents(b, latest_v, key, key, "version")
    return docs.select(*WINDOW, "batch", "version", "n_edges", "n_vertices", "document")


def detail_window_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return detail_window_documents(written_once(detail_window_edges(spark, root), "window_edges"))


def detail_window_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(spark, detail_window_snapshots(spark, root), "detail_window_snapshots")


def summary_window_counts(spark: SparkSession, root: str) -> DataFrame:
    """Relation counts of summary mode in every window that keeps them at its close."""
    columns = ["record_id", "ts", "src_label", "edge_label", "dst_label"]
    s = stamp(so.valid_records(read_social_log(spark, root), columns), settings(spark, root), F.col("ts"),
              ["size_ms", "slide_ms", "with_grouping"])
    w = with_dynamic_windows(s.where(F.col("with_grouping")).select("ts", "size_ms", "slide_ms", "src_label",
                                                                    "edge_label", "dst_label"),
                             "size_ms", "slide_ms")
    counts = w.groupBy(*WINDOW, "src_label", "edge_label", "dst_label").agg(F.count(F.lit(1)).alias("edge_count"))
    return _kept_at_close(counts, spark, root)


def summary_window_documents(kept: DataFrame) -> DataFrame:
    """One document per window and batch of weight 100, from the rows of ``summary_window_counts``."""
    merged = su.merge_relations(kept, extra_keys=["version"])
    split = su.split_self_loops(merged)
    docs = summary_documents(split, WINDOW + ["version"], weight_threshold=SUMMARY_WEIGHT)
    return docs.select(*WINDOW, "batch", "version", "n_edges", "total_count", "document")


def summary_window_snapshots(spark: SparkSession, root: str) -> DataFrame:
    return summary_window_documents(summary_window_counts(spark, root))


def summary_window_snapshots_job(spark: SparkSession, root: str) -> DataFrame:
    return publish_table(spark, summary_window_snapshots(spark, root), "summary_window_snapshots")
