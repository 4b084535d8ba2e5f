"""Snapshot jobs: latest edges and vertices per window, batches and documents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgestream.functions import render
from edgestream.operators import snapshot as sn
from edgestream.operators import social as so
from edgestream.operators import summary as su
from edgestream.operators.asof import stamp
from edgestream.operators.windows import with_dynamic_windows
from edgestream.plans.control import last_ms, settings
from edgestream.plans.social import REPORT_SIZE_MS, REPORT_SLIDE_MS, edges
from edgestream.sinks import written_once
from edgestream.sources.logs import read_social_log

WINDOW = ["window_start", "window_end"]
EDGE_KEEP = ["record_id", "ts", "edge_label", "remark", "src_id", "src_label", "dst_id", "dst_label"]
VERTEX_ATTRS = ["vertex_type", "name", "city", "age", "gender", "agent", "des"]
# 'target' comes after 'source', as it should where both are the same vertex.
OCCURRENCE = ["ts", "edge_id", "role", "record_id"]
DETAIL_BATCH = 100


def edge_json_job(spark: SparkSession, root: str) -> DataFrame:
    e = edges(spark, root)
    obj = render.edge_object(F.col("edge_id"), F.col("edge_label"), F.lit(1), F.col("src_id"),
                             F.col("dst_id"), F.col("ts"), F.col("remark"))
    return e.select("record_id", F.to_json(obj).alias("edge_json"))


def _props() -> F.Column:
    return render.social_properties(*[F.col(n) for n in ("name", "city", "gender", "age", "agent", "des")])


def vertex_json_job(spark: SparkSession, root: str) -> DataFrame:
    v = so.social_vertices(read_social_log(spark, root))
    obj = render.vertex_object(F.col("vertex_id"), F.col("vertex_label"), F.lit(1), _props())
    return v.select("record_id", "role", F.to_json(obj).alias("vertex_json"))


def snapshot_edges(windowed: DataFrame, keys: list[str]) -> DataFrame:
    """One edge per key and edge id, latest by (ts, record_id)."""
    return sn.latest_per_key(windowed, keys + ["edge_id"], ["ts", "record_id"], EDGE_KEEP)


def _before_later(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Each row in those of its report windows that end before the next row of the same ``keys`` comes.

    So every window holds the latest row of each key, and only single rows are
    shuffled and sorted: windows that come from a generator, unlike Spark's own,
    leave their copies where the row was.
    """
    later = F.lead("ts").over(Window.partitionBy(*keys).orderBy(*order))
    sized = rows.withColumns({"_later": later, "_size": F.lit(REPORT_SIZE_MS), "_slide": F.lit(REPORT_SLIDE_MS)})
    windowed = with_dynamic_windows(sized, "_size", "_slide")
    return windowed.where(F.col("_later").isNull() | (F.col("_later") >= F.col("window_end"))).drop("_later", "_size", "_slide")


def report_edges(edges: DataFrame) -> DataFrame:
    """Each report window's edges, one per edge id, the latest by (ts, record_id)."""
    return _before_later(edges, ["edge_id"], ["ts", "record_id"])


def report_spans(edges: DataFrame) -> DataFrame:
    """The rows of ``report_edges``, each edge once, with the starts of its first and last window, ``first_ms`` and ``last_ms``."""
    later = F.lead("ts").over(Window.partitionBy("edge_id").orderBy("ts", "record_id"))

    def last_start(ms: F.Column) -> F.Column:
        return ms - F.pmod(ms, F.lit(REPORT_SLIDE_MS))

    at = F.unix_millis("ts")
    # Windows that end by the time of the next version do not hold it; ``least`` skips nulls.
    last = F.least(last_start(at), last_start(F.unix_millis("_later") - REPORT_SIZE_MS))
    spans = edges.withColumn("_later", later).withColumns({"first_ms": last_start(at - REPORT_SIZE_MS) + REPORT_SLIDE_MS, "last_ms": last})
    return spans.where("first_ms <= last_ms").drop("_later")


def report_vertices(occurrences: DataFrame) -> DataFrame:
    """Each report window's vertices with their latest attributes.

    The latest occurrence is first found per slide, in which all rows share
    their windows, by partial aggregates: some vertices are in very many edges.
    """
    pane = F.floor(F.unix_millis("ts") / REPORT_SLIDE_MS)
    latest = sn.latest_per_key(occurrences.withColumn("_pane", pane), ["_pane", "vertex_label", "vertex_id"], OCCURRENCE,
                               VERTEX_ATTRS + ["ts"])
    windowed = _before_later(latest, ["vertex_label", "vertex_id"], ["_pane"])
    return windowed.select(*WINDOW, "vertex_label", "vertex_id", *VERTEX_ATTRS)


def snapshot_edges_job(spark: SparkSession, root: str) -> DataFrame:
    s = report_edges(edges(spark, root))
    return s.select(*WINDOW, "edge_id", *EDGE_KEEP)


def snapshot_vertices_job(spark: SparkSession, root: str) -> DataFrame:
    s = report_vertices(so.social_vertices(read_social_log(spark, root), with_edge=True))
    return s.select(*WINDOW, "vertex_label", "vertex_id", *VERTEX_ATTRS)


def snapshot_size_job(spark: SparkSession, root: str) -> DataFrame:
    return snapshot_edges_job(spark, root).groupBy(*WINDOW).agg(F.count(F.lit(1)).alias("edge_total"))


def batched(snap_edges: DataFrame, keys: list[str], size: int) -> DataFrame:
    """Number each key's edges by (ts, edge_id) and cut them into batches of ``size``."""
    p = sn.positions(snap_edges, keys, ["ts", "edge_id"])
    return p.withColumn("batch", sn.batch_number(F.col("position"), size)).drop("position")


def snapshot_batches_job(spark: SparkSession, root: str) -> DataFrame:
    # Only the edges' order counts here.
    times = so.valid_records(read_social_log(spark, root), ["record_id", "edge_id", "ts"])
    b = batched(report_edges(times), WINDOW, DETAIL_BATCH)
    return b.select(*WINDOW, "edge_id", "batch")


def weighted_batches_job(spark: SparkSession, root: str) -> DataFrame:
    summary = su.window_edge_summary(edges(spark, root), REPORT_SIZE_MS, REPORT_SLIDE_MS)
    b = sn.weighted_batches(summary, WINDOW, ["src_label", "edge_label", "dst_label"], "edge_count", 100, [])
    return b.select(*WINDOW, "src_label", "edge_label", "dst_label", "edge_count", "batch")


def detail_documents(batches: DataFrame, vertex_attrs: DataFrame, keys: list[str],
                     vertex_keys: list[str], version: str | None,
                     extra: dict | None = None) -> DataFrame:
    """One document per key and batch from batched edges and per-window vertex attributes.

    ``keys`` identify a batch's snapshot (``batch`` is added); ``vertex_keys``
    (a prefix of ``keys``) join vertices to their window's attributes.
    """
    edge_obj = render.edge_object(F.col("edge_id"), F.col("edge_label"), F.lit(1), F.col("src_id"),
                                  F.col("dst_id"), F.col("ts"), F.col("remark"))
    e_docs = batches.groupBy(*keys, "batch").agg(F.collect_list(edge_obj).alias("edges"),
                                                F.count(F.lit(1)).alias("n_edges"))
    ends = batches.select(*keys, "batch", F.inline(F.array(
        F.struct(F.col("src_id").alias("vertex_id"), F.col("src_label").alias("vertex_label")),
        F.struct(F.col("dst_id").alias("vertex_id"), F.col("dst_label").alias("vertex_label")))))
    # Shuffled once, as the join needs them.
    ends = ends.repartition(*vertex_keys, "vertex_label", "vertex_id").distinct()
    attrs = ends.join(vertex_attrs.hint("merge"), vertex_keys + ["vertex_label", "vertex_id"], "left")
    v_obj = render.vertex_object(F.col("vertex_id"), F.col("vertex_label"), F.lit(1), _props())
    v_docs = attrs.groupBy(*keys, "batch").agg(F.collect_list(v_obj).alias("vertices"),
                                              F.count(F.lit(1)).alias("n_vertices"))
    j = e_docs.join(v_docs.hint("merge"), keys + ["batch"], "left")
    extra_cols = {"windowStart": F.unix_millis("window_start"), "windowEnd": F.unix_millis("window_end"),
                  "batch": F.col("batch")}
    extra_cols.update(extra or {})
    doc = render.document(F.col("vertices"), F.col("edges"), F.col(version) if version else F.lit(None),
                          F.unix_millis("window_end"), extra_cols)
    return j.withColumn("document", doc)


def decoded_once(spark: SparkSession, root: str) -> DataFrame:
    """Valid social edges with endpoint properties, decoded once and stored.

    Jobs with several branches over the same edges read this copy instead of
    parsing the log once per branch.
    """
    return written_once(so.edges_with_properties(read_social_log(spark, root)), "decoded_edges")


def endpoint_occurrences(edges: DataFrame) -> DataFrame:
    """Both endpoints of every edge occurrence with their typed properties."""
    return edges.select(F.inline(F.array(
        F.struct("record_id", "edge_id", "ts", F.lit("source").alias("role"), F.col("src_id").alias("vertex_id"),
                 F.col("src_label").alias("vertex_label"), F.col("src_type").alias("vertex_type"),
                 F.col("src_props").alias("p")),
        F.struct("record_id", "edge_id", "ts", F.lit("target").alias("role"), F.col("dst_id").alias("vertex_id"),
                 F.col("dst_label").alias("vertex_label"), F.col("dst_type").alias("vertex_type"),
                 F.col("dst_props").alias("p"))))).select("*", "p.*").drop("p")


def snapshot_json_job(spark: SparkSession, root: str) -> DataFrame:
    decoded = decoded_once(spark, root)
    snap = report_edges(decoded.select("edge_id", *EDGE_KEEP)).transform(written_once, "snapshot_edges")
    b = stamp(batched(snap, WINDOW, DETAIL_BATCH), settings(spark, root), last_ms(), ["version"])
    verts = report_vertices(endpoint_occurrences(decoded))
    docs = detail_documents(b, verts, WINDOW + ["version"], WINDOW, "version")
    return docs.select(*WINDOW, "batch", "document")
