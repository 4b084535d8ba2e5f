"""Decode social-network records into typed property-graph edges.

A record is one JSON edge object::

    {"id", "label", "remark", "source": {...}, "target": {...}, "timestamp"}

``label`` is the relation; ``remark`` equal to ``Weibo`` marks the ambiguous
endpoint as a post, anything else (or none) as a comment.  Endpoints are
objects, or strings holding one JSON object.  The timestamp is epoch
milliseconds, quoted or bare.

Decoding is one narrow projection: the record is parsed once, each endpoint
once, and no shuffle happens until duplicate deliveries are removed by
``record_id`` on the already-projected columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestream.functions.text import (epoch_ms_or_null, integer_text, materialize, parsed_object,
                                       single_object, string_value)

# The six relations of the social graph.
RELATIONS = ["Fans", "At", "Author", "ReplyOf", "BelongTo", "Mentioned"]

# Vertex types of the social graph.
VERTEX_TYPES = ["User", "Weibo", "Comment", "Tag"]

RECORD_FIELDS = "id VARIANT, label STRING, remark STRING, source STRING, target STRING, timestamp STRING"
ENDPOINT_FIELDS = ("id VARIANT, label STRING, name STRING, city STRING, age STRING, "
                   "gender STRING, agent STRING, desc STRING")

EDGE_COLUMNS = ["record_id", "edge_id", "edge_label", "remark", "ts", "edge_count",
                "src_id", "src_label", "dst_id", "dst_label"]

REJECT_REASONS = ["null_value", "bad_json", "missing_id", "unknown_relation",
                  "bad_endpoint", "bad_timestamp"]


def post_or_comment(remark: Column) -> Column:
    """The ambiguous endpoint type: a post when remark is exactly 'Weibo'."""
    return F.when(remark == "Weibo", F.lit("Weibo")).otherwise(F.lit("Comment"))


def endpoint_types(relation: Column, remark: Column) -> tuple[Column, Column]:
    """(source type, target type) that a relation and remark assign.

    Fans User-User; At X-User; Author User-X; ReplyOf Comment-X;
    BelongTo Weibo-Tag; Mentioned X-Weibo; X is Weibo or Comment by remark.
    """
    x = post_or_comment(remark)
    src = (F.when(relation == "Fans", "User").when(relation == "At", x)
           .when(relation == "Author", "User").when(relation == "ReplyOf", "Comment")
           .when(relation == "BelongTo", "Weibo").when(relation == "Mentioned", x))
    dst = (F.when(relation == "Fans", "User").when(relation == "At", "User")
           .when(relation == "Author", x).when(relation == "ReplyOf", x)
           .when(relation == "BelongTo", "Tag").when(relation == "Mentioned", "Weibo"))
    return src, dst


def _non_empty(c: Column) -> Column:
    return F.coalesce(c != "", F.lit(False))


def _with_text_id(parsed: Column) -> Column:
    """The parsed object with its ``id`` as text; an id that is not a JSON string becomes null."""
    found = single_object(parsed)
    return found.withField("id", string_value(found["id"]))


def parse_social(log: DataFrame) -> DataFrame:
    """Every delivered row, decoded, with ``reason`` null when it is a valid edge.

    Columns: the log position, ``reason``, the edge columns and two endpoint
    structs ``src`` / ``dst`` with the raw endpoint attributes.  Duplicate
    deliveries are still present.  The record and each endpoint are parsed
    exactly once per row.
    """
    base = materialize(log.select("record_id", "log_time", "value"),
                       parsed_object(F.col("value"), RECORD_FIELDS).alias("_rarr"))
    rec = base.select("record_id", "log_time", "value", _with_text_id(F.col("_rarr")).alias("r"))
    eps = materialize(rec,
                      parsed_object(F.col("r.source"), ENDPOINT_FIELDS).alias("_sarr"),
                      parsed_object(F.col("r.target"), ENDPOINT_FIELDS).alias("_darr"))
    staged = eps.select(
        "record_id", "log_time", "value", "r",
        _with_text_id(F.col("_sarr")).alias("src"), _with_text_id(F.col("_darr")).alias("dst"),
        epoch_ms_or_null(F.col("r.timestamp")).alias("ts_ms"))
    reason = (F.when(F.col("value").isNull(), "null_value")
              .when(F.col("r").isNull(), "bad_json")
              .when(~_non_empty(F.col("r.id")), "missing_id")
              .when(~F.coalesce(F.col("r.label").isin(RELATIONS), F.lit(False)), "unknown_relation")
              .when(~_non_empty(F.col("src.id")) | ~_non_empty(F.col("dst.id")), "bad_endpoint")
              .when(F.col("ts_ms").isNull(), "bad_timestamp"))
    src_type, dst_type = endpoint_types(F.col("r.label"), F.col("r.remark"))
    return staged.select(
        "record_id", "log_time", "value", reason.alias("reason"),
        F.col("r.id").alias("edge_id"),
        F.col("r.label").alias("edge_label"),
        F.col("r.remark").alias("remark"),
        F.timestamp_millis(F.col("ts_ms")).alias("ts"),
        F.lit(1).cast("bigint").alias("edge_count"),
        F.col("src.id").alias("src_id"),
        F.coalesce(F.col("src.label"), src_type).alias("src_label"),
        F.col("dst.id").alias("dst_id"),
        F.coalesce(F.col("dst.label"), dst_type).alias("dst_label"),
        src_type.alias("src_type"), dst_type.alias("dst_type"),
        F.col("src"), F.col("dst"),
    )


def valid_records(log: DataFrame, columns: list) -> DataFrame:
    """Decoded valid records projected to ``columns``, one row per record_id.

    Copies of a record carry the same value, so their decoded columns are
    identical and a hash ``distinct`` on the (already narrow) projection
    removes them without a sort.
    """
    return parse_social(log).where(F.col("reason").isNull()).select(*columns).distinct()


def social_edges(log: DataFrame) -> DataFrame:
    """One typed edge per distinct valid record (repeated deliveries collapse)."""
    return valid_records(log, EDGE_COLUMNS)


def social_rejects(log: DataFrame) -> DataFrame:
    """One row per distinct record that cannot become an edge, with the first failing check."""
    return (parse_social(log).where(F.col("reason").isNotNull())
            .select("record_id", "log_time", "reason", "value")
            .dropDuplicates(["record_id"]))


def social_endpoint_types(log: DataFrame) -> DataFrame:
    """Endpoint types chosen by relation and remark, beside the edge's relation."""
    return valid_records(log, ["record_id", "edge_label", "remark", "src_type", "dst_type"])


def _age(text: Column) -> Column:
    return F.when(integer_text(text, signed=True), text.try_cast("int"))


def _vertex_attrs(ep: str, vtype: Column) -> list[Column]:
    """Typed attributes of one endpoint: only those its type keeps survive."""
    is_user = vtype == "User"
    is_post = vtype.isin("Weibo", "Comment")
    is_tag = vtype == "Tag"
    return [
        F.col(f"{ep}.name").alias("name"),
        F.when(is_user, F.col(f"{ep}.city")).alias("city"),
        F.when(is_user, _age(F.col(f"{ep}.age"))).alias("age"),
        F.when(is_user, F.col(f"{ep}.gender")).alias("gender"),
        F.when(is_post, F.col(f"{ep}.agent")).alias("agent"),
        F.when(is_tag, F.col(f"{ep}.desc")).alias("des"),
    ]


VERTEX_COLUMNS = ["record_id", "role", "vertex_id", "vertex_label", "vertex_type",
                  "name", "city", "age", "gender", "agent", "des"]


def social_vertices(log: DataFrame, with_edge: bool = False) -> DataFrame:
    """Both endpoints of every valid record with the attributes of their type.

    ``with_edge`` adds the edge's ``edge_id`` and ``ts`` for window and
    latest-occurrence logic.
    """
    valid = valid_records(log, ["record_id", "edge_id", "ts", "src_id", "src_label", "src_type",
                                "dst_id", "dst_label", "dst_type", "src", "dst"])
    sides = []
    for role, ep, vid, vlabel, vtype in (("source", "src", "src_id", "src_label", "src_type"),
                                         ("target", "dst", "dst_id", "dst_label", "dst_type")):
        cols = [F.col("record_id"), F.lit(role).alias("role"), F.col(vid).alias("vertex_id"),
                F.col(vlabel).alias("vertex_label"), F.col(vtype).alias("vertex_type")]
        cols += _vertex_attrs(ep, F.col(vtype))
        if with_edge:
            cols += [F.col("edge_id"), F.col("ts")]
        sides.append(F.struct(*cols))
    return valid.select(F.inline(F.array(*sides)))


def flat_edges(edges: DataFrame) -> DataFrame:
    """The seven-column edge form (plus the record key)."""
    return edges.select("record_id", "edge_id", "edge_label", "src_id", "src_label",
                        "dst_id", "dst_label", "ts")


def edge_endpoints(edges: DataFrame) -> DataFrame:
    """Source and target endpoint rows of every edge, scanned once with ``inline``."""
    return edges.select(F.inline(F.array(
        F.struct(F.col("record_id"), F.lit("source").alias("role"), F.col("edge_id"),
                 F.col("src_id").alias("vertex_id"), F.col("src_label").alias("vertex_label"),
                 F.col("ts")),
        F.struct(F.col("record_id"), F.lit("target").alias("role"), F.col("edge_id"),
                 F.col("dst_id").alias("vertex_id"), F.col("dst_label").alias("vertex_label"),
                 F.col("ts")),
    )))


def vertex_properties(ep: str, vtype: Column) -> Column:
    """The typed attribute struct of one endpoint (attributes of other types are null)."""
    name, city, age, gender, agent, des = _vertex_attrs(ep, vtype)
    return F.struct(name, city, gender, age, agent, des)


def with_properties(valid: DataFrame, *more: str) -> DataFrame:
    """Valid parsed records as edges with endpoint types and typed endpoint property structs."""
    return valid.select(*more, *EDGE_COLUMNS, "src_type", "dst_type",
                        vertex_properties("src", F.col("src_type")).alias("src_props"),
                        vertex_properties("dst", F.col("dst_type")).alias("dst_props"))


def delivered_edges(log: DataFrame) -> DataFrame:
    """Edges with properties as they were delivered, with all copies of a record."""
    return with_properties(parse_social(log).where(F.col("reason").isNull()))


def edges_with_properties(log: DataFrame) -> DataFrame:
    """One edge with properties per distinct valid record of the log."""
    return delivered_edges(log).distinct()
