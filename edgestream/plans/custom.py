"""Examples of the extension points as runnable jobs.

``custom_edge_mapper`` decodes both logs with plain per-record Python
mappers (``json`` and ``csv`` from the standard library) run through
``mapInPandas``; on valid records it yields the same edges as the built-in
column decoders, which makes it a handy cross-check.  ``custom_graph_transform``
chains user transforms between built-in steps.
"""

from __future__ import annotations

import csv
import hashlib
import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.operators.custom import CANONICAL_COLUMNS, apply_transforms, map_records
from edgestream.operators.social import RELATIONS
from edgestream.operators.subgraph import filter_edge_labels
from edgestream.sources.logs import read_social_log, read_trip_log

INT_TEXT = re.compile(r"-?[0-9]+")
SIGNED_INT_TEXT = re.compile(r"[+-]?[0-9]+")
TRIP_TIME = re.compile(r"([0-9]{4})-([0-9]{1,2})-([0-9]{1,2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})(\.([0-9]{1,9}))?")


def _endpoint(value):
    if isinstance(value, str):
        try:
            value = json.loads(value)
        except ValueError:
            return None
    if isinstance(value, dict) and isinstance(value.get("id"), str) and value["id"]:
        return value
    return None


def social_record_edges(text: str) -> list[dict]:
    """One canonical edge from a social JSON record, or none when invalid."""
    try:
        rec = json.loads(text)
    except ValueError:
        return []
    if not isinstance(rec, dict) or not isinstance(rec.get("id"), str) or not rec["id"]:
        return []
    rel = rec.get("label")
    src, dst = _endpoint(rec.get("source")), _endpoint(rec.get("target"))
    t = rec.get("timestamp")
    if rel not in RELATIONS or src is None or dst is None:
        return []
    if isinstance(t, bool) or not (isinstance(t, int) or (isinstance(t, str) and INT_TEXT.fullmatch(t))):
        return []
    x = "Weibo" if rec.get("remark") == "Weibo" else "Comment"
    types = {"Fans": ("User", "User"), "At": (x, "User"), "Author": ("User", x), "ReplyOf": ("Comment", x),
             "BelongTo": ("Weibo", "Tag"), "Mentioned": (x, "Weibo")}[rel]
    src_label = src.get("label") if src.get("label") is not None else types[0]
    dst_label = dst.get("label") if dst.get("label") is not None else types[1]
    return [dict(edge_id=rec["id"], edge_label=rel, ts=int(t), edge_count=1, src_id=src["id"],
                 src_label=src_label, dst_id=dst["id"], dst_label=dst_label)]


def _trip_ms(text: str):
    import calendar
    import datetime
    m = TRIP_TIME.fullmatch(text)
    if not m:
        return None
    frac = (m[8] or "0")[:3].ljust(3, "0")
    try:
        d = datetime.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]))
    except ValueError:
        return None
    return calendar.timegm(d.timetuple()) * 1000 + int(frac)


def trip_line_edges(text: str) -> list[dict]:
    """Five canonical edges from a trip CSV line; ids hash the line itself."""
    fields = next(csv.reader([text]), [])
    if not fields or fields[0] == "tripduration" or len(fields) < 15:
        return []
    start, stop = _trip_ms(fields[1]), _trip_ms(fields[2])
    if start is None or stop is None or not SIGNED_INT_TEXT.fullmatch(fields[14]):
        return []
    key = hashlib.md5(text.encode("utf-8")).hexdigest().upper()
    rider = hashlib.md5(f"{key}:rider".encode()).hexdigest().upper()
    bike, s_from, s_to = fields[11], fields[3], fields[7]

    def e(label, ts, src, sl, dst, dl):
        return dict(edge_id=hashlib.md5(f"{key}:{label}".encode()).hexdigest().upper(), edge_label=label,
                    ts=ts, edge_count=1, src_id=src, src_label=sl, dst_id=dst, dst_label=dl)
    return [e("Ride", stop, rider, "User", bike, "Bike"), e("TripFrom", start, rider, "User", s_from, "Station"),
            e("TripTo", stop, rider, "User", s_to, "Station"), e("RiddenFrom", start, bike, "Bike", s_from, "Station"),
            e("RiddenTo", stop, bike, "Bike", s_to, "Station")]


def custom_edge_mapper_job(spark: SparkSession, root: str) -> DataFrame:
    social = map_records(read_social_log(spark, root).dropDuplicates(["record_id"]), social_record_edges)
    trips = map_records(read_trip_log(spark, root).dropDuplicates(["record_id"]), trip_line_edges)
    return social.unionByName(trips).select(*CANONICAL_COLUMNS)


def reverse_relation(label: str):
    """A user transform: turn ``label`` edges around."""
    def run(edges: DataFrame) -> DataFrame:
        flip = F.col("edge_label") == label
        return edges.select(
            *[c for c in edges.columns if c not in ("src_id", "src_label", "dst_id", "dst_label")],
            F.when(flip, F.col("dst_id")).otherwise(F.col("src_id")).alias("src_id"),
            F.when(flip, F.col("dst_label")).otherwise(F.col("src_label")).alias("src_label"),
            F.when(flip, F.col("src_id")).otherwise(F.col("dst_id")).alias("dst_id"),
            F.when(flip, F.col("src_label")).otherwise(F.col("dst_label")).alias("dst_label"))
    return run


def custom_graph_transform_job(spark: SparkSession, root: str) -> DataFrame:
    """Mentions and authorship only, with mentions turned around to point from the person."""
    from edgestream.operators.social import social_edges
    edges = social_edges(read_social_log(spark, root))
    return apply_transforms(edges, lambda df: filter_edge_labels(df, ["At", "Author"]), reverse_relation("At"))
