"""Plain-Python decoders used as brute-force references in the tests."""

import csv
import datetime
import json
import re

RELATIONS = ["Fans", "At", "Author", "ReplyOf", "BelongTo", "Mentioned"]


def social_reference(rows):
    """(edges by record_id, reject reason by record_id) from (record_id, value) rows."""
    out, rej = {}, {}
    for rid, v in rows:
        if rid in out or rid in rej:
            continue
        if v is None:
            rej[rid] = "null_value"
            continue
        try:
            o = json.loads(v)
        except ValueError:
            rej[rid] = "bad_json"
            continue
        if not isinstance(o, dict):
            rej[rid] = "bad_json"
            continue
        if not isinstance(o.get("id"), str) or o["id"] == "":
            rej[rid] = "missing_id"
            continue
        if o.get("label") not in RELATIONS:
            rej[rid] = "unknown_relation"
            continue
        eps = []
        for k in ("source", "target"):
            e = o.get(k)
            if isinstance(e, str):
                try:
                    e = json.loads(e)
                except ValueError:
                    e = None
            eps.append(e if isinstance(e, dict) and isinstance(e.get("id"), str) and e["id"] else None)
        if None in eps:
            rej[rid] = "bad_endpoint"
            continue
        t = o.get("timestamp")
        if isinstance(t, bool) or not (isinstance(t, int) or (isinstance(t, str) and re.fullmatch(r"-?\d+", t))):
            rej[rid] = "bad_timestamp"
            continue
        rel, x = o["label"], ("Weibo" if o.get("remark") == "Weibo" else "Comment")
        st, dt = {"Fans": ("User", "User"), "At": (x, "User"), "Author": ("User", x), "ReplyOf": ("Comment", x),
                  "BelongTo": ("Weibo", "Tag"), "Mentioned": (x, "Weibo")}[rel]
        sl, dl = eps[0].get("label"), eps[1].get("label")
        out[rid] = (o["id"], rel, o.get("remark"), int(t), eps[0]["id"], st if sl is None else sl,
                    eps[1]["id"], dt if dl is None else dl)
    return out, rej


TIME = re.compile(r"(\d{4})-(\d{1,2})-(\d{1,2}) (\d{2}):(\d{2}):(\d{2})(\.(\d{1,9}))?")


def trip_time(s):
    m = TIME.fullmatch(s)
    if not m:
        return None
    try:
        return datetime.datetime(int(m[1]), int(m[2]), int(m[3]), int(m[4]), int(m[5]), int(m[6]),
                                 int((m[8] or "0")[:3].ljust(3, "0")) * 1000)
    except ValueError:
        return None


def trip_reference(rows):
    out, rej = {}, {}
    for rid, v in rows:
        if rid in out or rid in rej:
            continue
        f = next(csv.reader([v]), [""])
        if f and f[0] == "tripduration":
            rej[rid] = "header"
        elif len(f) < 15:
            rej[rid] = "short_row"
        elif trip_time(f[1]) is None or trip_time(f[2]) is None:
            rej[rid] = "bad_time"
        elif not re.fullmatch(r"[+-]?\d+", f[14]):
            rej[rid] = "bad_gender"
        else:
            out[rid] = tuple(f[:15])
    return out, rej
