import hashlib

from edgestream.llm import members, warc
from edgestream.llm.storage import run_dir

SCHEMA = "page_id long, url string, html string, record_type string"


def test_archive_round_trip_and_look_up(spark, monkeypatch):
    monkeypatch.setattr(warc, "LINES_PER_BLOCK", 3)
    long = "<p>päge</p>\r\n\r\nWARC/1.1\r\n" * 9
    pages = [(i, f"http://h{i % 5}.example.org/p{i}", f"{long}{i // 2}") for i in range(40)]
    pages += [(50, None, None), (51, "odd\nurl", "tiny"), (52, "http://a.b/", "tiny"), (None, "http://c.d/", long + "0"),
              (60, "http://h0.example.org/p0", "x" * 200), (60, "http://h0.example.org/p0", "x" * 200)]
    path = run_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame([(*p, "clash") for p in pages], SCHEMA).repartition(3), f"{path}/warc")
    records = warc.read_archive(spark, f"{path}/warc").cache()
    rows = records.collect()
    assert len(rows) == len(pages)
    first = {}
    for page, _, html in sorted(pages[:40]):
        first.setdefault(html, page)
    expected = {(p, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(),
                 first.get(h) if first.get(h, p) != p else None) for p, _, h in pages}
    assert {(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to) for r in rows} == expected
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in rows)
    warc.write_index(records, f"{path}/index")
    places = records.select("file", "offset", "length").collect()
    assert sorted(warc.read_index(spark, f"{path}/index").drop("key").collect()) == sorted(places)
    found = warc.look_up(spark, f"{path}/index", "http://h0.example.org/p0")
    assert len(found) == 3 and warc.parse(found[0])[1].decode() == f"{long}0"
    assert warc.look_up(spark, f"{path}/index", "http://nowhere.org/") == []


def test_members_above_the_one_byte_size():
    big = bytes(17 << 20)
    data = b"\0".join([members.member(b"first"), members.member(big), members.member(b""), members.member(b"last"), b""])
    assert [len(c) for _, _, c in members.split_members(data)][:2] == [5, len(big)]


def test_empty_archive(spark):
    path = run_dir(spark, "archive")
    warc.write_archive(spark.createDataFrame([], SCHEMA), path)
    assert warc.read_archive(spark, path).count() == 0
