"""WARC archives of web pages, with a two-level index for finding captures.

Every page is one WARC record in a gzip member of its own.  Pages whose payload
was stored before become ``revisit`` records that name the stored page.  The
index sorts captures by reversed host and path into compressed blocks; a small
directory holds each block's first key, so a look-up searches the directory,
reads one block and then one record.
"""

from __future__ import annotations

import gzip
import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from edgestream.llm.members import member, read_members, read_range, split_members, write_members

SMALL_PAYLOAD = 100
RECORDS_PER_FILE = 4000
#: A file holds fewer records where pages are so large that it could exceed this size: it is read as one value.
FILE_BYTES = 512 << 20
#: Pages with one payload are looked up in so many parts.
PARTS = 16
LINES_PER_BLOCK = 1000
CAPTURED = "1970-01-01T00:00:00Z"


def url_key(url: str | Column) -> Column:
    """Sorting key of a URL: the host's labels from right to left, ``)``, then path and query."""
    url = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.lower(F.regexp_extract(url, r"://([^/?#]*)", 1))
    rest = F.regexp_extract(url, r"://[^/?#]*([^#]*)", 1)
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), ","), F.lit(")"), rest)


def revisits(pages: DataFrame) -> DataFrame:
    """``pages`` (``page_id, url, html``) with ``payload_digest`` and ``refers_to``.

    Of equal payloads of at least 100 bytes the smallest ``page_id`` is the
    stored one, and others refer to it.  Rows that repeat this id are stored
    again; a row without an id refers to the stored page like any other.
    """
    pages = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"))
    pages = pages.withColumn("payload_digest", F.sha2("html", 256))
    stored = (pages.where(F.octet_length("html") >= SMALL_PAYLOAD).groupBy("payload_digest")
              .agg(F.min("page_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    stored = stored.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(PARTS - 1))))
    pages = pages.withColumn("part", F.pmod(F.xxhash64("page_id", "url"), F.lit(PARTS)).cast("int"))
    refers = F.when(~F.col("page_id").eqNullSafe(F.col("first_id")), F.col("first_id"))
    return pages.join(stored, ["payload_digest", "part"], "left").select(
        "page_id", "url", "html", "payload_digest", refers.alias("refers_to"))


def record(page_id: object, url: str | None, payload: bytes, digest: str, refers_to: object) -> bytes:
    """One WARC record; a revisit has no payload of its own but keeps its digest and size."""
    revisit = refers_to is not None
    body = b"" if revisit else payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page_id}>",
             f"WARC-Date: {CAPTURED}", f"WARC-Target-URI: {_one_line(url)}", f"WARC-Payload-Digest: sha256:{digest}",
             f"X-Payload-Length: {len(payload)}", "Content-Type: text/html", f"Content-Length: {len(body)}"]
    if revisit:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def _one_line(url: str | None) -> str:
    return "".join(f"%{ord(c):02X}" if c < " " else c for c in url or "")


def write_archive(pages: DataFrame, path: str) -> None:
    """Writes a record for every row of ``pages`` into gzip files below ``path``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 200):
                rows = batch.slice(low, 200).to_pylist()
                packed = [member(record(r["page_id"], r["url"], r["html"].encode(), r["payload_digest"], r["refers_to"]))
                          for r in rows]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    largest = pages.agg(F.max(F.octet_length("html"))).first()[0] or 1
    write_members(revisits(pages).mapInArrow(run, "member binary"), path, max(1, min(RECORDS_PER_FILE, FILE_BYTES // max(1, largest))))


def parse(content: bytes) -> tuple[dict[str, str], bytes]:
    """Headers and payload of a record."""
    head, _, rest = content.partition(b"\r\n\r\n")
    headers = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    return headers, rest[:int(headers["Content-Length"])]


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives below ``path``: its page, payload, kind and place.

    ``payload_bytes`` and ``payload_digest`` are taken from a response's content
    and, for a revisit, from its headers.
    """
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "file", "offset", "length"]

    def rows(file: str, data: bytes) -> Iterator[tuple]:
        for offset, length, content in split_members(data):
            headers, payload = parse(content)
            kind, size = headers["WARC-Type"], len(payload)
            digest = hashlib.sha256(payload).hexdigest()
            if kind == "revisit":
                size, digest = int(headers["X-Payload-Length"]), headers["WARC-Payload-Digest"].partition(":")[2]
            yield (_page(headers["WARC-Record-ID"]), headers["WARC-Target-URI"], size, digest, kind,
                   _page(headers.get("WARC-Refers-To")), file, offset, length)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                found = rows(batch.column("path")[i].as_py(), batch.column("content")[i].as_py())
                while some := list(islice(found, 5000)):
                    yield pa.RecordBatch.from_pylist([dict(zip(names, r)) for r in some], schema)

    text, whole = pa.string(), pa.int64()
    schema = pa.schema(list(zip(names, [whole, text, whole, text, text, whole, text, whole, whole])))
    return read_members(spark, path).mapInArrow(
        run, "page_id long, url string, payload_bytes long, payload_digest string, record_type string, "
             "refers_to long, file string, offset long, length long")


def _page(name: str | None) -> int | None:
    number = (name or "").removeprefix("<urn:page:").removesuffix(">")
    return int(number) if number not in ("", "None") else None


def write_index(records: DataFrame, path: str) -> None:
    """Sorts the captures of ``read_archive`` into compressed blocks below ``path/blocks``.

    ``path/directory`` holds each block's first key and place.
    """
    spark = records.sparkSession
    lines = records.select(url_key("url").alias("key"), "page_id", "file", "offset", "length")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every = ("\t".join(map(str, r.values())) for b in batches for r in b.to_pylist())
        while some := list(islice(every, LINES_PER_BLOCK)):
            yield pa.RecordBatch.from_arrays([pa.array([member("\n".join(some).encode())], pa.binary())], ["member"])

    ordered = lines.repartitionByRange("key", "page_id").sortWithinPartitions("key", "page_id")
    write_members(ordered.mapInArrow(run, "member binary"), f"{path}/blocks", RECORDS_PER_FILE)

    def first_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for file, data in zip(batch.column("path"), batch.column("content")):
                blocks = [(c.partition(b"\t")[0].decode(), file.as_py(), o, n) for o, n, c in split_members(data.as_py())]
                if blocks:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*blocks)], ["key", "file", "offset", "length"])

    (read_members(spark, f"{path}/blocks").mapInArrow(first_keys, "key string, file string, offset long, length long")
     .write.parquet(f"{path}/directory"))


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """All captures in the index below ``path``: ``key, file, offset, length``, from the blocks that its directory names."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data, blocks in zip(batch.column("content"), batch.column("blocks")):
                data = data.as_buffer()
                for at in blocks.as_py():
                    content = gzip.decompress(data[at["offset"]:at["offset"] + at["length"]].to_pybytes())
                    lines = [x.split("\t") for x in content.decode().split("\n")]
                    keys, _, files, offsets, lengths = zip(*lines)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(keys), pa.array(files), pa.array(map(int, offsets), pa.int64()), pa.array(map(int, lengths), pa.int64())],
                        ["key", "file", "offset", "length"])

    directory = spark.read.parquet(f"{path}/directory")
    blocks = directory.groupBy("file").agg(F.collect_list(F.struct("offset", "length")).alias("blocks"))
    files = read_members(spark, f"{path}/blocks").join(blocks, F.col("path") == F.col("file")).select("content", "blocks")
    return files.mapInArrow(run, "key string, file string, offset long, length long")


def look_up(spark: SparkSession, path: str, url: str) -> list[bytes]:
    """The records of a URL: only the directory rows around its key, their blocks and the records are read."""
    key = spark.range(1).select(url_key(F.lit(url))).first()[0]
    directory = spark.read.parquet(f"{path}/directory")
    before = directory.where(F.col("key") < key).agg(F.max("key")).first()[0]
    blocks = directory.where((F.col("key") <= key) & (F.col("key") >= (before or ""))).orderBy("key", "file", "offset")
    found: list[list[str]] = []
    for block in blocks.toLocalIterator():
        lines = [x.split("\t") for x in read_range(spark, block.file, block.offset, block.length).decode().split("\n")]
        found += lines[bisect_left(lines, key, key=lambda x: x[0]):bisect_right(lines, key, key=lambda x: x[0])]
    return [read_range(spark, file, int(offset), int(length)) for _, _, file, offset, length in found]
