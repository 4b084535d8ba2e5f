"""Token ids in a compact file format that serves single short documents.

Each document's ids are compressed on their own with a zstandard dictionary that
all documents share, trained on serialized id arrays.  Documents stand in
ascending order of ``doc_id`` in blocks; a block row keeps the dictionary's hash,
the index of its documents and one binary payload.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from edgestream.llm.batches import text_slices
from edgestream.llm.storage import stored
from edgestream.llm.tokens import shared_encoder

END_ID = 2
LEVEL = 3
BLOCK_BYTES = 1 << 20
#: Compressed bytes that one task puts in order at most; with little data, the session's shuffle partitions share it.
RANGE_BYTES = 64 << 20
#: The dictionary's size, and how many documents, with how many ids each, it is trained on at most.
DICTIONARY_BYTES = 64 << 10
SAMPLE_DOCUMENTS = 1500
SAMPLE_IDS = 4000


def serialize(ids: np.ndarray) -> bytes:
    return ids.astype("<u2" if not len(ids) or ids.max() < 1 << 16 else "<u4").tobytes()


def train_dictionary(docs: DataFrame, vocabulary: str) -> bytes:
    """A dictionary from a bounded sample of documents, chosen by a hash of ``doc_id``; empty where they are too few."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(vocabulary)
        for part in text_slices(batches):
            ids, sizes = encoder.encode(part.column("text"), END_ID)
            samples = [serialize(x[:SAMPLE_IDS]) for x in np.split(ids, np.cumsum(sizes)[:-1])] if len(sizes) else []
            yield pa.RecordBatch.from_arrays([pa.array(samples, pa.binary())], ["sample"])

    chosen = docs.select("doc_id").orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS).distinct()
    rows = docs.select("doc_id", F.substring("text", 1, 8 * SAMPLE_IDS).alias("text")).join(F.broadcast(chosen), "doc_id")
    samples = rows.limit(SAMPLE_DOCUMENTS).select("text").mapInArrow(run, "sample binary").toArrow()["sample"].to_pylist()
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:  # too little to learn from
        return b""


def _shared(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _packer(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=LEVEL, **_shared(dictionary))


def write_tokens(docs: DataFrame, path: str, vocabulary: str) -> None:
    """Writes the ids of every row of ``docs`` below ``path``: ``dictionary`` and ``blocks``.

    A null text is empty and has the end id alone.  Null ids come first; rows
    that repeat an id are all kept.
    """
    spark = docs.sparkSession
    dictionary = train_dictionary(docs, vocabulary)
    name = hashlib.sha256(dictionary).hexdigest()
    spark.createDataFrame([(name, bytearray(dictionary))], "dictionary_sha256 string, dictionary binary").coalesce(
        1).write.parquet(f"{path}/dictionary")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, packer = shared_encoder(vocabulary), _packer(dictionary)
        for part in text_slices(batches):
            ids, sizes = encoder.encode(part.column("text"), END_ID)
            frames = [packer.compress(serialize(x)) for x in np.split(ids, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(sizes), pa.array(frames, pa.binary())],
                                             ["doc_id", "n_tokens", "frame"])

    def block(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, part = 0, TaskContext.get().partitionId()
        for batch in batches:
            for rows in text_slices([batch], "frame", BLOCK_BYTES):
                frames, sizes = rows.column("frame"), rows.column("n_tokens")
                ends = np.cumsum([len(f.as_py()) for f in frames])
                yield pa.RecordBatch.from_pylist([{
                    "part": part, "block": number, "dictionary_sha256": name, "n_tokens": int(np.sum(sizes.to_numpy())),
                    "doc_ids": rows.column("doc_id").to_pylist(), "sizes": sizes.to_pylist(), "ends": ends.tolist(),
                    "payload": b"".join(frames.to_pylist())}], schema)
                number += 1

    frames = stored(docs.select("doc_id", "text").mapInArrow(encode, f"doc_id {kind}, n_tokens long, frame binary"), "frames")
    whole = pa.int64()
    schema = pa.schema([("part", pa.int32()), ("block", pa.int32()), ("dictionary_sha256", pa.string()), ("n_tokens", whole),
                        ("doc_ids", pa.list_(frames.limit(0).toArrow().schema.field("doc_id").type)),
                        ("sizes", pa.list_(whole)), ("ends", pa.list_(whole)), ("payload", pa.binary())])
    size = frames.agg(F.sum(F.length("frame"))).first()[0] or 0
    ranges = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // RANGE_BYTES))
    blocks = frames.repartitionByRange(ranges, "doc_id").sortWithinPartitions("doc_id", "n_tokens", "frame").mapInArrow(
        block, f"part int, block int, dictionary_sha256 string, n_tokens long, doc_ids array<{kind}>, sizes array<long>, "
               "ends array<long>, payload binary")
    (blocks.withColumns({"first_id": F.array_min("doc_ids"), "last_id": F.array_max("doc_ids")})
     .write.option("compression", "none").parquet(f"{path}/blocks"))


def _dictionary(spark: SparkSession, path: str) -> tuple[str, bytes]:
    return tuple(spark.read.parquet(f"{path}/dictionary").first())


def _unpacker(dictionary: bytes) -> zstandard.ZstdDecompressor:
    return zstandard.ZstdDecompressor(**_shared(dictionary))


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """``doc_id, start, n_tokens, ids_crc32`` and, if asked, ``ids`` of every document below ``path``.

    ``start`` counts the ids of all documents before it.
    """
    name, dictionary = _dictionary(spark, path)
    blocks = spark.read.parquet(f"{path}/blocks")
    # Starts add up per file part first, so that no window holds more than the parts or one part's blocks.
    parts = blocks.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("part_start"))
    within = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", F.coalesce(F.sum("n_tokens").over(within), F.lit(0)).alias("at")).join(
        parts, "part").select("part", "block", (F.col("at") + F.col("part_start")).alias("start"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpacker = _unpacker(dictionary)
        for batch in batches:
            for i in range(batch.num_rows):
                if batch.column("dictionary_sha256")[i].as_py() != name:
                    raise ValueError(f"a block of {path} was written with another dictionary")
                sizes, ends = (batch.column(c)[i].values.to_numpy() for c in ("sizes", "ends"))
                payload = memoryview(batch.column("payload")[i].as_buffer())
                arrays = [_ids(unpacker.decompress(payload[a:b]), n) for a, b, n in zip(np.append(0, ends[:-1]), ends, sizes)]
                columns = {"doc_id": batch.column("doc_ids")[i].values,
                           "start": pa.array(batch.column("start")[i].as_py() + np.cumsum(sizes) - sizes),
                           "n_tokens": pa.array([len(x) for x in arrays], pa.int64()),
                           "ids_crc32": pa.array([zlib.crc32(x.tobytes()) for x in arrays], pa.int64())}
                if with_ids:
                    columns["ids"] = pa.array(arrays, pa.list_(pa.int64()))
                yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = blocks.schema["first_id"].dataType.simpleString()
    return blocks.join(starts, ["part", "block"]).mapInArrow(
        run, f"doc_id {kind}, start long, n_tokens long, ids_crc32 long" + ", ids array<long>" * with_ids)


def _ids(data: bytes, count: int) -> np.ndarray:
    return np.frombuffer(data, "<u2" if len(data) == 2 * count else "<u4").astype("<u4")


def read_document(spark: SparkSession, path: str, doc_id: object) -> list[list[int]]:
    """The ids of every document named ``doc_id``; blocks that cannot hold it are not read."""
    name, dictionary = _dictionary(spark, path)
    unpacker, found = _unpacker(dictionary), []
    blocks = spark.read.parquet(f"{path}/blocks").where((F.col("first_id") <= doc_id) & (F.col("last_id") >= doc_id))
    for block in blocks.orderBy("part", "block").toLocalIterator():
        for i in (i for i, x in enumerate(block.doc_ids) if x == doc_id):
            frame = block.payload[block.ends[i - 1] if i else 0:block.ends[i]]
            found.append(_ids(unpacker.decompress(bytes(frame)), block.sizes[i]).tolist())
    return found
