"""Files of gzip members, each readable on its own, written and read by Spark.

Spark's text writer puts a fixed separator after every row.  A gzip member ends
with the size of its content, whose last byte is 0 below 16 MB; that byte serves
as the separator.  A longer content is closed by an empty member.
"""

from __future__ import annotations

import gzip
import zlib
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LEVEL = 5
STEP = 8 << 10


def member(content: bytes) -> bytes:
    """``content`` as gzip, without the 0 byte that ends it."""
    packed = gzip.compress(content, LEVEL, mtime=0)
    if packed[-1]:
        packed += gzip.compress(b"", LEVEL, mtime=0)
    return packed[:-1]


def write_members(rows: DataFrame, path: str, rows_per_file: int) -> None:
    """Writes column ``member`` (from ``member()``), in the order of its rows."""
    (rows.select(F.col("member").cast("string")).write.option("lineSep", "\0")
     .option("maxRecordsPerFile", rows_per_file).text(path))


def read_members(spark: SparkSession, path: str) -> DataFrame:
    """``path`` and ``content`` of each file below ``path``."""
    return spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).select("path", "content")


def split_members(data: bytes) -> Iterator[tuple[int, int, bytes]]:
    """Offset, compressed length and content of every member; an empty one belongs to the one before."""
    at, held = 0, None
    while at < len(data):
        inflate, parts, end = zlib.decompressobj(wbits=31), [], at
        while not inflate.eof:  # in steps, since what is left of a step is copied
            parts.append(inflate.decompress(data[end:end + STEP]))
            end += STEP
        content = b"".join(parts)
        end = min(end, len(data)) - len(inflate.unused_data)
        if not content and held:
            held = (held[0], end - held[0], held[2])
        else:
            if held:
                yield held
            held = (at, end - at, content)
        at = end
    if held:
        yield held


def read_range(spark: SparkSession, path: str, offset: int, length: int) -> bytes:
    """One member's content, by a range read of any file system that Spark knows."""
    jvm = spark.sparkContext._jvm
    file = jvm.org.apache.hadoop.fs.Path(path)
    stream = file.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).open(file)
    try:
        stream.seek(offset)
        return gzip.decompress(bytes(jvm.org.apache.commons.io.IOUtils.toByteArray(stream, length)))
    finally:
        stream.close()
