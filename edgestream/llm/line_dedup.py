"""Removing passages of several lines that other documents already have.

Lines without words do not count.  A rolling hash over neighbouring lines picks
where chunks end, so inserted or missing lines shift boundaries only near the
change; a long line is a chunk of its own.  Chunks whose hash occurs again are
seeds.  Around them, passages of whole lines that just reach ``MIN_WORDS`` words
are compared, and all but the first of equal passages are removed: short stock
phrases stay, also where several stand together.

Every shared passage of over 50 words holds a seed and goes with all its lines.
It has a long line or at least five short ones.  A chunk goes on only where the
rolling hash is lower than on both sides, so it never has more than two lines,
and among five lines one chunk is the same whatever stands around them.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestream.llm.storage import stored

MIN_WORDS = 25
LONG_LINE_WORDS = 12
#: So many lines at either end of a shared passage can be in chunks that differ between its copies.
REACH = 3
DIGEST_BYTES = 16
MASK = (1 << 64) - 1


def digest(data: bytes) -> bytes:
    return blake2b(data, digest_size=DIGEST_BYTES).digest()


def worded_lines(text: str | None) -> tuple[list[int], list[bytes]]:
    """Word counts and digests of the lines that have words."""
    lines = [(n, line) for line in (text or "").split("\n") if (n := len(line.split()))]
    return [n for n, _ in lines], [digest(line.encode()) for _, line in lines]


def chunks(words: list[int], digests: list[bytes]) -> list[tuple[int, int, int]]:
    """First line, end line and hash of each chunk, in order."""
    hashes = [int.from_bytes(d[:8]) for d in digests]
    rolling = [(a * 31 + b) & MASK for a, b in zip([0, *hashes], hashes)]
    out, first = [], 0
    for i in range(len(hashes)):
        goes_on = (0 < i < len(hashes) - 1 and max(words[i], words[i + 1]) < LONG_LINE_WORDS
                   and rolling[i - 1] > rolling[i] < rolling[i + 1])
        if not goes_on:
            whole = 0
            for x in hashes[first:i + 1]:
                whole = (whole * 0x9E3779B97F4A7C15 + x + 1) & MASK
            out.append((first, i + 1, whole))
            first = i + 1
    return out


def least_passages(words: list[int], least: int) -> set[tuple[int, int]]:
    """First and end line of the shortest runs with ``least`` words that start, and that end, with each line."""
    total, out = [0, *accumulate(words)], set()
    for i in range(len(words)):
        end = bisect_left(total, total[i] + least)
        if end < len(total):
            out.add((i, end))
        first = bisect_right(total, total[i + 1] - least) - 1
        if first >= 0:
            out.add((first, i + 1))
    return out


def _key() -> list[Column]:
    """Two hashes that name a row by its id and text; rows equal in both are one document."""
    return [F.xxhash64("doc_id", "text").alias("key"), F.hash("text", "doc_id").alias("key2")]


def _chunk_rows(docs: DataFrame) -> DataFrame:
    """The hash of each chunk, with the word counts and digests of its lines and of ``REACH`` lines on either side."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows: dict[str, list] = {n: [] for n in ("row", "hash", "line", "words", "digests")}
                for i, text in enumerate(part.column("text").to_pylist()):
                    words, digests = worded_lines(text)
                    for first, end, value in chunks(words, digests):
                        near = slice(max(0, first - REACH), end + REACH)
                        for name, x in zip(rows, (i, value - (1 << 63), near.start, words[near], b"".join(digests[near]))):
                            rows[name].append(x)
                kept = part.select(["doc_id", "key", "key2"]).take(pa.array(rows.pop("row"), pa.int64()))
                kinds = pa.int64(), pa.int32(), pa.list_(pa.int32()), pa.binary()
                found = [pa.array(v, t) for v, t in zip(rows.values(), kinds)]
                yield pa.RecordBatch.from_arrays([*kept.columns, *found], [*kept.schema.names, *rows])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", *_key(), "text").mapInArrow(
        run, f"doc_id {kind}, key long, key2 int, hash long, line int, words array<int>, digests binary")


def _passages(seeds: DataFrame, min_words: int) -> DataFrame:
    """``doc_id, key, key2, first, end, passage``: the least passages of each document around its seeds."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, 500):
                part = batch.slice(low, 500)
                rows: dict[str, list] = {n: [] for n in ("row", "first", "end", "passage")}
                for i, found in enumerate(part.column("seeds").to_pylist()):
                    lines = {s["line"] + n: (count, s["digests"][n * DIGEST_BYTES:(n + 1) * DIGEST_BYTES])
                             for s in found for n, count in enumerate(s["words"])}
                    numbers = sorted(lines)
                    starts = [n for n, x in enumerate(numbers) if n == 0 or numbers[n - 1] != x - 1]
                    for a, b in zip(starts, [*starts[1:], len(numbers)]):
                        words, digests = zip(*(lines[x] for x in numbers[a:b]))
                        for first, end in least_passages(words, min_words):
                            same = digest(b"".join(digests[first:end]))
                            for name, x in zip(rows, (i, numbers[a] + first, numbers[a] + end, same)):
                                rows[name].append(x)
                kept = part.select(["doc_id", "key", "key2"]).take(pa.array(rows.pop("row"), pa.int64()))
                found = [pa.array(v, t) for v, t in zip(rows.values(), (pa.int32(), pa.int32(), pa.binary()))]
                yield pa.RecordBatch.from_arrays([*kept.columns, *found], [*kept.schema.names, *rows])

    kind = seeds.schema["doc_id"].dataType.simpleString()
    return (seeds.groupBy("doc_id", "key", "key2").agg(F.collect_list(F.struct("line", "words", "digests")).alias("seeds"))
            .mapInArrow(run, f"doc_id {kind}, key long, key2 int, first int, end int, passage binary"))


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``key, key2, gone``: first and end line of the passages to remove from each document that has any.

    Only lines with words are numbered.  The first copy is the one with the
    smallest ``doc_id`` (null ids come last), then the one that stands first in
    its text; copies that overlap it are part of it.
    """
    rows = _chunk_rows(docs)
    again = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    copies = stored(_passages(rows.join(again, "hash", "left_semi"), min_words), "passages")
    place = F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "key", "key2", "first", "end")
    source = copies.groupBy("passage").agg(F.min(place).alias("source"), F.count("*").alias("n")).where("n > 1").drop("n")
    later = copies.join(source, "passage").where(
        "key != source.key or key2 != source.key2 or first >= source.end")
    return later.groupBy("key", "key2").agg(F.collect_set(F.array("first", "end")).alias("gone"))


def remove_repeats(docs: DataFrame, min_words: int = MIN_WORDS, drop_emptied: bool = True) -> DataFrame:
    """``docs`` without the lines of repeated passages; other columns stay as they are.

    Documents that lose all their words go, unless ``drop_emptied`` is false.
    Null and empty texts stay.
    """
    gone = repeated_passages(docs, min_words)
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc")
    marked = docs.select(whole, *_key()).join(gone, ["key", "key2"], "left").select("doc", "gone")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc = pa.RecordBatch.from_struct_array(batch.column("doc"))
            at = doc.schema.get_field_index("text")
            texts, keep = doc.column(at).to_pylist(), [True] * doc.num_rows
            for i, passages in enumerate(batch.column("gone").to_pylist()):
                if passages:
                    texts[i] = without(texts[i], passages)
                    keep[i] = not drop_emptied or bool(texts[i].strip())
            texts = pa.array(texts, doc.schema.field(at).type)
            yield doc.set_column(at, doc.schema.field(at), texts).filter(pa.array(keep, pa.bool_()))

    return marked.mapInArrow(run, docs.schema)


def without(text: str, passages: list[list[int]]) -> str:
    """``text`` without these passages and the blank lines inside them."""
    gone = {i for first, end in passages for i in range(first, end)}
    kept, number = [], -1
    for line in text.split("\n"):
        worded = bool(line.split())
        number += worded
        if number not in gone or not worded and number + 1 not in gone:
            kept.append(line)
    return "\n".join(kept)


def repeat_report(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id``, ``text`` without repeated passages, ``n_removed_chars`` and ``changed`` for every row."""
    before = docs.select("doc_id", "text", F.coalesce(F.length("text"), F.lit(0)).alias("n_before"))
    left = F.coalesce(F.length("text"), F.lit(0))
    return remove_repeats(before, min_words, drop_emptied=False).select(
        "doc_id", "text", (F.col("n_before") - left).alias("n_removed_chars"), (F.col("n_before") > left).alias("changed"))
