"""Near-duplicate documents by SimHash: 64-bit fingerprints joined through a binary trie.

Two fingerprints are linked when at most ``max_bits`` bits differ.  Such a pair
agrees on one of ``max_bits + 1`` equal bit blocks, so each distinct fingerprint
is sent to one bucket per block.  A bucket's sorted fingerprints form a binary
trie: pairs of nodes are descended together, differing bits add up, and a pair
is dropped once they exceed the budget.  Copies share a fingerprint and are
joined once; each bucket returns a spanning set of its links, never all pairs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from edgestream.llm.batches import text_slices
from edgestream.llm.components import connected
from edgestream.llm.storage import stored

SHINGLE_WORDS = 3
MAX_BITS = 3
SEED = 42
PAIRS_AT_ONCE = 1 << 20
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def fingerprint(text: str | None, width: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's word shingles, repeats included; without words it is 0.

    A-Z are lower-cased, words end at ASCII white space, and a text of fewer
    than ``width`` words is one shingle.
    """
    words = (text or "").encode().translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    after = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - width + 1)
    starts, ends = np.append(0, after)[:n].tolist(), (after[-n:] - 1).tolist()
    hashes = map(xxhash.xxh64_intdigest, map(joined.__getitem__, map(slice, starts, ends)), repeat(SEED))
    counts = np.zeros(64, np.int64)
    for low in range(0, n, 1 << 16):
        some = np.fromiter(hashes, ">u8", min(n - low, 1 << 16))
        counts += np.unpackbits(some.view(np.uint8)).reshape(-1, 64).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(counts * 2 > n).tobytes(), "big")


def fingerprints(docs: DataFrame, width: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``bits``, the fingerprint as a signed long, of every row."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            bits = np.array([fingerprint(t.as_py(), width) for t in part.column("text")], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), part.column("text_key"), pa.array(bits.view(np.int64))],
                ["doc_id", "text_key", "bits"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.xxhash64("text").alias("text_key"), "text").mapInArrow(
        run, f"doc_id {kind}, text_key long, bits long")


def _join(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merges the classes of a[i] and b[i]; ``labels`` maps each place to the first of its class."""
    while True:
        x, y = labels[a], labels[b]
        if (x == y).all():
            return
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while ((up := labels[labels]) != labels).any():
            labels[:] = up


def trie_links(keys: np.ndarray, starts: np.ndarray, max_bits: int) -> np.ndarray:
    """The class of every key, linking keys of one bucket that differ in at most ``max_bits`` bits.

    ``keys`` are sorted within buckets, which begin at ``starts``.  Node pairs
    wait on a stack in lots of bounded size.
    """
    labels = np.arange(len(keys))
    ends = np.append(starts[1:], len(keys))
    many = ends - starts > 1
    none = np.zeros(many.sum(), np.int64)
    stack = [(starts[many], ends[many], starts[many], ends[many], none, 63)]
    while stack:
        a, a_end, b, b_end, spent, bit = stack.pop()
        if len(a) > PAIRS_AT_ONCE:
            half = len(a) // 2
            stack += [(a[:half], a_end[:half], b[:half], b_end[:half], spent[:half], bit),
                      (a[half:], a_end[half:], b[half:], b_end[half:], spent[half:], bit)]
            continue
        leaf = (a_end - a == 1) & (b_end - b == 1) if bit >= 0 else np.ones(len(a), bool)
        x, y = a[leaf], b[leaf]
        near = np.bitwise_count(keys[x] ^ keys[y]) <= max_bits
        _join(labels, x[near], y[near])
        a, a_end, b, b_end, spent = (v[~leaf] for v in (a, a_end, b, b_end, spent))
        if not len(a):
            continue
        a_mid, b_mid = _middle(keys, a, a_end, bit), _middle(keys, b, b_end, bit)
        same = a == b
        pairs = [(a, a_mid, b, b_mid, spent), (a_mid, a_end, b_mid, b_end, spent),
                 (a, a_mid, b_mid, b_end, spent + 1),
                 tuple(v[~same] for v in (a_mid, a_end, b, b_mid, spent + 1))]
        a, a_end, b, b_end, spent = (np.concatenate(v) for v in zip(*pairs))
        keep = (a < a_end) & (b < b_end) & (spent <= max_bits) & ~((a == b) & (a_end - a == 1))
        stack.append((a[keep], a_end[keep], b[keep], b_end[keep], spent[keep], bit - 1))
    return labels


def _middle(keys: np.ndarray, low: np.ndarray, high: np.ndarray, bit: int) -> np.ndarray:
    """Where the keys of each node turn from 0 to 1 in ``bit``, by one binary search for all nodes."""
    low, high, one = low.copy(), high.copy(), np.uint64(1 << bit)
    while (open_ := low < high).any():
        mid = (low + high) // 2
        up = open_ & ((keys[np.minimum(mid, len(keys) - 1)] & one) == 0)
        low = np.where(up, mid + 1, low)
        high = np.where(open_ & ~up, mid, high)
    return low


def links(distinct: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``a``, ``b`` that connect all fingerprints (column ``bits``) within ``max_bits`` of each other."""
    size = 64 // (max_bits + 1)
    last = 64 - size * max_bits
    width = [size] * max_bits + [last]
    blocks = F.array(*[F.struct(F.lit(i).alias("block"), F.shiftrightunsigned("bits", i * size).bitwiseAND(
        F.lit((1 << w) - 1 if w < 63 else -1)).alias("value")) for i, w in enumerate(width)])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in whole_buckets(batches):
            block, value = part.column("block").to_numpy(), part.column("value").to_numpy()
            keys = part.column("bits").to_numpy().view(np.uint64)
            order = np.lexsort((keys, value, block))
            block, value, keys = block[order], value[order], keys[order]
            new = np.append(True, (block[1:] != block[:-1]) | (value[1:] != value[:-1]))
            first = trie_links(keys, np.flatnonzero(new), max_bits)
            linked = first != np.arange(len(first))
            yield pa.RecordBatch.from_arrays([pa.array(keys[linked].view(np.int64)),
                                              pa.array(keys[first[linked]].view(np.int64))], ["a", "b"])

    return (distinct.select("bits", F.explode(blocks).alias("at")).select("at.block", "at.value", "bits")
            .repartition("block", "value").sortWithinPartitions("block", "value")
            .mapInArrow(run, "a long, b long"))


def whole_buckets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Joins sorted batches so that no bucket is cut; only the last bucket waits for the next batch."""
    kept: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        block, value = batch.column("block").to_numpy(), batch.column("value").to_numpy()
        last = (block == block[-1]) & (value == value[-1])
        cut = int(np.argmax(last))
        if kept and cut == 0:
            before = kept[-1]
            if (before.column("block")[-1].as_py(), before.column("value")[-1].as_py()) != (block[0], value[0]):
                yield pa.Table.from_batches(kept).combine_chunks()
                kept = []
        elif cut:
            yield pa.Table.from_batches([*kept, batch.slice(0, cut)]).combine_chunks()
            kept = []
        kept.append(batch.slice(cut))
    if kept:
        yield pa.Table.from_batches(kept).combine_chunks()


def near_duplicates(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``text_key``, ``bits``, ``component_id`` and ``group_bits`` for every row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` reachable over links, the row's
    own included; null ids count only where a group has no other.
    ``group_bits`` names the group itself, also where ids repeat.  Texts without
    words have fingerprint 0 and link like any other.  Other columns are ignored.
    """
    rows = stored(fingerprints(docs, width), "simhash")
    distinct = rows.groupBy("bits").agg(F.min("doc_id").alias("first_id"))
    groups = connected(links(distinct, max_bits)).withColumnsRenamed({"node": "bits", "root": "group_bits"})
    classes = distinct.join(groups, "bits", "left").withColumn("group_bits", F.coalesce("group_bits", "bits"))
    smallest = classes.groupBy("group_bits").agg(F.min("first_id").alias("component_id"))
    return rows.join(classes.select("bits", "group_bits").join(smallest, "group_bits"), "bits").select(
        "doc_id", "text_key", "bits", "component_id", "group_bits")


def hexadecimal(bits: str) -> Column:
    """A fingerprint as 16 lower-case hexadecimal digits."""
    return F.lpad(F.lower(F.hex(bits)), 16, "0")


def keep_one_of_each(docs: DataFrame, width: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The document with the smallest id of every near-duplicate group, with its columns as they were.

    A row without an id stays only where its whole group has none.  Where an id
    repeats within a group, one of its rows stays.
    """
    found = near_duplicates(docs, width, max_bits)
    first = F.struct(F.col("doc_id").isNull(), "doc_id", "text_key", "copies")
    winners = (found.groupBy("group_bits", "doc_id", "text_key").agg(F.count("*").alias("copies"))
               .groupBy("group_bits").agg(F.min(first).alias("first")).select("first.*"))
    single, repeated = winners.where("copies = 1"), winners.where("copies > 1")
    return _rows(docs, single).union(_rows(docs, repeated).dropDuplicates(["doc_id", "text"]))


def _rows(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    match = docs["doc_id"].eqNullSafe(wanted["doc_id"]) & (F.xxhash64(docs["text"]) == wanted["text_key"])
    return docs.join(wanted, match, "left_semi")
