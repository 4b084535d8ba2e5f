"""Benchmark passages inside training documents, found and cut out through an FM-index.

The documents of a slice form one shard.  Its word sequence is sorted into a
suffix array; the words before each suffix go into a wavelet matrix, whose ranks
drive a backward search of all phrases at once.  Positions come from sampled
suffixes, and overlapping finds merge into the spans to remove.  Words that no
phrase has, and runs too short for the shortest phrase, cannot be part of a find
and stay out of the index.

Phrases reach the tasks in blocks of bounded size, whatever the benchmark's size.
"""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame

from edgestream.llm.batches import text_slices

WINDOW_WORDS = 10
BLOCK_BYTES = 8 << 20
SAMPLE_EVERY = 8
SHARD_BYTES = 8 << 20
WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
#: Lower-cases A-Z and turns every byte outside words into a blank.
CLEAN = bytes(c if WORD.match(bytes([c])) else 32 for c in LOWER)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(CLEAN).split()


class FMIndex:
    """Backward search over a sequence of symbols; 0 parts runs and is in no phrase."""

    def __init__(self, symbols: np.ndarray, highest: int):
        n = len(symbols)
        part = symbols == 0
        suffixes = _suffixes(symbols, part)
        before = symbols[suffixes - 1]
        self.size = n
        self.counts = np.concatenate([[0], np.cumsum(np.bincount(symbols, minlength=highest + 1))])
        # A walk back from any suffix ends at a sampled one before it leaves its run.
        first = np.append(True, part[:-1])
        self.sampled = first[suffixes] | (suffixes % SAMPLE_EVERY == 0)
        self.places = np.where(self.sampled, suffixes, -1)
        self.before = before
        self.levels = []
        for bit in reversed(range(highest.bit_length())):
            on = (before >> bit) & 1
            ones = np.concatenate([[0], np.cumsum(on)])
            self.levels.append((bit, ones, n - ones[-1]))
            before = np.concatenate([before[on == 0], before[on == 1]])

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often each symbol stands before a suffix above ``row``."""
        low = np.zeros_like(row)
        for bit, ones, zeros in self.levels:
            on = (symbol >> bit) & 1 == 1
            low, row = (np.where(on, zeros + ones[x], x - ones[x]) for x in (low, row))
        return row - low

    def search(self, phrases: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The rows of suffixes that begin with each phrase (one per line, filled up with 0)."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), self.size)
        for step in range(phrases.shape[1]):
            on = np.flatnonzero((step < lengths) & (low < high))
            symbol = phrases[on, lengths[on] - 1 - step]
            low[on], high[on] = (self.counts[symbol] + self.rank(symbol, x[on]) for x in (low, high))
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Places in the sequence of the suffixes in ``rows``."""
        found, rows, steps = np.full(len(rows), -1), rows.copy(), 0
        while (on := np.flatnonzero(found < 0)).size:
            done = on[self.sampled[rows[on]]]
            found[done] = self.places[rows[done]] + steps
            on = on[~self.sampled[rows[on]]]
            symbol = self.before[rows[on]]
            rows[on] = self.counts[symbol] + self.rank(symbol, rows[on])
            steps += 1
        return found


def _suffixes(symbols: np.ndarray, part: np.ndarray) -> np.ndarray:
    """The suffix array, by sorting prefixes of doubling length; each parting 0 is a value of its own."""
    n = len(symbols)
    rank = np.where(part, np.cumsum(part) - 1, symbols + part.sum())
    rank = np.unique(rank, return_inverse=True)[1]
    length = 1
    while True:
        key = rank * np.int64(n + 1)
        key[:-length] += rank[length:] + 1
        order = np.argsort(key, kind="stable")
        new = np.cumsum(np.append(0, np.diff(key[order]) > 0))
        rank = np.empty_like(rank)
        rank[order] = new
        if new[-1] == n - 1 or length >= n:
            return order
        length = min(2 * length, n)


class Phrases:
    """All windows of a block of benchmark items, as numbers, with the items that hold them."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int = WINDOW_WORDS):
        self.numbers: dict[bytes, int] = {}
        holders: dict[tuple[int, ...], set] = defaultdict(set)
        for item, text in items:
            row = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in words(text)]
            for at in range(max(1, len(row) - window + 1) if row else 0):
                holders[tuple(row[at:at + window])].add(item)
        self.holders = list(holders.values())
        self.lengths = np.array([len(p) for p in holders], np.int64)
        self.table = np.zeros((len(holders), window), np.int64)
        for i, phrase in enumerate(holders):
            self.table[i, :len(phrase)] = phrase


def find(docs: list[list[bytes]], phrases: Phrases) -> tuple[list[np.ndarray], dict[int, set]]:
    """Per document its covered words (a mask), and the items found in each document that has any."""
    sizes = np.array([len(d) for d in docs], np.int64)
    ends = np.cumsum(sizes)
    cover = np.zeros(int(sizes.sum()) + 1, np.int64)
    items: dict[int, set] = defaultdict(set)
    if len(phrases.lengths):
        numbers = np.zeros(len(cover) + len(docs), np.int64)  # one 0 after each document
        for i, doc in enumerate(docs):
            at = ends[i] - sizes[i] + i
            numbers[at:at + len(doc)] = [phrases.numbers.get(w, 0) for w in doc]
        kept = _long_runs(numbers, int(phrases.lengths.min()))
        if len(kept):
            index = FMIndex(numbers[kept], len(phrases.numbers))
            low, high = index.search(phrases.table, phrases.lengths)
            count = np.maximum(high - low, 0)
            phrase = np.repeat(np.arange(len(count)), count)
            row = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count) + np.repeat(low, count)
            place = kept[index.locate(row)]
            doc = np.searchsorted(ends + np.arange(1, len(docs) + 1), place, side="right")
            np.add.at(cover, place - doc, 1)
            np.add.at(cover, place - doc + phrases.lengths[phrase], -1)
            for pair in np.unique(doc * len(count) + phrase).tolist():
                items[pair // len(count)] |= phrases.holders[pair % len(count)]
    return np.split(np.cumsum(cover[:-1]) > 0, ends[:-1]), items


def _long_runs(numbers: np.ndarray, least: int) -> np.ndarray:
    """Places of all runs of at least ``least`` numbers above 0, each with the 0 behind it."""
    edges = np.flatnonzero(np.diff(np.concatenate([[0], numbers > 0, [0]])))
    start, end = edges[::2], edges[1::2]
    long = end - start >= least
    size = end[long] - start[long] + 1
    return np.repeat(start[long] - (np.cumsum(size) - size), size) + np.arange(size.sum())


def phrase_blocks(benchmark: DataFrame, window: int = WINDOW_WORDS) -> list[Broadcast]:
    """The benchmark's phrases in broadcasts of at most ``BLOCK_BYTES`` of text, or one longer item."""
    context, blocks, block, size = benchmark.sparkSession.sparkContext, [], [], 0
    for row in benchmark.select("item_id", "text").toLocalIterator():
        length = len(row.text or "")
        if block and size + length > BLOCK_BYTES:
            blocks.append(context.broadcast(Phrases(block, window)))
            block, size = [], 0
        block.append((row.item_id, row.text))
        size += length
    return [*blocks, context.broadcast(Phrases(block, window))]


def _over_shards(blocks: list[Broadcast], use: Callable) -> Callable:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SHARD_BYTES):
            docs = [words(t.as_py()) for t in part.column("text")]
            masks, items = [np.zeros(len(d), bool) for d in docs], defaultdict(set)
            for block in blocks:
                covered, found = find(docs, block.value)
                masks = [a | b for a, b in zip(masks, covered)]
                for doc, ids in found.items():
                    items[doc] |= ids
            yield use(part, masks, items)

    return run


def leak_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Per row of ``docs``: how many words lie in benchmark passages, and which items these come from.

    An item of fewer than ``window`` words counts as a whole.  Texts that are null
    or without words have no hits.  Items without an id are found but not named.
    """
    def use(part: pa.RecordBatch, masks: list[np.ndarray], items: dict[int, set]) -> pa.RecordBatch:
        names = [sorted({str(x) for x in items.get(i, ()) if x is not None}) for i in range(len(masks))]
        hits = [int(m.sum()) for m in masks]
        return pa.RecordBatch.from_arrays([
            part.column("doc_id"), pa.array([len(m) for m in masks], pa.int64()), pa.array(hits, pa.int64()),
            pa.array([len(n) for n in names], pa.int64()),
            pa.array([hashlib.sha256(",".join(n).encode()).hexdigest() for n in names], pa.string()),
            pa.array([h > 0 for h in hits], pa.bool_()), pa.array(names, pa.list_(pa.string()))],
            ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated", "items"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        _over_shards(phrase_blocks(benchmark, window), use),
        f"doc_id {kind}, n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, "
        "items array<string>")


def remove_leaks(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` with every benchmark passage cut out of ``text``; other columns stay as they are.

    A cut runs from its first word to its last and leaves one line break.  A
    document whose every word is cut goes; one that had no words stays.
    """
    def use(part: pa.RecordBatch, masks: list[np.ndarray], items: dict[int, set]) -> pa.RecordBatch:
        at = part.schema.get_field_index("text")
        texts = part.column(at).to_pylist() if items else []
        for i in items:
            texts[i] = cut(texts[i], masks[i])
        if items:
            part = part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))
        return part.filter(pa.array([not len(m) or not m.all() for m in masks], pa.bool_()))

    return docs.mapInArrow(_over_shards(phrase_blocks(benchmark, window), use), docs.schema)


def cut(text: str, mask: np.ndarray) -> str:
    """``text`` without the words in ``mask`` and what lies between neighbours among them."""
    data, out, last = text.encode(), [], 0
    spans = [m.span() for m in WORD.finditer(data.translate(LOWER))]
    edges = np.flatnonzero(np.diff(np.concatenate([[0], mask, [0]]))).tolist()
    for first, end in zip(edges[::2], edges[1::2]):
        out.append(data[last:spans[first][0]])
        last = spans[end - 1][1]
    return b"\n".join([*out, data[last:]]).decode()
