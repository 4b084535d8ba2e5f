"""Packing token pieces into sequences of fixed capacity with few left-over places.

Every way to fill a sequence is a column of a linear program over the histogram
of piece lengths.  Multiplicative weights price the lengths, a knapsack table
finds the best fillings at these prices, and what all rounds use of each filling
is the fractional solution.  It is rounded to whole sequences, and what that
leaves over goes to the tightest gap that fits.  The prices also prove how few sequences are possible, and the
work ends once that number is met.  All of this works on the histogram, whose
size is bounded by the capacity; Spark counts the pieces and gives each one its
place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestream.llm.batches import text_slices
from edgestream.llm.storage import stored
from edgestream.llm.tokens import Encoder

CAPACITY = 4096
#: Rounds of pricing: a few do where short pieces fill every gap; otherwise the program is solved anew with many.
ROUNDS = (4, 48)
#: How much a length gains weight while it is served less than others, and how far from the best a filling may be.
RATE, SLACK = 8.0, 0.003
END_ID = 1
ROWS_PER_BUCKET = 200_000


def knapsack(prices: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The best value of each capacity at ``prices`` per length, and the length to take first (0: none), the longest of equals."""
    lengths = np.flatnonzero(prices > 0)
    worth = prices[lengths]
    best, first = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    for room in range(1, capacity + 1):
        fits = np.searchsorted(lengths, room, side="right")
        if fits:
            value = worth[:fits] + best[room - lengths[:fits]]
            top = fits - 1 - int(value[::-1].argmax())
            best[room], first[room] = value[top], lengths[top]
    return best, first


def solve_program(histogram: np.ndarray, rounds: int) -> tuple[dict[tuple[int, ...], float], float]:
    """How much of each filling a fractional packing uses, and the least number of sequences of any packing.

    After each round all lengths should be served to the same share.  Those
    behind gain weight, and fillings near the best price are used until one of
    their lengths is a round ahead.
    """
    capacity = len(histogram) - 1
    lengths = np.flatnonzero(histogram)
    place = np.zeros(capacity + 1, np.int64)
    place[lengths] = np.arange(len(lengths))
    need, served = histogram[lengths].astype(float), np.zeros(len(lengths))
    used: dict[tuple[int, ...], float] = defaultdict(float)
    bound = 0.0
    for step in range(rounds):
        prices = np.zeros(capacity + 1)
        prices[lengths] = lengths * np.exp(RATE * (step / rounds - served / need))
        best, first = knapsack(prices, capacity)
        # No filling is worth more than the best, so all pieces together need at least so many.
        bound = max(bound, float((need * prices[lengths]).sum() / best[capacity]))
        goal, limit = (step + 1) / rounds * need, min(1.0, (step + 2) / rounds) * need
        for length in lengths[::-1].tolist():
            missing = goal[place[length]] - served[place[length]]
            if missing <= 0 or prices[length] + best[capacity - length] < (1 - SLACK) * best[capacity]:
                continue
            filling, room = [length], capacity - length
            while first[room]:
                filling.append(int(first[room]))
                room -= first[room]
            rows, times = np.unique(place[filling], return_counts=True)
            amount = min(missing / filling.count(length), float(((limit[rows] - served[rows]) / times).min()))
            if amount > 0:
                served[rows] += amount * times
                used[tuple(sorted(filling, reverse=True))] += amount
    return used, bound


def fillings(histogram: np.ndarray) -> list[tuple[list[int], int]]:
    """Fillings (lengths in one sequence) and how often each is used, for ``histogram[length]`` pieces."""
    best: list[tuple[list[int], int]] = []
    bound = 0.0
    for rounds in ROUNDS if histogram.any() else ():
        used, least = solve_program(histogram, rounds)
        bound = max(bound, least)
        for carry in (False, True):
            left = histogram.astype(np.int64)
            found = _rounded(used, left, carry)
            if carry and left.any():
                found += _rounded(solve_program(left, rounds)[0], left, carry)
            found = _into_gaps(found, left, len(histogram) - 1)
            if not best or sum(n for _, n in found) < sum(n for _, n in best):
                best = found
            if sum(n for _, n in best) <= np.ceil(bound - 1e-6):
                return best
    return best


def _rounded(used: dict[tuple[int, ...], float], left: np.ndarray, carry: bool) -> list[tuple[list[int], int]]:
    """Whole numbers of fillings, which take their pieces from ``left``.

    Fractions are dropped, or with ``carry`` go on to the next filling, which suits
    many fillings that are each used little.
    """
    out, rest = [], 0.0
    for filling, amount in sorted(used.items(), reverse=True):
        rest += amount
        need = np.bincount(filling)
        rows = np.flatnonzero(need)
        times = min(int(rest), int((left[rows] // need[rows]).min()))
        if times:
            left[rows] -= times * need[rows]
            out.append((list(filling), times))
        rest = min(rest - times, 1.0) if carry else 0.0
    return out


def _into_gaps(filled: list[tuple[list[int], int]], left: np.ndarray,
               capacity: int) -> list[tuple[list[int], int]]:
    """Puts the remaining pieces, longest first, into the tightest gap; equal sequences move as one."""
    gaps: dict[int, list[tuple[list[int], int]]] = defaultdict(list)
    for filling, times in filled:
        gaps[capacity - sum(filling)].append((filling, times))
    rooms = sorted(gaps)
    for length in np.flatnonzero(left)[::-1].tolist():
        count = int(left[length])
        while count:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = min(capacity // length, count)
                taken = [([length] * each, count // each)]
                count %= each
            else:
                filling, times = gaps[rooms[at]].pop()
                each = min(rooms[at] // length, count)
                use = min(times, count // each)
                if times > use:
                    gaps[rooms[at]].append((filling, times - use))
                elif not gaps[rooms[at]]:
                    del gaps[rooms.pop(at)]
                taken, count = [(filling + [length] * each, use)], count - use * each
            for filling, times in taken:
                room = capacity - sum(filling)
                if not gaps.get(room):
                    insort(rooms, room)
                gaps[room].append((filling, times))
    return [x for room in rooms for x in gaps[room]]


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int = CAPACITY, end_id: int = END_ID,
                 with_ids: bool = False) -> DataFrame:
    """The token pieces of every row: ``doc_id, piece, start, length, ids_crc32`` and, if asked, ``ids``.

    A text's ids and ``end_id`` are cut only where they exceed ``capacity``.  A
    null text is empty and gives one piece with the end id alone.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(vocabulary)
        for part in text_slices(batches):
            ids, sizes = encoder.encode(part.column("text"), end_id)
            pieces = -(-sizes // capacity)
            doc = np.repeat(np.arange(len(sizes)), pieces)
            piece = np.arange(len(doc)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
            length = np.minimum(capacity, sizes[doc] - piece * capacity)
            ends = np.cumsum(length)
            data = memoryview(ids.astype("<u4").tobytes())
            sums = [zlib.crc32(data[4 * (e - n):4 * e]) for e, n in zip(ends.tolist(), length.tolist())]
            columns = {"doc_id": part.column("doc_id").take(pa.array(doc)), "piece": pa.array(piece, pa.int32()),
                       "start": pa.array(piece * capacity), "length": pa.array(length),
                       "ids_crc32": pa.array(sums, pa.int64())}
            if with_ids:
                offsets = pa.array(np.append(0, ends), pa.int32())
                columns["ids"] = pa.ListArray.from_arrays(offsets, pa.array(ids.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(list(columns.values()), list(columns))

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; column ``length`` is from 1 to ``capacity``.

    Pieces of one length are interchangeable, so each is numbered within its
    length, in buckets of bounded size, and takes the place of that number.
    """
    rows = stored(pieces, "pieces")
    count = rows.count()
    buckets = max(1, -(-count // ROWS_PER_BUCKET))
    key = [c for c in ("doc_id", "piece", "ids_crc32") if c in rows.columns]
    rows = rows.withColumn("_bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)))
    sizes = rows.groupBy("length", "_bucket").count()
    histogram = np.zeros(capacity + 1, np.int64)
    for row in sizes.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most one row per length
        histogram[row.length] = row.n
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("length", "_bucket", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("length", "_bucket").orderBy(*key)
    ranked = rows.withColumn("_rank", F.row_number().over(within) - 1).join(offsets, ["length", "_bucket"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))
    places = rows.sparkSession.createDataFrame(
        pa.table(_places(histogram), ["length", "_from", "_to", "_sequence", "offset"]))
    # A row per slot of each filling: their number depends on the capacity, not on the pieces.
    return (ranked.join(F.broadcast(places), "length").where("_rank >= _from and _rank < _to")
            .withColumn("sequence_id", F.expr("_sequence + _rank - _from"))
            .select(*pieces.columns, "sequence_id", "offset"))


def _places(histogram: np.ndarray) -> list[np.ndarray]:
    """Where runs of equally long pieces go: length, first and end number, first sequence, offset."""
    served, rows, sequence = np.zeros(len(histogram), np.int64), [], 0
    for filling, times in fillings(histogram):
        offset = 0
        for length in filling:
            rows.append((length, served[length], served[length] + times, sequence, offset))
            served[length] += times
            offset += length
        sequence += times
    return list(np.array(rows, np.int64).reshape(-1, 5).T)


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id`` and its ``ids`` in order, from packed pieces that carry their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
