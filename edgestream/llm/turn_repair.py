"""Repairs conversations so that an optional system turn precedes pairs of user and assistant turns.

The cheapest edits come from a dynamic program over a conversation's turns, walked
backward.  It keeps the costs of each state only at every root-of-n-th turn; the
walk forward recomputes one block of turns at a time from there and emits the
edits that are least in ASCII order among the cheapest.

Turns are shuffled twice: first without their texts, to find the edits, then with
them, to apply the edits.  Both passes read a conversation as a stream, so a long
one costs a task a few bytes per turn and never its texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.llm.turns import ORDER, narrow

REROLE, DELETE, INSERT, TRUNCATED = 1, 2, 5, 5
BLANKS = " \t\n\x0b\x0c\r"
NEVER = 1 << 60
#: States: nothing yet, after a system, a user and an assistant turn; and where a new user or assistant turn leads.
FOLLOWS = (2, 2, 3, 2)
KEPT = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
CLOSING = (0, 2 * INSERT, INSERT, 0)
CACHED_TURNS = 32
COUNTS = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
LEGAL = {"su", "ua", "au"}
ROWS = 4096


def _before(code: str, after: tuple[int, ...]) -> tuple[int, ...]:
    """Least cost of each state before a turn, from those after it.

    ``code`` is the turn's role initial, upper-case where its text is truncated;
    ``-`` is a turn that has to go.
    """
    costs = [DELETE + c for c in after]
    if code != "-":
        keep = KEPT.get(code.lower(), {})
        own = TRUNCATED if code.isupper() else 0
        for state in range(4):
            costs[state] = min(costs[state], own + REROLE + after[FOLLOWS[state]],
                               own + after[keep[state]] if state in keep else NEVER)
    user, assistant = min(costs[2], INSERT + costs[3]), min(costs[3], INSERT + costs[2])
    return min(costs[0], INSERT + user), min(costs[1], INSERT + user), user, assistant


def cheapest_edits(codes: str) -> tuple[int, str]:
    """Cost and initials (Delete, Insert, Keep, Rerole) of the cheapest edits of a conversation."""
    n = len(codes)
    step = isqrt(n) + 1
    saved, costs = {n: CLOSING}, CLOSING
    for i in range(n - 1, -1, -1):
        costs = _before(codes[i], costs)
        if i % step == 0:
            saved[i] = costs
    edits, state = [], 0
    for low in range(0, n, step):
        high = min(low + step, n)
        block = [saved[high]]
        for i in range(high - 1, low - 1, -1):
            block.append(_before(codes[i], block[-1]))
        for i in range(low, high):
            here, after = block[high - i], block[high - i - 1]
            code, own = codes[i], TRUNCATED if codes[i].isupper() else 0
            keep = KEPT.get(code.lower(), {})
            while DELETE + after[state] != here[state] and INSERT + here[FOLLOWS[state]] == here[state]:
                edits.append("I")
                state = FOLLOWS[state]
            if DELETE + after[state] == here[state]:
                edits.append("D")
            elif state in keep and own + after[keep[state]] == here[state]:
                edits.append("K")
                state = keep[state]
            else:
                edits.append("R")
                state = FOLLOWS[state]
    while CLOSING[state]:
        edits.append("I")
        state = FOLLOWS[state]
    return costs[0], "".join(edits)


_short = lru_cache(1 << 16)(cheapest_edits)


class _Conversation:
    """What is known of a conversation while its turns pass by in order."""

    def __init__(self, name: object):
        self.name, self.codes, self.seen = name, bytearray(), set()
        self.first = self.last = None
        self.turns = self.blank = self.duplicate = self.truncated = self.illegal = 0
        self.initial = None

    def add(self, turn: int | None, initial: str, end: str, digest: bytes) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        if self.initial is not None and self.initial + initial not in LEGAL:
            self.illegal += 1
        self.initial = initial
        code = initial if initial in ("s", "u", "a") else "x"
        if not end:
            self.blank += 1
            code = "-"
        elif digest in self.seen:
            self.duplicate += 1
            code = "-"
        elif end not in ".!?":
            self.truncated += 1
            code = code.upper()
        self.seen.add(digest)
        self.codes += code.encode()

    def row(self) -> dict:
        codes = self.codes.decode()
        cost, audit = (_short if len(codes) <= CACHED_TURNS else cheapest_edits)(codes)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.name, "gaps": gaps, "blank": self.blank, "duplicate": self.duplicate,
                "truncated": self.truncated, "illegal": self.illegal, "cost": cost, "audit": audit}


def find_edits(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Faults and cheapest edits of each conversation: ``conv_id``, the counts, ``cost`` and ``audit``.

    A turn is blank, or repeats an earlier one's role and text, or is truncated
    (its last character that is not white space is none of ``.!?``); the first
    of these counts.  ``illegal`` counts neighbours whose roles cannot follow each
    other, ``gaps`` the missing turn numbers.  Conversations in ``ids`` (``conv_id``)
    that have no turns get zeros and no edits.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()
    facts = narrow(turns).select("conv_id", *ORDER, F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1)).alias("end"))
    if ids is not None:
        none = [F.lit(None).cast(facts.schema[c].dataType).alias(c) for c in facts.columns[1:]]
        facts = facts.union(ids.select(F.col("conv_id").cast(kind), *none).distinct())
    facts = facts.repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    schema = f"conv_id {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string"

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, now, types = [], None, None
        for batch in batches:
            types = types or _types(batch.schema.field("conv_id").type)
            columns = [batch.column(c).to_pylist() for c in ("conv_id", "turn", "initial", "end", "digest")]
            for name, turn, initial, end, digest in zip(*columns):
                if now is None or name != now.name:
                    if now is not None:
                        rows.append(now.row())
                    now = _Conversation(name)
                if digest is not None:
                    now.add(turn, initial, end, digest)
            if len(rows) >= ROWS:
                yield pa.RecordBatch.from_pylist(rows, types)
                rows = []
        if now is not None:
            yield pa.RecordBatch.from_pylist([*rows, now.row()], types)

    return facts.select("conv_id", "turn", F.left("role", F.lit(1)).alias("initial"), "end", "digest").mapInArrow(run, schema)


def _types(name: pa.DataType) -> pa.Schema:
    return pa.schema([("conv_id", name), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string())])


def _with_edits(turns: DataFrame, edits: DataFrame) -> DataFrame:
    """Each conversation's edits in one row, then its turns in order, all in one task."""
    found = edits.select("conv_id", F.struct(*[c for c in edits.columns if c != "conv_id"]).alias("found"))
    both = found.unionByName(narrow(turns), allowMissingColumns=True)
    first = F.col("found").isNull()
    return (both.repartition("conv_id").sortWithinPartitions("conv_id", first, *ORDER)
            .select("conv_id", "found", "turn", "role", "text"))


def _apply(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """``conv_id, found, turn, edit, role, text`` of repaired turns; ``found`` alone opens each conversation."""
    name, audit, at, last = None, "", 0, ""

    def inserted() -> Iterator[tuple]:
        nonlocal at, last
        while audit[at:at + 1] == "I":
            at += 1
            last = "assistant" if last[:1] == "u" else "user"
            yield name, None, None, "I", last, ""

    for batch in batches:
        for new, found, turn, role, text in zip(*[c.to_pylist() for c in batch.columns]):
            if found is not None:
                yield from inserted()
                name, audit, at, last = new, found["audit"], 0, ""
                yield name, found, None, None, None, None
                continue
            yield from inserted()
            edit, at = audit[at], at + 1
            if edit != "D":
                if edit == "R":
                    role = "assistant" if last[:1] == "u" else "user"
                last = role
                yield name, None, turn, edit, role, text
    yield from inserted()


def repaired_turns(turns: DataFrame) -> DataFrame:
    """The repaired conversations: ``conv_id, place, turn, edit, role, text``.

    ``place`` counts from 0; ``edit`` is K for a kept turn, R for one with a new
    role and I for an inserted one, whose ``turn`` is null.
    """
    kind = turns.schema["conv_id"].dataType.simpleString()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, place, types = [], 0, None
        batches = iter(batches)
        for first in batches:
            types = pa.schema([("conv_id", first.schema.field("conv_id").type), ("place", pa.int64()), ("turn", pa.int64()),
                               ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
            for name, found, turn, edit, role, text in _apply(chain([first], batches)):
                if found is not None:
                    place = 0
                    continue
                rows.append({"conv_id": name, "place": place, "turn": turn, "edit": edit, "role": role, "text": text})
                place += 1
                if len(rows) >= ROWS:
                    yield pa.RecordBatch.from_pylist(rows, types)
                    rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    return _with_edits(turns, find_edits(turns)).mapInArrow(
        run, f"conv_id {kind}, place long, turn long, edit string, role string, text string")


def repair_report(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The rows of ``find_edits`` and ``repaired_sha256``, of the repaired ``role:text`` lines joined by line breaks."""
    edits = find_edits(turns, ids)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, types = [], None
        batches = iter(batches)
        for first in batches:
            types = _types(first.schema.field("conv_id").type).append(pa.field("repaired_sha256", pa.string()))
            row, digest, joint = None, None, b""
            for name, found, _, _, role, text in _apply(chain([first], batches)):
                if found is not None:
                    if row is not None:
                        rows.append(row | {"repaired_sha256": digest.hexdigest()})
                    row, digest, joint = {"conv_id": name} | found, hashlib.sha256(), b""
                    if len(rows) >= ROWS:
                        yield pa.RecordBatch.from_pylist(rows, types)
                        rows = []
                    continue
                digest.update(joint + f"{role}:{text}".encode())
                joint = b"\n"
            if row is not None:
                rows.append(row | {"repaired_sha256": digest.hexdigest()})
        if rows:
            yield pa.RecordBatch.from_pylist(rows, types)

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in edits.schema) + ", repaired_sha256 string"
    return _with_edits(turns, edits).mapInArrow(run, schema)
