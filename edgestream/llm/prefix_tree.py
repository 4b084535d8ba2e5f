"""The tree of prefixes that conversations share, for computing shared beginnings only once.

Identical conversations are first collapsed into weighted sequences, so copies
cost nothing afterwards.  Sequences that are proper prefixes of others fall away
by an anti-join, which leaves the leaves; the nodes are the weighted prefixes of
the sequences.  A turn sequence is named by a chain of SHA-256 digests.

Sums over subtrees come from splitting the tree into chains: each node belongs to
the leaf with the smallest id below it, so every leaf owns the lower end of its
own path.  A node's sum is the rest of its chain plus the whole chains of the
other leaves below it, and no pairs of nodes are formed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edgestream.llm.storage import stored
from edgestream.llm.turns import ORDER, narrow

ROOT = bytes(16)
ROWS = 8192
IDS_PER_RUN = 50_000
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def _batches(rows: Iterable[tuple], names: list[str], types: pa.Schema) -> Iterator[pa.RecordBatch]:
    lot: list[tuple] = []
    for row in rows:
        lot.append(row)
        if len(lot) == ROWS:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lot), types.types)], names)
            lot = []
    if lot:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*lot), types.types)], names)


def _values(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def prefixes(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Every prefix of every conversation: ``conv_id, depth, node, parent, length, last``.

    ``length`` counts the characters of the prefix's last text; ``last`` marks the
    whole conversation.  Rows without ``conv_id`` are passed over.
    """
    rows = narrow(turns).select("conv_id", *ORDER, F.length("text").cast("long").alias("length"))
    if ids is not None:
        none = [F.lit(None).cast(rows.schema[c].dataType).alias(c) for c in rows.columns[1:]]
        rows = rows.union(ids.select("conv_id", *none).distinct())
    rows = rows.where("conv_id is not null").repartition("conv_id").sortWithinPartitions("conv_id", *ORDER)
    names = ["conv_id", "depth", "node", "parent", "length", "last"]
    types = pa.schema(list(zip(names, [pa.int64(), pa.int64(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()])))

    def walk(values: Iterable[tuple]) -> Iterator[tuple]:
        now = None
        for conv, digest, length in values:
            if now is None or conv != now[0]:
                if now is not None:
                    yield *now, True
                now = (conv, 0, ROOT, None, 0)
            if digest is not None:
                yield *now, False
                now = (conv, now[1] + 1, hashlib.sha256(now[2] + digest).digest()[:16], now[2], length)
        if now is not None:
            yield *now, True

    return rows.select("conv_id", "digest", "length").mapInArrow(
        lambda batches: _batches(walk(_values(batches)), names, types),
        "conv_id long, depth long, node binary, parent binary, length long, last boolean")


def sequences(ends: DataFrame) -> DataFrame:
    """Identical conversations as one: ``node, conv_id`` (the smallest), ``weight`` and ``ends_sha256`` of all their ids.

    ``ends`` has ``node`` and ``conv_id``.  Ids are first joined to runs of text in
    ranges of ``(node, conv_id)``, so a group of very many copies is spread over tasks
    and reaches its digest as a few long strings.
    """
    names = ["node", "conv_id", "weight", "ids"]
    types = pa.schema(list(zip(names, [pa.binary(), pa.int64(), pa.int64(), pa.string()])))

    def runs(values: Iterable[tuple]) -> Iterator[tuple]:
        node, ids = None, []
        for new, conv in values:
            if ids and (new != node or len(ids) == IDS_PER_RUN):
                yield node, ids[0], len(ids), ",".join(map(str, ids))
                ids = []
            node = new
            ids.append(conv)
        if ids:
            yield node, ids[0], len(ids), ",".join(map(str, ids))

    def whole(values: Iterable[tuple]) -> Iterator[tuple]:
        node = None
        for new, conv, weight, ids in values:
            if new != node:
                if node is not None:
                    yield node, first, total, digest.hexdigest()
                node, first, total, digest = new, conv, 0, hashlib.sha256()
            digest.update((("," if total else "") + ids).encode())
            total += weight
        if node is not None:
            yield node, first, total, digest.hexdigest()

    parts = ends.select("node", "conv_id").repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id")
    parts = parts.mapInArrow(lambda b: _batches(runs(_values(b)), names, types),
                             "node binary, conv_id long, weight long, ids string")
    return parts.repartition("node").sortWithinPartitions("node", "conv_id").mapInArrow(
        lambda b: _batches(whole(_values(b)), names[:3] + ["ends_sha256"], types),
        "node binary, conv_id long, weight long, ends_sha256 string")


def prefix_tree(turns: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """One row per distinct beginning of the conversations in ``turns`` (``conv_id, turn, role, text``).

    * ``conv_id`` -- the smallest conversation that begins so; ``depth``, the number of turns;
    * ``parent_conv_id`` -- that of the beginning one turn shorter, null at the root;
    * ``n_convs``, ``n_children``, ``n_leaves`` -- conversations that begin so, continuations, ends of the tree below;
    * ``saved_tokens`` -- characters that need no second pass, below and including this node;
    * ``ends_sha256`` -- of the ids, ascending and joined by commas, of the conversations that end here.

    Null roles and texts are empty.  Conversations in ``ids`` count even without turns;
    without any conversation there is no root.
    """
    paths = stored(prefixes(turns, ids), "prefixes")
    whole = sequences(paths.where("last"))
    inner = paths.where("not last").select("node").distinct()
    whole = stored(whole, "sequences")
    leaves = whole.join(inner, "node", "left_anti").select("conv_id", F.lit(1).alias("leaf"))
    weighted = whole.select("conv_id", "weight").join(leaves, "conv_id", "left")
    paths = paths.drop("last").join(weighted, "conv_id")
    leaf = F.col("leaf") == 1
    nodes = stored(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.first("parent").alias("parent"),
        F.sum("weight").alias("n_convs"), F.count("leaf").alias("n_leaves"), F.min(F.when(leaf, F.col("conv_id"))).alias("owner"),
        ((F.sum("weight") - 1) * F.first("length")).alias("saved")), "nodes")

    # What each leaf owns begins at depth `top` of its path; nodes above it take its whole sum.
    owned = nodes.groupBy("owner").agg(F.min("depth").alias("top"), F.sum("saved").alias("whole")).where("whole > 0")
    above = paths.where(leaf).join(owned, F.col("conv_id") == F.col("owner")).where("depth < top")
    below = Window.partitionBy("owner").orderBy(F.desc("depth"))
    facts = (nodes.withColumn("saved", F.sum("saved").over(below)).drop("owner")
             .unionByName(above.select("node", F.col("whole").alias("saved")), allowMissingColumns=True)
             .unionByName(nodes.where("depth > 0").select(F.col("parent").alias("node"), F.lit(1).alias("child")), allowMissingColumns=True)
             .unionByName(whole.select("node", "ends_sha256"), allowMissingColumns=True))
    facts = facts.groupBy("node").agg(
        *[F.max(c).alias(c) for c in ("conv_id", "depth", "parent", "n_convs", "n_leaves", "ends_sha256")],
        F.count("child").alias("n_children"), F.sum("saved").alias("saved_tokens"))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    none = hashlib.sha256().hexdigest()
    return facts.join(parents, "parent", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.lit(none))).select(*COLUMNS)
