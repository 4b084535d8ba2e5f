"""A document quality classifier by attention-based multiple-instance learning.

A document is a bag of passages, and only the bag has a label.  Each passage is
encoded from its characters; a gated attention layer, learned from the document
labels, weighs the passages; the weighted sum of their codes is scored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from edgestream.llm.batches import text_bytes, text_slices
from edgestream.llm.storage import stored

PASSAGE_BYTES = 1024
FEATURES = 384
HIDDEN = 24
EPOCHS = 40
#: Training reads at most so many labelled documents, with so many passages in all: if they have more, the longest are left out.
TRAINING_DOCUMENTS = 6000
TRAINING_PASSAGES = 40_000
#: A longer text is encoded in parts of this size, which end between two passages.
PART_BYTES = 2 << 20
THRESHOLD = 0.7


def passages(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A line of features per passage, and each text's passage count; an empty or null text has one passage.

    Features are the root shares of single bytes and of hashed byte pairs, the
    shares of distinct pairs and of words that repeat the one before, and the
    passage's length.
    """
    data, lengths = text_bytes(texts)
    if len(texts) == 1 and len(data) > PART_BYTES:
        parts = [data[i:i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
        x = np.concatenate([_passages(p, np.array([len(p)]))[0] for p in parts])
        return x, np.array([len(x)])
    return _passages(data, lengths)


def _passages(data: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    counts = np.maximum(1, -(-lengths // PASSAGE_BYTES))
    first = np.cumsum(counts) - counts
    place = np.arange(len(data), dtype=np.int64) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    passage = np.repeat(first, lengths) + place // PASSAGE_BYTES
    total, pairs = int(counts.sum()), FEATURES - 131
    after = np.append(data[1:], 0)[:len(data)].astype(np.int64)
    pair = (data * np.int64(31) + after * np.int64(7)) % pairs
    single = np.bincount(passage * 128 + (data & 127), minlength=total * 128).reshape(total, 128)
    double = np.bincount(passage * pairs + pair, minlength=total * pairs).reshape(total, pairs)
    size = np.maximum(1, single.sum(axis=1, keepdims=True))
    return np.hstack([np.sqrt(single / size), np.sqrt(double / size), (double > 0).sum(axis=1, keepdims=True) / pairs,
                      _echoes(data, passage, total) / size, size / PASSAGE_BYTES]).astype(np.float32), counts


def _echoes(data: np.ndarray, passage: np.ndarray, total: int) -> np.ndarray:
    """How many bytes of each passage lie in words that equal the word before."""
    if not len(data):
        return np.zeros((total, 1))
    start = np.flatnonzero(np.append(True, (data[:-1] <= 32) & (data[1:] > 32)))
    length = np.diff(np.append(start, len(data)))
    place = np.arange(len(data)) - np.repeat(start, length)
    word = np.add.reduceat(np.where(data > 32, data * (place * place + 17), 0), start)
    same = np.append(False, word[1:] == word[:-1])
    return np.bincount(passage[start], weights=same * length, minlength=total)[:, None]


@dataclass
class Model:
    """Weights of the passage encoder, the attention gate and the score."""

    weights: dict[str, np.ndarray]
    prior: float | None = None

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Features around their means; the shares of a short passage say little and are damped."""
        size = x[:, -1:]
        return (x - self.weights["mean"]) / self.weights["scale"] * (size / (size + np.float32(0.15)))

    def forward(self, x: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        starts = np.cumsum(counts) - counts
        code = np.tanh(self.centred(x) @ w["encode"] + w["encode0"])
        look, gate = np.tanh(code @ w["look"]), _sigmoid(code @ w["gate"])
        raw = (look * gate) @ w["attend"]
        share = np.exp(raw - np.repeat(np.maximum.reduceat(raw, starts), counts))
        share /= np.repeat(np.add.reduceat(share, starts), counts)
        bag = np.add.reduceat(share[:, None] * code, starts)
        return {"code": code, "look": look, "gate": gate, "share": share, "bag": bag,
                "score": _sigmoid(bag @ w["score"] + w["score0"])}

    def score(self, texts: pa.Array) -> np.ndarray:
        if not len(texts):
            return np.zeros(0)
        if self.prior is not None:
            return np.full(len(texts), self.prior)
        return self.forward(*passages(texts))["score"].astype(np.float64)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(x: np.ndarray, counts: np.ndarray, labels: np.ndarray, seed: int = 7) -> Model:
    """Trains on bags of passages with labels 0 and 1.

    With labels of one kind only there is nothing to tell apart: every document
    then gets their share of 1, or 0.5 without any labels.
    """
    if len(np.unique(labels)) < 2:
        return Model({}, float(labels.mean()) if len(labels) else 0.5)
    rng = np.random.default_rng(seed)
    shapes = {"encode": (x.shape[1], HIDDEN), "encode0": (HIDDEN,), "look": (HIDDEN, HIDDEN),
              "gate": (HIDDEN, HIDDEN), "attend": (HIDDEN,), "score": (HIDDEN,), "score0": ()}
    w = {k: (rng.normal(0, s[0] ** -0.5, s) if s and k[-1] != "0" else np.zeros(s)).astype(np.float32)
         for k, s in shapes.items()}
    model = Model(w | {"mean": x.mean(axis=0), "scale": x.std(axis=0) + np.float32(0.01)})
    moment = {k: (np.zeros_like(v), np.zeros_like(v)) for k, v in w.items()}
    starts, step = np.cumsum(counts) - counts, 0
    for _ in range(EPOCHS):
        order = rng.permutation(len(counts))
        for low in range(0, len(order), 256):
            some = order[low:low + 256]
            size = counts[some]
            rows = np.repeat(starts[some] - (np.cumsum(size) - size), size) + np.arange(size.sum())
            step += 1
            for k, g in _gradients(model, x[rows], size, labels[some]).items():
                first, second = moment[k]
                first += 0.1 * (g - first)
                second += 0.001 * (g * g - second)
                rate = 0.003 * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
                model.weights[k] = model.weights[k] - rate * first / (np.sqrt(second) + 1e-8)
                moment[k] = first, second
    return model


def _gradients(model: Model, x: np.ndarray, counts: np.ndarray, labels: np.ndarray) -> dict[str, np.ndarray]:
    """Gradients of the mean log loss with a small weight decay."""
    w, f = model.weights, model.forward(x, counts)
    code, look, gate, share, bag = (f[k] for k in ("code", "look", "gate", "share", "bag"))
    error = (f["score"] - labels) / len(labels)
    to_bag = np.repeat(error[:, None] * w["score"], counts, axis=0)
    to_share = (to_bag * code).sum(axis=1)
    mean = np.repeat(np.add.reduceat(share * to_share, np.cumsum(counts) - counts), counts)
    to_raw = share * (to_share - mean)
    to_look = to_raw[:, None] * w["attend"] * gate * (1 - look ** 2)
    to_gate = to_raw[:, None] * w["attend"] * look * gate * (1 - gate)
    to_code = (share[:, None] * to_bag + to_look @ w["look"].T + to_gate @ w["gate"].T) * (1 - code ** 2)
    out = {"encode": model.centred(x).T @ to_code, "encode0": to_code.sum(axis=0),
           "look": code.T @ to_look, "gate": code.T @ to_gate, "attend": (look * gate).T @ to_raw,
           "score": bag.T @ error, "score0": error.sum()}
    return {k: v + 1e-4 * w[k] for k, v in out.items()}


def train(docs: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> Model:
    """Learns from the whole texts of at most ``limit`` labelled documents, chosen by a hash of ``doc_id``.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).  Rows with other values
    are passed over; an id labelled both ways counts as 0, and of several texts
    with one id the first in order counts.
    """
    some = (labels.where("doc_id is not null and quality in (0, 1)")
            .groupBy("doc_id").agg(F.min("quality").alias("quality"))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit))

    texts = docs.select("doc_id", "text").join(F.broadcast(some), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    size = F.greatest(F.lit(1), F.ceil(F.coalesce(F.octet_length("text"), F.lit(0)) / PASSAGE_BYTES))
    texts = stored(texts.withColumn("size", size), "labelled")
    longest, total = 0, 0
    for row in texts.groupBy("size").count().orderBy("size").collect():  # at most one row per document
        total += row["size"] * row["count"]
        longest = row["size"] if total <= TRAINING_PASSAGES else longest

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            x, counts = passages(part.column("text"))
            bags = [b.tobytes() for b in np.split(x, np.cumsum(counts)[:-1])]
            yield pa.RecordBatch.from_arrays([part.column("quality"), pa.array(bags, pa.binary())],
                                             ["quality", "bag"])

    found = (texts.where(F.col("size") <= longest).orderBy("doc_id").select("quality", "text")
             .mapInArrow(run, f"quality {labels.schema['quality'].dataType.simpleString()}, bag binary")).toArrow()
    bags = [np.frombuffer(b.as_py(), np.float32).reshape(-1, FEATURES) for b in found.column("bag")]
    counts = np.array([len(b) for b in bags], np.int64)
    x = np.concatenate(bags) if bags else np.zeros((0, FEATURES), np.float32)
    return fit(x, counts, found.column("quality").to_numpy().astype(np.float32))


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``doc_id`` and ``score``, the likelihood of label 1, for every row; a null text counts as empty."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(model.score(part.column("text")))], ["doc_id", "score"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``docs`` that score at least ``threshold``, with all their columns."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches):
            yield part.filter(pa.array(model.score(part.column("text")) >= threshold))

    return docs.mapInArrow(run, docs.schema)
