"""Language identification by character models with interpolated Kneser-Ney smoothing.

Words are counted over all training texts, then split into character n-grams that
begin and end with the word.  Each language keeps its probabilities and back-off
weights in one sorted array of n-gram hashes.  A text gets the language whose model
needs the fewest bits per character; texts that need far more than texts of that
language do are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType

from edgestream.llm.batches import text_slices
from edgestream.llm.storage import stored

GRAM = 4
OPEN, CLOSE = "\x02" * (GRAM - 1), "\x03"
#: Longer runs of letters are read as several words.
WORD_LETTERS = 64
#: A model keeps at most so many n-grams: the most frequent of each of so many ranges of their hashes.  Rarer ones
#: still get a probability, from their shorter n-grams.
RANGES, GRAMS_PER_RANGE = 4096, 1024
#: One training text in so many is not counted, but sets the limits for rejection and the scale of the score.
CALIBRATION_SHARE = 10
SCALES = [1, 2, 4, 8, 16, 32, 64]
#: A text is rejected when it needs so much more per character than 99 of 100 texts of its language.
SLACK = 1.25
UNKNOWN = "und"
SLICE_BYTES = 8 << 20
CACHED_WORDS = 400_000
WEIGHT = np.uint64(0x5851F42D4C957F2D)
MIX = np.uint64(0x9E3779B97F4A7C15)


def words_of(texts: pa.Array) -> pa.ListArray:
    """The lower-case runs of letters of each text; a null text has none."""
    lower = pc.utf8_lower(pc.fill_null(texts, ""))
    spaced = pc.replace_substring_regex(lower, r"[^\p{L}\p{M}]+", " ")
    split = pc.split_pattern(spaced, " ")
    if (pc.max(pc.utf8_length(split.flatten())).as_py() or 0) > WORD_LETTERS:
        spaced = pc.replace_substring_regex(spaced, r"([\p{L}\p{M}]{%d})" % WORD_LETTERS, r"\1 ")
        split = pc.split_pattern(spaced, " ")
    return split


def _fold(codes: np.ndarray, so_far: np.ndarray) -> np.ndarray:
    out = (so_far ^ (codes + np.uint64(1))) * MIX
    return out ^ (out >> np.uint64(32))


def _suffix_hashes(codes: np.ndarray) -> list[np.ndarray]:
    """For each order from 0 the hashes of the n-grams that end at each character."""
    out = [np.zeros(len(codes), np.uint64)]
    for k in range(GRAM):
        back = np.zeros(len(codes), np.uint64)
        back[k:] = codes[:len(codes) - k]
        out.append(_fold(back, out[-1]))
    return out


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.uint64)


@dataclass
class Model:
    """Sorted hashes and values per language, and what calibration found."""

    tables: dict[str, tuple[np.ndarray, np.ndarray]]
    floor: float = 1.0
    scale: float = 8.0
    limits: dict[str, float] = field(default_factory=dict)

    @property
    def languages(self) -> list[str]:
        return sorted(self.tables)

    def bits(self, words: list[str]) -> np.ndarray:
        """Bits that each language needs for each word, the word's end included."""
        codes = _code_points("".join([OPEN + w + CLOSE for w in words]))
        hashes = _suffix_hashes(codes)
        at = np.flatnonzero(codes != ord(OPEN[0]))
        # An n-gram costs the same wherever it stands, so each distinct one is looked up once.
        _, first, which = np.unique(hashes[GRAM][at], return_index=True, return_inverse=True)
        at = at[first]
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 1
        out = np.zeros((len(words), len(self.tables)))
        for i, name in enumerate(self.languages):
            keys, values = self.tables[name]
            chance = np.full(len(at), self.floor)
            for k in range(1, GRAM + 1):
                seen = _find(keys, values, hashes[k][at], 0.0)
                chance = seen + _find(keys, values, hashes[k - 1][at - 1] ^ WEIGHT, 1.0) * chance
            out[:, i] = np.add.reduceat(-np.log2(chance)[which], np.cumsum(sizes) - sizes)
        return out


def _find(keys: np.ndarray, values: np.ndarray, wanted: np.ndarray, missing: float) -> np.ndarray:
    where = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return np.where(keys[where] == wanted, values[where], missing)


def count_words(docs: DataFrame) -> DataFrame:
    """``lang, word, n``: how often each word occurs in all texts of each language."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, size=SLICE_BYTES):
            for lang in pc.unique(part.column("lang")):
                texts = part.filter(pc.equal(part.column("lang"), lang)).column("text")
                counts = pc.value_counts(words_of(texts).flatten())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang.as_py()] * len(counts), pa.string()), counts.field("values"), counts.field("counts")],
                    ["lang", "word", "n"])

    counted = docs.select("lang", "text").mapInArrow(run, "lang string, word string, n long")
    return counted.where("word <> ''").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def probabilities(words: DataFrame) -> DataFrame:
    """``lang, size, gram, weight, value, n`` of interpolated Kneser-Ney models over ``lang, word, n``.

    Whole n-grams are discounted counts; shorter ones count the different
    characters seen before them.  A row with ``weight`` holds what a context
    leaves to the shorter n-grams, any other the n-gram's own share.
    """
    whole = F.concat(F.lit(OPEN), "word", F.lit(CLOSE))
    grams = words.select("lang", "n", F.explode(F.transform(
        F.sequence(F.lit(1), F.length("word") + 1), lambda i: F.substring(whole, i, F.lit(GRAM)))).alias("gram"))
    # All orders come from this small table, so the texts are read once.
    level = stored(grams.groupBy("lang", "gram").agg(F.sum("n").alias("n")), "ngrams")
    levels = []
    for size in range(GRAM, 0, -1):
        levels.append(level.withColumn("size", F.lit(size)))
        level = level.groupBy("lang", F.expr(f"substring(gram, 2, {size - 1})").alias("gram")).agg(F.count("*").alias("n"))
    rows = levels[0]
    for other in levels[1:]:
        rows = rows.unionByName(other)
    key = ["lang", "size"]
    ones, twos = F.count_if(F.col("n") == 1), F.count_if(F.col("n") == 2)
    # A row per language and order, so small enough to broadcast.
    discount = rows.groupBy(*key).agg(F.greatest(F.lit(0.1), F.least(F.lit(0.9), F.try_divide(ones, ones + 2 * twos))).alias("d"))
    context = F.expr("substring(gram, 1, size - 1)")
    totals = rows.groupBy(*key, context.alias("context")).agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
    totals = totals.join(F.broadcast(discount), key)
    own = rows.withColumn("context", context).join(totals, [*key, "context"])
    return own.select(*key, "gram", F.lit(False).alias("weight"), ((F.col("n") - F.col("d")) / F.col("all")).alias("value"), "n").union(
        totals.select(*key, F.col("context"), F.lit(True), F.col("d") * F.col("kinds") / F.col("all"), F.col("all")))


def train(docs: DataFrame) -> Model:
    """Learns the languages of ``docs`` (``lang, text``); rows where one of them is null are passed over."""
    known = docs.select("lang", "text").where("lang is not null and text is not null")
    apart = F.pmod(F.xxhash64("text"), F.lit(CALIBRATION_SHARE)) == 0
    counted = probabilities(count_words(known.where(~apart)))
    place = Window.partitionBy(F.pmod(F.xxhash64("gram"), F.lit(RANGES))).orderBy(F.desc("n"), "lang", "size", "gram", "weight")
    kept = counted.withColumn("place", F.row_number().over(place)).where(F.col("place") <= GRAMS_PER_RANGE)
    found = kept.select("lang", "size", "gram", "weight", "value").toArrow().combine_chunks()
    sizes, weights = found["size"].to_numpy(), found["weight"].to_numpy()
    hashes = np.zeros(len(found), np.uint64)
    for size in range(GRAM + 1):
        some = np.flatnonzero(sizes - weights == size)
        codes = _code_points("".join(found["gram"].take(pa.array(some)).to_pylist())).reshape(-1, size) if size else None
        for k in range(size):
            hashes[some] = _fold(codes[:, size - 1 - k], hashes[some])
    hashes[weights] ^= WEIGHT
    values, langs = found["value"].to_numpy(), found["lang"].to_numpy(zero_copy_only=False)
    tables = {}
    for lang in sorted(set(langs)):
        own = np.flatnonzero(langs == lang)
        order = own[np.argsort(hashes[own])]
        tables[lang] = hashes[order], values[order]
    letters = len(set(found["gram"].filter(pa.array((sizes == 1) & ~weights)).to_pylist()))
    return _calibrated(known.where(apart), Model(tables, 1 / (letters + 1)))


def costs(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` with ``costs``: bits per character of each text in each language, null for a text without letters."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    texts = docs.schema.fieldNames().index("text")
    schema = docs.drop("costs").schema.add("costs", ArrayType(DoubleType()))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, places, known = shared.value, {}, np.zeros((0, len(shared.value.tables)))
        for part in text_slices(batches, size=SLICE_BYTES):
            split = words_of(part.column(texts))
            words = split.flatten().dictionary_encode()
            distinct = words.dictionary.to_pylist()
            if len(places) > CACHED_WORDS:
                places, known = {}, known[:0]
            new = [w for w in distinct if w not in places]
            if new:
                places.update(zip(new, range(len(places), len(places) + len(new))))
                known = np.concatenate([known, model.bits(new)])
            per_word = known[np.fromiter(map(places.__getitem__, distinct), np.int64, len(distinct))]
            sizes = np.fromiter(map(len, distinct), np.int64, len(distinct)) + 1
            empty = np.fromiter(map("".__eq__, distinct), bool, len(distinct))
            per_word[empty], sizes[empty] = 0, 0
            at = words.indices.to_numpy(zero_copy_only=False)
            ends = np.cumsum(pc.list_value_length(split).to_numpy(zero_copy_only=False))
            starts = np.append(0, ends)[:len(part)]
            bits, length = np.add.reduceat(per_word[at], starts), np.add.reduceat(sizes[at], starts)
            lettered = pc.fill_null(pc.match_substring_regex(part.column(texts), r"\p{L}"), False)
            each = bits / np.maximum(length, 1)[:, None]
            lists = pa.FixedSizeListArray.from_arrays(pa.array(each.ravel()), each.shape[1]).cast(pa.list_(pa.float64()))
            rows = part.columns + [pc.if_else(lettered, lists, pa.scalar(None, lists.type))]
            yield pa.RecordBatch.from_arrays(rows, schema.fieldNames())

    return docs.drop("costs").mapInArrow(run, schema)


def _likelihood(scale: Column | float, of: Column) -> Column:
    """The share of cost ``of`` among all languages', where each counts by two to the power of minus its scaled cost."""
    return 1 / F.aggregate("costs", F.lit(0.0), lambda total, c: total + F.pow(F.lit(2.0), F.lit(scale) * (of - c)))


def _calibrated(docs: DataFrame, model: Model) -> Model:
    """``model`` with the scale that makes its scores likeliest on ``docs``, and each language's limit."""
    if not model.tables:
        return model
    names = F.array(*map(F.lit, model.languages))
    own = F.try_element_at("costs", F.array_position(names, F.col("lang")).cast("int"))
    known = costs(docs, model).where(F.col("costs").isNotNull() & F.array_contains(names, F.col("lang"))).withColumn("own", own)
    loss = [F.sum(-F.log(_likelihood(float(s), F.col("own")) + F.lit(1e-12))).alias(f"s{s}") for s in SCALES]
    rows = known.groupBy("lang").agg(F.percentile_approx("own", 0.99, 1000).alias("limit"), *loss).collect()
    if rows:
        model.scale = float(min(SCALES, key=lambda s: sum(r[f"s{s}"] for r in rows)))
        model.limits = {r.lang: r.limit * SLACK for r in rows}
    return model


def identify(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` without ``text``, with ``language``, ``nearest`` and ``score`` (0 to 1) of every row.

    ``nearest`` is the learned language with the lowest cost per character, the
    first by name among equals; ``language`` is the same, or ``und`` where the text
    is unlike all of them.  A null text or one without letters is ``und`` in both
    and scores 0, as is every text when no language was learned.
    """
    rest = [c for c in docs.columns if c not in ("text", "costs", "language", "nearest", "score")]
    if not model.tables:
        return docs.select(*rest, F.lit(UNKNOWN).alias("language"), F.lit(UNKNOWN).alias("nearest"), F.lit(0.0).alias("score"))
    names = F.array(*map(F.lit, model.languages))
    limits = F.array(*[F.lit(model.limits.get(n, float("inf"))) for n in model.languages])
    rows = costs(docs.select(*rest, "text"), model).withColumn("best", F.array_min("costs"))
    rows = rows.withColumn("at", F.array_position("costs", F.col("best")).cast("int"))
    nearest = F.coalesce(F.try_element_at(names, F.col("at")), F.lit(UNKNOWN))
    accepted = F.col("best") <= F.try_element_at(limits, F.col("at"))
    return rows.select(*rest, F.when(accepted, nearest).otherwise(UNKNOWN).alias("language"), nearest.alias("nearest"),
                       F.coalesce(_likelihood(model.scale, F.col("best")), F.lit(0.0)).alias("score"))
