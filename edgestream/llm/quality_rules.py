"""Rule-based text quality: a table of thresholds compiled into one Spark projection.

Each text is measured once, by Spark's own functions; every row of ``RULES``
becomes a comparison in the same projection, so a rule is changed or added
without touching the code.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = "\x09\x0a\x0b\x0c\x0d"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
#: Frequent short words of English, German, French, Spanish, Italian, Portuguese and Dutch.
STOP_WORDS = (
    "a", "and", "are", "as", "at", "be", "by", "for", "from", "in", "is", "it", "not", "of", "on", "or", "that", "the",
    "this", "to", "was", "with", "als", "auf", "das", "dem", "den", "der", "des", "die", "ein", "eine", "für", "ist",
    "mit", "nicht", "sich", "und", "von", "zu", "au", "ce", "dans", "de", "du", "elle", "en", "est", "et", "il", "la",
    "le", "les", "ou", "par", "pas", "pour", "que", "qui", "sur", "un", "une", "con", "del", "el", "los", "no", "para",
    "por", "se", "su", "una", "y", "che", "di", "e", "non", "per", "da", "do", "o", "os", "um", "een", "het", "van")
#: Name, measure, least and greatest allowed value (None: any), and from how many words on the rule holds.
RULES = (
    ("word_length", "mean_word_length", 2.0, 14.0, 10),
    ("symbols", "symbols_per_word", None, 0.3, 10),
    ("stop_words", "stop_word_ratio", 0.02, None, 50),
    ("line_repeats", "dup_line_ratio", None, 0.5, 10),
    ("capitals", "capital_ratio", None, 0.6, 20),
)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` worked out once."""
    return F.element_at(F.transform(F.array(value), use), 1)


def repeated_words(words: Column) -> Column:
    """How many words lie in runs of five that occur at least twice in the text, the first time included."""
    count = F.size(words)
    runs = F.when(count >= WINDOW, F.transform(F.sequence(F.lit(0), F.greatest(count - WINDOW, F.lit(0))), lambda i: (
        F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)])))).otherwise(F.array().cast("array<bigint>"))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        return let(ordered, lambda rows: let(F.sort_array(F.filter(F.transform(rows, lambda r, k: F.when(
            (r["h"] == F.get(rows, k - 1)["h"]) | (r["h"] == F.get(rows, k + 1)["h"]), r["i"])), F.isnotnull)),
            lambda at: F.aggregate(F.transform(at, lambda x, k: F.least(
                F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - x, F.lit(WINDOW)))), F.lit(0), lambda a, x: a + x)))

    return let(runs, lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), 0).otherwise(covered(h)))


def measures(text: Column) -> Column:
    """Counts and ratios of a text as one struct; a null text has no words and ratios of 0."""
    text = F.coalesce(text, F.lit(""))

    def of(words: Column) -> Column:
        n = F.size(words)
        chars = F.length(F.array_join(words, ""))
        symbols = F.regexp_count(text, F.lit(SYMBOLS))
        repeats = repeated_words(words)
        common = F.size(F.filter(words, lambda w: F.lower(w).isin(*STOP_WORDS)))
        lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
        capitals = F.length(F.regexp_replace(text, r"[^\p{Lu}]+", ""))
        counts = F.struct(n.alias("n"), chars.alias("chars"), symbols.alias("symbols"), repeats.alias("repeats"),
                          common.alias("common"), capitals.alias("capitals"), let(lines, lambda x: F.struct(
                              F.size(x).alias("all"), (F.size(x) - F.size(F.array_distinct(x))).alias("dup"))).alias("lines"))
        ratio = lambda a, b: F.coalesce(F.try_divide(a, b), F.lit(0.0))
        return let(counts, lambda c: F.struct(
            c["n"].cast("long").alias("n_words"), c["chars"].cast("long").alias("word_chars"),
            c["symbols"].cast("long").alias("n_symbols"), c["lines"]["dup"].cast("long").alias("n_dup_lines"),
            c["repeats"].cast("long").alias("n_repeat_words"),
            ratio(c["chars"], c["n"]).alias("mean_word_length"), ratio(c["symbols"], c["n"]).alias("symbols_per_word"),
            ratio(c["common"], c["n"]).alias("stop_word_ratio"),
            ratio(c["lines"]["dup"], c["lines"]["all"]).alias("dup_line_ratio"),
            ratio(c["capitals"], c["chars"]).alias("capital_ratio")))

    spaced = F.translate(text, SPACES, " " * len(SPACES))
    return let(F.filter(F.split(spaced, " "), lambda w: w != ""), of)


def judge(docs: DataFrame, rules: tuple = RULES) -> DataFrame:
    """Per row: ``doc_id``, its counts, ``base_failed``, ``kept`` and ``failed``, the names of broken rules.

    ``base_failed`` marks texts of fewer than 10 words or with over a fifth of
    their words in repeated runs; these are never kept.
    """
    def verdict(m: Column) -> Column:
        base = (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])
        broken = [F.when((m["n_words"] >= words) & ~m[measure].between(
            float("-inf") if least is None else least, float("inf") if most is None else most), name)
            for name, measure, least, most, words in rules]
        names = F.filter(F.array(*broken), F.isnotnull)
        counts = [m[c].alias(c) for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        return F.struct(*counts, base.alias("base_failed"), (~base & (F.size(names) == 0)).alias("kept"),
                        names.alias("failed"))

    return docs.select("doc_id", F.inline(F.array(let(measures(F.col("text")), verdict))))
