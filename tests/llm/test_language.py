import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from edgestream.llm import language

ENGLISH = "the cat sat on the mat and then the other cat sat there with that thing"
GERMAN = "der hund ist nicht hier und ich weiß nicht wo der hund jetzt schläft"


def plain_bits(text, word, letters):
    """Bits of ``word`` under interpolated Kneser-Ney over the words of ``text``, written out plainly."""
    counts = {4: Counter()}
    for w in text.split():
        w = "\x02\x02\x02" + w + "\x03"
        counts[4].update(w[i:i + 4] for i in range(len(w) - 3))
    for k in (3, 2, 1):
        counts[k] = Counter(g[1:] for g in counts[k + 1])
    contexts = {k: defaultdict(list) for k in counts}
    for k, grams in counts.items():
        for g, n in grams.items():
            contexts[k][g[:-1]].append(n)

    def chance(gram):
        k = len(gram)
        if not k:
            return 1 / (letters + 1)
        n = Counter(counts[k].values())
        d = min(0.9, max(0.1, n[1] / (n[1] + 2 * n[2]))) if n[1] + n[2] else 0.1
        seen = contexts[k].get(gram[:-1])
        if not seen:
            return chance(gram[1:])
        return (max(0, counts[k][gram] - d) + d * len(seen) * chance(gram[1:])) / sum(seen)

    w = "\x02\x02\x02" + word + "\x03"
    return -sum(math.log2(chance(w[i:i + 4])) for i in range(len(w) - 3))


@pytest.fixture(scope="module")
def model(spark):
    # Texts are kept for calibration by their hash, so each stands here many times with other last words.
    rows = [(lang, f"{text} {a} {b}") for lang, text in (("en", ENGLISH), ("de", GERMAN)) for a in text.split() for b in text.split()]
    return language.train(spark.createDataFrame(rows + [(None, "no language"), ("fr", None)], "lang string, text string"))


def test_word_costs_equal_plain_smoothing(spark, monkeypatch):
    monkeypatch.setattr(language, "_calibrated", lambda docs, model: model)
    monkeypatch.setattr(language, "CALIBRATION_SHARE", 1 << 40)
    model = language.train(spark.createDataFrame([("en", ENGLISH), ("de", GERMAN)], "lang string, text string"))
    letters = len({*ENGLISH, *GERMAN} - {" "}) + 1
    words = ["the", "nicht", "schläft", "zzz", "a", "тест"]
    for word, bits in zip(words, model.bits(words)):
        assert bits.tolist() == pytest.approx([plain_bits(t, word, letters) for t in (GERMAN, ENGLISH)])


def test_odd_texts(spark, model, odd_docs, no_docs):
    assert model.languages == ["de", "en"]
    found = {(r.doc_id, r.score): r for r in language.identify(odd_docs, model).collect()}
    assert language.identify(odd_docs, model).count() == odd_docs.count()
    assert {r.nearest for r in found.values() if r.doc_id in (1, 2)} == {"und"}
    assert all(0 <= r.score <= 1 for r in found.values())
    assert language.identify(no_docs, model).count() == 0


def test_known_foreign_and_very_long_texts(spark, model):
    texts = ["Then the CAT sat!", "Der Hund schläft nicht.", "ж" * 200, "123 !?", "a" * 300_000, "the cat " * 50_000]
    docs = spark.createDataFrame(enumerate(texts), "doc_id long, text string")
    rows = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [rows[i].nearest for i in (0, 1, 3, 5)] == ["en", "de", "und", "en"]
    assert rows[2].language == "und" and rows[2].nearest in ("de", "en")
    assert rows[5].score > 0.5


def test_nothing_learned(spark, odd_docs):
    model = language.train(spark.createDataFrame([], "lang string, text string"))
    rows = language.identify(odd_docs, model).agg(F.collect_set("nearest"), F.max("score")).first()
    assert tuple(rows) == (["und"], 0.0)
