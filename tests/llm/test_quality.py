import random
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from edgestream.llm import queries, quality_model, quality_rules
from edgestream.llm.storage import table


def counted(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs = defaultdict(list)
    for i in range(len(words) - 4):
        runs[tuple(words[i:i + 5])].append(i)
    repeated = {j for at in runs.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated))


def test_rule_counts_equal_plain_counts(spark, odd_docs):
    random.seed(1)
    made = [" ".join(random.choice("ab") for _ in range(random.randint(0, 14))) for _ in range(80)]
    made += ["\n".join(random.choice(["a", "b", " ", "#c"]) for _ in range(9)) for _ in range(30)]
    docs = spark.createDataFrame(list(enumerate(made, 100)), "doc_id long, text string").union(
        odd_docs.select("doc_id", "text"))
    texts = defaultdict(set)
    for row in docs.collect():
        texts[row.doc_id].add(counted(row.text))
    found = quality_rules.judge(docs).collect()
    assert len(found) == docs.count()
    for row in found:
        assert tuple(row[1:6]) in texts[row.doc_id]
        assert row.base_failed == (row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words)
        assert not (row.base_failed and row.kept)


def test_rules_keep_good_documents(spark, tiny):
    labels = table(spark, tiny, "labels")
    good = quality_rules.judge(table(spark, tiny, "documents")).join(labels, "doc_id").where("quality = 1 and not base_failed")
    assert good.where("kept").count() >= 0.98 * good.count()


def test_classifier_is_right_on_held_out_documents(spark, data_dir):
    root = f"{data_dir}/sf0.1"
    rows = queries.quality_scores(spark, root).where("held_out").join(table(spark, root, "labels"), "doc_id").toPandas()
    right = rows.predicted == rows.quality
    assert right[rows.quality == 1].mean() > 0.97 and right[rows.quality == 0].mean() > 0.85
    assert rows.score.between(0, 1).all()


def test_attention_gradients_equal_differences():
    rng = np.random.default_rng(0)
    texts = pa.array(["a b c " * 300, "x", "lorem ipsum " * 200])
    x, counts = quality_model.passages(texts)
    labels = np.array([1, 0, 1], np.float32)
    model = quality_model.fit(x, counts, labels)
    model.weights = {k: np.asarray(v, np.float64) for k, v in model.weights.items()}
    loss = lambda: -np.mean(np.log(np.abs(1 - labels - model.forward(x, counts)["score"])))
    slopes = quality_model._gradients(model, x, counts, labels)
    for name in ("encode", "look", "gate", "attend", "score"):
        weight = model.weights[name]
        at = tuple(rng.integers(0, n) for n in weight.shape)
        here = weight[at]
        weight[at] = here + 1e-5
        above = loss()
        weight[at] = here - 1e-5
        below = loss()
        weight[at] = here
        assert slopes[name][at] - 1e-4 * here == pytest.approx((above - below) / 2e-5, abs=1e-5)


def test_classifier_takes_odd_and_missing_rows(spark, odd_docs, no_docs):
    none = spark.createDataFrame([], "doc_id long, quality int")
    model = quality_model.train(odd_docs, none)
    assert {r.score for r in quality_model.score(odd_docs, model).collect()} == {0.5}
    some = spark.createDataFrame([(4, 0), (5, 1), (8, 1), (8, None), (None, 1)], "doc_id long, quality int")
    model = quality_model.train(odd_docs, some)
    assert quality_model.score(odd_docs, model).count() == odd_docs.count()
    assert quality_model.keep_good(odd_docs, model, 0.0).columns == odd_docs.columns
    assert quality_model.keep_good(odd_docs, model, 0.0).count() == odd_docs.count()
    assert quality_model.score(no_docs, model).count() == 0


def test_a_long_text_has_the_same_passages_in_parts(monkeypatch):
    text = pa.array(["some words that go on " * 3000])
    whole, counts = quality_model.passages(text)
    monkeypatch.setattr(quality_model, "PART_BYTES", 8 * quality_model.PASSAGE_BYTES)
    parts, same = quality_model.passages(text)
    assert counts.tolist() == same.tolist() == [len(parts)] and np.abs(parts - whole).max() < 0.05
