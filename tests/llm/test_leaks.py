import random

import numpy as np

from edgestream.llm import leaks


def plain(doc, items):
    mask, found = np.zeros(len(doc), bool), set()
    for item, text in items:
        words = leaks.words(text)
        size = min(10, len(words))
        for a in range(len(words) - size + 1 if words else 0):
            for b in range(len(doc) - size + 1):
                if doc[b:b + size] == words[a:a + size]:
                    mask[b:b + size] = True
                    found.add(item)
    return mask, found


def test_index_finds_what_plain_search_finds():
    random.seed(1)
    for trial in range(60):
        letters = "abcd"[:random.randint(1, 4)]
        docs = [[random.choice(letters).encode() for _ in range(random.randint(0, 40))] for _ in range(random.randint(1, 6))]
        docs += docs[:trial % 3]
        items = [(i, " ".join(random.choice(letters + "x") for _ in range(random.choice([0, 1, 3, 12, 14])))) for i in range(4)]
        if trial % 2:
            items = [x for x in items if len(x[1]) > 20] + [(9, b" ".join(docs[0][3:16]).decode())]
        masks, found = leaks.find(docs, leaks.Phrases(items))
        for i, doc in enumerate(docs):
            mask, ids = plain(doc, items)
            assert (mask == masks[i]).all() and ids == found.get(i, set())


def test_cut_passages_and_odd_rows(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(leaks, "BLOCK_BYTES", 40)
    passage = "Alpha beta, gamma delta epsilon zeta eta theta iota kappa LAMBDA"
    items = spark.createDataFrame([("7", passage), ("12", "Kurz!"), (None, "nameless item"), ("8", None), ("9", "...")],
                                  "item_id string, text string")
    docs = spark.createDataFrame([(1, f"Before it. {passage.lower()}! After."), (2, passage), (3, "kurz"), (4, "clean text"),
                                  (5, "a nameless ITEM"), (6, None)], "doc_id long, text string")
    report = {r.doc_id: r for r in leaks.leak_report(docs, items).collect()}
    assert [report[i].n_hit for i in range(1, 7)] == [11, 11, 1, 0, 2, 0]
    assert report[1]["items"] == ["7"] and report[3]["items"] == ["12"] and report[5]["items"] == []
    kept = {r.doc_id: r.text for r in leaks.remove_leaks(docs, items).collect()}
    assert kept == {1: "Before it. \n! After.", 4: "clean text", 5: "a \n", 6: None}
    assert leaks.remove_leaks(odd_docs, items).count() == odd_docs.count()
    assert leaks.leak_report(no_docs, items).count() == 0
    assert leaks.leak_report(docs, items.limit(0)).where("contaminated").count() == 0
