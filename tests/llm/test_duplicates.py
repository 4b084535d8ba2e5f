import random

import numpy as np

from edgestream.llm import line_dedup, simhash
from edgestream.llm.components import connected


def roots(pairs, nodes):
    parent = {n: n for n in nodes}

    def top(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in pairs:
        parent[max(top(a), top(b))] = min(top(a), top(b))
    return {n: top(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    pairs = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 3)]
    found = {r.node: r.root for r in connected(spark.createDataFrame(pairs, "a long, b long")).collect()}
    expected = roots(pairs, {x for p in pairs for x in p})
    assert found == {n: r for n, r in expected.items() if n != r}


def test_trie_join_links_what_all_pairs_link(spark):
    rng = np.random.default_rng(5)
    centres = rng.integers(0, 1 << 63, 12, dtype=np.uint64)
    keys = {0}
    for centre in centres.tolist():
        for _ in range(25):
            keys.add(centre ^ sum(1 << int(b) for b in set(rng.integers(0, 64, rng.integers(0, 5)).tolist())))
    signed = {int(np.uint64(k).view(np.int64)): k for k in keys}
    pairs = [(a, b) for a in signed for b in signed if a < b and (signed[a] ^ signed[b]).bit_count() <= 3]
    links = simhash.links(spark.createDataFrame([(k,) for k in signed], "bits long").repartition(3))
    found = roots([(r.a, r.b) for r in links.collect()], signed)
    assert found == roots(pairs, signed)


def test_near_duplicates_of_odd_rows(spark, odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    wordless = [r for r in rows if r.bits == 0]
    assert {r.doc_id for r in wordless} == {0, 1, 2} and {r.component_id for r in wordless} == {0}
    assert {r.component_id for r in rows if r.doc_id in (8, 9)} == {8}
    kept = simhash.keep_one_of_each(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in kept.collect()) == [
        *((False, i) for i in (0, 3, 4, 5, 6, 7, 8)), (True, 0)]
    assert simhash.keep_one_of_each(no_docs).count() == 0


def test_shared_passage_goes_from_all_but_the_first(spark):
    random.seed(2)
    line = lambda n: " ".join("".join(random.choices("abcdefgh", k=6)) for _ in range(n))
    short, long = "\n".join(line(6) for _ in range(14)), line(70)
    own = [[line(8) for _ in range(4)] for _ in range(9)]
    texts = ["\n".join([*x[:2], (short, long, "stock phrase")[i % 3], *x[2:]]) for i, x in enumerate(own)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs).collect()}
    for i, text in enumerate(texts):
        assert all(x in rows[i] for x in own[i][:2] if i % 3 != 0) and own[i][3] in rows[i]
        if i in (0, 1) or i % 3 == 2:
            assert rows[i] == text
        elif i % 3 == 1:
            assert long not in rows[i]
        else:
            assert not any(x in rows[i] for x in short.split("\n"))


def test_shared_paragraphs_with_blank_lines_between_go(spark):
    paragraphs = [" ".join(f"{name}{i}" for i in range(20)) for name in ("red", "green", "blue")]
    texts = ["\n\n".join([f"opening {i}", *paragraphs, f"closing {i}"]) for i in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs).collect()}
    assert rows[0] == texts[0]
    assert [rows[i].split() for i in (1, 2)] == [["opening", str(i), "closing", str(i)] for i in (1, 2)]


def test_every_shared_passage_of_over_50_words_goes_whole(spark):
    random.seed(4)
    line = lambda n: " ".join("".join(random.choices("abcdefgh", k=7)) for _ in range(n))
    shapes = [[11] * 5, [10] * 6, [10] * 8, [3] * 17, [26, 25], [12, 9, 10, 10, 10], [9, 10, 10, 10, 12]] * 15
    while len(shapes) < 400:
        shape = []
        while sum(shape) <= 50:
            shape.append(random.choice([random.randint(1, 11), random.randint(1, 30)]))
        shapes.append(shape)
    texts, own = [], []
    shared = [[line(n) for n in shape] for shape in shapes]
    for passage in (*shared, *shared):
        around = [[line(random.randint(1, 20)) for _ in range(random.randint(0, 4))] for _ in range(2)]
        own.append(around[0] + around[1])
        texts.append("\n".join([*around[0], random.choice(["\n", "\n\n"]).join(passage), *around[1]]))
    # An earlier document that has one line of each passage hides none of them.
    texts.insert(0, "\n".join(f"{p[len(p) // 2]}\n{line(3)}" for p in shared if max(map(len, p)) < 90))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs, drop_emptied=False).collect()}
    assert all(rows[i] == texts[i] for i in range(len(shared) + 1))
    left = [[x for x in rows[i + 1].split("\n") if x] for i in range(len(shared), 2 * len(shared))]
    assert left == own[len(shared):]


def test_stock_lines_and_first_copies_stay(spark):
    stock = [f"stock phrase {i}" for i in range(12)]
    texts = ["\n".join(stock), "\n".join(stock[::-1]), "\n".join(["five words on each line"] * 20)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.text for r in line_dedup.remove_repeats(docs).collect()}
    assert rows == {0: texts[0], 1: texts[1], 2: "\n".join(["five words on each line"] * 5)}


def test_line_dedup_of_odd_rows(spark, odd_docs, no_docs):
    kept = line_dedup.remove_repeats(odd_docs)
    assert kept.columns == odd_docs.columns and kept.count() == odd_docs.count()
    copies = spark.createDataFrame([(2, "copy " * 60), (1, "copy " * 60), (None, "copy " * 60)], "doc_id long, text string")
    assert [r.doc_id for r in line_dedup.remove_repeats(copies).collect()] == [1]
    assert line_dedup.repeat_report(copies).where("changed").count() == 2
    assert line_dedup.remove_repeats(no_docs).count() == 0
