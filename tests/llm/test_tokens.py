import zlib

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from edgestream.llm import packing, token_store
from edgestream.llm.queries import vocabulary
from edgestream.llm.storage import run_dir, table
from edgestream.llm.tokens import Encoder


def ids(tokenizer, text, end):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, end]


def test_word_ids_equal_whole_text_ids(spark, tiny):
    texts = ["", None, "a\x1cb  c\td\r\n\n x's 't <|endoftext|> a<|startoftext|>b", " \u0301x e\u0301 é  z q Σας İ", "  lead",
             "trail \n", "Don't, stop! ?.", "İ; É, é!? <|ENDOFTEXT|> WORD,, 'S a'S; ß* Å# x$%&",
             *[r.text for r in table(spark, tiny, "documents").select("text").collect()]]
    found, sizes = Encoder(vocabulary()).encode(pa.array(texts), 1)
    plain = Tokenizer.from_str(vocabulary())
    for text, part in zip(texts, np.split(found, np.cumsum(sizes)[:-1])):
        assert part.tolist() == ids(plain, text, 1)


def test_files_return_all_ids(spark, odd_docs, no_docs):
    path, plain = run_dir(spark, "tokens"), Tokenizer.from_str(vocabulary())
    token_store.write_tokens(odd_docs, path, vocabulary())
    rows = token_store.read_tokens(spark, path, with_ids=True).orderBy("start").collect()
    expected = sorted(((r.doc_id is not None, r.doc_id or 0), ids(plain, r.text, 2)) for r in odd_docs.collect())
    assert [r.doc_id for r in rows] == [k[1] if k[0] else None for k, _ in expected]
    assert sorted(r.ids for r in rows) == sorted(x for _, x in expected)
    start = 0
    for row in rows:
        assert (row.start, row.n_tokens) == (start, len(row.ids))
        assert row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4").tobytes())
        start += row.n_tokens
    assert token_store.read_document(spark, path, 4) == [ids(plain, "a b c d e a b c d e", 2)]
    empty = run_dir(spark, "tokens")
    token_store.write_tokens(no_docs, empty, vocabulary())
    assert token_store.read_tokens(spark, empty).count() == 0


def best_fit(histogram, capacity):
    rooms = []
    for length in range(capacity, 0, -1):
        for _ in range(histogram[length]):
            fits = [r for r in rooms if r >= length]
            if fits:
                rooms.remove(min(fits))
            rooms.append((min(fits) if fits else capacity) - length)
    return len(rooms)


def test_fillings_hold_every_piece_in_few_sequences():
    rng = np.random.default_rng(0)
    for capacity, count, low in ((10, 50, 1), (64, 1000, 1), (100, 800, 20), (4096, 0, 1), (4096, 1, 1), (4096, 900, 1)):
        histogram = np.bincount(rng.integers(low, capacity + 1, count), minlength=capacity + 1)
        held, used = np.zeros(capacity + 1, int), 0
        for filling, times in packing.fillings(histogram):
            assert sum(filling) <= capacity and times > 0
            np.add.at(held, filling, times)
            used += times
        assert (held == histogram).all()
        assert used <= 1.01 * best_fit(histogram, capacity) + 1


def test_lengths_that_leave_gaps_when_taken_greedily():
    histogram = np.zeros(4097, np.int64)
    histogram[[1100, 1300, 1500, 1700]] = 7500
    used, bound = packing.solve_program(histogram, 48)
    # Pairs of long and triples of short pieces, worked out by hand, take 11253 sequences.
    assert bound <= 11253 and sum(used.values()) < 1.01 * 11253
    assert sum(n for _, n in packing.fillings(histogram)) < 1.005 * 11253


def test_packed_sequences_have_no_gaps_and_keep_ids(spark, odd_docs, no_docs, monkeypatch):
    monkeypatch.setattr(packing, "ROWS_PER_BUCKET", 3)
    plain = Tokenizer.from_str(vocabulary())
    packed = packing.pack(packing.token_pieces(odd_docs, vocabulary(), with_ids=True)).cache()
    rows, next_offset = packed.orderBy("sequence_id", "offset").collect(), {}
    for row in rows:
        assert row.offset == next_offset.get(row.sequence_id, 0) and row.length == len(row.ids)
        next_offset[row.sequence_id] = row.offset + row.length
    assert max(next_offset.values()) <= 4096
    whole = [x for r in odd_docs.collect() for x in ids(plain, r.text, 1)]
    assert sorted(x for r in packing.sequences(packed).collect() for x in r.ids) == sorted(whole)
    assert len(next_offset) == -(-len(whole) // 4096)
    assert packing.pack(packing.token_pieces(no_docs, vocabulary())).count() == 0
