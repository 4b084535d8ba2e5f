"""Token ids of whole texts, with each distinct word encoded once.

The vocabulary's splitting rules never join what a blank or line break parts, so
the ids of a text are those of its blank-separated words, one after another.
"""

from __future__ import annotations

import os
from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

VOCABULARY = "word_bpe_49k.json"
CACHED_WORDS = 500_000
#: The splitting rules part a letter from a mark behind it, so that "word," needs no entry of its own beside "word".
#: The dotted capital I is left out: lower-cased, it ends in a mark.
LETTER_THEN_MARK = "([A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f])([.,;:!?#$%&*])"
#: Byte-level vocabularies write a byte as its Latin-1 character where that prints, else as the next one from 256 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_CHARACTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in PRINTED)}


def vocabulary_path(folder: str | None = None) -> str:
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


class Encoder:
    """Encodes Arrow string arrays; lives in one Python worker."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(vocabulary)
        self.forget()

    def forget(self) -> None:
        self.places: dict[str, int] = {}
        self.ids, self.firsts = array("I"), array("q", [0])

    def _places(self, words: list[str]) -> np.ndarray:
        """Where each word's ids stand; new words are encoded first."""
        if len(self.places) > CACHED_WORDS:
            self.forget()
        rest, split = [], self.tokenizer.model.tokenize
        for word in [w for w in words if w not in self.places]:
            if word.isascii():
                plain = word.lower() if word.isalpha() else ""
            else:
                plain = word.lower()
                latin = plain.isalpha() and max(plain) < "\u0250"
                plain = plain.encode().decode("latin-1").translate(BYTE_CHARACTERS) if latin else ""
            if plain:
                self._keep(word, [t.id for t in split(plain)])
            else:
                rest.append(word)
        for word, found in zip(rest, self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)):
            self._keep(word, found.ids)
        return np.fromiter(map(self.places.__getitem__, words), np.int32, len(words))

    def _keep(self, word: str, ids: list[int]) -> None:
        self.places[word] = len(self.places)
        self.ids.extend(ids)
        self.firsts.append(len(self.ids))

    def encode(self, texts: pa.Array, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids of all texts in a row, each text closed by ``end``, and their counts; null counts as empty."""
        lines = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
        # Case is dropped, but only the lower-case names of special tokens are special.
        lines = pc.if_else(pc.match_substring(lines, "<|"), lines, pc.ascii_lower(lines))
        split = pc.split_pattern(pc.replace_substring_regex(lines, LETTER_THEN_MARK, r"\1 \2"), " ")
        words = split.flatten().dictionary_encode()
        places = self._places(words.dictionary.to_pylist())
        firsts = np.array(self.firsts, np.int32)
        sizes = np.append(np.diff(firsts), np.int32(1))
        ids = np.append(np.array(self.ids, np.uint32), np.uint32(end))
        per_text = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
        last = np.cumsum(per_text)
        order = np.insert(places[words.indices.to_numpy(zero_copy_only=False)], last, len(sizes) - 1)
        used = sizes[order]
        ends = np.cumsum(used, dtype=np.int32)
        where = np.repeat(firsts[order] - (ends - used), used) + np.arange(used.sum(), dtype=np.int32)
        return ids[where], np.diff(ends[last + np.arange(len(last))], prepend=0)


@lru_cache(maxsize=1)
def shared_encoder(vocabulary: str) -> Encoder:
    """The encoder of this Python worker, which knows the words of the tasks before."""
    return Encoder(vocabulary)
