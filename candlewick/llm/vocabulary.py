"""Token ids of whole texts under a vocabulary file of the ``tokenizers`` library."""

from __future__ import annotations

from array import array
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from candlewick.llm.simhash import word_pieces

#: Encoded words that a worker remembers.
REMEMBERED = 400_000
#: Stands between words that are encoded together.
BETWEEN = "\x01"
MARKS = b".,;:!?"


class WordEncoder:
    """Ids of words as little-endian 32-bit numbers.

    For vocabularies that drop white space and keep letters apart from marks:
    a text is then the sequence of its words, and each different word is
    encoded once.
    """

    def __init__(self, vocabulary: bytes) -> None:
        self.known: dict[bytes, bytes] = {}
        self.tokenizer = Tokenizer.from_str(vocabulary.decode())
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.between = self._ids(BETWEEN)
        self.marks = {m: np.array(self._ids(chr(m)), "<u4").tobytes() for m in MARKS}
        self.tokenize = self.tokenizer.model.tokenize
        letters = [t.id for t in self.tokenize("words")]
        if len(self.between) != 1 or self._ids(f"words \n {BETWEEN}\twords.") != [*letters, *self.between, *letters, *self._ids(".")]:
            raise ValueError("this vocabulary doesn't encode words separately")

    def _ids(self, text: str) -> list[int]:
        return self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    def learn(self, words: set[bytes]) -> None:
        """Encode words: ASCII letters with at most one mark after them one by one, the others together."""
        known, others = self.known, []
        for word in words:
            letters = word[:-1] if word[-1] in MARKS else word
            if not letters.isalpha():
                others.append(word)
                continue
            if letters not in known:
                known[letters] = array("I", [t.id for t in self.tokenize(letters.decode())]).tobytes()
            if letters is not word:
                known[word] = known[letters] + self.marks[word[-1]]
        for word in [w for w in others if BETWEEN.encode() in w]:
            others.remove(word)
            known[word] = np.array(self._ids(word.decode()), "<u4").tobytes()
        if others:
            ids = np.array(self._ids(f" {BETWEEN} ".join(w.decode() for w in others)), "<u4")
            ends = np.append(np.flatnonzero(ids == self.between[0]), len(ids)) * 4
            starts, data = [0, *(ends[:-1] + 4).tolist()], ids.tobytes()
            known.update(zip(others, (data[a:b] for a, b in zip(starts, ends.tolist()))))

    def encode(self, text: bytes) -> bytes:
        parts = []
        for words in word_pieces(text):
            if len(self.known) > REMEMBERED:
                self.known = {}
            if unknown := set(words).difference(self.known):
                self.learn(unknown)
            parts.append(b"".join(map(self.known.__getitem__, words)))
        return b"".join(parts)


@lru_cache(maxsize=2)
def _encoder(vocabulary: bytes) -> WordEncoder:
    """Built once per worker process."""
    return WordEncoder(vocabulary)


def token_ids(text: Column, vocabulary_file: str, end: int) -> Column:
    """The ids of a whole text and then ``end``, as little-endian 32-bit numbers in a binary; a NULL text is empty.

    ``vocabulary_file`` is read here, on the driver, and sent along with the tasks.
    """
    with open(vocabulary_file, "rb") as f:
        vocabulary = f.read()
    last = int(end).to_bytes(4, "little")

    @F.arrow_udf("binary")
    def ids(texts: pa.Array) -> pa.Array:
        encode = _encoder(vocabulary).encode
        return pa.array([encode((t or b"").lower()) + last for t in texts.to_pylist()], pa.binary())

    return ids(text.cast("binary"))
