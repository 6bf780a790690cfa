"""Language identification by cross-parsing against suffix automata."""

from __future__ import annotations

from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.samples import text_sample

#: Texts are parsed in pieces of this many symbols, side by side.
PIECE = 256
#: Texts are handled together up to about this many bytes.
BLOCK = 1 << 22
BREAK, UNKNOWN, PAD = 0, 1, 2
LETTERS = [b for b in range(256) if b >= 0x80 or chr(b).isalpha()]


class SuffixAutomaton:
    """The smallest automaton that accepts every substring of ``symbols``."""

    def __init__(self, symbols: bytes) -> None:
        self.next: list[dict[int, int]] = [{}]
        link, length, last = [-1], [0], 0
        for c in symbols:
            new = len(self.next)
            self.next.append({})
            length.append(length[last] + 1)
            link.append(0)
            at = last
            while at >= 0 and c not in self.next[at]:
                self.next[at][c] = new
                at = link[at]
            if at >= 0:
                to = self.next[at][c]
                if length[to] == length[at] + 1:
                    link[new] = to
                else:
                    copy = len(self.next)
                    self.next.append(dict(self.next[to]))
                    length.append(length[at] + 1)
                    link.append(link[to])
                    link[to] = link[new] = copy
                    while at >= 0 and self.next[at].get(c) == to:
                        self.next[at][c] = copy
                        at = link[at]
            last = new


def parse_table(symbols: bytes, width: int) -> np.ndarray:
    """Transitions for greedy parsing: where a phrase can't go on, the entry is ``~`` the restart.

    States are multiplied by ``width``.  A symbol that the text lacks is a
    phrase of its own, and padding leaves the state as it is.
    """
    automaton = SuffixAutomaton(symbols).next
    alone = len(automaton) * width
    restart = np.full(width, ~alone, np.int32)
    for c, to in automaton[0].items():
        restart[c] = ~(to * width)
    table = np.tile(restart, (len(automaton) + 1, 1))
    for state, steps in enumerate(automaton):
        for c, to in steps.items():
            table[state, c] = to * width
    table[0] = ~restart  # no phrase has begun at the root, so none ends
    table[:, PAD] = np.arange(len(automaton) + 1) * width
    return table.ravel()


class CrossParser:
    """Counts the phrases that texts need when parsed against each reference text."""

    def __init__(self, references: tuple[bytes, ...]) -> None:
        self.symbol = np.full(256, BREAK, np.uint8)
        self.symbol[LETTERS] = UNKNOWN
        used = sorted({b for r in references for b in r} & set(LETTERS))
        self.symbol[used] = np.arange(PAD + 1, PAD + 1 + len(used))
        self.tables = []
        for r in references:
            symbols, _ = self._symbols(np.frombuffer(r, np.uint8), np.array([0, len(r)]))
            self.tables.append(parse_table(symbols.tobytes(), PAD + 1 + len(used)))

    def _symbols(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Letters as symbols with one break between words; also the number of symbols per text."""
        symbols = self.symbol[data]
        gap = symbols == BREAK
        keep = np.ones(len(data), bool)
        keep[1:] = ~(gap[1:] & gap[:-1])
        firsts = offsets[:-1][offsets[:-1] < offsets[1:]]
        keep[firsts] = True
        before = np.concatenate(([0], np.cumsum(keep, dtype=np.int32)))
        return symbols[keep], np.diff(before[offsets])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Phrases per text and reference, for texts laid end to end."""
        symbols, lengths = self._symbols(data, offsets)
        pieces = -(-lengths // PIECE)
        padded = np.full(int(pieces.sum()) * PIECE, PAD, np.uint8)
        shift = np.cumsum(pieces) * PIECE - pieces * PIECE - (np.cumsum(lengths) - lengths)
        padded[np.arange(len(symbols)) + np.repeat(shift, lengths)] = symbols
        steps = np.ascontiguousarray(padded.reshape(-1, PIECE).T)
        found = np.zeros((len(lengths), len(self.tables)))
        owner = np.repeat(np.arange(len(lengths)), pieces)
        for k, table in enumerate(self.tables):
            state = np.zeros(steps.shape[1], np.int32)
            ended = np.zeros(steps.shape[1], np.int32)
            for symbol in steps:
                state = table[state + symbol]
                over = state >> 31
                ended -= over
                state ^= over
            found[:, k] = np.bincount(owner, ended + (state != 0), minlength=len(lengths))
        return found


@lru_cache(maxsize=2)
def _parser(references: tuple[bytes, ...]) -> CrossParser:
    """Built once per worker process."""
    return CrossParser(references)


def predict(texts: pa.Array, languages: list[str], references: tuple[bytes, ...]) -> pa.StructArray:
    """The language whose reference explains each text with the fewest normalised phrases."""
    parser = _parser(references)
    cost = np.log2([max(2, len(r)) for r in references])
    names: list[str] = []
    scores: list[np.ndarray] = []
    start = 0
    wide = np.int64 if pa.types.is_large_binary(texts.type) else np.int32
    offsets = np.frombuffer(texts.buffers()[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    while start < len(texts):
        end = max(start + 1, int(np.searchsorted(offsets, offsets[start] + BLOCK, "right")) - 1)
        block = data[offsets[start] : offsets[end]]
        bits = parser.phrases(block, offsets[start : end + 1] - offsets[start]) * cost
        odds = np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -60))
        names += [languages[k] for k in bits.argmin(axis=1)]
        scores.append(odds.max(axis=1) / odds.sum(axis=1))
        start = end
    scored = np.concatenate(scores) if scores else np.zeros(0)
    return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scored)], ["lang", "score"])


class LanguageModel:
    """Reference text for each language, to be applied to a column of texts."""

    def __init__(self, references: dict[str, bytes]) -> None:
        self.references = dict(sorted(references.items()))

    def __call__(self, text: Column) -> Column:
        """Struct of ``lang`` and ``score`` (0 to 1).

        Only letters count, in lower case.  A NULL text, a text without a
        letter, and every text when nothing was learned give ``und`` and 0.
        """
        undetermined = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
        if not self.references:
            return undetermined
        languages, references = list(self.references), tuple(self.references.values())

        @F.arrow_udf("lang string, score double")
        def best(texts: pa.Array) -> pa.Array:
            return predict(texts, languages, references)

        return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), best(F.lower(text).cast("binary"))).otherwise(undetermined)


def learn_languages(
    labelled: DataFrame, texts_per_language: int = 32, chars_per_language: int = 40_000, chars_in_all: int = 2_000_000
) -> LanguageModel:
    """Collect reference text from ``labelled`` (columns ``text`` and ``lang``).

    A language's reference is made of whole texts, at most
    ``texts_per_language``, and ends before it exceeds ``chars_per_language``;
    with very many languages each gets its part of ``chars_in_all``, which
    bounds the memory of a worker.  One text is taken however long it is;
    short ones are preferred.  The sample fits the classifier only;
    predictions read whole texts.
    """
    longest = 4 * chars_per_language // texts_per_language
    sample = text_sample(labelled, "lang", texts_per_language, longest=longest).select("lang", F.lower("text").alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sample.where(F.col("text").rlike(r"\p{L}")).toLocalIterator():
        texts.setdefault(row.lang, []).append(row.text)
    room = min(chars_per_language, chars_in_all // max(1, len(texts)))
    references = {}
    for lang, own in texts.items():
        own.sort(key=lambda t: (len(t) > longest, crc32(t.encode())))
        ends = np.cumsum([len(t) for t in own])
        references[lang] = "\n".join(own[: max(1, int((ends <= room).sum()))]).encode()
    return LanguageModel(references)
