"""Line labels from a conditional random field, and text statistics, to filter documents."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.samples import text_sample
from candlewick.llm.simhash import word_pieces

SYMBOLS = b"#*$%&|<>"
UPPER = bytes(range(65, 91))
DIGITS = b"0123456789"
WINDOW = 8
CONTENT, BOILERPLATE = 0, 1
#: Sequences are cut to this many lines when the model is fitted.
FIT_LINES = 32
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def line_features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A row of features for each line with a word, and the sizes of these lines in bytes."""
    rows, sizes, seen = [], [], set()
    for line in text.split(b"\n"):
        words = line.split()
        if not words:
            continue
        n, size = len(words), len(line)
        rows.append(
            (
                1.0,
                (size - len(line.translate(None, SYMBOLS))) / size,
                (size - len(line.translate(None, UPPER))) / size,
                (size - len(line.translate(None, DIGITS))) / size,
                1 - len(set(words)) / n,
                line.count(b"!") / n,
                n < 4,
                line in seen,
                line.rstrip()[-1:] in b".?!:",
            )
        )
        sizes.append(size)
        seen.add(line)
    return np.array(rows, float).reshape(-1, 9), np.array(sizes, float)


def best_labels(scores: np.ndarray, moves: np.ndarray) -> np.ndarray:
    """Viterbi decoding: the likeliest sequence of labels.

    ``scores`` favour boilerplate over content at each line; ``moves[i, j]``
    is the score of label ``j`` after label ``i``.
    """
    (cc, cb), (bc, bb) = moves.tolist()
    content, boilerplate, back = 0.0, 0.0, []
    for k, score in enumerate(scores.tolist()):
        if k:
            from_c, from_b = content + cc < boilerplate + bc, content + cb < boilerplate + bb
            back.append((from_c, from_b))
            content, boilerplate = max(content + cc, boilerplate + bc), max(content + cb, boilerplate + bb)
        boilerplate += score
    labels = [int(boilerplate > content)]
    for step in reversed(back):
        labels.append(int(step[labels[-1]]))
    return np.array(labels[::-1])


class LineField:
    """A linear-chain conditional random field with two labels."""

    def __init__(self, weights: np.ndarray, moves: np.ndarray) -> None:
        self.weights, self.moves = weights, moves

    def labels(self, features: np.ndarray) -> np.ndarray:
        return best_labels(features @ self.weights, self.moves)


def fit_field(texts: list[np.ndarray], labels: list[np.ndarray], steps: int = 80, ridge: float = 1e-3) -> LineField:
    """Maximise the likelihood of the labels; the gradient comes from forward and backward sums."""
    parts = [(x[i : i + FIT_LINES], y[i : i + FIT_LINES]) for x, y in zip(texts, labels) for i in range(0, len(x), FIT_LINES)]
    depth, width = max(len(x) for x, _ in parts), parts[0][0].shape[1]
    x = np.zeros((len(parts), depth, width))
    y = np.zeros((len(parts), depth), int)
    there = np.zeros((len(parts), depth), bool)
    for k, (a, b) in enumerate(parts):
        x[k, : len(a)], y[k, : len(a)], there[k, : len(a)] = a, b, True
    n = there.sum()
    linked = there[:, 1:]
    pairs = np.zeros((2, 2))
    np.add.at(pairs, (y[:, :-1][linked], y[:, 1:][linked]), 1)
    theta = np.zeros(width + 4)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        moves = np.exp(theta[width:].reshape(2, 2))
        local = np.ones((len(parts), depth, 2))
        local[:, :, 1] = np.exp(np.clip(x @ theta[:width], -30, 30))
        ahead, behind = np.zeros_like(local), np.ones_like(local)
        ahead[:, 0] = local[:, 0] / local[:, 0].sum(axis=1, keepdims=True)
        for t in range(1, depth):
            a = (ahead[:, t - 1] @ moves) * local[:, t]
            ahead[:, t] = a / a.sum(axis=1, keepdims=True)
        for t in range(depth - 2, -1, -1):
            b = (behind[:, t + 1] * local[:, t + 1]) @ moves.T
            behind[:, t] = np.where(there[:, t + 1, None], b / b.sum(axis=1, keepdims=True), 1)
        both = ahead * behind
        chance = both[:, :, 1] / both.sum(axis=2)
        joint = ahead[:, :-1, :, None] * moves * (local[:, 1:] * behind[:, 1:])[:, :, None, :]
        joint = joint / joint.sum(axis=(2, 3), keepdims=True)
        expected = joint[linked].sum(axis=0)
        slope = np.append(((y - chance) * there).ravel() @ x.reshape(-1, width), (pairs - expected).ravel()) / n - ridge * theta
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        theta += 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineField(theta[:width], theta[width:].reshape(2, 2))


def fit_from_documents(good: list[bytes], bad: list[bytes], rounds: int = 2) -> LineField | None:
    """Learn line labels from document labels; None unless both kinds are there.

    Lines of good documents are content.  Those of bad documents start as
    boilerplate; as many of them look like good ones, each further round
    takes the labels that the last model gives them.
    """
    good_lines = [x for x, _ in map(line_features, good) if len(x)]
    bad_lines = [x for x, _ in map(line_features, bad) if len(x)]
    if not good_lines or not bad_lines:
        return None
    labels = [np.full(len(x), BOILERPLATE) for x in bad_lines]
    for _ in range(rounds):
        field = fit_field(good_lines + bad_lines, [np.full(len(x), CONTENT) for x in good_lines] + labels)
        labels = [field.labels(x) for x in bad_lines]
    return field


def repeated_words(codes: np.ndarray) -> int:
    """Words that lie in a run of eight words that the text holds more than once."""
    n = len(codes) - WINDOW + 1
    if n < 2:
        return 0
    runs = np.zeros(n, np.uint64)
    for k in range(WINDOW):
        runs = runs * MULTIPLIER + codes[k : k + n]
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    again = np.isin(runs, twice).astype(np.int64)
    edges = np.zeros(len(codes) + 1, np.int64)
    edges[:n] += again
    edges[WINDOW:] -= again
    return int((np.cumsum(edges)[:-1] > 0).sum())


def text_statistics(text: str | None, field: LineField | None) -> tuple[int, int, int, int, int, float]:
    """Words, characters in words, symbols, repeated lines, repeated words, and the share of content."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    pieces = [np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64) for words in word_pieces(raw)]
    codes = np.concatenate(pieces) if pieces else np.zeros(0, np.uint64)
    if not len(codes):
        return 0, 0, 0, 0, 0, 0.0
    lines = [line for line in raw.split(b"\n") if line.strip()]
    share = 1.0
    if field:
        features, sizes = line_features(raw)
        share = float(sizes[field.labels(features) == CONTENT].sum() / sizes.sum())
    white = sum(map(text.count, " \t\n\r\x0b\x0c"))
    symbols = len(raw) - len(raw.translate(None, SYMBOLS))
    return len(codes), len(text) - white, symbols, len(lines) - len(set(lines)), repeated_words(codes), share


class LineQuality:
    """The fitted line model, to be applied to a column of texts."""

    def __init__(self, field: LineField | None) -> None:
        self.field = field

    def __call__(self, text: Column) -> Column:
        """Struct of text statistics and ``content_share``, the share of the text in content lines.

        The share is 0 for texts without a word and NULL texts, and 1 for all
        others if no model could be fitted.
        """
        field = self.field
        names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "content_share"]

        @F.arrow_udf(", ".join(f"{n} {'double' if n == names[-1] else 'long'}" for n in names))
        def statistics(texts: pa.Array) -> pa.Array:
            columns = zip(*(text_statistics(t, field) for t in texts.to_pylist()))
            kinds = [pa.int64()] * 5 + [pa.float64()]
            return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

        return statistics(text)


def learn_line_quality(docs: DataFrame, labels: DataFrame, texts_per_label: int = 400) -> LineQuality:
    """Fit the line model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``quality`` 0 or 1).

    The sample is bounded by ``texts_per_label``; it fits the model only.
    """
    sample = text_sample(docs.select("doc_id", "text"), "quality", texts_per_label, labels).collect()
    texts = {k: sorted(r.text.encode() for r in sample if r.quality == k) for k in (0, 1)}
    return LineQuality(fit_from_documents(texts[1], texts[0]))
