"""Toxicity scores learned from confirmed toxic examples and unlabelled text."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlewick.llm.samples import text_sample

SLOTS = 1 << 20
#: Lengths of word beginnings in bytes.
BEGINNINGS = (4, 5, 6, 7)
#: Penalties to choose from, the strongest first.
SPARSITIES = (0.02, 0.01, 0.005, 0.0025)
#: Upper case to lower case, ASCII punctuation and control characters to spaces.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 32 for b in range(256)).lower()


def word_slots(text: bytes | None) -> np.ndarray:
    """Hash slots of the different words of a text and of their beginnings, which inflected forms share."""
    words = set((text or b"").translate(PLAIN).split())
    slots = list(map(zlib.crc32, words))
    for n in BEGINNINGS:
        slots += [zlib.crc32(w, n) for w in {w[:n] for w in words if len(w) > n}]
    return np.unique(np.array(slots, np.int64) % SLOTS)


def slots_of(text: Column) -> Column:
    @F.arrow_udf("array<int>")
    def slots(texts: pa.Array) -> pa.Array:
        return pa.array([word_slots(t) for t in texts.to_pylist()], pa.list_(pa.int32()))

    return slots(text.cast("binary"))


def slots_by_label(rows: DataFrame) -> dict[int, list[np.ndarray]]:
    """The slots of each text, by ``toxic``.  They stay in arrays: as Python numbers they take nine times the memory."""
    texts: dict[int, list[np.ndarray]] = {0: [], 1: []}
    for batch in rows.toArrow().to_batches():
        for toxic, slots in zip(batch.column("toxic").to_pylist(), batch.column("slots")):
            texts[toxic].append(slots.values.to_numpy())
    return texts


def _rows(texts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return np.repeat(np.arange(len(texts)), [len(t) for t in texts]), np.concatenate(texts)


def fit_positive_unlabelled(
    positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, sparsity: float, steps: int = 200, min_z: float = 2.5
) -> tuple[np.ndarray, float]:
    """Weights and offset of a logistic model, by non-negative positive-unlabelled learning.

    With class prior ``p`` the risk is ``p * P(+) + max(0, U(-) - p * P(-))``:
    ``P`` and ``U`` are mean losses over the positive and the unlabelled
    texts, taken as positive (+) or negative (-).  The difference estimates
    the risk on true negatives.  Where it falls below zero the model fits
    noise, and the step goes back up that term.  An L1 penalty keeps only
    words that matter; as chance differences are larger between few texts,
    it is ``sparsity`` over the root of the number of positive texts.
    """
    p_row, p_slot = _rows(positive)
    u_row, u_slot = _rows(unlabelled)
    # words that say something: clearly more or less frequent in positive texts than in unlabelled ones
    p_share = (np.bincount(p_slot, minlength=SLOTS) + 0.5) / (len(positive) + 1)
    u_share = (np.bincount(u_slot, minlength=SLOTS) + 0.5) / (len(unlabelled) + 1)
    spread = np.sqrt(p_share / len(positive) + u_share / len(unlabelled))
    telling = (np.abs(p_share - u_share) > min_z * spread) & (np.abs(np.log(p_share / u_share)) > np.log(2))
    p_row, p_slot = p_row[telling[p_slot]], p_slot[telling[p_slot]]
    u_row, u_slot = u_row[telling[u_slot]], u_slot[telling[u_slot]]
    used, back = np.unique(np.concatenate((p_slot, u_slot)), return_inverse=True)
    p_slot, u_slot = back[: len(p_slot)], back[len(p_slot) :]
    n_p, n_u, k = len(positive), len(unlabelled), len(used)
    w, offset = np.zeros(k), np.log(prior / (1 - prior))
    mean, square = np.zeros(k + 1), np.zeros(k + 1)
    penalty = sparsity / np.sqrt(n_p)
    for step in range(1, steps + 1):
        p = 1 / (1 + np.exp(-np.bincount(p_row, w[p_slot], n_p) - offset))
        u = 1 / (1 + np.exp(-np.bincount(u_row, w[u_slot], n_u) - offset))
        negative_risk = -np.log1p(-np.minimum(u, 1 - 1e-12)).mean() + prior * np.log1p(-np.minimum(p, 1 - 1e-12)).mean()
        over_p, over_u = prior * (p - 1) / n_p - prior * p / n_p, u / n_u
        if negative_risk < 0:
            over_p, over_u = prior * p / n_p, -u / n_u
        slope = np.append(np.bincount(p_slot, over_p[p_row], k) + np.bincount(u_slot, over_u[u_row], k), over_p.sum() + over_u.sum())
        mean = 0.9 * mean + 0.1 * slope
        square = 0.99 * square + 0.01 * slope**2
        rate = 0.1 / (np.sqrt(square / (1 - 0.99**step)) + 1e-3)
        move = rate * mean / (1 - 0.9**step)
        w = w - move[:-1]
        w = np.sign(w) * np.maximum(0, np.abs(w) - rate[:-1] * penalty)
        offset -= move[-1]
    weights = np.zeros(SLOTS, np.float32)
    weights[used] = w
    return weights, float(offset)


def unseen_risk(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, sparsity: float, folds: int = 5) -> np.ndarray:
    """The risk on texts that the model didn't learn from, for each fold; it needs no negative labels."""
    risks = []
    for k in range(folds):
        rest = [[t for i, t in enumerate(texts) if i % folds != k] for texts in (positive, unlabelled)]
        weights, offset = fit_positive_unlabelled(*rest, prior, sparsity)
        p, u = (np.array([weights[t].sum(dtype=float) + offset for t in texts[k::folds]]) for texts in (positive, unlabelled))
        loss = lambda margin: np.logaddexp(0, -margin).mean()
        risks.append(prior * loss(p) + max(0.0, loss(-u) - prior * loss(-p)))
    return np.array(risks)


def best_sparsity(positive: list[np.ndarray], unlabelled: list[np.ndarray], prior: float) -> float:
    """The strongest penalty whose risk is within a standard error of the least one."""
    if min(len(positive), len(unlabelled)) < 5:
        return SPARSITIES[0]
    risks = np.array([unseen_risk(positive, unlabelled, prior, s) for s in SPARSITIES])
    least = risks[risks.mean(axis=1).argmin()]
    return SPARSITIES[int(np.argmax(risks.mean(axis=1) <= least.mean() + least.std(ddof=1) / np.sqrt(len(least))))]


class ToxicityModel:
    """Word weights to be applied to a column of texts."""

    def __init__(self, weights: np.ndarray, offset: float) -> None:
        self.weights, self.offset = weights, offset

    def __call__(self, text: Column) -> Column:
        """The score of a whole text, 0 to 1.  Empty and NULL texts get that of a text without known words."""
        weights, offset = self.weights, self.offset

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            sums = np.array([weights[word_slots(t)].sum(dtype=float) for t in texts.to_pylist()], float)
            with np.errstate(over="ignore"):
                return pa.array(1 / (1 + np.exp(-sums - offset)))

        return score(text.cast("binary"))


def learn_toxicity(
    docs: DataFrame, labels: DataFrame, n_toxic: int = 2000, n_unlabelled: int = 6000, prior: float | None = None
) -> ToxicityModel:
    """Fit the model on ``docs`` (``doc_id``, ``text``) and ``labels`` (``doc_id``, ``toxic``).

    Uses the texts of confirmed toxic documents, and texts of all documents as
    unlabelled ones.  Both samples are bounded by ``n_toxic`` and
    ``n_unlabelled``.  ``prior`` is the share of toxic documents in the
    corpus; by default the share among labelled ones.  Cross-validation on
    the same texts chooses the penalty.
    Without a toxic example every score is 0.
    """
    toxic = labels.where("toxic = 1").select("doc_id", "toxic")
    positive = text_sample(docs.select("doc_id", "text"), "toxic", n_toxic, toxic)
    anything = text_sample(docs.select("doc_id", "text", F.lit(0).alias("toxic")), "toxic", n_unlabelled)
    texts = slots_by_label(positive.union(anything).select("toxic", slots_of(F.col("text")).alias("slots")))
    if not texts[1]:
        return ToxicityModel(np.zeros(SLOTS, np.float32), -np.inf)
    if prior is None:
        seen = docs.select("doc_id").join(labels, "doc_id").agg(F.avg(F.col("toxic").cast("double"))).first()[0]
        prior = min(max(seen, 0.001), 0.9)
    return ToxicityModel(*fit_positive_unlabelled(texts[1], texts[0], prior, best_sparsity(texts[1], texts[0], prior)))
