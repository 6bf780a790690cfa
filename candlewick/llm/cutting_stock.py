"""Which lengths share a sequence: a linear program over patterns, whose columns a knapsack finds."""

from __future__ import annotations

import numpy as np

#: Stop when no new pattern is worth this much more than a sequence.
GAIN = 2e-3
#: Patterns that are tried between two knapsacks.
TRIED = 30
#: The basis is inverted anew after this many steps, against rounding errors.
RENEW = 200


def best_fill(widths: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[np.ndarray, list[int], list[int]]:
    """Per capacity: the highest total price of pieces that fit, how much of it they need, and the piece taken last."""
    value, need, taken = np.zeros(capacity + 1), [0] * (capacity + 1), [-1] * (capacity + 1)
    for c, n in enumerate(np.searchsorted(widths, np.arange(1, capacity + 1), "right").tolist(), 1):
        value[c], need[c] = value[c - 1], need[c - 1]
        if n:
            worth = value[c - widths[:n]] + prices[:n]
            k = int(worth.argmax())
            if worth[k] > value[c] + 1e-12:
                value[c], need[c], taken[c] = worth[k], c, k
    return value, need, taken


class Master:
    """The linear program over the patterns found so far, solved by the simplex method."""

    def __init__(self, demand: np.ndarray, alone: np.ndarray) -> None:
        self.demand, self.basis, self.cost = demand, np.eye(len(demand)), alone.copy()
        self.inverse, self.amount, self.steps = np.eye(len(demand)), demand.astype(float), 0

    def prices(self) -> np.ndarray:
        return self.cost @ self.inverse

    def enter(self, column: np.ndarray, cost: float) -> None:
        """Use a column as much as possible, in place of the one that runs out first."""
        change = self.inverse @ column
        ratio = np.full(len(change), np.inf)
        up = change > 1e-9
        ratio[up] = np.maximum(self.amount[up], 0) / change[up]
        out = int(ratio.argmin())
        self.amount -= ratio[out] * change
        self.amount[out] = ratio[out]
        row = self.inverse[out] / change[out]
        self.inverse -= np.outer(change, row)
        self.inverse[out] = row
        self.basis[:, out], self.cost[out] = column, cost
        self.steps += 1
        if self.steps % RENEW == 0:
            self.inverse = np.linalg.inv(self.basis)
            self.amount = self.inverse @ self.demand


def fractional_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int, padding: float) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows) and how often to use them, such that padding and cuts are fewest.

    A piece may also go without a pattern: it is cut to fill sequences up, at
    slightly more than its share of a sequence: a pattern is better if less
    than about the share ``padding`` of it stays empty.  That is where the
    program starts.  The prices of the widths tell the knapsack which pattern to try.
    """
    alone = widths / capacity * (1 + padding)
    master = Master(demand, alone)
    while True:
        while ((over := master.prices() - alone) > 1e-9).any():
            master.enter(np.eye(1, len(widths), int(over.argmax()))[0], alone[over.argmax()])
        prices = master.prices()
        value, need, taken = best_fill(widths, np.maximum(prices, 0), capacity)
        if value[capacity] <= 1 + GAIN:
            break
        worth = prices + value[capacity - widths]  # of the best pattern that holds each width
        for first in np.argsort(-worth)[:TRIED].tolist():
            pattern, left = np.zeros(len(widths)), need[capacity - widths[first]]
            pattern[first] = 1
            while left:
                pattern[taken[left]] += 1
                left = need[left - widths[taken[left]]]
            if pattern @ master.prices() > 1 + GAIN / 2:
                master.enter(pattern, 1.0)
    used = master.cost == 1.0
    return master.basis[:, used].T.astype(int), master.amount[used]


def whole_patterns(widths: np.ndarray, demand: np.ndarray, capacity: int, padding: float) -> list[tuple[np.ndarray, int]]:
    """Patterns with whole numbers of uses that together need no more pieces than there are.

    The fractions are rounded down.  What they leave is filled with the same
    patterns as long as one fits, and the rest with new ones.
    """
    found: list[tuple[np.ndarray, int]] = []
    left = demand.copy()
    while left.any():
        here = np.flatnonzero(left)
        patterns, amount = fractional_patterns(widths[here], left[here], capacity, padding)
        before = len(found)
        uses = np.floor(amount + 1e-9).astype(int)
        rest = left[here] - uses @ patterns if len(uses) else left[here]
        while (rest < 0).any():  # only if rounding errors added a use
            k = int(np.flatnonzero((uses > 0) & (patterns[:, rest < 0] > 0).any(axis=1))[0])
            uses[k] -= 1
            rest = rest + patterns[k]
        for k in np.argsort(uses - amount).tolist():
            holds = patterns[k] > 0
            more = int((rest[holds] // patterns[k][holds]).min())
            rest = rest - more * patterns[k]
            if uses[k] + more:
                whole = np.zeros(len(widths), int)
                whole[here] = patterns[k]
                found.append((whole, int(uses[k] + more)))
        left[here] = rest
        if len(found) == before:
            break
    return found
