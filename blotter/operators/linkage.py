"""Record linkage: how likely two rows tell of the same thing.

Fields are compared one by one.  Agreement on a rare coincidence says much, on a
common one little; how much is learned from the compared pairs themselves, by
the expectation-maximisation form of the Fellegi-Sunter model.  Learning needs only
the number of pairs with each outcome, never the pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MISSING, AGREE, CLOSE, DIFFER = range(4)
ROUNDS = 200


def compare(a: str, b: str, within: int = 0) -> Column:
    """How two values compare; numbers up to ``within`` apart count as close."""
    x, y = F.col(a), F.col(b)
    outcome = F.when(x.isNull() | y.isNull(), MISSING).when(x == y, AGREE)
    if within:
        outcome = outcome.when(F.abs(x - y) <= within, CLOSE)
    return outcome.otherwise(DIFFER)


def learn_weights(outcomes: np.ndarray, counts: np.ndarray) -> tuple[float, np.ndarray]:
    """Log odds of a match before any comparison, and what each outcome of each
    field adds to them.

    ``outcomes`` has a row for each combination seen, ``counts`` its pairs.  A missing
    value adds nothing."""
    fields, share = outcomes.shape[1], 0.5
    chance = np.tile([1, 0.9, 0.05, 0.05], (fields, 1)), np.tile([1, 0.2, 0.2, 0.6], (fields, 1))
    told = outcomes != MISSING
    for _ in range(ROUNDS):
        logs = [np.where(told, np.log(c[np.arange(fields), outcomes]), 0).sum(axis=1) for c in chance]
        odds = np.log(share / (1 - share)) + logs[0] - logs[1]
        match = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = np.clip((match * counts).sum() / counts.sum(), 1e-6, 1 - 1e-6)
        for c, weight in zip(chance, (match * counts, (1 - match) * counts)):
            for level in (AGREE, CLOSE, DIFFER):
                c[:, level] = ((outcomes == level) * weight[:, None]).sum(axis=0) + 1e-3
            c[:, 1:] /= c[:, 1:].sum(axis=1, keepdims=True)
    weights = np.log(chance[0]) - np.log(chance[1])
    weights[:, MISSING] = 0
    return float(np.log(share / (1 - share))), weights


def match_probability(pairs: DataFrame, fields: list[str]) -> Column:
    """Probability of a match from the outcome columns ``fields``, learned from
    ``pairs``, which are read for it.  Outcomes have few combinations, whatever the
    number of pairs."""
    seen = pairs.groupBy(*fields).count().collect()
    if not seen:
        return F.lit(0.0)
    table = np.array(seen, np.int64)
    before, weights = learn_weights(table[:, :-1], table[:, -1].astype(float))
    odds = F.lit(before)
    for field, added in zip(fields, weights.tolist()):
        odds += F.element_at(F.array(*map(F.lit, added)), F.col(field) + 1)
    return 1 / (1 + F.exp(-odds))
