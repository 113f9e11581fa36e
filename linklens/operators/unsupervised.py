"""How likely links are true matches, estimated without any review.

A link is a match with some unknown probability, and in matches and non-matches alike its five verdicts are independent.
Expectation maximisation finds the probabilities that fit the links best.  All links with the same
explanation get the same answer, so the rounds run over the few distinct explanations and their counts, whatever the
number of links.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linklens.functions.rules import DEFAULT_RULES

ROUNDS = 200
# First guess: how often a verdict is 'matching' among matches; among non-matches it is the other way round.
AGREES, AGREES_OF_THREE = 0.9, 0.8


def _first_guess(rule) -> tuple[dict[str, float], dict[str, float]]:
    third = getattr(rule, "not_provided", None)
    if third is None:
        return {rule.matching: AGREES, rule.not_matching: 1 - AGREES}, {rule.matching: 1 - AGREES, rule.not_matching: AGREES}
    rest = (1 - AGREES_OF_THREE) / 2
    return (
        {rule.matching: AGREES_OF_THREE, rule.not_matching: rest, third: rest},
        {rule.matching: rest, rule.not_matching: AGREES_OF_THREE, third: rest},
    )


def fit_patterns(patterns: dict[str, int], rounds: int = ROUNDS, rules=DEFAULT_RULES) -> dict[str, float]:
    """Match probability of every explanation, from how many links have it."""
    texts, counts = list(patterns), np.array(list(patterns.values()), float)
    verdicts = [t.split("\n") for t in texts]
    p, guesses = 0.5, [_first_guess(r) for r in rules]
    labels = [list(g[0]) for g in guesses]
    seen = [np.array([labels[f].index(v[f]) for v in verdicts], int) for f in range(len(rules))]
    m, u = ([np.array(list(g[side].values())) for g in guesses] for side in (0, 1))

    def weigh() -> np.ndarray:
        match, other = np.full(len(texts), p), np.full(len(texts), 1 - p)
        for f, at in enumerate(seen):
            match, other = match * m[f][at], other * u[f][at]
        total = match + other
        return np.divide(match, total, out=np.full(len(texts), p), where=total > 0)

    def shares(at: np.ndarray, weights: np.ndarray, before: np.ndarray) -> np.ndarray:
        return np.bincount(at, weights, len(before)) / weights.sum() if weights.sum() > 0 else before

    for _ in range(rounds if texts else 0):
        w = weigh()
        p = float((w * counts).sum() / counts.sum())
        m = [shares(at, w * counts, m[f]) for f, at in enumerate(seen)]
        u = [shares(at, (1 - w) * counts, u[f]) for f, at in enumerate(seen)]
    return dict(zip(texts, weigh().tolist()))


def match_probabilities(explained: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """``(tid1, tid2, explanation, match_probability)`` for every explained link; ``explained`` is read twice."""
    counts = explained.groupBy("explanation").agg(F.count(F.lit(1)).alias("n"))
    fitted = fit_patterns({r.explanation: r.n for r in counts.collect()}, rounds)  # 48 explanations at most
    found = F.lit(None).cast("double")
    if fitted:
        found = F.create_map(*[F.lit(x) for pair in fitted.items() for x in pair])[F.col("explanation")]
    return explained.select("tid1", "tid2", "explanation", found.alias("match_probability"))
