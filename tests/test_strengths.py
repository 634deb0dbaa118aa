"""Driver strengths against a direct Newton solution of the same penalised likelihood."""

from __future__ import annotations

import numpy as np
import pytest

from pitwall.plans.strengths import fit_strengths


def _solve(wins: np.ndarray) -> np.ndarray:
    """Log strengths that minimise the sum of wins[a, b] * ln(1 + exp(s[b] - s[a])) + half of |s|^2."""
    s = np.zeros(len(wins))
    for _ in range(100):
        upset = 1 / (1 + np.exp(s[:, None] - s[None, :]))
        flow = wins * upset
        gradient = flow.sum(0) - flow.sum(1) + s
        curve = (wins + wins.T) * upset * (1 - upset)
        s = s - np.linalg.solve(np.diag(curve.sum(1)) - curve + np.eye(len(s)), gradient)
    return s


@pytest.mark.parametrize("games", [
    {(1, 2): (3, 0)},
    {(1, 2): (40, 2), (2, 3): (900, 700), (3, 4): (1, 1), (8, 9): (0, 5), (1, 4): (0, 1)},
])
def test_strengths_match_newton(spark, games):
    ids = sorted({d for pair in games for d in pair})
    wins = np.zeros((len(ids), len(ids)))
    rows = []
    for (a, b), (won, lost) in games.items():
        wins[ids.index(a), ids.index(b)], wins[ids.index(b), ids.index(a)] = won, lost
        rows += [(a, b, won, lost), (b, a, lost, won)]
    duels = spark.createDataFrame(rows, "driver_id int, other_id int, wins bigint, losses bigint")
    found = {r.driver_id: r for r in fit_strengths(duels).collect()}
    assert sorted(found) == ids
    for d, log_strength in zip(ids, _solve(wins)):
        assert found[d].strength == pytest.approx(np.exp(log_strength), rel=1e-3)
        assert (found[d].wins, found[d].losses) == (wins[ids.index(d)].sum(), wins[:, ids.index(d)].sum())


def test_no_duels_give_no_strengths(spark):
    assert fit_strengths(spark.createDataFrame([], "driver_id int, other_id int, wins bigint, losses bigint")).count() == 0
