"""Draws of the near-duplicate search agree as often as texts are similar."""

from __future__ import annotations

import numpy as np

from urbanpulse.llm import near_dedup


def test_draws_agree_by_weighted_similarity():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(1, 1 << 63, 300, dtype=np.uint64))
    idf = near_dedup.Weights(keys[::5], np.full(len(keys[::5]), 1.2))
    agreed, similar = [], []
    for _ in range(200):
        times = rng.integers(1, 4, len(keys))
        held = rng.random((2, len(keys))) < 0.9
        weights = held * times * idf(keys)
        # Both texts in one call, at different places.
        drawn = near_dedup.signatures(
            np.concatenate([keys[h] for h in held]), np.concatenate([times[h] for h in held]),
            np.append(0, np.cumsum(held.sum(axis=1))), idf)
        agreed.append((drawn[0] == drawn[1]).mean())
        similar.append(weights.min(axis=0).sum() / weights.max(axis=0).sum())
    assert abs(np.mean(agreed) - np.mean(similar)) < 0.02
