"""Planted price levels are found, and steady series have one."""

import numpy as np
import pytest

from halfhour.plans.price_levels import levels


def starts(values):
    return np.flatnonzero(np.diff(levels(np.array(values, float)))).tolist()


def test_steady_series_have_one_level():
    assert levels(np.array([])).tolist() == [] and levels(np.array([5.0])).tolist() == [1]
    assert starts([80.1] * 500) == []
    for at in (0, 1, 250, 498, 499):
        spiked = np.full(500, 80.1)
        spiked[at] = 6000
        assert starts(spiked) == []
    random = np.random.default_rng(1)
    assert sum(len(starts(random.normal(60, 9, 1000))) for _ in range(10)) <= 3


@pytest.mark.parametrize("noise", [0.0, 0.5, 20.0])
def test_planted_changes_are_found(noise):
    random = np.random.default_rng(2)
    for _ in range(20):
        sizes, steps = random.integers(60, 200, 5), random.choice([-1, 1], 5) * random.uniform(5, 9, 5) * max(noise, 1)
        series = np.repeat(np.cumsum(steps), sizes) + random.normal(0, noise, sizes.sum())
        series[30] += 50 * max(noise, 1)
        found, planted = starts(series), np.cumsum(sizes)[:-1] - 1
        assert len(found) == 4 and np.abs(np.array(found) - planted).max() <= 2
        assert starts(series + 1000) == found
