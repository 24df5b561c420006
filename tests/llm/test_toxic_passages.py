"""Maximal-scoring passages against their definition."""

import random
import time

import numpy as np

from lodgeline.llm.toxicity import passages


def plain_passages(scores, offset=0):
    """The best part of a sequence, and the same of what stands before and after it."""
    best = max(((sum(scores[a:b]), a - b, -a) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0, 0, 0))
    if best[0] <= 0:
        return []
    a, b = -best[2], -best[2] - best[1]
    return plain_passages(scores[:a], offset) + [(offset + a, offset + b, best[0])] + plain_passages(scores[b:], offset + b)


def test_passages_equal_their_definition():
    rng = random.Random(7)
    for _ in range(300):
        # Powers of two times odd numbers: hardly any sums are equal.
        scores = [rng.choice([-1, 1]) * rng.randint(1, 1 << 20) / 1024 for _ in range(rng.randint(0, 25))]
        assert passages(np.array(scores, float)) == plain_passages(scores)


def test_long_texts_take_linear_time():
    rng = np.random.default_rng(3)
    for scores in (rng.normal(0, 1, 400_000), np.tile([1.0, -1.5], 200_000), np.tile([1.0, -0.5], 200_000), np.linspace(1, -1, 400_000)):
        start = time.perf_counter()
        passages(scores)
        assert time.perf_counter() - start < 5  # minutes if it grew with the square
