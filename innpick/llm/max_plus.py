"""Find the best path through a chain of transfer matrices in the max-plus semiring.

Entry ``[a, b]`` of a matrix is the best score for a transition from state ``a`` at one boundary to
state ``b`` at the next, or negative infinity if no path exists.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import batched, pairwise

import numpy as np


def product(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the max-plus product of adjacent transfer matrices. The operation is associative."""
    return (left[:, :, None] + right).max(axis=1)


def decode_best_path(matrices: Sequence[np.ndarray]) -> list[int]:
    """Return the state at each boundary on the best path that starts and ends in state 0.

    Adjacent matrices are multiplied in a tree reduction. During backtracking, the states at both
    ends of a segment determine its middle state, independently of all other segments. Ties go to
    the lowest state index.
    """
    levels = [list(matrices)]
    while len(levels[-1]) > 2:
        levels.append([reduce(product, pair) for pair in batched(levels[-1], 2)])
    states = [0, 0]
    for level in reversed(levels):
        refined_states = [states[0]]
        for (start, end), pair in zip(pairwise(states), batched(level, 2), strict=True):
            if len(pair) == 2:
                refined_states.append(int(np.argmax(pair[0][start] + pair[1][:, end])))
            refined_states.append(end)
        states = refined_states
    return states
