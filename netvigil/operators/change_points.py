"""Cutting a series of counts into segments of constant rate."""

from __future__ import annotations

import math

import numpy as np


def _cost(hits: np.ndarray, size: np.ndarray) -> np.ndarray:
    """How surprising the hits of each segment are under its own rate; none or all cost nothing."""
    rest = size - hits
    with np.errstate(divide="ignore", invalid="ignore"):
        return -np.where(hits > 0, hits * np.log(hits / size), 0.0) - np.where(rest > 0, rest * np.log(rest / size), 0.0)


def segments(sizes: list[int], hits: list[int]) -> list[tuple[int, int]]:
    """(first, last) place of each segment in the cheapest cut of the series.

    ``hits`` of ``sizes`` trials count at each place; sizes are positive. A segment
    costs the negative log-likelihood of its hits, a cut the logarithm of the
    series' length. All cuts are compared, in time that grows with the square of
    the length: meant for hours or days, not for rows.
    """
    count = len(sizes)
    n, a = (np.concatenate(([0.0], np.cumsum(np.asarray(x, float)))) for x in (sizes, hits))
    best, start = np.zeros(count + 1), np.zeros(count + 1, int)
    penalty = math.log(max(count, 1))
    for end in range(1, count + 1):
        total = best[:end] + _cost(a[end] - a[:end], n[end] - n[:end])
        total[1:] += penalty
        start[end] = int(np.argmin(total))
        best[end] = total[start[end]]
    found, end = [], count
    while end:
        found.append((int(start[end]), end - 1))
        end = int(start[end])
    return found[::-1]
