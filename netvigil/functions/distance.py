"""Squared Euclidean distance to fixed centres, and the nearest of them.

The kernel is a vectorised pandas UDF: the slot values of a batch arrive as
flat Arrow columns and numpy computes all k distances at once.  An unrolled
column expression (k x 70 terms) compiles into one method far beyond what
the JVM's JIT will compile, so it would run interpreted; the Arrow batch is
several times faster.

Slots are summed one at a time in slot order, exactly as the definition
``sum_i (x_i - c_i)^2`` reads, so a score computed twice has the same bits.
The centres travel with the function; those of the one-hot layout are cut to
their numeric slots first, so their size does not grow with the vocabulary.
The UDF bodies are closures built here, so executors need only numpy and
pandas, not this package.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def nearest_of(x: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(cluster, score) of each row of ``x``; ties go to the lower cluster."""
    return _kernel()(np.ascontiguousarray(x.T), centres)


def _kernel():
    """The nearest centre of each vector; ``slots`` has a row for each slot, ``start`` one for each centre.

    A step takes one slot of a few thousand vectors, so that numpy works on long rows
    that stay in the processor's cache.
    """

    def nearest(slots, centres, start=None, length=4096):
        import numpy as np

        count = slots.shape[1]
        cluster, score = np.empty(count, np.int32), np.empty(count)
        for at in range(0, count, length):
            part = slots[:, at : at + length]
            total = np.zeros((len(centres), part.shape[1])) if start is None else start[:, at : at + length].copy()
            gap = np.empty_like(total)
            for values, middle in zip(part, centres.T, strict=True):
                np.subtract(values, middle[:, None], out=gap)
                np.multiply(gap, gap, out=gap)
                total += gap
            own = total.argmin(axis=0)
            cluster[at : at + length], score[at : at + length] = own, total[own, np.arange(len(own))]
        return cluster, score

    return nearest


def _check(centres: np.ndarray, width: int) -> None:
    if centres.ndim != 2 or centres.shape[1] != width:
        raise ValueError(f"centres of width {centres.shape[-1]} do not match {width} feature slots")


def nearest_for_each(slots: list[Column], centre_sets: list[list[list[float]]], start: list[Column] | None = None) -> Column:
    """struct(cluster_0, score_0, cluster_1, score_1, ...) for several centre sets.

    The slot columns cross into Python once, whatever the number of sets.  ``start``
    holds, for each centre, the part of the distance that other columns account for.
    """
    width = len(slots)
    cs = [np.asarray(c, dtype=np.float64) for c in centre_sets]
    for c in cs:
        _check(c, len(slots))
    fields = ", ".join(f"cluster_{i}:int, score_{i}:double" for i in range(len(cs)))
    nearest = _kernel()

    def batch(*cols):
        import numpy as np
        import pandas as pd

        x = np.stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in cols])
        x, begun = x[:width], x[width:] if len(x) > width else None
        out = {}
        for i, c in enumerate(cs):
            out[f"cluster_{i}"], out[f"score_{i}"] = nearest(x, c, begun)
        return pd.DataFrame(out)

    udf = F.pandas_udf(batch, f"struct<{fields}>")
    return udf(*[s.cast("double") for s in [*slots, *(start or [])]])


def nearest_centre(slots: list[Column], centres: list[list[float]], start: list[Column] | None = None) -> Column:
    """struct(cluster, score) of the nearest centre for rows given as slot columns."""
    both = nearest_for_each(slots, [centres], start)
    return F.struct(both["cluster_0"].alias("cluster"), both["score_0"].alias("score"))


def nearest_of_chosen(slots: list[Column], moment: Column, since: list[int], centre_sets: list[list[list[float]]]) -> Column:
    """struct(choice, score): the last centre set that applied at ``moment``, and the distance to its nearest centre.

    Set i applies from ``since[i]`` on; the list is in ascending order. Before the
    first, choice is -1 and the score has no meaning.
    """
    cs = [np.asarray(c, dtype=np.float64) for c in centre_sets]
    for c in cs:
        _check(c, len(slots))
    nearest = _kernel()

    def batch(moments, *cols):
        import numpy as np
        import pandas as pd

        x = np.stack([s.to_numpy(dtype=np.float64, na_value=np.nan) for s in cols])
        choice = np.searchsorted(np.asarray(since, np.int64), moments.to_numpy(np.int64), side="right") - 1
        score = np.full(len(choice), np.nan)
        for i in np.unique(choice[choice >= 0]):
            own = choice == i
            score[own] = nearest(x[:, own], cs[i])[1]
        return pd.DataFrame({"choice": choice.astype(np.int32), "score": score})

    udf = F.pandas_udf(batch, "struct<choice:int, score:double>")
    return udf(moment, *[s.cast("double") for s in slots])
