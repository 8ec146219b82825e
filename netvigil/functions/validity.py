"""Which rows can be encoded: every feature present, every double finite."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from netvigil.schema import DOUBLE_FEATURES, FEATURE_NAMES


def finite(c: Column) -> Column:
    """Non-null, not NaN and not infinite."""
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def valid_features(prefix: str = "") -> Column:
    """True when all 41 features are non-null and no double is NaN or infinite."""
    checks = []
    for name in FEATURE_NAMES:
        col = F.col(f"{prefix}{name}")
        checks.append(finite(col) if name in DOUBLE_FEATURES else col.isNotNull())
    return reduce(lambda a, b: a & b, checks)
