"""Deterministic per-row randomness.

A seeded hash of a row's key gives the same value whatever the partitioning,
row order or number of re-runs, unlike ``randomSplit`` or ``rand``. Splits,
folds and samples are all expressed as a comparison on ``unit_hash``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_RESOLUTION = 1 << 53


def unit_hash(seed: int, *cols: str | Column) -> Column:
    """A uniform double in [0, 1) from the seed and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(_RESOLUTION)).cast("double") / float(_RESOLUTION)


def hash_bucket(seed: int, n: int, *cols: str | Column) -> Column:
    """An integer bucket in 0..n-1 from the seed and the key columns."""
    h = F.xxhash64(F.lit(int(seed)), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(int(n))).cast("int")
