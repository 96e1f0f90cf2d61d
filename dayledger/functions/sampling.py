"""Repeatable random draws and 0/1 indicators.

``rand(seed)`` depends on how rows are split into partitions; here a draw is
a hash of the seed and a key, so it is the same on every run, partitioning
and cluster. The hash is the first 32 bits of ``md5('<seed>:<key>')``, so
any engine can reproduce a sample from the same key.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPAN = float(2**32)


def uniform_draw(seed: int, *key: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """A value in [low, high) that depends only on the seed and the key
    (several key columns are joined with ``:``)."""
    text = F.concat_ws(":", F.lit(str(seed)), *[k.cast("string") for k in key])
    top = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    unit = top.cast("double") / F.lit(_SPAN)
    return F.lit(low) + unit * F.lit(high - low)


def bernoulli_keep(seed: int, fraction: float, *key: Column) -> Column:
    """True for a key kept with probability ``fraction``."""
    return uniform_draw(seed, *key) < F.lit(fraction)


def indicator(predicate: Column) -> Column:
    """1 when the predicate holds, 0 otherwise (NULL counts as not holding)."""
    return F.when(predicate, 1).otherwise(0)
