"""Repeatable train/test split by a seeded hash of the record id.

``randomSplit`` depends on partitioning and row order, so the same seed can
give different test sets on different clusters.  Hashing the record id gives
the same split everywhere: a row trains when the first eight hex digits of
``md5('<seed>:<id>')`` are below ``fraction * 2^32``.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def split_threshold(fraction: float) -> str:
    """``fraction * 2^32`` rounded up, as eight lower-case hex digits.

    Fraction 1 maps to ``"g"``, which sorts after every hex prefix.
    """
    if not 0.0 <= fraction <= 1.0:
        raise ValueError("fraction must lie in [0, 1]")
    value = math.ceil(fraction * 2**32)
    return "g" if value >= 2**32 else format(value, "08x")


def split_hash_prefix(key: Column | str, seed: int = 42) -> Column:
    """First eight hex digits of ``md5('<seed>:' || key)``."""
    key = F.col(key) if isinstance(key, str) else key
    return F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8)


def is_training_row(key: Column | str, seed: int = 42, fraction: float = 0.8) -> Column:
    """True for training rows, False for test rows."""
    return split_hash_prefix(key, seed) < F.lit(split_threshold(fraction))
