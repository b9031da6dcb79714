"""Scores of a binary logistic model from its margin."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def logistic_probability(margin: Column | str) -> Column:
    """``1 / (1 + exp(-margin))``: the probability of the positive class."""
    margin = F.col(margin) if isinstance(margin, str) else margin
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def predicted_class(margin: Column | str) -> Column:
    """1.0 when the margin is positive (probability above one half), else 0.0."""
    margin = F.col(margin) if isinstance(margin, str) else margin
    return F.when(margin > 0, F.lit(1.0)).otherwise(F.lit(0.0))


def raw_prediction_array(margin: Column | str) -> Column:
    """``[-margin, margin]``: per-class margins of a binary logistic model."""
    margin = F.col(margin) if isinstance(margin, str) else margin
    return F.array(-margin, margin)


def probability_array(margin: Column | str) -> Column:
    """``[1 - p, p]`` with ``p`` the positive-class probability."""
    p = logistic_probability(margin)
    return F.array(F.lit(1.0) - p, p)
