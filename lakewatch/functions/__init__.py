"""Column expressions shared by the operators.

Everything here builds a ``Column`` from built-in Spark functions, so it runs
inside whole-stage code generation on the executors.
"""

from lakewatch.functions.net import ipv4_to_number, is_strict_ipv4
from lakewatch.functions.scores import (
    logistic_probability,
    predicted_class,
)
from lakewatch.functions.split import is_training_row, split_hash_prefix
from lakewatch.functions.text import normalize_hostname

__all__ = [
    "ipv4_to_number",
    "is_strict_ipv4",
    "is_training_row",
    "split_hash_prefix",
    "logistic_probability",
    "predicted_class",
    "normalize_hostname",
]
