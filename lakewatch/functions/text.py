"""Text normalisation for inventory values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_hostname(name: Column | str) -> Column:
    """Trim surrounding white space, lower-case, drop one trailing dot.

    NULL stays NULL.
    """
    name = F.col(name) if isinstance(name, str) else name
    trimmed = F.lower(F.regexp_replace(name, r"^\s+|\s+$", ""))
    return F.regexp_replace(trimmed, r"\.$", "")
