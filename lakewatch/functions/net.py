"""IPv4 address text to a 32-bit number.

Spark has no address type, so addresses are validated with a regular
expression and converted with integer arithmetic.  Anything that is not
exactly four dot-separated decimal parts of one to three digits, each at most
255, with no spaces (IPv6, padded text, ``256.1.1.1``, ``abc``) yields NULL.
One ``rlike`` and one ``split`` per address keep the parse cheap inside
generated code.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Four dot-separated groups of one to three ASCII digits, nothing else.
STRICT_IPV4_PATTERN = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\z"


def _as_column(text: Column | str) -> Column:
    return F.col(text) if isinstance(text, str) else text


def ipv4_to_number(text: Column | str) -> Column:
    """``a*2^24 + b*2^16 + c*2^8 + d`` for a strict IPv4 address, else NULL."""
    text = _as_column(text)
    parts = F.split(text, r"\.")
    a, b, c, d = (F.get(parts, i).try_cast("bigint") for i in range(4))
    in_range = (a <= 255) & (b <= 255) & (c <= 255) & (d <= 255)
    number = a * 16777216 + b * 65536 + c * 256 + d
    return F.when(text.rlike(STRICT_IPV4_PATTERN) & in_range, number)


def is_strict_ipv4(text: Column | str) -> Column:
    """True when ``text`` is a strict dotted IPv4 address; NULL for NULL."""
    text = _as_column(text)
    return F.when(text.isNotNull(), ipv4_to_number(text).isNotNull())
