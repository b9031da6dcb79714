"""Size-checked broadcasting.

A side is broadcast only after measuring it: one cheap job on the small side
counts its rows and the bytes of its text and binary columns (fixed-width
columns count their type's size).  Above the bound the plain DataFrame is
returned, so Spark plans a shuffle join (with adaptive skew splitting)
instead.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakewatch.session import checkpoint_root

#: Default bound on the estimated size of a broadcast side, in bytes.
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
#: Per-row overhead assumed for the broadcast hash table.
ROW_OVERHEAD_BYTES = 16
#: Bytes of a value of each fixed-width type; other types count 16.
FIXED_WIDTHS = (
    (T.BooleanType, 1), (T.ByteType, 1), (T.ShortType, 2), (T.IntegerType, 4),
    (T.DateType, 4), (T.FloatType, 4), (T.LongType, 8), (T.DoubleType, 8),
    (T.TimestampType, 8), (T.TimestampNTZType, 8),
)


def _width(data_type: T.DataType) -> int:
    for kind, width in FIXED_WIDTHS:
        if isinstance(data_type, kind):
            return width
    return 16


def estimated_bytes(df: DataFrame) -> int:
    """Rows times fixed column widths, plus the bytes of variable columns."""
    fixed_width = ROW_OVERHEAD_BYTES
    variable = []
    for field in df.schema.fields:
        if isinstance(field.dataType, (T.StringType, T.BinaryType)):
            variable.append(F.coalesce(F.sum(F.octet_length(F.col(field.name))), F.lit(0)))
        else:
            fixed_width += _width(field.dataType)
    total_variable = F.lit(0)
    for v in variable:
        total_variable = total_variable + v
    row = df.agg(F.count(F.lit(1)).alias("n"), total_variable.alias("v")).first()
    return int(row["n"]) * fixed_width + int(row["v"])


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> DataFrame:
    """``broadcast(df)`` when its estimated size is at most ``max_bytes``.

    The side is checkpointed to the shared checkpoint folder first, so the
    measuring job and the join read the same computed rows instead of
    computing them twice.
    """
    checkpoint_root(df.sparkSession)
    fixed = df.checkpoint(eager=True)
    return F.broadcast(fixed) if estimated_bytes(fixed) <= max_bytes else fixed
