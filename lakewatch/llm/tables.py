"""Small helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from lakewatch.session import checkpoint_root


def fixed(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, lineage cut.

    Later passes read the written rows; a lost executor re-reads files
    instead of replaying the plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def slices(batches: Iterator[pa.RecordBatch], column: str,
           max_bytes: int = 16 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``max_bytes`` in each.

    Keeps a Python worker's memory bounded when texts are long; a single
    larger value forms a slice of its own.
    """
    for batch in batches:
        per_row = max(1, batch.column(column).nbytes // max(1, batch.num_rows))
        step = max(1, max_bytes // per_row)
        for start in range(0, batch.num_rows, step):
            yield batch.slice(start, step)
