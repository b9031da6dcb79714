"""File metadata columns of file-based reads.

``_metadata.file_name`` and ``_metadata.file_path`` are URL-encoded (a
space reads ``%20``); these helpers give the names as they are on disk.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _decoded(column: Column) -> Column:
    # URL decoding turns '+' into a space, so a literal '+' is protected first.
    return F.url_decode(F.regexp_replace(column, r"\+", "%2B"))


def source_file_name() -> Column:
    """Base name of the file a row was read from, decoded."""
    return _decoded(F.col("_metadata.file_name"))


def source_file_path() -> Column:
    """Full path of the file a row was read from, decoded."""
    return _decoded(F.col("_metadata.file_path"))
