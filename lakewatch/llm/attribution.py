"""Token counts of fields and sections from one encoding of the whole document.

Counting each section by itself gives other numbers than the document has,
because tokens form across section borders.  Here the document is encoded once,
the tokens' character spans are joined to the sections' spans, and a token that
crosses a border is given to one section by a stated rule, so the counts of a
document's sections always add up to its token count.
"""

from __future__ import annotations

import functools
import re
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakewatch.llm.bpe import encode_text, encoding
from lakewatch.llm.tables import slices

RULES = ("start", "end")


def token_spans(codec: tiktoken.Encoding, text: str) -> tuple[np.ndarray, np.ndarray]:
    """First and last character (both inclusive) that each token touches."""
    ids = encode_text(codec, text)
    lengths = _token_lengths(codec)[ids]
    stops = np.cumsum(lengths)
    raw = np.frombuffer(text.encode("utf-8", "surrogatepass"), np.uint8)
    character = np.cumsum((raw & 0xC0) != 0x80) - 1
    return character[stops - lengths], character[stops - 1]


@functools.lru_cache(maxsize=4)
def _token_lengths(codec: tiktoken.Encoding) -> np.ndarray:
    """Bytes of each token."""
    return np.array([len(codec.decode_single_token_bytes(i)) for i in range(codec.n_vocab)])


def section_starts(text: str, separator: re.Pattern[str]) -> list[int]:
    """Where sections begin; a separator belongs to the section it ends."""
    starts = [0, *(m.end() for m in separator.finditer(text) if m.end() > m.start())]
    return starts[:-1] if len(starts) > 1 and starts[-1] == len(text) else starts


def section_token_counts(docs: DataFrame, path: str, fields: Sequence[str] = ("text",),
                         separator: str = r"\n", rule: str = "start") -> DataFrame:
    """Tokens of every section of every document.

    A document is its ``fields`` joined by line breaks and is encoded once
    with the rank file at ``path``.  Each field is cut into sections behind
    every match of ``separator`` (an empty pattern match cuts nothing).  One
    row per section: ``doc_id``, ``field``, ``section`` (from 0 in each field),
    ``start`` and ``stop`` (characters of the field, stop exclusive),
    ``n_tokens``.

    ``rule`` gives a token that crosses a border to the section where it
    starts (``start``) or ends (``end``).  The line break between two fields
    counts for the field before it.  NULL and empty fields are one section of
    no characters.  Repeated rows are counted each; other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    cut = re.compile(separator)
    names = [f"field_{i}" for i in range(len(fields))]
    schema = pa.schema([("doc_id", pa.int64()), ("field", pa.string()), ("section", pa.int64()),
                        ("start", pa.int64()), ("stop", pa.int64()), ("n_tokens", pa.int64())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = encoding(path)
        for batch in slices(batches, names[0]):
            rows: list[list[np.ndarray]] = []
            for i, *values in zip(range(batch.num_rows), *(batch.column(n) for n in names),
                                  strict=True):
                texts = [value.as_py() or "" for value in values]
                starts = [np.array(section_starts(text, cut)) for text in texts]
                shifts = np.cumsum([0, *(len(text) + 1 for text in texts)])[:-1]
                borders = np.concatenate([s + shift for s, shift in zip(starts, shifts, strict=True)])
                first, last = token_spans(codec, "\n".join(texts))
                owner = np.searchsorted(borders, first if rule == "start" else last, "right") - 1
                counts = np.bincount(owner, minlength=len(borders))
                rows.append([np.full(len(borders), i), np.repeat(np.arange(len(texts)), [len(s) for s in starts]),
                             np.concatenate([np.arange(len(s)) for s in starts]), np.concatenate(starts),
                             np.concatenate([np.append(s[1:], len(text)) for s, text in zip(starts, texts, strict=True)]),
                             counts])
            if rows:
                row, field, *numbers = (np.concatenate(column) for column in zip(*rows, strict=True))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(row)), pa.array(list(fields)).take(pa.array(field)),
                     *(pa.array(column, pa.int64()) for column in numbers)], schema=schema)

    chosen = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                         *(F.col(c).cast("string").alias(n) for c, n in zip(fields, names, strict=True)))
    return chosen.mapInArrow(run, "doc_id long, field string, section long, start long, "
                                  "stop long, n_tokens long")
