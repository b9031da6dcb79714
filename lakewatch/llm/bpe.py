"""Byte-level BPE encoding and decoding of whole texts.

The tiktoken library encodes with a local rank file.  Long texts are cut first,
only at places where the split pattern has a boundary anyway, so the ids are
those of the whole text while each call stays small.  Decoding returns raw
bytes, because a single token need not be valid UTF-8.
"""

from __future__ import annotations

import base64
import functools
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The split pattern that belongs to the rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
#: Characters of a text that are encoded in one call, about.
CHUNK_CHARS = 100_000

# No match of the split pattern goes on past a white-space character that is
# followed by another character: such a character always begins a match.
_BOUNDARY = re.compile(r"[ \t\n](?=\S)")
# White space as the split pattern has it.  The library's matcher gives up on
# very long runs, although a run is a single match but for its last character.
_LONG_BLANK = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{20000,}")


def rank_path(rank_file: str, folder: str | None = None) -> str:
    """``rank_file`` in ``folder``, by default the folder in ``TOKENIZER_DIR``.

    The file must be readable at this path by every Python worker.
    """
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], rank_file)


@functools.lru_cache(maxsize=4)
def encoding(path: str) -> tiktoken.Encoding:
    """The encoding of a rank file, read once in each Python process."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN,
                             mergeable_ranks=ranks, special_tokens={})


def pieces(text: str, chars: int = CHUNK_CHARS) -> Iterator[str]:
    """Cut ``text`` at safe boundaries into parts of ``chars`` characters or more."""
    start = 0
    while len(text) - start > chars:
        cut = _BOUNDARY.search(text, start + chars)
        if not cut:
            break
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


def encode_text(codec: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of the whole text, without special tokens."""
    if len(text) < 20_000:
        return codec.encode_to_numpy(text, disallowed_special=())
    parts, start = [], 0
    for blank in _LONG_BLANK.finditer(text):
        stop = blank.end() if blank.end() == len(text) else blank.end() - 1
        parts += [codec.encode_to_numpy(part, disallowed_special=())
                  for part in pieces(text[start:blank.start()])]
        parts.append(np.array(codec._encode_single_piece(text[blank.start():stop]), np.uint32))
        start = stop
    parts += [codec.encode_to_numpy(part, disallowed_special=()) for part in pieces(text[start:])]
    return np.concatenate(parts)


def token_ids(text: Column, path: str) -> Column:
    """``array<int>`` of token ids; NULL and empty texts give an empty array."""

    @F.arrow_udf("array<int>")
    def encode(texts: pa.Array) -> pa.Array:
        codec = encoding(path)
        ids = [encode_text(codec, value.as_py() or "") for value in texts]
        ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
        flat = np.concatenate([*ids, np.empty(0, np.uint32)]).view(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(flat))

    return encode(text)


def decoded_bytes(ids: Column, path: str) -> Column:
    """The raw bytes that ``ids`` stand for; NULL ids give NULL."""

    @F.arrow_udf("binary")
    def decode(rows: pa.Array) -> pa.Array:
        codec = encoding(path)
        values, ends = rows.values.to_numpy(zero_copy_only=False), rows.offsets.to_numpy()
        return pa.array([codec.decode_bytes(values[start:stop].tolist()) if known else None
                         for start, stop, known in zip(ends[:-1], ends[1:], rows.is_valid().to_pylist(),
                                                       strict=True)], pa.binary())

    return decode(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``(doc_id, token_ids, decoded)`` for every row of ``docs``.

    ``decoded`` holds the bytes decoded from the ids and equals the UTF-8
    bytes of the text.  Repeated rows stay; other columns are ignored; an
    empty table gives an empty result.
    """
    ids = docs.select("doc_id", token_ids(F.col("text").cast("string"), path).alias("token_ids"))
    return ids.withColumn("decoded", decoded_bytes(F.col("token_ids"), path))
