"""Document fingerprints: a hash tree over phrases, paragraphs and sections.

Phrases are hashed, a paragraph is the hash of its phrases, a section that of its
paragraphs and the root that of the sections.  Equal roots mean equal texts.  When
the roots differ, equal branches are passed over and the differing ones lead to the
edited places.

All borders depend on the text around them only, so an edit changes the branch
that it lies in and leaves the others as they were.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: A phrase goes up to its punctuation mark and the white space behind it; without
#: a mark it ends after so many characters.
_PHRASE = re.compile(r"[^.,;:!?]{1,64}[.,;:!?]*\s*|[.,;:!?]+\s*")
#: One paragraph in so many ends a section, as its own hash decides; so does a blank line.
SECTION_PARAGRAPHS = 8
#: Hexadecimal digits of the root, and of a phrase in the fingerprint.
ROOT_DIGITS, PHRASE_DIGITS = 32, 6

Tree = list[list[list[str]]]


def _hashed(parts: Iterable[bytes]) -> bytes:
    # Parts have one length, or there is only one: no two lists give the same bytes.
    return hashlib.sha256(b"".join(parts)).digest()


def text_fingerprint(text: str) -> str:
    """The root, a colon, and the phrases' short hashes.

    Paragraphs are parted by commas and sections by semicolons.
    """
    sections, names = [[]], [[]]
    for line in text.split("\n"):
        phrases = [_hashed([p.encode("utf-8", "surrogatepass")]) for p in _PHRASE.findall(line)]
        paragraph = _hashed(phrases)
        sections[-1].append(paragraph)
        names[-1].append("".join(p.hex()[:PHRASE_DIGITS] for p in phrases))
        if not line.strip() or paragraph[0] % SECTION_PARAGRAPHS == 0:
            sections.append([])
            names.append([])
    if len(sections) > 1 and not sections[-1]:
        sections.pop()
        names.pop()
    root = _hashed(map(_hashed, sections)).hex()[:ROOT_DIGITS]
    return f"{root}:{';'.join(map(','.join, names))}"


def _branches(fingerprint: str) -> list[str]:
    return fingerprint.partition(":")[2].split(";")


def _phrases(paragraph: str) -> list[str]:
    return [paragraph[i:i + PHRASE_DIGITS] for i in range(0, len(paragraph), PHRASE_DIGITS)]


def differing(one: str, other: str) -> tuple[Counter[str], Counter[str]]:
    """The phrases that only ``one`` and only ``other`` has.

    Branches that both trees hold are passed over whole, sections first.
    """
    if one == other:
        return Counter(), Counter()
    sides = [Counter(_branches(one)), Counter(_branches(other))]
    for split in (lambda section: section.split(","), _phrases):
        rest = [sides[0] - sides[1], sides[1] - sides[0]]
        sides = [Counter(part for branch in side.elements() for part in split(branch)) for side in rest]
    return sides[0] - sides[1], sides[1] - sides[0]


def likeness(one: str, other: str) -> float:
    """Share of the two texts' phrases that both have, from their fingerprints."""
    if one == other:
        return 1.0
    total = sum(len(f.partition(":")[2].replace(",", "").replace(";", "")) for f in (one, other)) // PHRASE_DIGITS
    return 1.0 - sum(sum(side.values()) for side in differing(one, other)) / total if total else 0.0


def edited_paragraphs(old: str, new: str) -> list[int]:
    """Paragraphs of the new text, from 0, that the old one does not have."""
    sides = [Counter(p for section in _branches(f) for p in section.split(",")) for f in (old, new)]
    added, found = sides[1] - sides[0], []
    for place, paragraph in reversed(list(enumerate(",".join(_branches(new)).split(",")))):
        if added[paragraph] > 0:
            added[paragraph] -= 1
            found.append(place)
    return found[::-1]


@F.arrow_udf(T.StringType())
def fingerprint(texts: pa.Array) -> pa.Array:
    """The fingerprint of a text column; a NULL text counts as empty."""
    return pa.array([text_fingerprint(text.as_py() or "") for text in texts], pa.string())


@F.arrow_udf(T.DoubleType())
def fingerprint_likeness(one: pa.Array, other: pa.Array) -> pa.Array:
    """:func:`likeness` of two fingerprint columns; NULL when either is."""
    return pa.array([None if a is None or b is None else likeness(a, b)
                     for a, b in zip(one.to_pylist(), other.to_pylist(), strict=True)], pa.float64())


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def fingerprint_edits(old: pa.Array, new: pa.Array) -> pa.Array:
    """:func:`edited_paragraphs` of two fingerprint columns; NULL when either is."""
    return pa.array([None if a is None or b is None else edited_paragraphs(a, b)
                     for a, b in zip(old.to_pylist(), new.to_pylist(), strict=True)], pa.list_(pa.int32()))


def packed(column: Column | str) -> Column:
    """A fingerprint column in three quarters of its bytes, to be moved between tasks.

    With its marks replaced by letters a fingerprint is Base64 text; ``W`` fills it up.
    """
    digits = F.translate(column, ":,;", "XYZ")
    return F.unbase64(F.concat(digits, F.repeat(F.lit("W"), F.pmod(-F.length(digits), F.lit(4)))))


def unpacked(column: Column | str) -> Column:
    """The fingerprints that :func:`packed` took."""
    return F.translate(F.base64(column), "XYZW\r\n", ":,;")
