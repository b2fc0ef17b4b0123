"""Document fingerprints that add up: a homomorphic multiset hash of paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of
its paragraphs' vectors, lane by lane, modulo a power of two.  The order of paragraphs
therefore doesn't matter, and a paragraph can be added to a fingerprint or taken out of
it without the rest of the text.

A vector has two parts.  The first lanes are a cryptographic hash of the paragraph and
decide equality.  The others count the paragraph's word pairs, each with a random sign
in a random lane; the squared distance of two such sums estimates in how many word
pairs the texts differ, and so how alike they are.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.llm.rows import LOWER, MIX, find_words, hash_words, mix, pieces, utf8

EXACT_LANES, LIKENESS_LANES = 8, 256
EXACT_BYTES = EXACT_LANES * 8

SPACE = np.zeros(256, bool)
SPACE[[*range(9, 14), 32]] = True


def _exact(text: bytes) -> np.ndarray:
    """The sum of the paragraphs' hashes; paragraphs are the lines that aren't blank."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = b"".join(blake2b(line, digest_size=EXACT_BYTES).digest() for line in lines)
    return np.frombuffer(hashes, "<u8").reshape(-1, EXACT_LANES).sum(0, dtype=np.uint64)


def _likeness(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Per text the signed counts of its word pairs, by lane.

    Pairs lie within one paragraph; its first word also pairs with the paragraph's start.
    """
    starts, ends, firsts = find_words(data, offsets, ~SPACE)
    h = hash_words(LOWER[data], starts, ends)
    lines = np.cumsum(data == 10)
    line = lines[starts] if len(starts) else lines
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    before = np.zeros_like(h)
    same = (line[1:] == line[:-1]) & (text[1:] == text[:-1])
    before[1:][same] = h[:-1][same]
    pair = mix(before * MIX ^ h)
    lane = (pair % np.uint64(LIKENESS_LANES)).astype(np.int64)
    sign = (pair >> np.uint64(63)).astype(np.int64) * 2 - 1
    shape = (len(offsets) - 1, LIKENESS_LANES)
    return np.bincount(text * LIKENESS_LANES + lane, sign, shape[0] * shape[1]).astype(np.int64).reshape(shape)


def _fingerprint(texts: pa.Array) -> pa.Array:
    out = []
    data, offsets = utf8(texts)
    for a, b in pieces(offsets):
        part, at = data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]
        for i, lanes in enumerate(_likeness(part, at).astype("<i4")):
            out.append(_exact(part[at[i] : at[i + 1]].tobytes()).tobytes() + lanes.tobytes())
    return pa.array(out, pa.binary())


def fingerprint(text: str | Column) -> Column:
    """The fingerprint of a text, in bytes: 8 lanes of 64 bits and 256 of 32 bits.

    Texts of the same paragraphs have equal fingerprints, whatever their order.
    Blank lines don't count; NULL, empty and blank texts have all lanes 0.
    """
    return F.arrow_udf(_fingerprint, "binary")(text)


def _combined(sign: int) -> Column:
    @F.arrow_udf("binary")
    def of(left: pa.Array, right: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(left.to_pylist(), right.to_pylist()):
            halves = [
                np.frombuffer(a[part], kind) + np.frombuffer(b[part], kind) * np.array(sign).astype(kind)
                for part, kind in ((slice(EXACT_BYTES), "<u8"), (slice(EXACT_BYTES, None), "<i4"))
            ]
            out.append(b"".join(x.tobytes() for x in halves))
        return pa.array(out, pa.binary())

    return of


def with_paragraphs(fingerprints: str | Column, added: str | Column) -> Column:
    """A document's fingerprint after paragraphs with the fingerprint ``added`` came in."""
    return _combined(1)(fingerprints, added)


def without_paragraphs(fingerprints: str | Column, removed: str | Column) -> Column:
    """A document's fingerprint after paragraphs with the fingerprint ``removed`` went."""
    return _combined(-1)(fingerprints, removed)


def _likeness_of(left: pa.Array, right: pa.Array) -> pa.Array:
    out = []
    for a, b in zip(left.to_pylist(), right.to_pylist()):
        x, y = (np.frombuffer(v, "<i4", offset=EXACT_BYTES).astype(np.float64) for v in (a, b))
        size = float(x @ x + y @ y)
        out.append(1.0 if a == b else max(0.0, 2.0 * float(x @ y) / size) if size else 0.0)
    return pa.array(out, pa.float64())


def likeness(a: str | Column, b: str | Column) -> Column:
    """How alike two documents are by their fingerprints: about the share of word pairs
    that they have in common, from 0 to 1 (equal fingerprints)."""
    return F.arrow_udf(_likeness_of, "double")(a, b)
