"""Quality rules on repetition: how much of a text lies in phrases and lines that it repeats.

Every run of n words has a rolling hash, a sum of word hashes weighted by powers of an odd
number, so the runs of one length cost one pass over prefix sums, however long they are.
Runs whose hash has occurred before in the text mark their words, and the marked words'
characters are measured against those of all words.  Long runs may cover little of a good
text: the limits fall as the runs get longer.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lodestar.llm.rows import find_words, hash_words, mix, pieces, utf8

#: The largest share of characters that may lie in repeated runs of so many words.
COVERED_MOST = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: The largest share of characters that may lie in lines equal to an earlier one.
LINES_MOST = 0.20
#: The most symbols (``SYMBOL``) for each word.
SYMBOLS_MOST = 0.1

WORD = np.ones(256, bool)
WORD[[32, *range(9, 14)]] = False
LINE = np.arange(256) != 10
SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
BASE = np.uint64(0xD1342543DE82EF95)  # odd, so that its powers have inverses modulo 2**64

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "dup_line_chars", "n_repeat_words")


def _repeated(h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which values occur more than once, and which of them have occurred before."""
    order = np.argsort(h, kind="stable")
    same = h[order][1:] == h[order][:-1]
    again, twice = np.zeros(len(h), bool), np.zeros(len(h), bool)
    again[order[1:]] = same
    twice[order[1:]] = same
    twice[order[:-1]] |= same
    return twice, again


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """BASE ** i and its inverse, modulo 2 ** 64."""
    inverse = np.uint64(pow(int(BASE), -1, 1 << 64))
    ones = np.ones(n, np.uint64)
    ones[1:] = BASE
    back = np.ones(n, np.uint64)
    back[1:] = inverse
    return np.multiply.accumulate(ones), np.multiply.accumulate(back)


def _inside(runs: np.ndarray, k: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie in the runs of ``k`` words that begin at ``runs``."""
    marks = np.zeros(n + 1, np.int64)
    marks[runs] += 1
    marks[runs + k] -= 1
    return np.cumsum(marks[:-1]) > 0


@dataclass
class Repetition:
    """Counts per text, and the characters in repeated runs of each length."""

    counts: dict[str, np.ndarray]
    covered: dict[int, np.ndarray]


def measure(data: np.ndarray, offsets: np.ndarray, lengths: tuple[int, ...]) -> Repetition:
    """Measures the texts whose UTF-8 bytes lie end to end in ``data``."""
    n = len(offsets) - 1
    begins_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])

    def per_text(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values)])[firsts])

    starts, ends, firsts = find_words(data, offsets, WORD)
    chars = begins_char[ends] - begins_char[starts]
    words = np.diff(firsts)
    text = np.repeat(np.arange(n), words)
    # The text's number is part of a hash, so one search serves all texts of a batch.
    salt = mix(np.arange(1, n + 1, dtype=np.uint64))

    line_starts, line_ends, line_firsts = find_words(data, offsets, LINE)
    word_before = np.searchsorted(starts, np.stack([line_starts, line_ends]))
    some = word_before[1] > word_before[0]
    line_text = np.repeat(np.arange(n), np.diff(line_firsts))[some]
    _, old_line = _repeated(hash_words(data, line_starts[some], line_ends[some]) + salt[line_text])
    char_sums = np.concatenate([[0], np.cumsum(chars)])
    line_chars = char_sums[word_before[1][some]] - char_sums[word_before[0][some]]

    power, back = _powers(len(starts) + 1)
    sums = np.zeros(len(starts) + 1, np.uint64)
    np.cumsum(hash_words(data, starts, ends) * power[:-1], out=sums[1:])
    covered, repeated_words = {}, np.zeros(n, np.int64)
    for k in lengths:
        at = np.flatnonzero(text[: max(0, len(text) - k + 1)] == text[k - 1 :])
        twice, again = _repeated(mix((sums[at + k] - sums[at]) * back[at]) + salt[text[at]])
        covered[k] = per_text(chars * _inside(at[again], k, len(starts)), firsts)
        if k == 5:
            repeated_words = per_text(_inside(at[twice], k, len(starts)), firsts)
    counts = (
        words,
        per_text(chars, firsts),
        per_text(SYMBOL[data], offsets),
        np.bincount(line_text, minlength=n),
        np.bincount(line_text[old_line], minlength=n),
        np.bincount(line_text[old_line], line_chars[old_line], minlength=n),
        repeated_words,
    )
    return Repetition(dict(zip(COUNTS, counts)), covered)


def repetition(text: str | Column, lengths: tuple[int, ...] = tuple(COVERED_MOST)) -> Column:
    """A text's counts, and ``covered``: per entry of ``lengths`` the characters in runs of
    so many words that have occurred before in the text.

    Words are apart by ASCII white space and compared exactly; characters are code points
    of words.  Lines end at \\n; those without a word don't count.  ``n_repeat_words``
    counts words in runs of five that occur more than once, the first time included, so
    ``lengths`` must hold 5.  A NULL text counts as empty: all its numbers are 0.
    """
    if 5 not in lengths:
        raise ValueError("lengths must hold 5")
    fields = [*(pa.field(c, pa.int64()) for c in COUNTS), pa.field("covered", pa.list_(pa.int64()))]

    @F.arrow_udf(", ".join([*(f"{c} long" for c in COUNTS), "covered array<long>"]))
    def of(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        parts = [measure(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], lengths) for a, b in pieces(offsets)]
        none = np.zeros(0, np.int64)
        columns = [pa.array(np.concatenate([none, *(p.counts[c] for p in parts)]).astype(np.int64)) for c in COUNTS]
        covered = np.stack([np.concatenate([none, *(p.covered[k] for p in parts)]) for k in lengths], 1).astype(np.int64)
        ends = pa.array(np.arange(len(covered) + 1, dtype=np.int32) * len(lengths))
        return pa.StructArray.from_arrays([*columns, pa.ListArray.from_arrays(ends, pa.array(covered.ravel()))], fields=fields)

    return of(text)


def passes(
    found: str, covered_most: dict[int, float] = COVERED_MOST, lines_most: float = LINES_MOST, symbols_most: float = SYMBOLS_MOST
) -> Column:
    """Whether the text measured in the column ``found`` (by ``repetition``, with the lengths
    of ``covered_most``) keeps to all limits.  An empty text does."""
    chars = F.col(f"{found}.word_chars")
    kept = F.col(f"{found}.n_symbols") <= symbols_most * F.col(f"{found}.n_words")
    kept = kept & (F.col(f"{found}.dup_line_chars") <= lines_most * chars)
    for i, most in enumerate(covered_most.values()):
        kept = kept & (F.get(f"{found}.covered", F.lit(i)) <= most * chars)
    return kept
