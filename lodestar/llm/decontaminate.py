"""Benchmark passages in training documents, found by winnowing.

A document is contaminated where it has ``span`` consecutive words of a benchmark item.
Both sides are cut into grams of a few words; of every run of neighbouring grams only
the one with the smallest hash is kept.  Equal spans of ``span`` words cover equal runs
of grams and so keep an equal gram: no shared span is missed, though most grams are
never shuffled.  Kept grams are joined, and each hit is extended word by word to both
sides; it counts if the common run reaches ``span`` words.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import ID_KEY, LOWER, MIX, TEXT_KEY, find_words, hash_words, join_rows, mix, pieces, utf8, with_row_key

GRAM_WORDS = 5
FILTER_BITS = 26

#: A word is a run of ASCII digits, letters and any characters beyond ASCII.
WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True

GRAM = pa.struct({"gram": pa.int64(), "whole": pa.int32(), "at": pa.int32(), "pos": pa.int64(), "words": pa.list_(pa.string())})
TEXT = pa.struct({"n_words": pa.int64(), "grams": pa.list_(GRAM)})
TEXT_TYPE = "struct<n_words:long,grams:array<struct<gram:long,whole:int,at:int,pos:long,words:array<string>>>>"


def _gram_hashes(h: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Of each ``size`` consecutive word hashes."""
    out = np.full(max(0, len(h) - size + 1), seed, np.uint64)
    for i in range(size):
        out = mix(out * MIX ^ h[i : i + len(out)])
    return out


def _winnow(grams: np.ndarray, firsts: np.ndarray, size: int, window: int) -> np.ndarray:
    """Positions of the smallest (of equals the last) of each ``window`` neighbouring
    grams within one text."""
    n = max(0, len(grams) - window + 1)
    best, at = grams[:n].copy(), np.arange(n)
    for i in range(1, window):
        other = grams[i : i + n]
        less = np.flatnonzero(other <= best)
        best[less] = other[less]
        at[less] = less + i
    text_end = np.repeat(firsts[1:], np.diff(firsts))[:n]
    return np.unique(at[np.arange(n) + window + size - 1 <= text_end])


class Grams:
    """Finds the grams by which texts are compared.

    A text's grams are its winnowed ones (``whole`` is 0), each with the words that a
    common run of ``span`` words could reach.  A benchmark item of fewer words is a gram
    of its own (``whole`` is its number of words); documents are searched for these at
    every position, for each size in ``short``.  Of documents, only grams whose hash is
    in the bit map ``wanted`` are kept.
    """

    def __init__(self, span: int, short: list[int] | None = None, wanted: np.ndarray | None = None) -> None:
        self.span, self.short, self.wanted = span, short, wanted

    def _picked(self, h: np.ndarray, firsts: np.ndarray) -> list[tuple[int, int, int]]:
        """(word position, gram hash, whole), by position."""
        reach, found = self.span - GRAM_WORDS, []
        hashes = _gram_hashes(h, GRAM_WORDS, 0)
        found.append((0, hashes, _winnow(hashes, firsts, GRAM_WORDS, reach + 1)))
        counts = np.diff(firsts)
        for size in range(1, self.span) if self.short is None else self.short:
            hashes = _gram_hashes(h, size, size)
            if self.short is None:
                at = firsts[:-1][counts == size]
            else:
                at = np.flatnonzero(np.arange(len(hashes)) + size <= np.repeat(firsts[1:], counts)[: len(hashes)])
            found.append((size, hashes, at))
        out = []
        for whole, hashes, at in found:
            if self.wanted is not None:
                bit = hashes[at] >> np.uint64(64 - FILTER_BITS)
                has = self.wanted[(bit >> np.uint64(3)).astype(np.int64)] >> (bit & np.uint64(7)).astype(np.uint8)
                at = at[has & 1 == 1]
            out += zip(at.tolist(), hashes[at].view(np.int64).tolist(), [whole] * len(at))
        return sorted(out)

    def find(self, texts: pa.Array) -> pa.Array:
        out: list[dict] = []
        data, offsets = utf8(texts)
        for a, b in pieces(offsets):
            part = LOWER[data[offsets[a] : offsets[b]]]
            starts, ends, firsts = find_words(part, offsets[a : b + 1] - offsets[a], WORD)
            rows = [{"n_words": n, "grams": []} for n in np.diff(firsts).tolist()]
            for p, gram, whole in self._picked(hash_words(part, starts, ends), firsts):
                text = int(np.searchsorted(firsts, p, "right")) - 1
                reach = 0 if whole else self.span - GRAM_WORDS
                first = max(int(firsts[text]), p - reach)
                last = min(int(firsts[text + 1]), p + (whole or GRAM_WORDS) + reach)
                words = [part[starts[i] : ends[i]].tobytes().decode() for i in range(first, last)]
                pos = p - int(firsts[text])
                rows[text]["grams"].append({"gram": gram, "whole": whole, "at": p - first, "pos": pos, "words": words})
            out += rows
        return pa.array(out, TEXT)


def _common_run(span: int) -> Callable[..., Column]:
    """A column function: the words (first, end) of a document that a hit covers when it
    is extended to both sides, or NULL if they are too few."""

    @F.arrow_udf("struct<first:long,end:long>")
    def of(pos: pa.Array, whole: pa.Array, at: pa.Array, words: pa.Array, item_at: pa.Array, item_words: pa.Array) -> pa.Array:
        out = []
        for p, size, i, a, j, b in zip(*(x.to_pylist() for x in (pos, whole, at, words, item_at, item_words))):
            first = end = 0
            need = size or span
            while end < min(len(a) - i, len(b) - j) and a[i + end] == b[j + end]:
                end += 1
            while first < min(i, j) and a[i - first - 1] == b[j - first - 1]:
                first += 1
            out.append({"first": p - first, "end": p + end} if first + end >= need else None)
        return pa.array(out, pa.struct({"first": pa.int64(), "end": pa.int64()}))

    return of


def _bit_map(items: DataFrame) -> np.ndarray:
    """Which values the leading ``FILTER_BITS`` bits of the items' gram hashes take: at
    most 2**20 rows of 64 bits, however many items there are."""
    bit = F.shiftrightunsigned("gram", 64 - FILTER_BITS)
    rows = items.groupBy(F.shiftrightunsigned(bit, 6).alias("at")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(gram, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")
    )
    found, out = rows.toArrow(), np.zeros(1 << (FILTER_BITS - 6), np.int64)
    out[found["at"].to_numpy()] = found["bits"].to_numpy()
    return out.view(np.uint8)


def contamination(
    docs: DataFrame, benchmark: DataFrame, *, span: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """Per row of ``docs`` the words that benchmark passages cover.

    A passage is ``span`` consecutive words of an item, or all words of a shorter item.
    Words are runs of ASCII letters (in lower case), digits and non-ASCII characters.
    Returns the id, ``n_words``, ``n_hit`` (words inside any passage) and ``item_ids``
    (the ids, as sorted strings, of the items whose passages occur).  NULL and empty
    texts have no words.  Items with a NULL id cover words but are not listed.  Rows
    that repeat an id are judged by their own texts.
    """
    return _found(docs, benchmark, span, id_col, text_col, item_id_col, item_text_col).select(
        F.col(ID_KEY).alias(id_col), "n_words", "n_hit", "item_ids"
    )


def _found(
    docs: DataFrame, benchmark: DataFrame, span: int, id_col: str, text_col: str, item_id_col: str, item_text_col: str
) -> DataFrame:
    if span < GRAM_WORDS:
        raise ValueError(f"span must be at least {GRAM_WORDS} words, not {span}")
    item_grams = F.arrow_udf(Grams(span).find, TEXT_TYPE)
    items = benchmark.select(
        F.col(item_id_col).cast("string").alias("item_id"), F.explode(item_grams(item_text_col).getField("grams")).alias("g")
    )
    items = items.select("item_id", "g.gram", "g.whole", F.col("g.at").alias("item_at"), F.col("g.words").alias("item_words"))
    items = items.distinct().checkpoint()
    short = [r.whole for r in items.select("whole").where("whole > 0").distinct().collect()]  # below span
    doc_grams = F.arrow_udf(Grams(span, sorted(short), _bit_map(items)).find, TEXT_TYPE)
    rows = with_row_key(docs, id_col, text_col).select(ID_KEY, TEXT_KEY, doc_grams(text_col).alias("t"))
    rows = rows.select(ID_KEY, TEXT_KEY, "t.n_words", "t.grams").checkpoint()

    hits = rows.select(ID_KEY, TEXT_KEY, F.explode("grams").alias("g")).select(ID_KEY, TEXT_KEY, "g.*")
    run = _common_run(span)("pos", "whole", "at", "words", "item_at", "item_words")
    hits = hits.join(items, ["gram", "whole"]).select(ID_KEY, TEXT_KEY, "item_id", run.alias("run")).where("run is not null")
    hits = hits.distinct().checkpoint()
    runs = hits.select(ID_KEY, TEXT_KEY, "run").distinct()
    covered = runs.select(ID_KEY, TEXT_KEY, F.explode(F.sequence("run.first", F.col("run.end") - 1)).alias("word")).distinct()
    counts = covered.groupBy(ID_KEY, TEXT_KEY).agg(F.count("*").alias("n_hit"))
    listed = hits.groupBy(ID_KEY, TEXT_KEY).agg(F.array_sort(F.collect_set("item_id")).alias("item_ids"))
    out = join_rows(join_rows(rows.drop("grams"), counts, "left"), listed, "left")
    return out.withColumns(
        {"n_hit": F.coalesce("n_hit", F.lit(0)), "item_ids": F.coalesce("item_ids", F.array().cast("array<string>"))}
    )


def without_benchmark(
    docs: DataFrame, benchmark: DataFrame, *, span: int = 10,
    id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the rows that hold a benchmark passage."""
    hit = _found(docs, benchmark, span, id_col, text_col, item_id_col, item_text_col).where("n_hit > 0")
    return join_rows(with_row_key(docs, id_col, text_col), hit.select(ID_KEY, TEXT_KEY), "left_anti").select(*docs.columns)
