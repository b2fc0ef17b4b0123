"""Toxic documents by a factorization machine over hashed terms.

A document is the set of its terms: words in lower case and their beginnings, each as a
64-bit hash.  The terms that best tell toxic from other documents in a bounded sample
become features.  The machine gives each a weight and a short vector; the product of two
terms' vectors is the weight of their meeting in one document, so an insult can count
for more beside the mention of a group than either does alone.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import FMClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import LOWER, find_words, hash_words, mix, pieces, utf8
from lodestar.llm.samples import labelled_sample

WORD = np.zeros(256, bool)
WORD[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = True
#: Lengths in bytes of the beginnings that are terms.  Inflected and compounded forms
#: of a word share these.
BEGINNINGS = (4, 5, 6, 7)
LOOKUP_BITS = 22


def _terms(data: np.ndarray, offsets: np.ndarray, wanted: Terms | None) -> tuple[np.ndarray, np.ndarray]:
    """(text, term) without repeats, in order; terms are hashes, or numbers in ``wanted``."""
    low = LOWER[data]
    starts, ends, firsts = find_words(low, offsets, WORD)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(firsts))
    texts, terms = [], []
    for length in (0, *BEGINNINGS):
        long = np.flatnonzero(ends - starts >= length)
        stops = starts[long] + length if length else ends[long]
        h = mix(hash_words(low, starts[long], stops) + np.uint64(length)).view(np.int64)
        t = text[long]
        if wanted is not None:
            t, h = wanted.find(t, h)
        texts.append(t)
        terms.append(h)
    t, h = np.concatenate(texts), np.concatenate(terms)
    order = np.lexsort((h, t))
    t, h = t[order], h[order]
    new = np.ones(len(t), bool)
    new[1:] = (t[1:] != t[:-1]) | (h[1:] != h[:-1])
    return t[new], h[new]


class Terms:
    """The terms that are features, by hash; a bit map rules out most others at once."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = np.sort(hashes)
        self.maybe = np.zeros(1 << LOOKUP_BITS, bool)
        self.maybe[self.hashes & ((1 << LOOKUP_BITS) - 1)] = True

    def find(self, text: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.flatnonzero(self.maybe[h & ((1 << LOOKUP_BITS) - 1)])
        number = np.minimum(np.searchsorted(self.hashes, h[at]), len(self.hashes) - 1)
        known = self.hashes[number] == h[at]
        return text[at[known]], number[known]


def terms(text: str | Column, wanted: Terms | None = None) -> Column:
    """The sorted set of a text's terms; with ``wanted`` only these, as numbers."""

    @F.arrow_udf("array<long>")
    def of(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        counts, values = [np.zeros(1, np.int64)], [np.zeros(0, np.int64)]
        for a, b in pieces(offsets):
            t, h = _terms(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a], wanted)
            counts.append(np.bincount(t, minlength=b - a))
            values.append(h)
        ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))

    return of(text)


@dataclass
class Machine:
    """A trained factorization machine over ``terms``."""

    terms: Terms | None
    intercept: float
    weights: np.ndarray
    factors: np.ndarray

    def score(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each text."""
        n = len(offsets) - 1
        raw = np.full(n, self.intercept)
        if self.terms is not None:
            t, f = _terms(data, offsets, self.terms)
            raw += np.bincount(t, self.weights[f], n)
            for v in self.factors.T:  # all pairs' products, by the square of the sum
                raw += (np.bincount(t, v[f], n) ** 2 - np.bincount(t, v[f] ** 2, n)) / 2
        return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train(
    docs: DataFrame, labels: DataFrame, label: str = "toxic", *, max_rows: int = 10_000, max_terms: int = 512, factors: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> Machine:
    """Learns to tell documents labelled 1 from those labelled 0.

    At most ``max_rows`` labelled documents are used, and the ``max_terms`` terms of
    largest chi-squared value.  If the documents don't have both labels, the result
    scores every text alike: 1 or 0 by the only label, or 0 without any.
    """
    rows = labelled_sample(docs, labels, label, terms(text_col), max_rows, id_col=id_col).checkpoint()
    n, ones = rows.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if ones in (0, n):
        return Machine(None, 20.0 if ones else -20.0, np.zeros(0), np.zeros((0, 0)))
    counts = rows.select("label", F.explode("features").alias("term")).groupBy("term").agg(F.count("*").alias("has"), F.sum("label").alias("hit"))
    has, hit = F.col("has"), F.col("hit")
    chi2 = n * (hit * n - has * ones) ** 2 / (has * (n - has + 0.5) * ones * (n - ones))
    best = counts.where("has > 1").orderBy(chi2.desc(), "term").limit(max_terms).select("term").toArrow()["term"].to_numpy()
    if not len(best):
        return Machine(None, float(np.log(ones / (n - ones))), np.zeros(0), np.zeros((0, 0)))
    wanted, size = Terms(best), len(best)

    @F.udf(VectorUDT())
    def vector(h: list[int]) -> Vectors:
        _, number = wanted.find(np.zeros(len(h), np.int64), np.array(h, np.int64))
        return Vectors.sparse(size, sorted(number.tolist()), np.ones(len(number)))

    sample = rows.select("label", vector("features").alias("features")).coalesce(2).cache()  # a bounded sample
    model = FMClassifier(factorSize=factors, maxIter=60, stepSize=0.03, regParam=0.01, initStd=0.01, seed=1).fit(sample)
    sample.unpersist()
    return Machine(wanted, model.intercept, model.linear.toArray(), model.factors.toArray())


def score(machine: Machine) -> Callable[[str | Column], Column]:
    """A column function: the probability that a text has label 1; NULL counts as empty."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        data, offsets = utf8(texts)
        parts = [machine.score(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets)]
        return pa.array(np.concatenate([np.zeros(0), *parts]), pa.float64())

    return of
