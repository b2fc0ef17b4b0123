"""Text quality by gradient-boosted trees over document statistics.

The statistics describe a text's form (its letters, symbols, lines and repetitions) and
not its language or topic.  Spark trains the trees on histograms of a bounded sample;
they are then flattened into arrays, in which numpy walks a whole batch of documents
down all trees at once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodestar.config import scratch_path
from lodestar.llm.rows import LOWER, find_words, hash_words, pieces, utf8
from lodestar.llm.samples import labelled_sample


def _bytes(*ranges: tuple[int, int]) -> np.ndarray:
    out = np.zeros(256, bool)
    for a, b in ranges:
        out[a : b + 1] = True
    return out


SPACE = _bytes((9, 13), (32, 32))
NEWLINE = _bytes((10, 10))
#: Kinds of bytes whose share in a text is a feature.
KINDS = {
    "upper": _bytes((65, 90)),
    "lower": _bytes((97, 122)),
    "digit": _bytes((48, 57)),
    "beyond_ascii": _bytes((128, 255)),
    "space": SPACE,
    "stop": _bytes((44, 44), (46, 46)),
    "loud": _bytes((33, 33), (63, 63)),
    "symbol": _bytes((35, 38), (42, 43), (47, 47), (60, 62), (64, 64), (91, 96), (123, 126)),
    "quote": _bytes((34, 34), (39, 41), (45, 45), (58, 59)),
}
FEATURES = [
    *KINDS, "log_bytes", "log_words", "word_bytes", "log_lines", "words_per_line", "distinct_words", "distinct_lines",
    "most_frequent_word", "symbol_ends", "loud_ends", "stop_ends", "upper_words", "lone_symbols",
]


def _distinct(text: np.ndarray, h: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the number of different hashes, and how often the most frequent occurs."""
    order = np.lexsort((h, text))
    t, v = text[order], h[order]
    new = np.ones(len(v), bool)
    new[1:] = (t[1:] != t[:-1]) | (v[1:] != v[:-1])
    first = np.flatnonzero(new)
    runs = np.diff(np.append(first, len(v)))
    most = np.zeros(n, np.int64)
    np.maximum.at(most, t[first], runs)
    return np.bincount(t[first], minlength=n), most


def _statistics(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """One row of ``FEATURES`` per text."""
    n, size = len(offsets) - 1, np.diff(offsets)
    some = np.maximum(size, 1)

    def per_text(hit: np.ndarray, firsts: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(hit)])[firsts])

    starts, ends, firsts = find_words(data, offsets, ~SPACE)
    line_starts, line_ends, line_firsts = find_words(data, offsets, ~NEWLINE)
    words, lines = np.diff(firsts), np.diff(line_firsts)
    word_text, line_text = np.repeat(np.arange(n), words), np.repeat(np.arange(n), lines)
    low = LOWER[data]
    distinct, most = _distinct(word_text, hash_words(low, starts, ends), n)
    # Lines are told apart by the sum of their words' positions and hashes.
    line_hash = hash_words(low, line_starts, line_ends)
    distinct_lines, _ = _distinct(line_text, line_hash, n)
    some_words, some_lines = np.maximum(words, 1), np.maximum(lines, 1)
    head, tail = data[starts], data[ends - 1] if len(ends) else data[:0]
    symbol = KINDS["symbol"]
    columns = [per_text(kind[data], offsets) / some for kind in KINDS.values()]
    columns += [np.log1p(size), np.log1p(words), per_text(~SPACE[data], offsets) / some_words, np.log1p(lines)]
    columns += [np.log1p(words / some_lines), distinct / some_words, distinct_lines / some_lines, most / some_words]
    columns += [per_text(kind[tail], firsts) / some_words for kind in (symbol, KINDS["loud"], KINDS["stop"])]
    second = data[np.minimum(starts + 1, len(data) - 1)] if len(data) else data
    shout = KINDS["upper"][head] & KINDS["upper"][second] & (ends - starts > 1)
    columns += [per_text(shout, firsts) / some_words, per_text(symbol[head] & (ends - starts == 1), firsts) / some_words]
    return np.stack(columns, 1).astype(np.float64)


def _batches(texts: pa.Array) -> np.ndarray:
    data, offsets = utf8(texts)
    parts = [_statistics(data[offsets[a] : offsets[b]], offsets[a : b + 1] - offsets[a]) for a, b in pieces(offsets)]
    return np.concatenate([np.zeros((0, len(FEATURES))), *parts])


def statistics(text: str | Column) -> Column:
    """The values of ``FEATURES`` for a text; NULL counts as empty."""

    @F.arrow_udf("array<double>")
    def of(texts: pa.Array) -> pa.Array:
        values = _batches(texts)
        ends = np.arange(len(values) + 1, dtype=np.int32) * len(FEATURES)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(values.ravel()))

    return of(text)


@dataclass
class Trees:
    """Boosted trees as arrays.  Node i sends a row on to ``left[i]`` if the row's
    ``feature[i]`` is at most ``threshold[i]``, else to ``right[i]``; a leaf sends it to
    itself.  ``value`` has the leaves' weighted votes, ``roots`` the trees' first nodes."""

    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    roots: np.ndarray
    depth: int

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of label 1 for each row of features."""
        at = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        row = np.arange(len(rows))[:, None]
        for _ in range(self.depth):
            at = np.where(rows[row, self.feature[at]] <= self.threshold[at], self.left[at], self.right[at])
        return 1 / (1 + np.exp(-2 * self.value[at].sum(1)))


def _flatten(nodes: list, weights: dict[int, float], depth: int) -> Trees:
    """From the rows in which Spark saves an ensemble's nodes."""
    place = {(n.treeID, n.nodeData.id): i for i, n in enumerate(nodes)}
    inner = [n.nodeData.leftChild >= 0 for n in nodes]
    child = lambda side: np.array([place[n.treeID, n.nodeData[side]] if x else i for i, (n, x) in enumerate(zip(nodes, inner))])
    return Trees(
        np.array([max(0, n.nodeData.split.featureIndex) for n in nodes]),
        np.array([n.nodeData.split.leftCategoriesOrThreshold[0] if x else 0.0 for n, x in zip(nodes, inner)]),
        child("leftChild"),
        child("rightChild"),
        np.array([n.nodeData.prediction * weights[n.treeID] for n in nodes]),
        np.array([place[t, 0] for t in sorted(weights)]),
        depth,
    )


def train(
    docs: DataFrame, labels: DataFrame, label: str = "quality", *, max_rows: int = 20_000, trees: int = 12, depth: int = 3,
    id_col: str = "doc_id", text_col: str = "text",
) -> Trees:
    """Learns to tell documents labelled 1 from those labelled 0.

    At most ``max_rows`` labelled documents are used.  If they don't have both labels,
    the result scores every text alike: 1 or 0 by the only label, or a half without any.
    """
    spark = docs.sparkSession
    rows = labelled_sample(docs, labels, label, array_to_vector(statistics(text_col)), max_rows, id_col=id_col).checkpoint()
    seen = {r.label for r in rows.select("label").distinct().collect()}
    if len(seen) < 2:
        vote = {frozenset({0.0}): -20.0, frozenset({1.0}): 20.0}.get(frozenset(seen), 0.0)
        leaf = np.zeros(1, np.int64)
        return Trees(leaf, np.zeros(1), leaf, leaf, np.array([vote]), leaf, 0)
    folder = scratch_path(spark, "quality-model")
    rows = rows.coalesce(2)  # a bounded sample
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.4, minInstancesPerNode=5, seed=1).fit(rows)
    model.save(folder)
    return _flatten(spark.read.parquet(f"{folder}/data").collect(), dict(enumerate(model.treeWeights)), depth)


def score(trees: Trees) -> Callable[[str | Column], Column]:
    """A column function: the probability that a text has label 1."""

    @F.arrow_udf("double")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(trees.score(_batches(texts)), pa.float64())

    return of
