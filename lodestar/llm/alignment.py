"""Which tokens of one tokenizer stand for which tokens of another.

Both tokenizers cut the same bytes, so the places where both end a token cut a text into
groups, and the tokens of a group correspond.  Texts are handled by the batch as Arrow
columns: the lists of ids are flattened, running sums of token lengths give each token's
end within its document, a hash join of both sides' (document, end) keys finds the common
ends, which delimit the groups.  How many documents link a pair is counted per batch;
Spark adds the counts up.
"""

from __future__ import annotations

import os
import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import pieces, utf8

KNOWN_WORDS = 1 << 19
#: So many texts are encoded at a time: the tokenizers return far more about a text than its ids.
TEXTS_AT_ONCE = 1 << 10
#: Groups of more tokens have repeated ids counted before they are linked.
LONG_GROUP = 64
#: Where words can't be encoded one by one: beside other white space, and at a text's edges.
TOGETHER = re.compile(r"^ | \s|\s $| $")


class ByteLevel:
    """A byte-level BPE tokenizer of the ``tokenizers`` library, which reads the strings of
    special tokens as plain text."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.tokenizer.encode_special_tokens = True
        # The visible stand-ins for bytes: printable Latin-1 for itself, other bytes from U+0100 on.
        own = [*range(33, 127), *range(161, 173), *range(174, 256)]
        signs = {chr(b): b for b in own} | {chr(256 + i): b for i, b in enumerate(sorted({*range(256)} - {*own}))}
        vocabulary = self.tokenizer.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(signs[c] for c in token) if set(token) <= signs.keys() else token.encode()

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        return [e.ids for e in self.tokenizer.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)]


class Pieces:
    """A SentencePiece model that puts a space before each text."""

    def __init__(self, path: str) -> None:
        from sentencepiece import SentencePieceProcessor

        self.model = SentencePieceProcessor(model_file=path)
        self.bytes = []
        for i in range(self.model.get_piece_size()):
            piece = self.model.id_to_piece(i)
            self.bytes.append(bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode())

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of each text with a space before it."""
        return self.model.encode(texts, num_threads=1)


class BothIds:
    """Encodes texts by both tokenizers, remembering the ids of words.

    A single space before a visible character begins a new token in either, so most texts'
    ids are those of their space-separated words.  Other texts are encoded whole.
    """

    def __init__(self, byte_level_file: str, pieces_file: str) -> None:
        self.tokenizers = ByteLevel(byte_level_file), Pieces(pieces_file)
        self.sizes = [np.array([len(b) for b in t.bytes], np.int64) for t in self.tokenizers]
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.changed: set[str] = set()

    def _ids(self, texts: list[str]) -> list[tuple[bytes, bytes]]:
        """Both tokenizers' ids, or none for a text that either changes."""
        ids = []
        for first in range(0, len(texts), TEXTS_AT_ONCE):
            run = texts[first : first + TEXTS_AT_ONCE]
            for text, *both in zip(run, *(t.encode(run) for t in self.tokenizers)):
                spelled = [b"".join(map(t.bytes.__getitem__, x)) for t, x in zip(self.tokenizers, both)]
                same = spelled[0] == spelled[1] == b" " + text.encode()
                ids.append(tuple(np.array(x if same else [], np.int32).tobytes() for x in both))
        return ids

    def encode(self, texts: list[str]) -> tuple[list[np.ndarray], list[np.ndarray]]:
        """Per tokenizer the ids of each text."""
        words = [None if not t or TOGETHER.search(t) else t.split(" ") for t in texts]
        new = [w for w in {w for ws in words for w in ws or ()} if w not in self.known]
        found = self._ids(new)
        self.known.update(zip(new, found))
        self.changed.update(w for w, (ids, _) in zip(new, found) if not ids)
        whole = iter(self._ids([t for t, ws in zip(texts, words) if t and ws is None]))
        sides = [], []
        for text, ws in zip(texts, words):
            if not text or ws and not self.changed.isdisjoint(ws):
                ids = b"", b""
            elif ws:
                parts = [self.known[w] for w in ws]
                ids = b"".join([a for a, _ in parts]), b"".join([b for _, b in parts])
            else:
                ids = next(whole)
            for side, x in zip(sides, ids):
                side.append(np.frombuffer(x, np.int32))
        if len(self.known) > KNOWN_WORDS:  # frequent words come early, so these are the rare ones
            for word in new:
                del self.known[word]
            self.changed.difference_update(new)
        return sides


def worker_ids(*files: str) -> BothIds:
    """This Python process's tokenizers.  ``sys`` outlasts the tasks that share a worker."""
    kept = vars(sys).setdefault("_aligned_tokenizers", {})
    if files not in kept:
        kept.clear()
        kept[files] = BothIds(*files)
    return kept[files]


def _offsets(lengths: np.ndarray) -> pa.Array:
    return pa.array(np.concatenate([[0], np.cumsum(lengths)]), pa.int32())


def _tokens(lists: pa.ListArray, lengths: np.ndarray) -> pa.Table:
    """The ids of all documents in one column, with ``end``: the document's number and the
    byte where the token ends in it, as one key."""
    ids, doc = pc.list_flatten(lists), pc.list_parent_indices(lists).to_numpy().astype(np.int64)
    total = np.concatenate([[0], pc.cumulative_sum(pa.array(lengths[ids.to_numpy()])).to_numpy()])
    end = total[1:] - total[lists.offsets.to_numpy()][doc]
    return pa.table({"id": ids, "end": (doc << 40) + end})


def _by_group(tokens: pa.Table, ends: np.ndarray) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Each group's ids as text; and the ids in the order of their groups, how often each
    stands there, and the number of ids in each group."""
    group = np.searchsorted(ends, tokens["end"].to_numpy())
    ids, sizes = tokens["id"].combine_chunks(), np.bincount(group, minlength=len(ends))
    text = pc.binary_join(pa.ListArray.from_arrays(_offsets(sizes), pc.cast(ids, pa.string())), ",")
    if not len(sizes) or sizes.max() <= LONG_GROUP:
        return text, ids.to_numpy(), np.ones(len(ids), np.int64), sizes
    once = pa.table({"group": group, "id": ids}).group_by(["group", "id"], use_threads=False).aggregate([([], "count_all")]).sort_by("group")
    return text, once["id"].to_numpy(), once["count_all"].to_numpy(), np.bincount(once["group"].to_numpy(), minlength=len(ends))


def align(a: pa.ListArray, b: pa.ListArray, a_lengths: np.ndarray, b_lengths: np.ndarray) -> pa.Table:
    """Aligns documents given as lists of ids, of which both tokenizers cut the same bytes.
    The lengths are those of each id's token, in bytes.

    Per document ``n_groups``, ``groups`` (as 'a1,a2|b1;a3|b2,b3'), and ``pairs``: each
    linked pair of ids (as ``a << 32 | b``) with the ``times`` that its tokens share a group.
    """
    left, right = _tokens(a, a_lengths), _tokens(b, b_lengths)
    common = left.select(["end"]).join(right.select(["end"]), "end", join_type="inner", use_threads=False)
    ends = np.sort(common["end"].to_numpy())
    (a_text, a_ids, a_times, a_sizes), (b_text, b_ids, b_times, b_sizes) = _by_group(left, ends), _by_group(right, ends)
    doc = ends >> 40
    n_groups = np.bincount(doc, minlength=len(a))
    groups = pc.binary_join(pa.ListArray.from_arrays(_offsets(n_groups), pc.binary_join_element_wise(a_text, b_text, "|")), ";")

    # Each group links all ids of one side to all of the other.
    n_links = a_sizes * b_sizes
    group = np.repeat(np.arange(len(ends)), n_links)
    nth = np.arange(len(group)) - (np.cumsum(n_links) - n_links)[group]
    x = (np.cumsum(a_sizes) - a_sizes)[group] + nth // b_sizes[group]
    y = (np.cumsum(b_sizes) - b_sizes)[group] + nth % b_sizes[group]
    links = pa.table({"doc": doc[group], "pair": (a_ids[x].astype(np.int64) << 32) + b_ids[y], "times": a_times[x] * b_times[y]})
    links = links.group_by(["doc", "pair"], use_threads=False).aggregate([("times", "sum")]).sort_by("doc")
    starts = _offsets(np.bincount(links["doc"].to_numpy(), minlength=len(a)))
    entries = pa.StructArray.from_arrays([links["pair"].combine_chunks(), links["times_sum"].combine_chunks()], ["pair", "times"])
    return pa.table({"n_groups": n_groups, "groups": groups, "pairs": pa.ListArray.from_arrays(starts, entries)})


def alignments(
    docs: DataFrame, byte_level_file: str, pieces_file: str, *, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Aligns the tokens of each text under a byte-level and a SentencePiece tokenizer.

    Returns per row its id, ``row`` (a number of its own), ``n_a`` and ``n_b`` (tokens) and
    the columns of ``align``.  Both tokenizers see the text with a space before it.  NULL
    and empty texts, and those that a tokenizer changes (so that its tokens don't spell
    them), have no tokens, groups or pairs.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, row = worker_ids(byte_level_file, pieces_file), TaskContext.get().partitionId() << 33
        for batch in batches:
            _, offsets = utf8(batch.column(1))
            for first, last in pieces(offsets, 1 << 20):
                texts = [t or "" for t in batch.column(1)[first:last].to_pylist()]
                none = np.zeros(0, np.int32)
                sides = [pa.ListArray.from_arrays(_offsets([len(x) for x in side]), np.concatenate([none, *side])) for side in encoder.encode(texts)]
                found = align(*sides, *encoder.sizes)
                counts = [pc.cast(pc.list_value_length(side), pa.int64()) for side in sides]
                rows = pa.array(np.arange(row, row := row + len(texts)))
                columns = [batch.column(0)[first:last], rows, *counts, *(c.combine_chunks() for c in found.columns)]
                yield pa.record_batch(columns, names=[id_col, "row", "n_a", "n_b", *found.column_names])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        run, f"`{id_col}` {kind}, row long, n_a long, n_b long, n_groups long, groups string, pairs array<struct<pair:long,times:long>>"
    )


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Per linked ``pair`` the number ``n`` of documents that hold it, and whether none of the
    pairs with the same first id is in more (``best``; several are if they tie)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            pairs = pa.table({"pair": pc.list_flatten(batch.column(0))})
            yield from pairs.group_by("pair", use_threads=False).aggregate([([], "count_all")]).to_batches()

    counts = aligned.select("pairs.pair").mapInArrow(count, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    first = F.shiftright("pair", 32)
    most = counts.groupBy(first.alias("first")).agg(F.max("n").alias("most"))
    return counts.join(most, first == F.col("first")).select("pair", "n", (F.col("n") == F.col("most")).alias("best"))


def link_statistics(aligned: DataFrame) -> DataFrame:
    """Per ``row`` with links: ``n_links``, ``n_best`` (links of pairs that are the best for
    their first id) and ``count_sum`` (the links' counts of documents, added up).

    ``aligned`` is read twice, so it should be a stored table.
    """
    links = aligned.select("row", F.explode("pairs").alias("p")).select("row", "p.*").join(pair_counts(aligned), "pair")
    return links.groupBy("row").agg(
        F.sum("times").alias("n_links"),
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("n")).alias("count_sum"),
    )
