"""Token ids in Arrow files of equal-length sequences.

The documents' ids form one stream in ascending id order, cut into sequences of a
fixed length.  A file holds a run of the stream: record batches with a fixed-size list
of ids and one of a mask, which is false only on the padding at a file's end.  Fixed
sizes put every sequence at a known place, so a reader maps the file into memory and
takes any sequence without parsing or copying.  An index tells each document's file
and position.
"""

from __future__ import annotations

import json
import os
import re
import sys
from collections.abc import Iterator
from hashlib import blake2b
from itertools import filterfalse, islice, pairwise

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodestar.llm.rows import pieces, utf8

KNOWN_WORDS = 1 << 19
WORDS_AT_ONCE = 256
BATCH_SEQUENCES = 256


class WordEncoder:
    """Encodes texts by a byte-level BPE tokenizer, remembering the ids of words.

    A single space before a visible character always begins a new token, so a text's
    ids are those of its space-separated words.  Texts where that could fail (a space
    beside other white space, or an added token's own string) go to the tokenizer whole.
    """

    def __init__(self, tokenizer_json: str, dtype: np.dtype) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs a task per core
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.spaced = [t for t in added if " " in t]
        self.added = re.compile("|".join(["(?!)", *map(re.escape, added)]))
        # Words that can't be encoded apart from their text.
        self.bound = re.compile("|".join([r"\A\s", r"\A\Z", *map(re.escape, added)]))
        self.begins_word = np.zeros(self.tokenizer.get_vocab_size() + len(added), bool)
        for token, number in self.tokenizer.get_vocab().items():
            self.begins_word[number] = token.startswith("\u0120")  # how the vocabulary writes a space
        self.dtype = dtype
        self.known: dict[str, bytes | None] = {}

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(x.ids, self.dtype) for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def _learn(self, words: set[str]) -> None:
        """Keep the ids of ``words``, each with a space before it; None for bound ones."""
        bound = self.bound.search
        free = [w for w in words if not bound(w)]
        self.known.update(dict.fromkeys(words))
        runs = [free[i : i + WORDS_AT_ONCE] for i in range(0, len(free), WORDS_AT_ONCE)]
        for run, ids in zip(runs, self._ids([" " + " ".join(run) for run in runs])):
            cuts = [*(np.flatnonzero(self.begins_word[ids]) * ids.itemsize).tolist(), ids.nbytes]
            data = ids.tobytes()
            self.known.update(zip(run, [data[i:j] for i, j in pairwise(cuts)], strict=True))

    def encode(self, texts: list[str]) -> list[bytes]:
        split = [t.split(" ") for t in texts]
        new = set()
        for words in split:
            new.update(islice(words, 1, None))
        new = set(filterfalse(self.known.__contains__, new))
        self._learn(new)
        look_up, tails = self.known.__getitem__, []
        for text, words in zip(texts, split):
            tail = [*map(look_up, islice(words, 1, None))]
            whole = None in tail or self.added.search(words[0]) or any(t in text for t in self.spaced)
            tails.append(None if whole else tail)
        heads = self._ids([text if tail is None else words[0] for text, words, tail in zip(texts, split, tails)])
        if len(self.known) > KNOWN_WORDS:  # frequent words come early, so these are the rare ones
            for word in new:
                del self.known[word]
        return [b"".join([head.tobytes(), *(tail or ())]) for head, tail in zip(heads, tails)]


def worker_encoder(tokenizer_json: str, dtype: np.dtype) -> WordEncoder:
    """This Python process's encoder.  Spark reuses its Python workers, but each task
    brings its own copy of this module; ``sys`` outlasts them and keeps the known words."""
    kept = vars(sys).setdefault("_token_encoders", {})
    key = (blake2b(tokenizer_json.encode()).digest(), str(dtype))
    if key not in kept:
        kept.clear()
        kept[key] = WordEncoder(tokenizer_json, dtype)
    return kept[key]


def _open(uri: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(uri) if re.match(r"\w+:", uri) else (pafs.LocalFileSystem(), uri)


class SequenceWriter:
    """Writes a stream of ids as sequences to one file, which appears once complete."""

    def __init__(self, folder: str, name: str, length: int, dtype: np.dtype) -> None:
        self.length, self.dtype, self.left = length, dtype, np.zeros(0, dtype)
        self.schema = pa.schema(
            {"ids": pa.list_(pa.from_numpy_dtype(dtype), length), "mask": pa.list_(pa.bool_(), length)}
        )
        self.fs, folder = _open(folder)
        self.fs.create_dir(folder, recursive=True)
        self.path = f"{folder}/{name}"
        self.partial = f"{folder}/_{name}.{TaskContext.get().taskAttemptId()}"
        self.sink = self.fs.open_output_stream(self.partial)
        self.file = pa.ipc.new_file(self.sink, self.schema)

    def write(self, ids: bytes) -> None:
        self.left = np.concatenate([self.left, np.frombuffer(ids, self.dtype)])
        step = self.length * BATCH_SEQUENCES
        for _ in range(len(self.left) // step):
            self._batch(self.left[:step], step)
            self.left = self.left[step:]

    def _batch(self, ids: np.ndarray, real: int) -> None:
        mask = pa.array(np.arange(len(ids)) < real)
        lists = [pa.FixedSizeListArray.from_arrays(x, self.length) for x in (pa.array(ids), mask)]
        self.file.write_batch(pa.record_batch(lists, schema=self.schema))

    def close(self) -> None:
        if len(self.left):
            self._batch(np.pad(self.left, (0, -len(self.left) % self.length)), len(self.left))
        self.file.close()
        self.sink.close()
        self.fs.move(self.partial, self.path)


class SequenceFile:
    """Reads ids from a sequence file at any position."""

    def __init__(self, uri: str) -> None:
        fs, path = _open(uri)
        local = isinstance(fs, pafs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else fs.open_input_file(path))
        self.length = self.file.schema.field("ids").type.list_size
        self.number, self.values = -1, np.zeros(0)

    def _values(self, number: int) -> np.ndarray:
        if number != self.number:
            self.number, self.values = number, self.file.get_batch(number).column("ids").flatten().to_numpy()
        return self.values

    def sequence(self, number: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence."""
        batch = self.file.get_batch(number // BATCH_SEQUENCES)
        at = number % BATCH_SEQUENCES
        return tuple(batch.column(c)[at].values.to_numpy(zero_copy_only=c == "ids") for c in ("ids", "mask"))

    def ids(self, position: int, n: int) -> np.ndarray:
        """``n`` ids from a position in the file's stream."""
        size, found = self.length * BATCH_SEQUENCES, []
        while n > 0:
            part = self._values(position // size)[position % size :][:n]
            found.append(part)
            position, n = position + len(part), n - len(part)
        return found[0] if len(found) == 1 else np.concatenate([np.zeros(0, np.uint16), *found])


def write_tokens(
    docs: DataFrame, folder: str, tokenizer_file: str, *, end_id: int, length: int = 2048,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Writes the ids of all texts, each followed by ``end_id``, to files in ``folder``.

    Returns the index: per document its id, ``file``, ``position`` (of its first id in
    that file), ``start`` (the number of ids of all documents before it) and
    ``n_tokens``.  A NULL text counts as empty and so has the end id alone; NULL ids
    come first; rows that share an id are ordered by their texts.  An empty table
    writes no file.  Ids take two bytes each, or four if the vocabulary is larger.

    A task writes one file under a name of its own and moves it in place when it is
    complete, so tasks that are run again leave the same files.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        model = f.read()
    known = json.loads(model)
    largest = max([end_id, *known["model"]["vocab"].values(), *(t["id"] for t in known["added_tokens"])])
    dtype = np.dtype("<u2" if largest < 1 << 16 else "<u4")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, out, position = worker_encoder(model, dtype), None, 0
        name = f"part-{TaskContext.get().partitionId():06d}.arrow"
        end = np.array([end_id], dtype).tobytes()
        for batch in batches:
            _, offsets = utf8(batch.column(1))
            for first, last in pieces(offsets):
                out = out or SequenceWriter(folder, name, length, dtype)
                texts = [t or "" for t in batch.column(1)[first:last].to_pylist()]
                ids = [x + end for x in encoder.encode(texts)]
                out.write(b"".join(ids))
                counts = np.array([len(x) // dtype.itemsize for x in ids], np.int64)
                positions = position + np.cumsum(counts) - counts
                position += int(counts.sum())
                columns = [batch.column(0)[first:last], pa.array([f"{folder}/{name}"] * len(ids)), positions, counts]
                yield pa.record_batch([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], names=names)
        if out:
            out.close()

    names = [id_col, "file", "position", "n_tokens"]
    ordered = docs.select(id_col, text_col).repartitionByRange(id_col, F.xxhash64(text_col)).sortWithinPartitions(id_col, text_col)
    id_type = docs.schema[id_col].dataType.simpleString()
    # Checkpointed: the files are written once, however often the index is read.
    index = ordered.mapInArrow(write, f"`{id_col}` {id_type}, file string, position long, n_tokens long").checkpoint()
    sizes = index.groupBy("file").agg(F.sum("n_tokens").alias("n"))
    before = F.sum("n").over(Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1))
    starts = sizes.select("file", F.coalesce(before, F.lit(0)).alias("file_start"))
    return index.join(F.broadcast(starts), "file").select(  # one row per file
        id_col, "file", "position", (F.col("file_start") + F.col("position")).alias("start"), "n_tokens"
    )


def read_tokens(index: DataFrame) -> DataFrame:
    """``index`` with the column ``ids``: each document's ids as read from its file, as
    little-endian unsigned 32-bit integers."""
    names = [*index.columns, "ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        uri, source = None, None
        for batch in batches:
            files, at, n = (batch.column(names.index(c)).to_pylist() for c in ("file", "position", "n_tokens"))
            sizes = np.cumsum([0, *n]) * 4
            for first, last in pieces(sizes):
                ids = []
                for i in range(first, last):
                    if files[i] != uri:
                        uri, source = files[i], SequenceFile(files[i])
                    ids.append(source.ids(at[i], n[i]).astype("<u4").tobytes())
                part = batch.slice(first, last - first)
                yield pa.record_batch([*part.columns, pa.array(ids, pa.binary())], names=names)

    return index.mapInArrow(read, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in index.schema) + ", ids binary")
