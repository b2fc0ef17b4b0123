"""Token files, mixes and shards on small made-up tables."""

from __future__ import annotations

import itertools
import os
import random
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodestar.config import scratch_path
from lodestar.llm import mixing, sharding, token_files

DOCS = "doc_id long, text string, source string, lang string, size string, shard int"  # some clash with results


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(5)
    rows = []
    for i in range(300):
        text = " ".join(rng.choices(["alpha", "beta", "Gamma.", "été"], k=rng.choice([1, 5, 40, 400])))
        source = rng.choice(["a", "a", "a", "a", "b", "c", None])
        rows.append((i, text, source, rng.choice(["en", None]), "x", 99))
    rows += [(300, None, "b", "en", "x", 1), (301, "", "c", None, None, None), rows[5], (None, "no id", "a", "en", "x", 1)]
    rows += [(400 + i, rows[7][1], "c", "en", "x", 1) for i in range(40)]  # copies
    return spark.createDataFrame(rows, DOCS)


def test_words_encode_like_their_texts():
    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    with open(path, encoding="utf-8") as f:
        encoder = token_files.WordEncoder(f.read(), np.dtype("<u2"))
    special = next(iter(encoder.tokenizer.get_added_tokens_decoder().values())).content
    parts = ["", " ", "  ", "a", "word", "\n", "\t", "é", "語", "\u3000", "\x00", "\x1c", "'s", "12", special]
    texts = ["".join(p) for n in (1, 2, 3) for p in itertools.product(parts, repeat=n)]
    want = [np.array(encoder.tokenizer.encode(t, add_special_tokens=False).ids, "<u2").tobytes() for t in texts]
    assert encoder.encode(texts) == want
    assert [encoder.encode([t])[0] for t in texts] == want


def test_token_files_round_trip(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    rng = random.Random(6)
    parts = ["word", "Don't", " ", "  ", "\n", "\t", " ", "\x1c", "été", "日本語", "42", "<|endoftext|>", "#", "!!"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(300)] + [None, "", " ", "\n ", "long " * 9000]
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    rng.shuffle(rows)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    index = token_files.write_tokens(docs, scratch_path(spark, "tokens"), path, end_id=2, length=64)
    got = {r.doc_id: (r.start, np.frombuffer(r.ids, "<u4").tolist()) for r in token_files.read_tokens(index).collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for doc_id, text in sorted(rows, key=lambda r: r[0]):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        assert got[doc_id] == (start, ids)
        start += len(ids)
    first = index.orderBy("start").first()
    ids, mask = token_files.SequenceFile(first.file).sequence(0)
    assert len(ids) == len(mask) == 64
    empty = token_files.write_tokens(docs.limit(0), scratch_path(spark, uuid.uuid4().hex), path, end_id=2)
    assert token_files.read_tokens(empty).isEmpty()


def test_targets_share_by_weight_up_to_their_limit(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), (None, 5000), ("empty", 0)], "source string, source_size long")
    weights = spark.createDataFrame([("a", 3.0), ("b", 1.0), (None, 2.0), ("empty", 1.0)], "source string, weight double")
    got = {r.source: round(r.target) for r in mixing.source_targets(sizes, weights, 1.0, 2.0).collect()}
    # "a" and "b" are full at twice their size; the rest of 6100 words is left to NULL.
    assert got == {"a": 200, "b": 1967, None: 3933, "empty": 0}


def test_mix_meets_targets_and_is_repeatable(spark, docs):
    weights = spark.createDataFrame([("a", 1.0), ("b", 3.0), ("c", 2.0), (None, 1.0)], "source string, weight double")
    mix = mixing.mix_shares(docs, weights, amount=1.5, block_words=8)
    rows = mix.collect()
    assert len(rows) == docs.count() and all(0 <= r.taken <= 2 * r["size"] for r in rows)
    for (size, target), group in itertools.groupby(sorted(rows, key=lambda r: (r.source_size, r.target)), key=lambda r: (r.source_size, r.target)):
        assert sum(r.taken for r in group) == pytest.approx(target, abs=40), size  # copies share alike, rounded down
    again = mixing.mix_shares(docs.repartition(7), weights, amount=1.5, block_words=8)
    assert sorted(map(str, again.collect())) == sorted(map(str, rows))
    out = mixing.mixed_documents(docs, weights, amount=1.5, block_words=8)
    assert out.columns == docs.columns and out.where("text is null or text = ''").isEmpty()
    assert mixing.mix_shares(docs.limit(0), weights).isEmpty()


def test_mix_loses_no_small_source(spark):
    rows = [(i, "word " * 50, "large") for i in range(400)] + [(900, "one", "1"), (901, "word " * 60, "60"), (902, "word " * 120, "120")]
    small = spark.createDataFrame(rows, "doc_id long, text string, source string")
    even = small.select("source").distinct().withColumn("weight", F.lit(1.0))
    for seed in range(3):
        got = mixing.mix_shares(small, even, amount=1.0, seed=seed).groupBy("target").agg(F.sum("taken").alias("taken")).collect()
        assert {round(r.target): r.taken for r in got} == {2: 2, 120: 120, 240: 240, 19819: 19819}
    # A large weight elsewhere leaves less than half of the only document, which is kept.
    uneven = even.withColumn("weight", F.when(F.col("source") == "large", 1000.0).otherwise(1.0))
    kept = mixing.mixed_documents(small, uneven, amount=0.5).select("source").distinct().collect()
    assert {r.source for r in kept} == {"large", "1", "60", "120"}
    few = mixing.mix_shares(small.where("doc_id = 900"), even, amount=1.0).first()
    assert few.taken == 1 and few.first_slot == 0


def test_hilbert_curve_moves_one_step_at_a_time(spark):
    for n, bits in ((2, 3), (3, 2)):
        points = list(itertools.product(range(1 << bits), repeat=n))
        df = spark.createDataFrame(points, [f"x{i}" for i in range(n)])
        placed = df.select(sharding.hilbert_index([F.col(c) for c in df.columns], bits).alias("at"), F.array(*df.columns).alias("p"))
        curve = [r.p for r in sorted(placed.collect())]
        assert sorted(r.at for r in placed.collect()) == list(range(len(points)))
        assert all(sum(abs(a - b) for a, b in zip(p, q)) == 1 for p, q in zip(curve, curve[1:]))


def test_shards_are_even_and_keep_equal_texts_together(spark, docs):
    out = sharding.hilbert_shards(docs, 4)
    assert out.columns == ["doc_id", "text", "source", "lang", "size", "shard", "slot"]
    rows = out.collect()
    assert len(rows) == docs.count()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(4)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    sizes = [sum(r["size"] for r in rows if r.shard == s) for s in range(4)]
    groups: dict = {}
    for r in rows:
        groups.setdefault(r.text or "", []).append(r)
    largest = max(sum(r["size"] for r in g) for g in groups.values())
    assert all(abs(s - sum(sizes) / 4) <= largest for s in sizes)
    assert all(len({r.shard for r in g}) == 1 for g in groups.values())
    assert sharding.hilbert_shards(docs.limit(0), 4).isEmpty()
