"""Quality, toxicity and personal data on small made-up texts."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from lodestar.llm import personal_data, quality, samples, toxicity


@pytest.fixture(scope="module")
def rated(spark):
    """Made-up texts: junk is shouted, and toxic ones call names ("grobnik", "zulgar")."""
    rng = random.Random(7)
    pool = ["".join(rng.choices("aeioulnrst", k=rng.randint(2, 9))) for _ in range(400)]
    docs, labels = [(-1, None), (-2, ""), (-3, "x" * 100_000)], [(-1, None, None), (9999, 1, 1)]
    for i in range(500):
        words, toxic, good = rng.choices(pool, k=rng.randint(20, 200)), rng.random() < 0.3, rng.random() < 0.7
        if toxic:
            words[rng.randrange(len(words))] = rng.choice(["grobnik", "Zulgars"])
        docs.append((i, " ".join(words) + "." if good else "!! ".join(words).upper()))
        labels.append((i, int(good), int(toxic)))
    return spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(labels, "doc_id long, quality int, toxic int")


@pytest.mark.parametrize("module,label", [(quality, "quality"), (toxicity, "toxic")])
def test_classifiers_on_held_out_texts(rated, module, label):
    docs, labels = rated
    model = module.train(docs, labels.where("doc_id % 5 <> 0"), label)
    scored = docs.select("doc_id", module.score(model)("text").alias("score"))
    assert scored.where("score is null or score < 0 or score > 1").isEmpty()
    right = scored.join(labels, "doc_id").where("doc_id % 5 = 0 and doc_id < 500").agg(F.avg(((F.col("score") >= 0.5) == (F.col(label) == 1)).cast("int")))
    assert right.first()[0] > 0.95


@pytest.mark.parametrize("module", [quality, toxicity])
def test_classifiers_without_both_labels(rated, module):
    docs, labels = rated
    labels = labels.withColumn("label", F.lit(1))
    only = module.train(docs, labels, "label")
    assert docs.select(module.score(only)("text").alias("s")).where("s < 0.99").isEmpty()
    none = module.train(docs, labels.limit(0), "label")
    assert docs.select(module.score(none)("text").alias("s")).where("s > 0.5").isEmpty()


def test_patterns_and_context(spark):
    texts = [  # made-up addresses and numbers
        "Mail a.b+c@example.com or x@y, @z and a@b.c@d.e",
        "Hosts 10.0.0.1, 300.1.1.1 and 1.2.3.4.5",
        "Card 4111 1111 1111 1111, not 4111 1111 1111 1112",
        "Call +1 (017) 555-7713 now",
        None,
        "",
        "9" * 50_000 + " " + "a" * 50_000 + "@",
    ]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.spans if s.found_by == "pattern"] for r in personal_data.find_personal_data(docs).collect()}
    assert got == {
        0: [("email", "a.b+c@example.com"), ("email", "a@b.c")],
        1: [("ip", "10.0.0.1"), ("ip", "1.2.3.4")],
        2: [("card", "4111 1111 1111 1111")],
        3: [("phone", "+1 (017) 555-7713")],
        4: [], 5: [], 6: [],
    }
    assert personal_data.find_personal_data(docs.limit(0)).isEmpty()


def test_a_repeated_number_takes_the_label_of_its_full_form():
    nodes = [
        {"kind": 3, "shape": "2 (-", "same": "0175557713"},
        {"kind": personal_data.NONE, "shape": "2 -", "same": "0175557713"},
        {"kind": personal_data.NONE, "shape": "2 -", "same": "2024010112"},
    ]
    shapes = {"2 -": [-6.0, -6.0, -6.0, -2.0, -0.2]}
    labels = personal_data.infer(nodes, shapes, (0.1, 5.0)).argmax(1).tolist()
    assert labels == [3, 3, personal_data.NONE]


def test_repeated_numbers_are_found_however_many_others_there_are(spark):
    # All numbers are made up for this test.
    text = "Call 555 0175 557 or +1 (555) 017-5557. Again: 5550175557, order 2024010112, then 5550175557 and 5550175557."
    others = [(i, f"Order {3_000_000_000 + 7919 * i} of {4_000_000_000 + 104_729 * i}") for i in range(1, 20_001)]
    for more in ([], others):
        docs = spark.createDataFrame([(0, text), *more], "doc_id long, text string")
        spans = personal_data.find_personal_data(docs).where("size(spans) > 0").collect()
        assert [r.doc_id for r in spans] == [0]
        got = [(s.kind, text[s.start : s.end], s.found_by) for s in spans[0].spans]
        plain = ("phone", "5550175557", "context")
        assert got == [("phone", "555 0175 557", "context"), ("phone", "+1 (555) 017-5557", "pattern"), plain, plain, plain]


def test_context_adds_repetitions_only(spark):
    # All names, numbers and addresses are made up for this test.
    card, wrong = "4111 1111 1111 1111", "4111 1111 1111 1112"  # the second fails the card test
    texts = {
        "both kinds": "Call +41 11 1111 1111. " + f"Card {card}. " * 12,
        "shapes": f"{card} and {wrong}, " * 3 + "4222 2222 2222 2222",
        "spelled": "Ann.Lee@example.org wrote; ann.lee (at) example (dot) org and bob [at] example.com read it. ann.lee@example.com",
        "alone": "bob (at) example (dot) org",
    }
    docs = spark.createDataFrame([(n, t, "x") for n, t in texts.items()] * 2, "doc_id string, text string, spans string")
    got = {}
    for r in personal_data.find_personal_data(docs).collect():
        found = [(s.kind, texts[r.doc_id][s.start : s.end], s.found_by) for s in r.spans]
        assert got.setdefault(r.doc_id, found) == found
    assert got == {
        "both kinds": [("phone", "+41 11 1111 1111", "pattern"), *[("card", card, "pattern")] * 12],
        "shapes": [("card", card, "pattern")] * 3,
        "spelled": [
            ("email", "Ann.Lee@example.org", "pattern"), ("email", "ann.lee (at) example (dot) org", "context"), ("email", "ann.lee@example.com", "pattern"),
        ],
        "alone": [],
    }


def test_documents_may_have_columns_named_like_the_labels(spark):
    docs = spark.createDataFrame([(i, f"text {i}", "own", i) for i in range(6)], "doc_id long, text string, label string, quality int")
    labels = spark.createDataFrame([(0, 1), (1, 0), (2, None), (9, 1), (0, 1)], "doc_id long, quality int")
    got = samples.labelled_sample(docs, labels, "quality", F.col("text"), 10).collect()
    assert sorted((r.label, r.features) for r in got) == [(0.0, "text 1"), (1.0, "text 0")]
