"""The manifest and its proofs against a tree built in memory, over made-up rows."""

from __future__ import annotations

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from lodestar.config import scratch_path
from lodestar.llm import manifest

DOCS = "doc_id long, source string, text string, leaf string, place int"  # some clash with results


def digest(*parts: str) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def grown(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


def leaf_of(row: tuple) -> str:
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:3]])


@pytest.fixture(scope="module")
def rows():
    rows = [(i, "big", f"text {i % 900}\n", "x", i) for i in range(2300)]
    rows += [(i, f"source {i % 40}", "été", None, 1) for i in range(60)]
    return rows + [(7, None, None, "x", 1), (None, "big", "", "x", 1), (5, "alone", "only one", "x", 1), rows[3], rows[3]]


def make(spark, rows):
    docs = spark.createDataFrame(rows, DOCS).repartition(5)
    return manifest.build(docs, manifest.row_digest("doc_id", "source", "text"), scratch_path(spark, "manifest"), "doc_id", F.col("source").alias("name"))


def test_proofs_lead_to_the_root(spark, rows):
    made = make(spark, rows)
    groups: dict = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0] is not None, r[0] or 0, leaf_of(r))):
        groups.setdefault(row[1], []).append(leaf_of(row))
    subroots = {name: grown(leaves) for name, leaves in groups.items()}
    assert made.root == grown(list(subroots.values()))

    shown = manifest.prove(made, made.leaves).withColumn("at", manifest.folded("leaf", "path"))
    got = shown.withColumn("other", manifest.folded(F.lit("0" * 64), "path")).collect()
    assert sorted(r.leaf for r in got) == sorted(map(leaf_of, rows))
    assert all(r.at == made.root and r.other != made.root and r.subroot == subroots[r.name] for r in got)


def test_a_few_leaves_are_proved_alone(spark, rows):
    made = make(spark, rows)
    some = manifest.prove(made, made.leaves.where("doc_id = 1700 or name is null"))
    assert {r.doc_id: r.at for r in some.withColumn("at", manifest.folded("leaf", "path")).collect()} == {1700: made.root, 7: made.root}


def test_one_row_and_none(spark):
    one = make(spark, [(1, "a", "b", None, None)])
    got = manifest.prove(one, one.leaves).first()
    assert one.root == got.leaf == got.subroot and got.path == []
    none = make(spark, [])
    assert none.root is None and manifest.prove(none, none.leaves).isEmpty()
