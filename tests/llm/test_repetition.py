"""Repetition in texts against a plain count, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

from pyspark.sql import functions as F

from lodestar.llm import repetition
from lodestar.llm.queries import repetition_rules

WORD = r"[^\x20\x09-\x0D]+"


def expected(text: str | None) -> dict:
    text = text or ""
    words, lines, seen = re.findall(WORD, text), Counter(), 0
    chars = [len(w) for w in words]
    dup_chars, dup_lines = 0, 0
    for line in text.split("\n"):
        if re.search(WORD, line):
            if lines[line]:
                dup_lines, dup_chars = dup_lines + 1, dup_chars + sum(map(len, re.findall(WORD, line)))
            lines[line] += 1
    covered = []
    for n in repetition.COVERED_MOST:
        runs = [tuple(words[i : i + n]) for i in range(len(words) - n + 1)]
        often, known, again, twice = Counter(runs), set(), set(), set()
        for i, run in enumerate(runs):
            again |= set(range(i, i + n)) if run in known else set()
            twice |= set(range(i, i + n)) if often[run] > 1 else set()
            known.add(run)
        covered.append(sum(chars[i] for i in again))
        seen = len(twice) if n == 5 else seen
    return {
        "n_words": len(words), "word_chars": sum(chars), "n_symbols": len(re.findall(r"[#*$%&|<>]", text)), "n_lines": sum(lines.values()),
        "n_dup_lines": dup_lines, "dup_line_chars": dup_chars, "n_repeat_words": seen, "covered": covered,
    }


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    parts = ["a", "b", "c", "été", "日本", "#", "$5", "\n", "\n\n", "\t", " ", "x" * 300]
    texts = [" ".join(rng.choices(parts[: rng.randint(2, 12)], k=rng.randint(0, 80))) for _ in range(200)]
    return [*texts, None, "", " \n ", "one", "same line\n" * 30, "la " * 40_000, texts[0]]


def test_counts_equal_a_plain_count(spark):
    texts = made_up_texts()
    docs = spark.createDataFrame(list(enumerate(texts)), "id int, text string").repartition(3)
    got = {r.id: r.found.asDict() for r in docs.select("id", repetition.repetition("text").alias("found")).collect()}
    assert got == {i: expected(t) for i, t in enumerate(texts)}


def test_only_repetitive_texts_fail(spark):
    rng = random.Random(4)
    good = " ".join(f"word{rng.randint(0, 5000)}" for _ in range(400))
    texts = {"good": good, "phrase twice": f"{good} {good[:60]}", "half again": good + " " + good[: len(good) // 2], "symbols": good.replace(" ", " # "), "empty": ""}
    docs = spark.createDataFrame(list(texts.items()), "name string, text string").select("name", repetition.repetition("text").alias("found"))
    got = {r.name for r in docs.where(repetition.passes("found")).collect()}
    assert got == {"good", "phrase twice", "empty"}


def test_query_keeps_rows_and_its_own_columns(spark, tmp_path):
    rows = [(1, "too short", "x", 5), (1, "too short", "x", 5), (None, None, None, None), (2, " ".join(map(str, range(40))), "y", 6)]
    spark.createDataFrame(rows, "doc_id long, text string, found string, n_words int").write.parquet(f"{tmp_path}/documents.parquet")
    got = repetition_rules(spark, str(tmp_path)).orderBy("doc_id")
    assert [(r.doc_id, r.n_words, r.base_failed, r.kept) for r in got.collect()] == [
        (None, 0, True, False), (1, 2, True, False), (1, 2, True, False), (2, 40, False, True),
    ]
    assert spark.range(0).select(F.lit("").alias("t")).select(repetition.repetition("t")).isEmpty()
