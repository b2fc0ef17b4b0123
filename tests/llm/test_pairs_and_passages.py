"""Near copies, benchmark passages, licences and fingerprints on small made-up texts."""

from __future__ import annotations

import itertools
import random
import re

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from lodestar.llm import components, decontaminate, licenses, multiset, simhash

DOCS = "doc_id long, text string, fingerprint int"  # the last clashes with a result's name


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(n)]


def slow_fingerprint(text: str | None) -> int:
    found = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(found[i : i + 3]) for i in range(max(1, len(found) - 2))] if found else []
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def odd_texts() -> list[tuple]:
    rng = random.Random(1)
    long = words(rng, 3000)
    near = long[:1500] + ["changed"] + long[1501:]
    texts = [None, "", " \n", "One", "one", "Two words", " ".join(long), " ".join(near), " ".join(long), "a b c d", "A  b\tc D", "x" * 5000]
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    return [*rows, rows[6], (6, "another text of the same id", 0), (None, "one", 0)]


def test_near_duplicates_match_brute_force(spark):
    rows = odd_texts()
    prints = [slow_fingerprint(t) for _, t, _ in rows]
    component = list(range(len(rows)))
    for _ in rows:
        for i, j in itertools.product(range(len(rows)), repeat=2):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                component[i] = component[j] = min(component[i], component[j])
    smallest = {c: min((r[0] for r, k in zip(rows, component) if k == c and r[0] is not None), default=None) for c in component}
    want = sorted((str(r[0]), f"{p:016x}", smallest[c]) for r, p, c in zip(rows, prints, component))
    docs = spark.createDataFrame(rows, DOCS)
    assert sorted((str(r[0]), r[1], r[2]) for r in simhash.near_duplicates(docs).collect()) == want
    kept = simhash.keep_one_each(docs)
    assert kept.columns == docs.columns and kept.count() == len(set(component))
    assert simhash.near_duplicates(docs.limit(0)).isEmpty() and simhash.keep_one_each(docs.limit(0)).isEmpty()


def test_links_find_all_pairs_within_the_distance(spark):
    rng = random.Random(2)
    base = [rng.getrandbits(64) for _ in range(20)]
    values = {b ^ sum(1 << k for k in rng.sample(range(64), rng.randint(0, 4))) for b in base for _ in range(6)}
    signed = {v - (1 << 64) if v >> 63 else v for v in values}
    df = spark.createDataFrame([(v,) for v in signed], "fingerprint long")
    found = components.connected_components(simhash.links(df, 2))
    label = {r.node: r.component for r in found.collect()}
    for a, b in itertools.combinations(signed, 2):
        if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2:
            assert label[a] == label[b]
    with pytest.raises(ValueError):
        simhash.links(df, 3)


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    star = [(500, i) for i in range(501, 560)]
    found = {r.node: r.component for r in components.connected_components(spark.createDataFrame(chain + star, "a long, b long")).collect()}
    assert {found[i] for i in range(100, 161)} == {100} and {found[i] for i in range(500, 560)} == {500}


def slow_contamination(text, items, span):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, ids = split(text), set(), set()
    for item, item_text in items:
        w = split(item_text)
        n = min(span, len(w))
        passages = {tuple(w[i : i + n]) for i in range(len(w) - n + 1)} if n else set()
        for i in range(len(own) - n + 1):
            if tuple(own[i : i + n]) in passages:
                hit.update(range(i, i + n))
                ids.add(item)
    return len(own), len(hit), sorted(str(i) for i in ids if i is not None)


def test_contamination_matches_brute_force(spark):
    rng = random.Random(3)
    pool = words(rng, 12)  # few words, so that passages overlap and repeat
    items = [(i, " ".join(rng.choices(pool, k=rng.choice([3, 5, 9, 10, 11, 30])))) for i in range(12)]
    items += [(12, None), (13, ""), (None, "only this item has no id"), (3, items[3][1])]
    texts = []
    for _ in range(60):
        part = rng.choice(items)[1] or ""
        cut = part.split()[rng.randint(0, 3) :]
        texts.append(rng.choice([" ", ", ", "\n"]).join([*rng.choices(pool, k=rng.randint(0, 40)), *cut, "END", *rng.choices(pool, k=5)]))
    texts += [None, "", "Only THIS item has no id!", "zz " * 5000]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    bench = spark.createDataFrame(items, "item_id long, text string")
    got = {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in decontaminate.contamination(docs, bench).collect()}
    assert got == {i: slow_contamination(t, items, 10) for i, t in enumerate(texts)}
    kept = {r.doc_id for r in decontaminate.without_benchmark(docs, bench).collect()}
    assert kept == {i for i, (_, hit, _) in got.items() if not hit}
    assert decontaminate.contamination(docs, bench.limit(0)).where("n_hit > 0").isEmpty()
    assert decontaminate.contamination(docs.limit(0), bench).isEmpty()


def test_licenses_are_found_anywhere_and_verified(spark):
    filler = " ".join(f"w{i}" for i in range(50))
    texts = [licenses.NOTICES[0][1], *(f"{' '.join(filler.split()[:k])} {licenses.NOTICES[2][1]} {filler}" for k in range(9))]
    texts += [None, "", "under the MIT", "Released under the BSD License", filler, f"{filler}\nLicensed under CC\n BY-NC 4.0."]
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], DOCS)
    got = {r.doc_id: [x.name for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert got == {i: ["MIT"] if i < 10 else ["CC-BY-NC-4.0"] if i == 15 else [] for i in range(16)}
    assert licenses.find_licenses(docs.limit(0)).isEmpty()


def test_short_notices_are_found_beside_any_text(spark):
    rng = random.Random(5)
    notices = [(f"L{i}", " ".join(f"n{i}x{k}" for k in range(5 + i % 3))) for i in range(12)]  # of one to three shingles
    hashes = spark.createDataFrame(notices[::3], "name string, text string").select(F.xxhash64(F.split("text", " ")).alias("h"))
    assert {r.h > 0 for r in hashes.collect()} == {True, False}
    texts = [(i, f"{' '.join(words(rng, 9 + i % 4))} {notices[i % 12][1]} {' '.join(words(rng, 9))}", 0) for i in range(600)]
    found = licenses.find_licenses(spark.createDataFrame(texts, DOCS), notices).collect()
    assert sum([x.name for x in r.licenses] == [f"L{r.doc_id % 12}"] for r in found) >= 598


def test_notices_shorter_than_a_shingle_and_similar_notices(spark):
    gnu = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, w x y z"
    want = {
        "All rights reserved.": ["All rights reserved"],
        f"{'w ' * 41}\nAll Rights Reserved": ["All rights reserved"],
        "All rights are reserved.": [],
        gnu.format("General Public License"): ["GPL"],
        gnu.format("General Public License version 2"): ["GPL"],
        gnu.format("Lesser General Public License"): ["LGPL"],
        gnu.format("Affero General Public License"): ["AGPL"],
        "Licensed under the ISC License. All rights reserved.": ["All rights reserved", "ISC"],
        "To the extent possible under law, A has waived all copyright and related or neighboring rights to B.": ["CC0-1.0"],
        "This is free and unencumbered software released into the public domain.": ["Unlicense"],
    }
    docs = spark.createDataFrame([(i, t, 0) for i, t in enumerate(want)], DOCS)
    got = {r.doc_id: [x.name for x in r.licenses] for r in licenses.find_licenses(docs).collect()}
    assert got == dict(enumerate(want.values()))
    assert all(r.licenses == [] for r in licenses.find_licenses(docs, []).collect())


def test_common_licence_lines_are_found(spark):
    lines = [
        ("MIT", "// SPDX-License-Identifier: MIT"), ("Apache-2.0", "# SPDX-License-Identifier: Apache-2.0"), ("GPL-2.0", "/* SPDX-License-Identifier: GPL-2.0 */"),
        ("GPL-3.0", "SPDX-License-Identifier: GPL-3.0-or-later"), ("BSD-3-Clause", "SPDX-License-Identifier: BSD-3-Clause"),
        ("Apache-2.0", "Apache License\n Version 2.0, January 2004\n http://www.apache.org/licenses/"),
        ("Apache-2.0", 'Licensed under the Apache License, Version 2.0 (the "License");'),
        ("GPL-2.0", "GNU GENERAL PUBLIC LICENSE\n Version 2, June 1991"), ("GPL-3.0", "GNU GENERAL PUBLIC LICENSE\n Version 3, 29 June 2007"),
        ("AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"),
        ("CC-BY-SA-4.0", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("CC-BY-4.0", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("EPL-2.0", "are made available under the terms of the Eclipse Public License 2.0 which is available at"),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file)"),
        ("MPL-2.0", "Mozilla Public License Version 2.0\n==="), ("Unlicense", "This is free and unencumbered software released into the public domain."),
        (None, "SPDX-License-Identifier: LicenseRef-own"), (None, "This work is licensed to nobody."), (None, "Version 2, June 1991"),
    ]
    rng = random.Random(12)
    docs = [(i, f"{' '.join(words(rng, 7))} {line} {' '.join(words(rng, 30))}", 0) for i, (_, line) in enumerate(lines)]
    got = {r.doc_id: [x.name for x in r.licenses] for r in licenses.find_licenses(spark.createDataFrame(docs, DOCS)).collect()}
    assert got == {i: [name] if name else [] for i, (name, _) in enumerate(lines)}


def test_fingerprints_add_up_in_any_order(spark):
    rng = random.Random(4)
    a, b, c = (" ".join(words(rng, 80)) for _ in range(3))
    row = (f"{a}\n{b}\n{c}", f"{c}\n\n{a}\n{b}", f"{a}\n{c}", b, None, "")
    df = spark.createDataFrame([row], "abc string, cab string, ac string, b string, none string, empty string")
    p = df.select(*[multiset.fingerprint(x).alias(x) for x in df.columns])
    r = p.select(
        (F.col("abc") == F.col("cab")).alias("order"),
        (multiset.with_paragraphs("ac", "b") == F.col("abc")).alias("added"),
        (multiset.without_paragraphs("abc", "b") == F.col("ac")).alias("removed"),
        (F.col("none") == F.col("empty")).alias("null_is_empty"),
        multiset.likeness("abc", "ac").alias("alike"),
        multiset.likeness("b", "ac").alias("unlike"),
    ).first()
    assert r.order and r.added and r.removed and r.null_is_empty
    assert 0.65 < r.alike < 0.95 and r.unlike < 0.25


def test_likeness_of_very_repetitive_texts(spark):
    line, other = "the same few words again\n", "something else follows here\n"
    df = spark.createDataFrame([(line * 40_000, line * 20_000 + other * 20_000)], "own string, changed string")
    alike = df.select(multiset.likeness(multiset.fingerprint("own"), multiset.fingerprint("changed"))).first()[0]
    assert 0.65 < alike < 0.95
