"""Token alignment against plain loops over both tokenizers' tokens, on made-up texts."""

from __future__ import annotations

import hashlib
import itertools
import os
import random
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer, decoders

from lodestar.llm import alignment
from lodestar.llm.queries import token_alignment


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    parts = ["word", "Don't", " ", " ", " ", "  ", "\n", "\t", "été", "日本語", "ﬁ", "42", "<|endoftext|>", "</s>", "=-=", "!!", "\x00"]
    texts = ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(150)]
    return [*texts, texts[0], None, "", " ", "▁", "a ▁ b", "=" * 3000, "=-" * 2000 + " end", "long words " * 5000]


def expected(texts: list[str | None]) -> dict[int, tuple]:
    folder = os.environ["TOKENIZER_DIR"]
    a_model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a_model.encode_special_tokens = True
    b_model = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    plain = decoders.ByteLevel()

    def a_ends(text: str, ids: list[int]) -> list[int]:
        """Where tokens end, from the prefix that their signs (one for a byte) spell."""
        signs = [a_model.id_to_token(i) for i in ids]
        assert plain.decode(signs) == " " + text
        return list(itertools.accumulate(map(len, signs)))

    def b_bytes(i: int) -> bytes:
        return bytes([int(b_model.id_to_piece(i)[3:5], 16)]) if b_model.is_byte(i) else b_model.id_to_piece(i).replace("▁", " ").encode()

    found, docs = {}, Counter()
    for n, text in enumerate(texts):
        a, b = a_model.encode(" " + (text or ""), add_special_tokens=False).ids, b_model.encode(text or "")
        if not text or b"".join(map(b_bytes, b)) != b" " + text.encode():
            continue
        ends = a_ends(text, a), list(itertools.accumulate(len(b_bytes(i)) for i in b))
        groups, last = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append([[i for i, e in zip(ids, es) if last < e <= end] for ids, es in zip((a, b), ends)] if len(a) < 500 else end)
            last = end
        if len(a) >= 500:  # the same in one pass
            stops, sides = set(groups), []
            for ids, es in zip((a, b), ends):
                side = [[]]
                for i, e in zip(ids, es):
                    side[-1].append(i)
                    side += [[]] if e in stops else []
                sides.append(side[:-1])
            groups = list(zip(*sides))
        links = Counter()
        for x, y in groups:
            for (i, m), (j, k) in itertools.product(Counter(x).items(), Counter(y).items()):
                links[i, j] += m * k
        docs.update(links.keys())
        found[n] = len(a), len(b), groups, links
    best = {}
    for (i, _), count in docs.items():
        best[i] = max(best.get(i, 0), count)
    out = {n: (0, 0, 0, 0, 0, 0, "") for n in range(len(texts))}
    for n, (n_a, n_b, groups, links) in found.items():
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        sums = sum(links.values()), sum(m for p, m in links.items() if docs[p] == best[p[0]]), sum(m * docs[p] for p, m in links.items())
        out[n] = n_a, n_b, len(groups), *sums, hashlib.sha256(text.encode()).hexdigest()
    return out


@pytest.mark.parametrize("rows", ["many", "none"])
def test_alignment_equals_plain_loops(spark, tmp_path, rows):
    texts = made_up_texts() if rows == "many" else []
    data = [(n, text, "x", 1) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(data, "doc_id long, text string, pairs string, row int")  # two clash with the operator's own
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: tuple(r)[1:] for r in token_alignment(spark, str(tmp_path)).collect()}
    assert got == expected(texts)


def test_new_words_are_encoded_a_few_at_a_time():
    class Characters:
        bytes = [bytes([i]) for i in range(128)]
        most = 0

        def encode(self, texts):
            self.most = max(self.most, len(texts))
            return [list(f" {t}".encode()) for t in texts]

    both = alignment.BothIds.__new__(alignment.BothIds)
    both.tokenizers, both.known, both.changed = (Characters(), Characters()), {}, set()
    text = " ".join(map(str, range(5000)))
    for (ids,) in both.encode([text]):
        assert bytes(ids.tolist()).decode() == f" {text}"
    assert all(0 < t.most <= 1024 for t in both.tokenizers)
