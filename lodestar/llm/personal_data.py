"""Personal data in texts: patterns, made consistent by a skip-chain random field.

Patterns find e-mail addresses, IP addresses, payment cards and phone numbers.  They
miss other spellings of the same data, such as a phone number repeated without its
country code, or an address written as 'ann (at) example (dot) org'.  So every number or
address in a document becomes a node of a conditional random field with a label (a kind,
or none).  A node's shape favours some labels; neighbours, and tokens that repeat each
other at any distance, favour equal ones.  Loopy message passing spreads the evidence.
Nodes that it labels are added to the patterns' spans if they repeat one of these: a shape
alone proves nothing.  The field's weights are counted over all documents.  What the patterns
miss counts there as unknown, not as no personal data, so that a label doesn't depend on
how many other numbers the documents hold.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodestar.llm.rows import ID_KEY, TEXT_KEY, with_row_key

KINDS = ("email", "ip", "card", "phone")
NONE = len(KINDS)

#: How likely a token that no pattern matches is of each kind, or none, before its shape and context are known.
UNKNOWN = np.array([0.01] * NONE + [1 - 0.01 * NONE])
#: Repetitions taken to agree before any are counted.  One of them outweighs UNKNOWN and two neighbours.
REPEATED = 10_000
#: The largest weight of a neighbour.  Two of them don't outweigh UNKNOWN.
NEAR_MOST = 2.0

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where its digits begin; saying so keeps long numbers fast.
IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Other numbers of seven digits or more, and what follows the name in an address that is spelled out.
NUMBER = re.compile(r"(?<![0-9])\(?[0-9](?:[ ().-]{0,2}[0-9]){6,}")
SPELLED = re.compile(r" ?[(\[] ?at ?[)\]] ?[a-z0-9-]+(?:(?:\.| ?[(\[] ?dot ?[)\]] ?)[a-z0-9-]+)+", re.I)

NODE = pa.struct({"start": pa.int64(), "end": pa.int64(), "kind": pa.int32(), "shape": pa.string(), "same": pa.string()})
NODES_TYPE = "array<struct<start:long,end:long,kind:int,shape:string,same:string>>"
SPAN = pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64(), "found_by": pa.string()})
SPANS_TYPE = "array<struct<kind:string,start:long,end:long,found_by:string>>"


def _luhn(digits: str) -> bool:
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def _local_start(text: str, at: int, least: int) -> int:
    start = at
    while start > least and text[start - 1] in LOCAL:
        start -= 1
    return start


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind) of what the patterns find, ordered by start and kind."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start, domain = _local_start(text, at, end), DOMAIN.match(text, at + 1)
        if domain and start < at:
            end = domain.end()
            found.append((start, end, 0))
        at = text.find("@", at + 1)
    for m in IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), 1))
    for m in CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((*m.span(), 2))
    for m in PHONE.finditer(text):
        if 9 <= len(re.sub("[^0-9]", "", m[0])) <= 15:
            found.append((*m.span(), 3))
    return sorted(found, key=lambda s: (s[0], s[2]))


def _describe(text: str) -> tuple[str, str]:
    """A token's shape, and what tokens that repeat it have in common."""
    if re.search("[@A-Za-z]", text):
        plain = re.sub(r" ?[(\[] ?dot ?[)\]] ?", ".", re.sub(r" ?[(\[] ?at ?[)\]] ?", "@", text.lower()))
        return "@", plain
    digits = re.sub("[^0-9]", "", text)
    marks = "".join(m for m in " (.-" if m in text)
    return f"{len(digits) // 4}{marks}", digits[-10:]


def _nodes(text: str) -> list[dict]:
    base = pattern_spans(text)
    taken = np.zeros(0, np.int64)
    if base:
        # Ends of merged spans: a token that touches one is no node of its own.
        taken = np.array([(s, e) for s, e, _ in base])
        taken = np.stack([taken[:, 0], np.maximum.accumulate(taken[:, 1])])
    out = [(s, e, k) for s, e, k in base]
    others = [(m.start(), m.end()) for m in NUMBER.finditer(text)]
    others += [(_local_start(text, m.start(), 0), m.end()) for m in SPELLED.finditer(text)]
    for start, end in others:
        before = np.searchsorted(taken[0], end) - 1 if len(taken) else -1
        if before < 0 or taken[1][before] <= start:
            out.append((start, end, NONE))
    rows = []
    for start, end, kind in sorted(out):
        shape, same = _describe(text[start:end])
        rows.append({"start": start, "end": end, "kind": kind, "shape": shape, "same": same})
    return rows


def _find_nodes(texts: pa.Array) -> pa.Array:
    some = pc.fill_null(pc.match_substring_regex(texts, r"[0-9@]|[(\[] ?[Aa][Tt]"), False).to_pylist()
    return pa.array([_nodes(t.as_py()) if x else [] for t, x in zip(texts, some)], pa.list_(NODE))


def _links(nodes: list[dict]) -> np.ndarray:
    """(a, b, is a repetition) of neighbours and of repetitions.  A token is linked to the
    first that repeats it and that a pattern found, or else to its last repetition: long
    series of repetitions are stars or chains, not all pairs."""
    found: dict[str, int] = {}
    for i, n in enumerate(nodes):
        if n["kind"] != NONE:
            found.setdefault(n["same"], i)
    last = dict(found)
    out = [(i - 1, i, 0) for i in range(1, len(nodes))]
    for i, n in enumerate(nodes):
        if last.get(n["same"], i) != i:
            out.append((last[n["same"]], i, 1))
        if n["same"] not in found:
            last[n["same"]] = i
    return np.array(out, np.int64).reshape(-1, 3)


def infer(nodes: list[dict], shapes: dict[str, list[float]], agree: tuple[float, float], rounds: int = 10) -> np.ndarray:
    """Each node's label probabilities by loopy message passing.

    ``shapes`` has the log weights of labels by shape, ``agree`` those of equal labels
    for neighbours and for repetitions.  What a pattern found keeps its label.
    """
    own = np.array([shapes.get(n["shape"], [0.0] * (NONE + 1)) for n in nodes])
    for i, n in enumerate(nodes):
        if n["kind"] != NONE:
            own[i] = np.where(np.arange(NONE + 1) == n["kind"], 0.0, -50.0)
    links = _links(nodes)
    source, target = np.concatenate([links[:, 0], links[:, 1]]), np.concatenate([links[:, 1], links[:, 0]])
    gain = np.expm1(np.array(agree)[np.tile(links[:, 2], 2)])[:, None]
    back = np.roll(np.arange(len(source)), len(links))
    messages = np.zeros((len(source), NONE + 1))
    for _ in range(rounds):
        belief = own.copy()
        np.add.at(belief, target, messages)
        sent = belief[source] - messages[back]
        sent = np.exp(sent - sent.max(1, keepdims=True))
        new = np.log(sent.sum(1, keepdims=True) + gain * sent)
        messages = new - new.max(1, keepdims=True)
    belief = own.copy()
    np.add.at(belief, target, messages)
    p = np.exp(belief - belief.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def find_personal_data(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id and ``spans``: kind, start, end (in code points, end
    exclusive) and ``found_by`` ('pattern' or 'context'), by start and kind.

    NULL and empty texts have none.  Rows are treated one by one, so repeated ids and
    rows stay as they are; other columns are ignored.
    """
    rows = with_row_key(docs, id_col, text_col).select(ID_KEY, TEXT_KEY, F.arrow_udf(_find_nodes, NODES_TYPE)(text_col).alias("nodes")).checkpoint()
    each = rows.select(F.explode("nodes").alias("n")).groupBy("n.shape", "n.kind").agg(F.count("*").alias("n"))
    counts: dict[str, np.ndarray] = {}
    matched = np.zeros(NONE + 1)
    for r in each.collect():  # a few dozen shapes
        labels = UNKNOWN if r["kind"] == NONE else np.eye(NONE + 1)[r["kind"]]
        counts[r["shape"]] = counts.get(r["shape"], UNKNOWN) + r["n"] * labels
        matched += r["n"] * labels * (r["kind"] != NONE)
    shapes = {s: np.log(c / c.sum()).tolist() for s, c in counts.items()}

    @F.arrow_udf("array<long>")
    def agreement(nodes: pa.Array) -> pa.Array:
        """Links between tokens that patterns found, and those of equal labels, for
        neighbours and for repetitions.  Matches that overlap are one token."""
        out = []
        for n in nodes.to_pylist():
            links, kinds = _links(n), np.array([x["kind"] for x in n])
            starts, ends = np.array([x["start"] for x in n]), np.array([x["end"] for x in n])
            a, b = links[:, :2].min(1), links[:, :2].max(1)
            links = links[(kinds[a] != NONE) & (kinds[b] != NONE) & (starts[b] >= ends[a])]
            equal = links[kinds[links[:, 0]] == kinds[links[:, 1]]]
            out.append([int((x[:, 2] == k).sum()) for k in (0, 1) for x in (links, equal)])
        return pa.array(out, pa.list_(pa.int64()))

    linked = rows.where(F.size("nodes") > 1).select(agreement("nodes").alias("a"))
    sums = linked.agg(*[F.coalesce(F.sum(F.get("a", F.lit(i))), F.lit(0)) for i in range(4)]).first()
    near, near_equal, repeated, repeated_equal = sums
    by_chance = near * float(((matched / max(1.0, matched.sum())) ** 2).sum())
    # As log odds: how much likelier neighbours have equal labels than by chance, and repetitions than unequal ones.
    odds = np.log((near_equal + 1) / (near - near_equal + 1) * (near - by_chance + 1) / (by_chance + 1))
    agree = (float(np.clip(odds, 0.0, NEAR_MOST)), max(0.0, float(np.log((repeated_equal + REPEATED) / (repeated - repeated_equal + 1)))))

    @F.arrow_udf(SPANS_TYPE)
    def label(nodes: pa.Array) -> pa.Array:
        out = []
        for n in nodes.to_pylist():
            kinds = [x["kind"] for x in n]
            repeated = {x["same"] for x in n if x["kind"] != NONE}
            if any(x["kind"] == NONE and x["same"] in repeated for x in n):  # else there is nothing to add
                inferred = infer(n, shapes, agree).argmax(1).tolist()
                kinds = [i if k == NONE and x["same"] in repeated else k for k, i, x in zip(kinds, inferred, n)]
            spans = [
                {"kind": KINDS[k], "start": x["start"], "end": x["end"], "found_by": "context" if x["kind"] == NONE else "pattern"}
                for k, x in zip(kinds, n)
                if k != NONE
            ]
            out.append(sorted(spans, key=lambda s: (s["start"], KINDS.index(s["kind"]))))
        return pa.array(out, pa.list_(SPAN))

    return rows.select(F.col(ID_KEY).alias(id_col), label("nodes").alias("spans"))
