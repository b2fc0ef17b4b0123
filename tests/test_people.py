"""Management-tree walks and duplicate-person groups checked against brute force."""

from __future__ import annotations

import unicodedata
from decimal import Decimal

from lodestar import jobs
from lodestar.operators.hierarchy import subtree_totals, walk_to_root
from lodestar.plans.sql import reference_sql
from tests.conftest import duck_over


def _walk(parent: dict, node):
    seen, level, cur = {node}, 0, node
    while parent.get(cur) is not None and parent[cur] in parent:
        cur = parent[cur]
        if cur in seen:
            return None, None, True
        seen.add(cur)
        level += 1
    return level, cur, parent.get(cur) is not None


def _brute_levels(pairs):
    parent = dict(pairs)
    return {n: _walk(parent, n) for n in parent}


def _on_cycle(parent, node):
    cur, steps = parent.get(node), 0
    while cur is not None and cur in parent and steps <= len(parent):
        if cur == node:
            return True
        cur, steps = parent.get(cur), steps + 1
    return False


def _brute_totals(pairs, values):
    parent = {n: (p if p in dict(pairs) else None) for n, p in pairs}
    out = {}
    for n in parent:
        if _on_cycle(parent, n):
            out[n] = (None, None)
            continue
        below = [m for m in parent if m != n and _reaches(parent, m, n)]
        out[n] = (len(below), values[n] + sum(values[m] for m in below))
    return out


def _reaches(parent, start, target):
    cur, seen = parent.get(start), set()
    while cur is not None and cur not in seen:
        if cur == target:
            return True
        seen.add(cur)
        cur = parent.get(cur)
    return False


# Made-up management links covering a tree, a dangling manager, a cycle and a tail into it.
ODD_TREE = [(1, None), (2, 1), (3, 2), (4, 3), (5, 99), (6, 5), (7, 8), (8, 9), (9, 7), (10, 7), (11, 10), (12, 12)]


def test_walk_on_odd_tree(spark):
    df = spark.createDataFrame(ODD_TREE, "id BIGINT, mgr BIGINT")
    got = {r["id"]: (r["level"], r["top_id"], r["broken"]) for r in walk_to_root(df, "id", "mgr").collect()}
    assert got == _brute_levels(ODD_TREE)
    assert got[4] == (3, 1, False) and got[6] == (1, 5, True) and got[11] == (None, None, True)


def test_subtree_totals_on_odd_tree(spark):
    values = {n: Decimal(n) for n, _ in ODD_TREE}
    df = spark.createDataFrame([(n, p, values[n]) for n, p in ODD_TREE], "id BIGINT, mgr BIGINT, v DECIMAL(38,6)")
    got = {r["id"]: (r["descendants"], r["subtree_value"]) for r in subtree_totals(df, "id", "mgr", "v").collect()}
    assert got == _brute_totals(ODD_TREE, values)
    assert got[1] == (3, Decimal(10)) and got[10] == (1, Decimal(21)) and got[7] == (None, None)


def test_deep_chain(spark):
    chain = [(1, None)] + [(i, i - 1) for i in range(2, 301)]
    df = spark.createDataFrame(chain, "id BIGINT, mgr BIGINT")
    got = {r["id"]: r["level"] for r in walk_to_root(df, "id", "mgr").collect()}
    assert got[300] == 299 and got[1] == 0


def test_reporting_levels_on_extracts(spark, sf_dir):
    rows = duck_over(sf_dir).sql("SELECT BusinessEntityID, ManagerID FROM hr_employee").fetchall()
    got = {r[0]: (r[1], r[2], r[3]) for r in jobs.employee_reporting_levels(spark, sf_dir).collect()}
    assert got == _brute_levels(rows)


def test_manager_rollup_on_extracts(spark, sf_dir):
    con = duck_over(sf_dir)
    pairs = con.sql("SELECT BusinessEntityID, ManagerID FROM hr_employee").fetchall()
    latest = reference_sql("latest_order_lines")
    own = dict(
        con.sql(
            f"SELECT h.SalesPersonID, SUM(l.LineTotal) FROM ({latest}) l JOIN order_header h "
            "ON h.SalesOrderID = l.SalesOrderID WHERE h.SalesPersonID IS NOT NULL GROUP BY 1"
        ).fetchall()
    )
    values = {n: Decimal(own.get(n, 0)) for n, _ in pairs}
    want = _brute_totals(pairs, values)
    got = {
        r["BusinessEntityID"]: (r["own_revenue"], r["team_size"], r["team_revenue"])
        for r in jobs.manager_rollup_sales(spark, sf_dir).collect()
    }
    assert set(got) == set(want)
    for n, (size, total) in want.items():
        assert got[n] == (values[n], size, total)


def _fold(s: str) -> str:
    s = "".join(ch for ch in unicodedata.normalize("NFD", s) if not unicodedata.category(ch).startswith("M"))
    return " ".join(s.casefold().split())


def test_person_duplicates_brute_force(spark, sf_dir):
    people = duck_over(sf_dir).sql("SELECT BusinessEntityID, FirstName, LastName FROM person").fetchall()
    groups = {}
    for pid, first, last in people:
        if first is not None and last is not None:
            groups.setdefault(_fold(first + " " + last), []).append(pid)
    want = {pid: (k, min(ids), len(ids)) for k, ids in groups.items() if len(ids) >= 2 for pid in ids}
    got = {
        r["BusinessEntityID"]: (r["match_key"], r["group_id"], r["group_size"])
        for r in jobs.person_duplicate_groups(spark, sf_dir).collect()
    }
    assert got == want and want


def test_fold_ignores_case_accents_spacing(spark):
    from lodestar.functions.text import fold_name

    # Made-up names: composed and decomposed accents, odd spacing and case.
    df = spark.createDataFrame(
        [("  José   DÍAZ ",), ("josé díaz",), ("Straße",)], "n STRING"
    )
    got = [r[0] for r in df.select(fold_name("n")).collect()]
    assert got == ["jose diaz", "jose diaz", "strasse"]
