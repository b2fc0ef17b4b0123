"""Reference SQL of the queries, as plain SQL over the source tables.

Each ``<query>.sql`` file states what the query of the same name returns, written
for an independent SQL engine (DuckDB) over views named like the source tables.
The tests run both and compare the results.  A ``{{other}}`` placeholder stands
for the full text of ``other.sql``, so shared building blocks (the latest line
versions) are written once.  Without such a file it stands for a view of that name:
reports on the star read the sales fact and its dimensions as given.
"""

from __future__ import annotations

import re
from importlib import resources


def reference_sql(name: str) -> str:
    if name not in reference_names():
        return f"SELECT * FROM {name}"
    text = resources.files(__name__).joinpath(f"{name}.sql").read_text()
    return re.sub(r"\{\{(\w+)\}\}", lambda m: reference_sql(m.group(1)), text)


def reference_names() -> list[str]:
    return sorted(
        p.name[:-4] for p in resources.files(__name__).iterdir() if p.name.endswith(".sql")
    )


def reads_sources_only(name: str) -> bool:
    """Whether a query's SQL needs no views beside the source tables."""
    return not re.search(r"\bFROM (fact_sales|dim_customer|dim_employee)\b", reference_sql(name))
