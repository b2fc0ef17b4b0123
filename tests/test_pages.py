"""Following a paged API, played by files that the tests write."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from lodestar.streaming.pages import PageReader, start_page_records

FIELDS = "id BIGINT, name STRING"


@pytest.fixture()
def follow(spark, tmp_path):
    """Runs the query over the pages that exist, and returns what its table holds."""
    table = f"followed_{tmp_path.name}".replace("-", "_")
    spark.sql(f"CREATE TABLE {table} (page BIGINT, {FIELDS}) USING parquet LOCATION '{tmp_path}/table'")

    def run():
        start_page_records(
            spark, f"file://{tmp_path}/{{page}}.json", "results", FIELDS, table, f"{tmp_path}/bodies", f"{tmp_path}/checkpoint"
        ).awaitTermination()

    run.rows = lambda: sorted(tuple(r) for r in spark.table(table).collect())
    yield run
    spark.sql(f"DROP TABLE {table}")


def _page(tmp_path, number, records):
    (tmp_path / f"{number}.json").write_text(json.dumps({"results": records}))


def test_new_pages_are_appended_once(follow, tmp_path):
    follow()
    assert follow.rows() == []
    # Made-up records: text to be kept exactly, a null, another field, a page without records.
    _page(tmp_path, 1, [{"id": 1, "name": " Ä "}, {"id": 2, "name": None, "more": 1}])
    _page(tmp_path, 2, [])
    follow()
    want = [(1, 1, " Ä "), (1, 2, None)]
    assert sorted(map(str, follow.rows())) == sorted(map(str, want))
    (tmp_path / "1.json").write_text("finished pages are not read again")
    _page(tmp_path, 3, [{"id": 3, "name": "c"}])
    follow()
    follow()
    assert sorted(map(str, follow.rows())) == sorted(map(str, [*want, (3, 3, "c")]))


@pytest.mark.parametrize("pages", [0, 1, 2, 3, 7, 8, 100])
def test_last_page_is_found(tmp_path, pages):
    reader = PageReader(f"file://{tmp_path}/{{page}}", 5)
    for number in range(1, pages + 1):
        (tmp_path / str(number)).touch()
    assert reader.latestOffset() == {"page": pages}
    (tmp_path / str(pages + 1)).touch()
    assert reader.latestOffset() == {"page": pages + 1}
