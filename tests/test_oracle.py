"""Every query with reference SQL returns exactly the rows of that SQL run by DuckDB."""

from __future__ import annotations

import pytest

from lectio.registry import QUERIES
from tests.oracle import SQL_DIR, diff

NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def test_every_sql_file_names_a_query():
    assert set(NAMES) <= set(QUERIES)


def _check(spark, name, tables_dir):
    from tests.oracle import sql_text
    result = diff(QUERIES[name](spark, tables_dir), sql_text(name), tables_dir)
    assert result["columns_match"], (result["spark_columns"], result["sql_columns"])
    assert result["equal"], result


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_root, folder, name):
    _check(spark, name, f"{data_root}/{folder}")
