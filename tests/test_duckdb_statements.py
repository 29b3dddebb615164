"""Every query with a DuckDB statement of its expected result returns the same rows.

Run on the sf0.01 tables and on the small tables with nulls, repeats and odd rows.
"""

import pytest

from murmuration.plans import draws, feed, geo, reviews, stations, streams, trending
from tests.compare import assert_same

MODULES = [draws, feed, geo, reviews, stations, streams, trending]


def pairs():
    out = []
    for mod in MODULES:
        for name in sorted(dir(mod)):
            if name.endswith("_SQL") and not name.startswith("_"):
                query = name[:-4].lower()
                out.append(pytest.param(getattr(mod, query), getattr(mod, name), id=query))
    return out


@pytest.mark.parametrize("query,sql", pairs())
def test_matches_duckdb_statement(spark, tables, query, sql):
    assert_same(query(spark, tables), tables, sql)


@pytest.mark.parametrize("query,sql", pairs())
def test_matches_duckdb_statement_on_odd_rows(spark, odd_tables, query, sql):
    assert_same(query(spark, odd_tables), odd_tables, sql)
