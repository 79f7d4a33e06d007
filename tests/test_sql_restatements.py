"""Every query that SQL can state is compared with DuckDB over the same Parquet tables.

Runs at the small scale factor and on the ``odd`` tables (NULLs, repeated
rows and keys).
"""

from __future__ import annotations

import os

import pytest

from cohortlens.plans import catalog, comparison, demographics, glucose, labs, pregnancy, registry, release, review
from tests.conftest import assert_matches_sql, data_root

MODULES = (glucose, demographics, labs, pregnancy, registry, catalog, comparison, release, review)


def _pairs():
    out = []
    for module in MODULES:
        for attr in sorted(vars(module)):
            if attr.endswith("_SQL") and not attr.startswith("_"):
                name = attr[: -len("_SQL")].lower()
                out.append(pytest.param(getattr(module, name), getattr(module, attr), id=name))
    return out


PAIRS = _pairs()


def test_every_statement_has_a_query():
    assert len(PAIRS) >= 70


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_sql_small(spark, data_dir, query, sql):
    assert_matches_sql(query(spark, data_dir), sql, data_dir)


@pytest.mark.parametrize("query,sql", PAIRS)
def test_matches_sql_odd_rows(spark, query, sql):
    odd = os.path.join(data_root(), "odd")
    assert_matches_sql(query(spark, odd), sql, odd)
