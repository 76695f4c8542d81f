"""Every query with reference SQL returns what the SQL returns on DuckDB,
on the smallest tables and on the odd tables (nulls, repeats, dirty ids)."""

from __future__ import annotations

import pytest

from qtlforge import jobs
from qtlforge.plans.sql import reference_sql

from conftest import data_dir
from frames import assert_same_rows, duck_for

SQL = reference_sql()
_CONNECTIONS = {}


def _duck(folder: str):
    if folder not in _CONNECTIONS:
        _CONNECTIONS[folder] = duck_for(data_dir(folder))
    return _CONNECTIONS[folder]


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_query_matches_reference_sql(spark, folder, name):
    actual = getattr(jobs, name)(spark, data_dir(folder)).toPandas()
    expected = _duck(folder).execute(SQL[name]).df()
    assert_same_rows(actual, expected)


def test_every_query_with_sql_is_a_job():
    assert all(hasattr(jobs, name) for name in SQL)
