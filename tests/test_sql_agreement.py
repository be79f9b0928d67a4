"""Every job with reference SQL returns exactly what the SQL returns, on the
smallest tables and on the tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from hatloom.plans import accounts, attendance, costing, orders, payments, production, shopfloor, stock
from hatloom.plans.common import read_sql, sql_names
from helpers import duck_views, normalized, same_rows

MODULES = [costing, production, stock, attendance, accounts, shopfloor, orders, payments]


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise KeyError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sql_names())
def test_matches_reference_sql(spark, data_dir, folder, name):
    tables_dir = os.path.join(data_dir, folder)
    if not os.path.isdir(tables_dir):
        pytest.skip(f"no {folder} tables")
    df = job(name)(spark, tables_dir)
    got = normalized(df.collect())
    res = duck_views(tables_dir).execute(read_sql(name))
    assert [d[0] for d in res.description] == df.columns
    want = normalized(res.fetchall())
    assert same_rows(got, want), f"{name}: {len(got)} rows vs {len(want)}"
