"""Every job that has DuckDB SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import os

import pytest

from postlens.plans import analysis, feed, graph, indexes, ingest, sentiment, streams, text, topics, trends
from tests.oracle import differences, run_sql, sql_names

PLAN_MODULES = (trends, text, sentiment, graph, feed, ingest, topics, streams, analysis, indexes)


def job(name: str):
    for module in PLAN_MODULES:
        fn = getattr(module, name, None)
        if callable(fn):
            return fn
    raise LookupError(name)


@pytest.mark.parametrize("name", sql_names())
@pytest.mark.parametrize("scale", ["sf0.01"])
def test_matches_duckdb_sql(spark, data_root, name, scale):
    base = os.path.join(data_root, scale)
    actual = job(name)(spark, base).toPandas()
    expected = run_sql(base, name)
    assert differences(actual, expected) is None, differences(actual, expected)
