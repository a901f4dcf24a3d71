"""Check that every query with reference SQL matches it on typical and edge-case datasets."""

import importlib
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support.compare import assert_same_table, run_sql
from tiercast.queries import discover_queries

DATASET_VARIANTS = ("plain", "odd", "short", "one_day", "empty")


def queries_with_sql():
    for name, query in discover_queries().items():
        sql = getattr(
            importlib.import_module(f"{query.__module__}_sql"), name.upper(), None
        )
        if sql is not None:
            yield pytest.param(query, sql, id=name)


@pytest.mark.parametrize(("query", "sql"), list(queries_with_sql()))
def test_query_matches_sql(spark, data, query, sql):
    with ThreadPoolExecutor(len(DATASET_VARIANTS)) as pool:
        results = list(
            pool.map(
                lambda variant: query(spark, data[variant]).toArrow(), DATASET_VARIANTS
            )
        )
    for variant, result in zip(DATASET_VARIANTS, results):
        assert_same_table(result, run_sql(sql, data[variant]), variant)
