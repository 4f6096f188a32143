"""Every query with a reference SQL statement returns the same rows as that statement."""

import inspect
import pkgutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from spendsort import queries
from tests.support import assert_matches_sql


def _discover_sql_queries():
    for module in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module.name.endswith("_sql"):
            sql_module = import_module(module.name)
            query_module = import_module(module.name.removesuffix("_sql"))
            for name, query in inspect.getmembers(query_module, inspect.isfunction):
                if query.__module__ == query_module.__name__ and hasattr(
                    sql_module, name.upper()
                ):
                    yield name, (query, getattr(sql_module, name.upper()))


SQL_QUERIES = dict(_discover_sql_queries())


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons concurrently, since Spark query planning dominates on tables this small."""

    def compare(query, sql):
        assert_matches_sql(query(spark, data_dir), data_dir, sql)

    tests = [
        item
        for item in request.session.items
        if item.function is test_query_matches_sql
    ]
    selected = {test.callspec.params["name"] for test in tests}
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(compare, *SQL_QUERIES[name])
            for name in SQL_QUERIES
            if name in selected
        }


@pytest.mark.parametrize("name", SQL_QUERIES)
def test_query_matches_sql(comparisons, name):
    comparisons[name].result()


@pytest.mark.usefixtures("without_broadcasts")
@pytest.mark.parametrize(
    "name",
    [
        "accuracy_by_retraining",
        "changed_files",
        "model_lineage",
        "prepare_scoring_matrix",
        "vocabulary_drift",
    ],
)
def test_query_matches_sql_with_broadcasts_disabled(spark, odd_dir, name):
    query, sql = SQL_QUERIES[name]
    assert_matches_sql(query(spark, odd_dir), odd_dir, sql)
