"""Tests that each query with DuckDB reference SQL returns the same rows as that reference."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from lapsewatch.plans.catalog import all_queries
from lapsewatch.sources.schemas import INPUT_TABLES
from tests.support import assert_same_rows, run_duckdb_query, write_inputs

QUERIES = all_queries()


def get_reference_sql(name):
    """Return the reference SQL ``<area>_sql.<NAME>`` for query ``<area>.<name>``, or None if it has none."""
    module_name = f"{QUERIES[name].__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), name.upper(), None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


def run_selected_queries(request, session, input_dir):
    """Run the queries of all selected tests that use the requesting fixture and return futures by query name.

    Queries run concurrently because a single query leaves most cores idle.
    """
    tests = (
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    )
    names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(6) as pool:
        return {
            name: pool.submit(
                lambda query: query(session, input_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, data_dir):
    return run_selected_queries(request, spark, data_dir)


@pytest.fixture(scope="module")
def awkward_results(request, at_scale, awkward_dir):
    return run_selected_queries(request, at_scale, awkward_dir)


@pytest.fixture(scope="module")
def empty_dir(awkward_dir, tmp_path_factory):
    """Input directory where all tables are empty except the sentiment lexicon and model registry."""
    input_dir = shutil.copytree(
        awkward_dir, tmp_path_factory.mktemp("empty") / "tables"
    )
    return write_inputs(
        input_dir,
        **dict.fromkeys(
            INPUT_TABLES.keys() - {"sentiment_lexicon", "model_registry"}, ()
        ),
    )


@pytest.fixture(scope="module")
def empty_results(request, spark, empty_dir):
    return run_selected_queries(request, spark, empty_dir)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(sample_results, data_dir, name):
    expected = run_duckdb_query(data_dir, get_reference_sql(name))
    assert expected.num_rows > 0
    assert_same_rows(sample_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_edge_case_tables_with_large_scale_plans(
    awkward_results, awkward_dir, name
):
    assert_same_rows(
        awkward_results[name].result(),
        run_duckdb_query(awkward_dir, get_reference_sql(name)),
    )


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_empty_tables(empty_results, empty_dir, name):
    assert_same_rows(
        empty_results[name].result(),
        run_duckdb_query(empty_dir, get_reference_sql(name)),
    )
