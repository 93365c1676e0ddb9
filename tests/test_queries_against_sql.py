"""Test that each query with reference SQL returns the same columns, types and rows as DuckDB.

Stage scheduling dominates the runtime on data this small, so a fixture runs the comparisons for
each data directory concurrently, and each test checks the result of its own comparison.
"""

import importlib
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from tests.comparing import assert_matches_sql
from tests.settings import LARGE_DATA_CONF, temporary_conf

TOPICS = "ingestion streams loading uploads landing history inventory quality".split()

QUERIES_REQUIRING_LANDING_FILES = (
    "ingest_uploads",
    "ingest_and_answer_questions",
    "refresh_daily_balances",
)


def _queries_with_sql():
    for topic in TOPICS:
        query_module = importlib.import_module(f"tillbook.queries.{topic}")
        sql_module = importlib.import_module(f"tillbook.queries.{topic}_sql")
        for name, query in vars(query_module).items():
            if callable(query) and hasattr(sql_module, name.upper()):
                yield name, (query, getattr(sql_module, name.upper()))


QUERIES = dict(_queries_with_sql())

pytestmark = pytest.mark.parametrize("name", QUERIES)


def _compare_selected(request, spark, data_dir) -> dict[str, Future]:
    def compare(name: str) -> None:
        query, sql = QUERIES[name]
        assert_matches_sql(query(spark, str(data_dir)), sql, data_dir)

    selected = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in selected]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, name) for name in query_names}


@pytest.fixture(scope="module")
def sample_comparisons(request, spark, data_root):
    return _compare_selected(request, spark, data_root / "sf0.001")


@pytest.fixture(scope="module")
def awkward_comparisons(request, spark, awkward_dir):
    with temporary_conf(spark, LARGE_DATA_CONF):
        return _compare_selected(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_comparisons(request, spark, empty_dir):
    return _compare_selected(request, spark, empty_dir)


def test_matches_sql_on_sample_data(sample_comparisons, name):
    sample_comparisons[name].result()


def test_matches_sql_on_edge_cases_without_broadcasts(awkward_comparisons, name):
    awkward_comparisons[name].result()


def test_matches_sql_on_empty_tables(empty_comparisons, name):
    if name in QUERIES_REQUIRING_LANDING_FILES:
        with pytest.raises(FileNotFoundError):
            empty_comparisons[name].result()
    else:
        empty_comparisons[name].result()
