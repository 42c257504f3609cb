"""Compare each job that can be expressed in SQL with its reference query run in DuckDB."""

import importlib.util
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from mapgrove.catalog import discover_jobs
from mapgrove.streaming import final_states_sql
from tests.support import assert_same_rows, run_sql


def _get_reference_sql(name: str, job) -> str | None:
    if name.startswith("stream_"):
        return getattr(final_states_sql, name.upper())
    if importlib.util.find_spec(f"{job.__module__}_sql"):
        return getattr(
            importlib.import_module(f"{job.__module__}_sql"), name.upper(), None
        )
    return None


REFERENCE_SQL = {
    name: sql
    for name, job in discover_jobs().items()
    if (sql := _get_reference_sql(name, job))
}


@pytest.fixture(scope="module")
def results(spark, request, odd_dir, sample_dir):
    """Yield a future of (result, input directory) for each selected test case.

    Small jobs spend most of their time in query planning, so several run concurrently.
    """
    data_dirs = {"odd": odd_dir, "sample": sample_dir}
    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.function is test_job_matches_its_sql
    )

    def run_job(name: str, tables: str):
        return (
            discover_jobs()[name](spark, data_dirs[tables]).toArrow(),
            data_dirs[tables],
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_all_reference_queries_are_discovered():
    assert len(REFERENCE_SQL) == 60


@pytest.mark.parametrize("tables", ["odd", "sample"])
@pytest.mark.parametrize("name", REFERENCE_SQL)
def test_job_matches_its_sql(results, name, tables):
    actual, data_dir = results[name, tables].result()
    expected = run_sql(REFERENCE_SQL[name], data_dir)
    assert actual.column_names == expected.column_names
    assert [_normalize_type(field.type) for field in actual.schema] == [
        _normalize_type(field.type) for field in expected.schema
    ]
    assert_same_rows(actual, expected, tolerance=1e-7)


def _normalize_type(column_type: pa.DataType) -> object:
    """Return the type ID for nested and timestamp types, and any other type unchanged.

    Spark and DuckDB use different nested field names and time zones, so the comparison ignores them.
    """
    return (
        column_type.id
        if pa.types.is_nested(column_type) or pa.types.is_timestamp(column_type)
        else column_type
    )
