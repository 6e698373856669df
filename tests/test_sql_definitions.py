"""Compare each named query with its reference SQL on regular, edge-case and empty tables."""

from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from snapmart import sqltext
from snapmart.catalogue import discover_queries
from tests.compare import assert_same_table, reference_result

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if sqltext.has_statement(name)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def folders(regular, hostile, empty) -> dict[str, str]:
    return {"regular": regular, "hostile": hostile, "empty": empty}


@pytest.fixture(scope="module")
def results(request, spark, scattered, folders) -> dict[tuple[str, str], Future]:
    """Run the selected cases concurrently, since one small job leaves most cores idle."""

    def run_query(name: str, dataset: str):
        session = scattered if dataset == "hostile" else spark
        return QUERIES[name](session, folders[dataset]).toArrow()

    selected_tests = (
        item for item in request.session.items if item.module is request.module
    )
    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(run_query, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["regular", "hostile", "empty"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(name, tables, results, folders):
    assert_same_table(
        results[name, tables].result(), reference_result(name, folders[tables])
    )


@pytest.mark.parametrize("tables", ["empty"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_reference_sql_returns_no_rows_for_empty_tables(
    name, tables, results
):
    assert results[name, tables].result().num_rows == 0
