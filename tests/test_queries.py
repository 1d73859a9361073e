"""Run every named query end to end and compare it with its independent SQL definition, if any."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgerloom.operators.windows import MIN_SPLIT_ROWS_SETTING
from ledgerloom.queries.catalog import named_queries
from ledgerloom.queries.definitions import has_sql_definition
from tests.awkward_books import generate_edge_case_tables
from tests.support import assert_same_rows, run_sql_definition, write_table_file

QUERIES = named_queries()


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def books(request):
    return request.param


@pytest.fixture(scope="module")
def data_dir(books, sample_data, tmp_path_factory):
    if books == "sample":
        return f"{sample_data}/sf0.001"
    root = tmp_path_factory.mktemp(books)
    for name, rows in generate_edge_case_tables().items():
        write_table_file(root, name, rows if books == "awkward" else [])
    return str(root)


@pytest.fixture(scope="module")
def results(request, spark, books, data_dir):
    """Run the selected queries concurrently, since each is too small to use all cores."""
    session = spark.newSession()
    if books == "awkward":
        # Simulate very large tables: force large groups to split and disable auto-broadcast joins.
        session.conf.set(MIN_SPLIT_ROWS_SETTING, "1")
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

    def run_query(name):
        result_df = QUERIES[name](session, data_dir)
        return result_df.columns, result_df.collect()

    selected_queries = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module and item.callspec.params["books"] == books
    ]
    pool = ThreadPoolExecutor(6)
    yield {name: pool.submit(run_query, name) for name in selected_queries}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
def test_query(name, books, data_dir, results):
    columns, rows = results[name].result()
    assert rows or books == "empty"
    if has_sql_definition(name):
        expected_columns, expected_rows = run_sql_definition(data_dir, name)
        assert columns == expected_columns
        assert_same_rows(rows, expected_rows)
