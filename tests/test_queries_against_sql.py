"""Compare each SQL-expressible query with its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from batchmine.queries.temperatures import station_gap_filling_job
from tests.expected_sql import EXPECTED_SQL
from tests.odd_tables import generate_edge_case_tables, write_tables
from tests.support import LARGE_DATA_CONF, assert_matches_sql, temporary_settings


@pytest.fixture(scope="module", params=["sample", "odd_as_if_huge", "empty"])
def comparisons(request, spark, data_dir, tmp_path_factory):
    """Run the selected comparisons concurrently, since one small query leaves most cores idle."""
    if request.param == "sample":
        default_dir = str(data_dir / "sf0.01")
    else:
        default_dir = write_tables(
            tmp_path_factory.mktemp("tables"),
            {} if request.param == "empty" else generate_edge_case_tables(),
        )

    dir_overrides = {}
    if request.param == "odd_as_if_huge":
        # Gap filling up to the largest edge-case year would generate billions of rows.
        readings = [
            row
            for row in generate_edge_case_tables()["readings"]
            if abs(row[2] or 0) < 10_000
        ]
        dir_overrides[station_gap_filling_job] = write_tables(
            tmp_path_factory.mktemp("tables"), {"readings": readings}
        )

    def compare_with_sql(query):
        input_dir = dir_overrides.get(query, default_dir)
        assert_matches_sql(query(spark, input_dir), input_dir, EXPECTED_SQL[query])

    cases = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    selected_queries = [
        case["query"] for case in cases if case["comparisons"] == request.param
    ]
    with temporary_settings(
        spark, LARGE_DATA_CONF if request.param == "odd_as_if_huge" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield {
            query: pool.submit(compare_with_sql, query) for query in selected_queries
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXPECTED_SQL)
def test_query_matches_reference_sql(comparisons, query):
    comparisons[query].result()
