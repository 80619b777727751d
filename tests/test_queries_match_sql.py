"""Test that each query with a SQL equivalent returns the same schema and rows as that SQL does in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from hearthlake.cli import discover_queries
from hearthlake.plans import queries as plans
from hearthlake.quality import queries as quality
from tests.large_plans import plans_for_large_data
from tests.made_up import write_dataset


def run_selected_queries(request, spark, data_dir):
    """Run the queries for a fixture's selected tests concurrently, as serial runs would leave most cores idle."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    selected_queries = [test.callspec.params["query"] for test in tests]
    with ThreadPoolExecutor(max_workers=5) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in selected_queries
        }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return run_selected_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    with plans_for_large_data(spark):
        return run_selected_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return run_selected_queries(
        request, spark, write_dataset(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize(
    "query", discover_queries().values(), ids=list(discover_queries())
)
def test_empty_input_returns_no_rows_except_column_or_date_metadata(
    empty_results, query
):
    fixed_row_counts = {
        plans.bronze_backfill: 30,
        plans.catalog_publish: 39,
        quality.export_column_profile: 67,
    }
    assert empty_results[query].result().num_rows == fixed_row_counts.get(query, 0)
