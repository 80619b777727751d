"""Tests for reports with no exact SQL equivalent: approximate aggregates, scores and owner name groups."""

import math
from collections import Counter
from itertools import combinations, product

from hearthlake.analytics import duckdb_sql, queries
from hearthlake.analytics.living_index import WEIGHTS, with_score
from hearthlake.plans.duckdb_sql import LOT_DIMENSION
from tests import brute_force
from tests.comparing import query_duckdb, assert_same_rows, collect_sorted_rows


def test_approx_distinct_addresses_are_within_five_percent(spark, larger_sample_dir):
    approx_rows = collect_sorted_rows(
        queries.approx_distinct_addresses(spark, larger_sample_dir)
    )
    exact_rows = collect_sorted_rows(
        query_duckdb(duckdb_sql.EXACT_DISTINCT_ADDRESSES, larger_sample_dir)
    )
    assert [row[:-1] for row in approx_rows] == [row[:-1] for row in exact_rows]
    assert all(
        abs(approx[-1] - exact[-1]) <= max(2, 0.05 * exact[-1])
        for approx, exact in zip(approx_rows, exact_rows)
    )


def test_approx_resolution_quantiles_are_within_one_percent_rank_error(
    spark, larger_sample_dir
):
    sorted_hours_by_zip = dict(
        collect_sorted_rows(
            query_duckdb(duckdb_sql.SORTED_HOURS_PER_ZIP, larger_sample_dir)
        )
    )
    for zip_code, resolved_count, *estimates in collect_sorted_rows(
        queries.approx_resolution_quantiles(spark, larger_sample_dir)
    ):
        hours = sorted_hours_by_zip.pop(zip_code)
        assert resolved_count == len(hours) and estimates == sorted(estimates)
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.01) * resolved_count))
            max_rank = min(
                resolved_count, math.ceil((quantile + 0.01) * resolved_count)
            )
            assert hours[min_rank - 1] <= estimate <= hours[max_rank - 1]
    assert not sorted_hours_by_zip


def test_building_score_is_bounded_and_strictly_monotonic(spark):
    metric_rows = product(
        (0.0, 0.001, 5e4),
        (0.0, 3.5, 4000.0, None),
        (0, 424, 425, None),
        (0.0, 0.999, 1.0),
    )
    scores = {
        row[:-1]: row[-1]
        for row in collect_sorted_rows(
            with_score(spark.createDataFrame(list(metric_rows), list(WEIGHTS)))
        )
    }
    assert all(0 <= score <= 100 for score in scores.values())
    assert scores[0.0, 0.0, 0, 1.0] == 100
    score_by_penalties = {
        (*metrics[:3], -metrics[3]): score
        for metrics, score in scores.items()
        if None not in metrics
    }
    for better, worse in combinations(sorted(score_by_penalties), 2):
        if all(a <= b for a, b in zip(better, worse)):
            assert score_by_penalties[better] > score_by_penalties[worse]


def expected_name_groups(data_dir):
    lots_per_owner = Counter(
        name
        for (name,) in collect_sorted_rows(
            query_duckdb(LOT_DIMENSION, data_dir), "owner_name"
        )
        if name
    )
    candidate_pairs = (
        pair
        for pair in combinations(lots_per_owner, 2)
        if len(set(pair[0]) ^ set(pair[1])) <= 2
    )
    group_by_name = brute_force.connected_components(
        lots_per_owner,
        (pair for pair in candidate_pairs if brute_force.edit_distance(*pair) == 1),
    )
    names_per_group = Counter(group_by_name.values())
    lots_per_group = Counter(group_by_name[name] for name in lots_per_owner.elements())
    assert max(names_per_group.values()) > 2
    return [
        (name, group, names_per_group[group], lots_per_group[group])
        for name, group in group_by_name.items()
    ]


def test_owner_name_groups_on_sample_data(spark, sample_dir):
    assert_same_rows(
        collect_sorted_rows(queries.owner_name_groups(spark, sample_dir)),
        expected_name_groups(sample_dir),
    )


def test_owner_name_groups_on_edge_cases(spark, awkward_dir, as_if_large):
    assert_same_rows(
        collect_sorted_rows(queries.owner_name_groups(spark, awkward_dir)),
        expected_name_groups(awkward_dir),
    )


def test_owner_group_portfolios_sum_over_name_variants(spark, awkward_dir):
    group_by_name = {
        name: group for name, group, _, _ in expected_name_groups(awkward_dir)
    }
    portfolios_pdf = query_duckdb(duckdb_sql.OWNER_PORTFOLIOS, awkward_dir).to_pandas()
    sum_columns = ["lot_count", "units", "requests"]
    expected = portfolios_pdf.groupby(portfolios_pdf.owner_name.map(group_by_name))[
        sum_columns
    ].sum()
    actual = collect_sorted_rows(
        queries.owner_group_portfolios(spark, awkward_dir), "owner_name", *sum_columns
    )
    assert_same_rows(actual, list(expected.itertuples(name=None)))
