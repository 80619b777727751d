"""Test that the skew-safe operators match the equivalent plain joins, windows and brute-force implementations."""

import random
from itertools import combinations, product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    last,
    rank,
    row_number,
    spark_partition_id,
    when,
    zeroifnull,
)

from hearthlake.functions.names import snake_case
from hearthlake.operators import columns, joins, ordered, picking, spelling
from hearthlake.operators.components import with_component
from hearthlake.session import temporary_settings
from tests import brute_force
from tests.comparing import assert_same_rows, collect_sorted_rows


@pytest.fixture
def skewed(spark):
    """Return 600 rows in six partitions: a third with key 0, a sixth with a null key, the rest across many keys."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 6 <> 1 THEN id % 50 END AS key"
    return spark.range(0, 600, 1, 6).selectExpr(
        "id", key_expr, "nullif(id * 7 % 11, 3) AS value"
    )


@pytest.fixture
def partners(spark):
    """Return the right side of the test joins: several rows each for keys 0, 2 and null, at most one for other keys."""
    key_expr = (
        "CASE WHEN id < 9 THEN 0 WHEN id < 14 THEN 2 WHEN id > 18 THEN id END AS key"
    )
    return spark.range(0, 40, 1, 5).selectExpr(key_expr, "nullif(id, 3) AS partner")


@pytest.mark.parametrize("how", ["left", "inner"])
def test_skew_join_matches_plain_join(skewed, partners, as_if_large, how):
    assert collect_sorted_rows(
        joins.skew_join(skewed, partners, ["key"], how)
    ) == collect_sorted_rows(skewed.join(partners, "key", how))


def test_two_sided_skew_join_matches_plain_join(skewed, partners, as_if_large):
    assert collect_sorted_rows(
        joins.two_sided_skew_join(skewed, partners, "key")
    ) == collect_sorted_rows(skewed.join(partners, "key", "left"))


@pytest.mark.parametrize("hot_side", ["left", "right"])
def test_hot_key_is_split_across_partitions(spark, hot_side):
    skewed_df = spark.range(0, 900_000, 1, 32).selectExpr(
        "if(id % 3 = 0, 0, id % 9973) AS key", "id"
    )
    unique_keys_df = spark.range(9973).toDF("key")
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = joins.two_sided_skew_join(
            *(
                (skewed_df, unique_keys_df)
                if hot_side == "left"
                else (unique_keys_df, skewed_df)
            ),
            "key",
        )
        rows_per_partition = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_partition) == 900_000
    assert max(rows_per_partition) < 900_000 / 6


def test_high_fan_out_hot_key_in_single_input_partition_is_split(spark):
    df = spark.range(0, 800_000, 1, 8).selectExpr("if(id < 100000, 0, id) AS key", "id")
    settings = {
        "spark.sql.shuffle.partitions": "16",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with temporary_settings(spark, settings):
        joined_df = joins.two_sided_skew_join(
            df, spark.range(100).selectExpr("id div 100 AS key", "id AS partner"), "key"
        )
        rows_per_partition = [
            count
            for _, count in collect_sorted_rows(
                joined_df.groupBy(spark_partition_id()).count()
            )
        ]
    assert sum(rows_per_partition) == 10_700_000
    assert max(rows_per_partition) < 10_700_000 / 6


def test_group_summary_is_broadcast_only_below_size_threshold(
    spark, skewed, monkeypatch, capsys
):
    def is_broadcast():
        joins.join_group_summary(
            skewed, skewed.groupBy("key").count(), ["key"]
        ).explain()
        return "BroadcastHashJoin" in capsys.readouterr().out

    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert is_broadcast()
        monkeypatch.setattr(joins, "SMALL_TABLE_BYTES", 10)
        assert not is_broadcast()


def test_top_n_per_group_matches_window_function(skewed, as_if_large):
    window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*",
        row_number().over(window.orderBy("value", "id")).alias("no"),
        F.count("*").over(window),
    )
    assert collect_sorted_rows(
        picking.top_n_per_group(skewed, ["key"], ["value", "id"], 9)
    ) == collect_sorted_rows(expected_df.where("no <= 9"))


def test_latest_and_first_per_key_keep_whole_rows_and_sort_nulls_last(spark):
    df = spark.sql(
        "VALUES (1, NULL, 9), (1, 5, NULL), (1, 5, 1), (1, 4, NULL), (1, 4, 7)"
    ).toDF("key", "a", "b")
    assert collect_sorted_rows(picking.latest_per_key(df, ["key"], ["a", "b"])) == [
        (1, 5, 1)
    ]
    assert collect_sorted_rows(picking.first_per_key(df, ["key"], ["a", "b"])) == [
        (1, 4, 7)
    ]


@pytest.mark.parametrize(
    ("hot_from", "sliced_rows"), [(3, 600), (50, 308)], ids=["all_hot", "two_hot"]
)
def test_running_columns_match_window_functions_when_groups_span_slices(
    spark, skewed, as_if_large, monkeypatch, hot_from, sliced_rows
):
    monkeypatch.setattr(joins, "HOT_KEY_ROWS", hot_from)
    sparse_col = when(col("id") % 195 == 9, col("id"))
    with temporary_settings(spark, {"spark.sql.shuffle.partitions": "16"}):
        groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"])
    result = groups.with_running(
        total=ordered.total_before("value"),
        before=ordered.last_before(sparse_col),
        after=ordered.first_after(sparse_col),
    )
    window = Window.partitionBy("key").orderBy("id")
    preceding_window = window.rowsBetween(-600, -1)
    following_window = window.rowsBetween(1, 600)
    expected_df = skewed.select(
        "*",
        zeroifnull(F.sum("value").over(preceding_window)),
        last(sparse_col, True).over(preceding_window),
        first(sparse_col, True).over(following_window),
    )
    assert groups.placed.where("key = 0").select("_slice").distinct().count() > 3
    assert groups.placed.count() == sliced_rows
    assert collect_sorted_rows(result.rows()) == collect_sorted_rows(expected_df)


def test_running_columns_share_one_shuffle_without_hot_keys(skewed, capsys):
    groups = ordered.OrderedGroups.of(skewed, ["key"], ["id"]).with_running(
        before=ordered.last_before("value")
    )
    groups.where(col("before") > 2).with_running(
        after=ordered.first_after("value")
    ).rows().explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_global_rank_and_row_number_match_window_functions(skewed, as_if_large):
    df = skewed.dropna()
    rank_col = rank().over(Window.orderBy(desc("key")))
    row_number_col = row_number().over(Window.orderBy(desc("id")))
    assert collect_sorted_rows(
        ordered.with_rank(df, "key", "rank")
    ) == collect_sorted_rows(df.select("*", rank_col))
    assert collect_sorted_rows(
        ordered.with_row_number(df, [], [desc("id")], "no")
    ) == collect_sorted_rows(df.select("*", row_number_col))


@pytest.mark.parametrize("batch_rows", ["3", "10000"])
def test_connected_components_of_long_chain_star_and_isolated_nodes(spark, batch_rows):
    nodes = random.Random(3).sample(range(300), 300)
    chain, star = nodes[:120], nodes[120:250]
    edges = [
        *zip(chain, chain[1:]),
        *((max(star), leaf) for leaf in star),
        (chain[1], chain[0]),
    ]
    with temporary_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        result_df = with_component(
            spark.range(300),
            "id",
            spark.createDataFrame(edges, "a long, b long"),
            "component",
        )
    assert dict(collect_sorted_rows(result_df)) == brute_force.connected_components(
        range(300), edges
    )


def random_texts(seed, count, max_length):
    rng = random.Random(seed)
    return sorted(
        {
            "".join(rng.choices("AB É🏠", k=rng.randint(1, max_length)))
            for _ in range(count)
        }
    )


def test_one_edit_links_yield_same_components_as_all_pairs_comparison(spark):
    long_text = "LONG NAME " * 30
    texts = [
        *random_texts(1, 170, 7),
        long_text,
        long_text[1:],
        long_text[:150] + "X" + long_text[151:],
        "XY" + long_text,
    ]
    links = collect_sorted_rows(
        spelling.one_edit_links(
            spark.createDataFrame([(text,) for text in texts], "name string")
        )
    )
    candidate_pairs = [
        pair for pair in combinations(texts, 2) if abs(len(pair[0]) - len(pair[1])) <= 1
    ]
    one_edit_pairs = [
        pair for pair in candidate_pairs if brute_force.edit_distance(*pair) == 1
    ]
    assert all(brute_force.edit_distance(*link) == 1 for link in links)
    assert brute_force.connected_components(
        texts, links
    ) == brute_force.connected_components(texts, one_edit_pairs)


def test_one_edit_links_detect_edits_at_end_of_long_strings(spark):
    prefix = "AB" * 60_000
    texts_df = spark.createDataFrame(
        [(prefix + suffix,) for suffix in ("X", "Y", "YZZ")], "name string"
    )
    assert [
        sorted(link) for link in collect_sorted_rows(spelling.one_edit_links(texts_df))
    ] == [[prefix + "X", prefix + "Y"]]


@pytest.mark.parametrize("indexed_length", [4, spelling.INDEXED_LENGTH])
def test_fuzzy_match_finds_all_matches_in_large_and_small_blocks(
    spark, monkeypatch, indexed_length
):
    monkeypatch.setattr(spelling, "INDEXED_LENGTH", indexed_length)
    texts = [
        (block, text)
        for block in ("crowded", "quiet", "unknown")
        for text in random_texts(2, 60, 9)
    ]
    known_texts = [
        *product(["crowded"], random_texts(3, 150, 9)),
        *product(["quiet"], random_texts(4, 20, 9)),
    ]
    result_df = spelling.fuzzy_match(
        spark.createDataFrame(texts, "block string, text string"),
        spark.createDataFrame(known_texts, "block string, known_text string"),
        ["block"],
        max_edits=2,
    )
    pairs = [
        (block, a, b, brute_force.edit_distance(a, b))
        for block, a in texts
        for known_block, b in known_texts
        if block == known_block
    ]
    assert_same_rows(
        collect_sorted_rows(result_df), [pair for pair in pairs if pair[3] <= 2]
    )


def test_rename_all_resolves_collisions_and_add_suffix_ignores_missing_columns(spark):
    renamed_df = columns.rename_all(
        spark.sql("VALUES (1, 2, 3)").toDF("Tax Lot", " tax  lot", "BBL"), snake_case
    )
    assert columns.add_suffix(renamed_df, ["bbl", "absent"], "_x").columns == [
        "tax_lot",
        "tax_lot__2",
        "bbl_x",
    ]
