"""Tests for table storage, the catalog, the warehouse and scratch storage."""

import os
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, input_file_name

from hearthlake.session import temporary_settings
from hearthlake.storage import catalog, files, scratch, versions
from hearthlake.storage.keyed_table import KeyedTable
from hearthlake.storage.parquet import replace_table, replace_with_single_file
from hearthlake.storage.warehouse import (
    MAX_LOAD_ATTEMPTS,
    IncompleteLoadError,
    Warehouse,
    get_session_warehouse,
)
from tests.comparing import collect_sorted_rows


def make_key_value_df(spark, values):
    return spark.sql(f"VALUES {values}").toDF("key", "value")


def test_upserts_replace_by_key_ignore_replays_and_survive_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], max_changes=2)
    table.upsert(make_key_value_df(spark, "('a', 0), ('b', 0), (NULL, 0)"))
    table.upsert(make_key_value_df(spark, "('a', 1), (NULL, 1)"))
    table.upsert(make_key_value_df(spark, "('a', 2), ('c', 2)"))
    table.upsert(make_key_value_df(spark, "('a', -1)"), batch_no=1)
    pre_compaction_df = table.read()
    table.upsert(make_key_value_df(spark, "('b', 3)"))
    assert len(table.last_commit().folders) == 1
    assert collect_sorted_rows(pre_compaction_df) == [
        (None, 1),
        ("a", 2),
        ("b", 0),
        ("c", 2),
    ]
    assert collect_sorted_rows(table.read()) == [
        (None, 1),
        ("a", 2),
        ("b", 3),
        ("c", 2),
    ]


def test_compacted_table_prunes_buckets_and_partitions(spark, tmp_path):
    def make_compacted_table(name):
        table = KeyedTable(
            spark, str(tmp_path / name), ["key"], sliced_by=["state"], max_changes=0
        )
        table.upsert(spark.range(100).selectExpr("'done' AS state", "id AS key"))
        table.upsert(spark.range(7, 9).selectExpr("'open' AS state", "id AS key"))
        return table

    def corrupt_other_partitions(name, partition_dir):
        # Corrupt the files that should be pruned, so any task that opens one fails.
        other_files = [
            file
            for file in (tmp_path / name).rglob("*.parquet")
            if partition_dir not in file.parts
        ]
        for file in other_files:
            file.write_bytes(b"not Parquet")
        assert len(other_files) >= 7

    by_key = make_compacted_table("by_key")
    by_state = make_compacted_table("by_state")
    corrupt_other_partitions(
        "by_key", f"key_bucket={spark.sql('SELECT pmod(hash(7L), 8)').first()[0]}"
    )
    assert collect_sorted_rows(by_key.rows_for(spark.range(7, 8).toDF("key"))) == [
        ("open", 7)
    ]
    corrupt_other_partitions("by_state", "state=open")
    assert collect_sorted_rows(by_state.read().where("state = 'open'")) == [
        ("open", 7),
        ("open", 8),
    ]


def test_empty_compacted_table_supports_reads_and_upserts(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"], ["value"], max_changes=1)
    df = make_key_value_df(spark, "('a', 1)")
    for _ in range(3):
        table.upsert(df.limit(0))
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.rows_for(df))
        == []
    )
    table.upsert(df)
    assert (
        collect_sorted_rows(table.read())
        == collect_sorted_rows(table.rows_for(df))
        == [("a", 1)]
    )


def test_failed_upsert_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), ["key"])
    table.upsert(make_key_value_df(spark, "('a', 0)"))
    failing_df = spark.range(0, 4, 1, 4).selectExpr(
        "string(id) AS key", "if(id = 3, raise_error('lost'), 1) AS value"
    )
    with pytest.raises(PySparkException, match="lost"):
        table.upsert(failing_df)
    assert collect_sorted_rows(table.read()) == [("a", 0)]
    table.upsert(make_key_value_df(spark, "('b', 1)"))
    assert collect_sorted_rows(table.read()) == [("a", 0), ("b", 1)]


def test_merge_rewrites_only_affected_buckets_and_read_does_not_shuffle(
    spark, tmp_path, monkeypatch, capsys
):
    def get_max_per_key(rows):
        return rows.groupBy("key").agg(F.max("value").alias("value"))

    table = versions.BucketedTable(spark, str(tmp_path), "key", get_max_per_key)
    table.merge(spark.range(100).selectExpr("string(id) AS key", "5 AS value"))
    initial_files = set(table.read().inputFiles())
    table.merge(make_key_value_df(spark, "('7', 6)"))
    assert len(initial_files - set(table.read().inputFiles())) == 1
    table.read().explain()
    assert "Exchange" not in capsys.readouterr().out

    monkeypatch.setattr(versions, "TARGET_FILE_BYTES", 300)
    table.merge(make_key_value_df(spark, "('8', 1), (NULL, 9)"))
    assert table.last_commit()["buckets"] > len(initial_files)
    assert (
        table.read().count(),
        collect_sorted_rows(table.read().where("value <> 5")),
    ) == (101, [(None, 9), ("7", 6)])
    assert collect_sorted_rows(
        table.rows_for(make_key_value_df(spark, "('7', 0), ('new', 0)"))
    ) == [("7", 6)]


def largest_per_key(rows):
    return rows.groupBy("key").agg(F.max("value").alias("value"))


@pytest.mark.parametrize("starts_small", [False, True])
def test_uncompressed_bucket_size_stays_within_target(
    spark, tmp_path, monkeypatch, starts_small
):
    monkeypatch.setattr(versions, "TARGET_FILE_BYTES", 100_000)
    df = spark.range(0, 40_000, 1, 1).selectExpr(
        "string(id) AS key", "repeat('x', 40) AS value"
    )
    table = versions.BucketedTable(spark, str(tmp_path), "key", largest_per_key)
    if starts_small:
        table.merge(make_key_value_df(spark, "('7', 'a')"))
    table.merge(scratch.materialize(df))
    sizes = (
        table.read()
        .groupBy(input_file_name())
        .agg(expr("sum(length(key) + length(value))"))
        .collect()
    )
    assert max(size for _, size in sizes) <= versions.TARGET_FILE_BYTES
    assert table.read().count() == 40_000


def test_merge_deduplicates_skewed_and_non_skewed_keys(spark, tmp_path, as_if_large):
    table = versions.BucketedTable(spark, str(tmp_path), "key", largest_per_key)
    df = make_key_value_df(
        spark,
        "('hot', 1), ('hot', 3), ('hot', 2), (NULL, 4), (NULL, 4), (NULL, 1), ('a', 1), ('a', 2)",
    )
    for increment in (0, 1):
        table.merge(df.withColumn("value", col("value") + increment))
        assert collect_sorted_rows(table.read()) == [
            (None, 4 + increment),
            ("a", 2 + increment),
            ("hot", 3 + increment),
        ]


def test_merge_and_join_on_bucket_key_do_not_shuffle_stored_rows(
    spark, tmp_path, capsys, as_if_large
):
    def explain_and_aggregate(rows):
        largest_per_key(rows).explain()
        return largest_per_key(rows)

    table = versions.BucketedTable(
        spark,
        os.path.relpath(tmp_path / "tenant's table"),
        "key",
        explain_and_aggregate,
    )
    table.merge(spark.range(100).selectExpr("string(id) AS key", "5 AS value"))
    capsys.readouterr()
    table.merge(make_key_value_df(spark, "('7', 6)"))
    plan = capsys.readouterr().out
    assert plan.count("Exchange") == 1 and plan.index("FileScan") < plan.index(
        "Exchange"
    )
    joined_df = table.read().join(
        spark.range(6, 9).selectExpr("string(id) AS key"), "key"
    )
    joined_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted_rows(joined_df) == [("6", 5), ("7", 6), ("8", 5)]
    assert not spark.catalog.listTables("default", "hearthlake_*")


def test_merge_of_co_partitioned_batch_updates_stored_rows(spark, tmp_path):
    table = versions.BucketedTable(spark, str(tmp_path), "key", largest_per_key)
    table.merge(spark.range(50).selectExpr("id AS key", "1 AS value"))
    with temporary_settings(
        spark, {"spark.sql.shuffle.partitions": str(table.FIRST_BUCKETS)}
    ):
        table.merge(
            largest_per_key(spark.range(50).selectExpr("id AS key", "2 AS value"))
        )
    assert sorted(collect_sorted_rows(table.read())) == [(key, 2) for key in range(50)]


def test_buckets_stored_as_plain_files_support_reads_and_merges(spark, tmp_path):
    df = make_key_value_df(spark, "('a', 1), ('b', 1), ('c', 1)")
    with_bucket_df = df.withColumn("bucket", expr("pmod(hash(key), 8)"))
    partitioned_table = versions.PartitionedTable(spark, str(tmp_path), "bucket")
    partitioned_table.write(
        {}, with_bucket_df, (), buckets=8, schema=df.schema.jsonValue()
    )
    table = versions.BucketedTable(spark, str(tmp_path), "key", largest_per_key)
    assert collect_sorted_rows(largest_per_key(table.read())) == collect_sorted_rows(df)
    table.merge(make_key_value_df(spark, "('a', 2)"))
    assert collect_sorted_rows(largest_per_key(table.read())) == [
        ("a", 2),
        ("b", 1),
        ("c", 1),
    ]


def test_failed_replace_leaves_table_unchanged(spark, tmp_path):
    replace_table(spark.range(3), str(tmp_path / "plain"))
    with pytest.raises(PySparkException, match="lost"):
        replace_table(
            spark.range(4).selectExpr("if(id = 3, raise_error('lost'), id) AS id"),
            str(tmp_path / "plain"),
        )
    assert spark.read.parquet(str(tmp_path / "plain")).count() == 3


def test_metadata_file_is_never_overwritten(spark, tmp_path):
    path = str(tmp_path / "notes" / "1.json")
    assert files.read_metadata(spark, path) is None
    files.write_note(spark, path, {"by": "first"})
    with pytest.raises(FileExistsError):
        files.write_note(spark, path, {"by": "second"})
    assert files.read_metadata(spark, path) == {"by": "first"}


def test_single_file_export_replaces_all_existing_files(spark, tmp_path):
    replace_table(spark.range(0, 99, 1, 5), str(tmp_path))
    assert (
        replace_with_single_file(spark.range(0, 10, 1, 5), str(tmp_path)).count() == 10
    )
    assert len(list(tmp_path.rglob("*.parquet"))) == 1


def test_republish_picks_up_overwritten_partitioned_table_at_relative_path(
    spark, tmp_path
):
    table_dir = os.path.relpath(tmp_path / "visits")
    database_dir = str(tmp_path / "catalog")
    replace_table(spark.range(3), table_dir)
    table = catalog.publish_table(
        spark, table_dir, "republished", database_folder=database_dir
    )
    assert collect_sorted_rows(catalog.describe_table(spark, table)) == [
        ("transformed_visits", 1, "id", "bigint", 3, 3)
    ]

    make_key_value_df(spark, "(1, 'x'), (2, NULL)").write.partitionBy("key").mode(
        "overwrite"
    ).parquet(table_dir)
    catalog.publish_table(spark, table_dir, "republished", database_folder=database_dir)
    column_stats = collect_sorted_rows(
        catalog.describe_table(spark, table),
        "column_name",
        "row_count",
        "non_null_rows",
    )
    assert column_stats == [("key", 2, 2), ("value", 2, 1)]


def test_publish_never_drops_managed_table(spark, tmp_path):
    spark.sql(f"CREATE DATABASE owning LOCATION '{tmp_path / 'catalog'}'")
    spark.range(3).write.saveAsTable("owning.transformed_visits")
    with pytest.raises(ValueError, match="owns its data"):
        catalog.publish_table(spark, str(tmp_path / "visits"), "owning")
    assert spark.table("owning.transformed_visits").count() == 3


@pytest.mark.parametrize("result", ["gold", "gold/report", "."])
def test_save_query_rejects_paths_overlapping_reserved_directories(
    spark, tmp_path, result
):
    with pytest.raises(ValueError, match="folder of their own"):
        catalog.save_query(
            spark,
            "SELECT 1",
            str(tmp_path / result),
            keep_clear_of=[str(tmp_path / "gold")],
        )


def test_warehouse_load_replaces_table_only_when_row_counts_match(spark, monkeypatch):
    warehouse = get_session_warehouse(spark)

    def read_loaded_rows():
        return collect_sorted_rows(
            warehouse.read_table(spark, "visits", "value", "0", "4")
        )

    warehouse.replace_table(make_key_value_df(spark, "('old', 1)"), "visits")
    assert (
        warehouse.replace_table(
            make_key_value_df(spark, "('é', 99), (NULL, NULL)"), "visits"
        )
        == 2
    )
    assert read_loaded_rows() == [(None, None), ("é", 99)]

    original_write = Warehouse._write
    pending_duplicate_writes = [True] * (MAX_LOAD_ATTEMPTS + 1)

    def write_with_task_retries(self, rows, table, mode):
        should_duplicate = (
            mode == "append"
            and pending_duplicate_writes
            and pending_duplicate_writes.pop()
        )
        original_write(
            self, rows.union(rows) if should_duplicate else rows, table, mode
        )

    monkeypatch.setattr(Warehouse, "_write", write_with_task_retries)
    with pytest.raises(IncompleteLoadError):
        warehouse.replace_table(
            make_key_value_df(spark, "('never whole', 3)"), "visits"
        )
    assert read_loaded_rows() == [(None, None), ("é", 99)]
    warehouse.replace_table(make_key_value_df(spark, "('whole at last', 3)"), "visits")
    assert read_loaded_rows() == [("whole at last", 3)]


def mock_cluster_session(**settings):
    return SimpleNamespace(
        conf=settings,
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )


def test_cluster_requires_shared_scratch_and_warehouse_locations():
    configured_session = mock_cluster_session(
        **{"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    assert scratch.new_scratch_path(configured_session, "staged").startswith(
        "hdfs:///shared/hearthlake-"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(mock_cluster_session(), "staged")
    with pytest.raises(RuntimeError, match="warehouse.url"):
        get_session_warehouse(mock_cluster_session())


def test_materialized_rows_are_computed_once(spark):
    materialized_df = scratch.materialize(
        spark.range(5).select(expr("reflect('java.util.UUID', 'randomUUID') AS token"))
    )
    assert collect_sorted_rows(materialized_df) == collect_sorted_rows(
        materialized_df.select("token")
    )
