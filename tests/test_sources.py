"""Tests for read/write round trips and failure handling in the data sources."""

import itertools
import math
import random
from datetime import datetime, timedelta
from unittest import mock

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, raise_error, when

from gaugeboard.session import scoped_settings
from gaugeboard.sources import catalog
from gaugeboard.sources.batch_table import BatchTable, UpsertTable, AdditiveTable
from gaugeboard.sources.folders import Folder
from gaugeboard.sources.scratch_database import scratch_table, get_session_database
from gaugeboard.workspace import Workspace, ensure_checkpoint_dir
from tests.support import assert_same_rows, collect_rows, table


def test_save_table_does_not_overwrite_existing_table(spark, workspace):
    table_name = workspace.table("numbers")
    catalog.save_table(spark.range(5), table_name)
    with pytest.raises(AnalysisException, match="ALREADY_EXISTS"):
        catalog.save_table(spark.range(9), table_name)
    assert catalog.read_table(spark, table_name).count() == 5
    assert catalog.preview(spark, table_name).count() == 3


def test_append_partition_matches_columns_by_name(spark, workspace):
    table_name = workspace.table("parts")
    catalog.save_table(
        table(spark, "a STRING, b STRING, dt STRING", [("a0", "b0", "old")]),
        table_name,
        ["dt"],
    )
    reordered_df = table(spark, "B STRING, a STRING", [("b1", "a1")])
    for _ in range(2):
        catalog.append_partition(reordered_df, table_name, {"dt": "new"})
    conflicting_col_df = reordered_df.withColumn("DT", lit("x"))
    missing_col_df = reordered_df.drop("a")
    for df, partition_spec in (
        (conflicting_col_df, {"dt": "new"}),
        (missing_col_df, {"dt": "new"}),
        (reordered_df, {}),
    ):
        with pytest.raises(ValueError):
            catalog.append_partition(df, table_name, partition_spec)
    assert_same_rows(
        catalog.read_table(spark, table_name),
        [("a0", "b0", "old"), ("a1", "b1", "new"), ("a1", "b1", "new")],
    )


def test_partitions_are_visible_only_after_registration(spark, workspace):
    table_name = workspace.table("days")
    df = table(spark, "n INT, day STRING", [(1, "02"), (2, "10")])
    catalog.create_table(spark, table_name, df.schema, ["day"])
    location = catalog.get_table_location(spark, table_name)
    catalog.write_partition_folders(df, location, ["day"])
    original_files = sorted(spark.read.parquet(location).inputFiles())
    assert catalog.read_table(spark, table_name).count() == 0
    for _ in range(2):
        assert_same_rows(
            catalog.register_partitions(spark, table_name), [("day=02",), ("day=10",)]
        )
        assert_same_rows(catalog.read_table(spark, table_name), collect_rows(df))
    assert sorted(spark.read.parquet(location).inputFiles()) == original_files


@pytest.mark.parametrize("slices", [1, 2, 7, 30])
def test_time_partitioned_read_has_no_missing_or_duplicate_rows(spark, slices):
    timestamps = [
        datetime(2020, 1, 1) + timedelta(milliseconds=500 * step)
        for step in range(-2, 31)
    ]
    with scratch_table(
        spark, table(spark, "`时间` TIMESTAMP_NTZ", zip([*timestamps, None]))
    ) as (database, table_name):
        assert_same_rows(
            database.read_time_range(
                spark, table_name, "时间", timestamps[2], timestamps[-3], slices
            ),
            zip(timestamps[3:-3]),
        )


@pytest.mark.parametrize("limit", [4, 19, 99])
def test_value_partitioned_read_has_no_missing_or_duplicate_rows(spark, limit):
    with scratch_table(spark, table(spark, "n BIGINT", zip([*range(21), None]))) as (
        database,
        table_name,
    ):
        assert_same_rows(
            database.read_above_limits(spark, table_name, ["n"], {"n": limit}, 5),
            zip(range(limit + 1, 21)),
        )


def test_scratch_table_is_dropped_on_exit(spark):
    with scratch_table(spark, spark.range(3)) as (database, table_name):
        assert database.read_table(spark, table_name).count() == 3
    with pytest.raises(Exception, match="does not exist"):
        database.read_table(spark, table_name)


def test_cluster_requires_checkpoint_dir_and_jdbc_url():
    cluster_session = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "conf.getAll": {},
            "conf.get.return_value": None,
        }
    )
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(cluster_session)
    with pytest.raises(RuntimeError, match="spark.gaugeboard.jdbc.url"):
        get_session_database(cluster_session)


def test_workspaces_get_unique_roots_under_configured_checkpoint_dir(spark, tmp_path):
    ensure_checkpoint_dir(spark)
    with scoped_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with scoped_settings(spark, {"spark.checkpoint.dir": tmp_path}):
            first, second = Workspace(spark), Workspace(spark)
    assert first.root.startswith(f"file:{tmp_path}/") and first.root != second.root


def test_batch_table_skips_duplicate_and_rejects_out_of_order_batches(spark, workspace):
    batch_table = BatchTable(spark, workspace.path("log"), "id BIGINT")
    assert collect_rows(batch_table.read()) == []
    assert [
        batch_table.write(spark.range(2), batch_no) for batch_no in (1, 1, 5, 1)
    ] == [True, False, True, False]
    with pytest.raises(ValueError, match="too late"):
        batch_table.write(spark.range(2), 3)
    assert_same_rows(batch_table.history(), [(0, 1), (1, 1), (0, 5), (1, 5)])


def test_upsert_table_replaces_rows_by_key_and_limits_live_folders(spark, workspace):
    upsert_table = UpsertTable(
        spark, workspace.path("keyed"), "key STRING, n INT", ["key"], max_folders=2
    )
    expected = {}
    for batch_no, keys in enumerate(
        [["a", None], ["b"], ["a"], [None], [], ["c", "b"]]
    ):
        expected |= dict.fromkeys(keys, batch_no)
        upsert_table.write(
            table(spark, "key STRING, n INT", [(key, batch_no) for key in keys]),
            batch_no,
        )
        assert_same_rows(upsert_table.read(), expected.items())
        assert len(upsert_table.live_folders()) <= 2


def test_failed_merge_leaves_table_unchanged(spark, workspace):
    upsert_table = UpsertTable(
        spark, workspace.path("keyed"), "id BIGINT, n BIGINT", ["id"]
    )
    increments_df = spark.range(4).withColumn("n", lit(1))
    agg_exprs = [F.sum("n").alias("n")]
    upsert_table.merge(increments_df, 1, agg_exprs)
    with pytest.raises(Exception, match="stopped"):
        upsert_table.merge(
            increments_df.withColumn(
                "n", when(col("id") < 3, 1).otherwise(raise_error("stopped"))
            ),
            2,
            agg_exprs,
        )
    assert_same_rows(upsert_table.read(), collect_rows(increments_df))
    upsert_table.merge(increments_df.filter("id > 1"), 2, agg_exprs)
    assert_same_rows(upsert_table.read(), enumerate([1, 1, 2, 2]))
    assert upsert_table.history().filter("batch_no = 2").count() == 2


def test_per_batch_listings_and_reads_stay_bounded_as_history_grows(
    spark, workspace, monkeypatch
):
    counts_table = AdditiveTable(
        spark, workspace.path("counts"), "id BIGINT, n BIGINT", ["id"], max_folders=8
    )
    counts_table.write(spark.range(200_000, numPartitions=1).withColumn("n", lit(1)), 0)
    listing_sizes = []
    original_matches = Folder._matches
    batch_stats = []
    monkeypatch.setattr(
        Folder,
        "_matches",
        lambda *args: listing_sizes.append(len(entries := original_matches(*args)))
        or entries,
    )
    for batch_no in range(1, 100):
        listing_sizes.clear()
        counts_table.write(
            spark.range(1, numPartitions=1).withColumn("n", lit(1)), batch_no
        )
        batch_stats.append((sum(listing_sizes), len(counts_table.live_folders())))
    # Each batch lists the directories leading to its group of 32, the group itself, and one entry per live folder.
    assert max(entry_count for entry_count, _ in batch_stats) <= 6 + 32 + 8
    assert max(folder_count for _, folder_count in batch_stats) == 8
    assert (
        counts_table.live_folders()[-1].name == "0" * 19
    ), "the large first batch is never written again"
    assert collect_rows(counts_table.read().filter("id < 2").orderBy("id")) == [
        (0, 100),
        (1, 1),
    ]
