"""Refreshing stored tables from an export, and merging what streams leave behind."""

from __future__ import annotations

import os

import pytest

from fundlens_frames import make_tables, spark_rows
from fundlens.plans import catalog, refresh
from fundlens.streaming import jobs as streams
from fundlens.streaming import merged

ROWS = "item_id long, name string, tags array<long>"


def write(spark, folder, name, rows):
    path = os.path.join(folder, name)
    spark.createDataFrame(rows, ROWS).write.parquet(path)
    return path


def changes(df):
    return {(r.table_name, r.row_key, r.change) for r in df.collect()}


def test_refresh_records_changes_and_switches_versions(spark, scratch_dir):
    old = [(1, "a", [1]), (2, None, None), (3, "c", []), (4, "d", None), (4, "d", None)]
    first = {n: write(spark, scratch_dir, n, old) for n in ("items", "others")}
    new = spark.createDataFrame(
        [(1, "a ", [1]), (2, None, None), (4, "d", None), (5, "e", [2]), (None, "n", None)], ROWS
    )
    store = os.path.join(scratch_dir, "store")
    found = refresh.refresh(spark, store, {"items": new, "others": spark.read.parquet(first["others"])}, first)
    assert changes(found) == {
        ("items", 1, "changed"), ("items", 3, "deleted"), ("items", 5, "inserted"),
        ("items", None, "inserted"),
    }
    now = refresh.stored_tables(spark, store)
    assert spark_rows(now["items"]) == spark_rows(new)
    assert now["others"].inputFiles() == spark.read.parquet(first["others"]).inputFiles()
    log = spark.read.parquet(os.path.join(store, "data-1-*", "changes", "items.parquet"))
    (row,) = log.where("row_key = 1").collect()
    assert (row.old.name, row.new.name) == ("a", "a ")
    assert changes(refresh.refresh(spark, store, {"items": new})) == set()
    assert refresh.latest_version(spark, store) == 2


def test_rows_that_share_a_key_are_compared_one_by_one(spark):
    old = spark.createDataFrame([(1, "a", None), (1, "b", None), (2, "x", None)], ROWS)
    new = spark.createDataFrame([(1, "b", None), (1, "c", None), (1, "d", None), (2, "x", None)], ROWS)
    found = {(r.row_key, r.change, (r.new or r.old).name) for r in refresh.row_changes(old, new).collect()}
    assert found == {(1, "deleted", "a"), (1, "inserted", "c"), (1, "inserted", "d")}


def test_rows_are_shuffled_once_to_compare_them(spark):
    old = spark.createDataFrame([(1, "a", None), (1, "b", None), (None, "x", None)], ROWS)
    new = spark.createDataFrame([(1, "b", None), (2, "c", [1]), (None, "y", None)], ROWS)
    found = refresh.row_changes(old, new)
    assert found._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    assert {(r.row_key, r.change, r.old and r.old.name, r.new and r.new.name) for r in found.collect()} == {
        (1, "deleted", "a", None), (2, "inserted", None, "c"), (None, "changed", "x", "y"),
    }


def test_a_refresh_that_stopped_midway_changes_nothing(spark, scratch_dir):
    first = {"items": write(spark, scratch_dir, "items", [(1, "a", None)])}
    store = os.path.join(scratch_dir, "store")
    write(spark, os.path.join(store, "data-1-x"), "items.parquet", [(9, "half", None)])
    with pytest.raises(FileNotFoundError):
        refresh.stored_tables(spark, store)
    new = spark.createDataFrame([(2, "b", None)], ROWS)
    assert len(changes(refresh.refresh(spark, store, {"items": new}, first))) == 2
    assert spark_rows(refresh.stored_tables(spark, store)["items"]) == spark_rows(new)


def test_merging_keeps_every_streamed_row_once(spark, scratch_dir):
    t = make_tables(spark, campaigns=[(1, None, "c", None, None, None)])
    source, folder = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")

    def arrive(start):
        rows = [(start + k, [1, 2][k % 2], None, k, None, None) for k in range(6)]
        frame = spark.createDataFrame(rows, "a long, b long, c long, d int, e timestamp_ntz, f string")
        typed = frame.selectExpr("a deposit_id", "b campaign_id", "c donor_id", "cast(d as decimal(15,2)) amount",
                                 "e deposit_date", "f payment_method")
        typed.coalesce(1).write.mode("append").parquet(source)
        streams.stream_deposit_quarantine(spark, source, t, folder, max_files_per_trigger=1)

    arrive(0)
    arrive(10)
    before = {n: spark_rows(df) for n, df in streams.deposit_parts(spark, folder).items()}
    # A merge that stopped midway left a folder without its mark.
    spark.range(3).write.parquet(os.path.join(folder, "funds-merged", "upto-1-0"))
    os.remove(os.path.join(folder, "funds-merged", "upto-1-0", "_SUCCESS"))
    found = {r.table_name: r for r in streams.compact_deposits(spark, folder).collect()}
    assert {n: (r.rows, r.files_after) for n, r in found.items()} == {"funds": (6, 1), "quarantine": (6, 1)}
    assert {n: spark_rows(df) for n, df in streams.deposit_parts(spark, folder).items()} == before
    arrive(20)
    assert streams.deposit_decisions(spark, folder).count() == 18
    again = {r.table_name: r for r in streams.compact_deposits(spark, folder, rows_per_file=4).collect()}
    assert again["funds"].rows == 9 and again["funds"].files_after <= 3
    assert merged.newest_merge(spark, folder, "funds")[0] == 2


def test_the_third_view_reads_the_members(spark):
    t = make_tables(spark, donors=[(1, "ann", None, None)], funds=[(1, None, 1, None, None, None)])
    members = spark.createDataFrame([(1, "ann")], "member_id long, name string")
    assert [r.name for r in catalog.run_named_view(t, "q3", members).collect()] == ["ann"]
    with pytest.raises(ValueError):
        catalog.run_named_view(t, "Q3")
