"""Loads, snapshots, quarantine, bulk load, replay and the streams."""

from __future__ import annotations

import os
from decimal import Decimal as D

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fundlens_frames import make_tables, spark_rows
from fundlens import jobs
from fundlens.operators import integrity, reports, summaries
from fundlens.plans import audit, bulk_load, judged, replay
from fundlens.schema import SCHEMAS, TABLE_NAMES
from fundlens.sources import raw
from fundlens.sources.parquet import load_tables
from fundlens.streaming import jobs as streams


def _campaign(cid, name=None):
    return (cid, None, name or f"c{cid}", None, None, None)


def _deposit(did, cid, donor=None, amount=D("1.00"), method="card"):
    return (did, cid, donor, amount, None, method)


def test_snapshot_round_trip_and_refusal(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "snap")
    counts = {r.table_name: r.rows_written for r in jobs.save_tables_snapshot(spark, small_dir, out).collect()}
    source, copy = load_tables(spark, small_dir), load_tables(spark, out)
    for name in TABLE_NAMES:
        assert copy.get(name).schema == SCHEMAS[name]
        assert source.get(name).exceptAll(copy.get(name)).count() == 0
        assert copy.get(name).exceptAll(source.get(name)).count() == 0
        assert counts[name] == source.get(name).count()
    with pytest.raises(FileExistsError):
        raw.save_tables_snapshot(source, out)


def test_load_raw_refuses_a_changed_schema(spark, small_dir, scratch_dir):
    bad = os.path.join(scratch_dir, "bad")
    for name in TABLE_NAMES:
        df = spark.read.parquet(os.path.join(small_dir, f"{name}.parquet"))
        if name == "donors":
            df = df.withColumn("donor_id", F.col("donor_id").cast("string"))
        df.write.parquet(os.path.join(bad, f"{name}.parquet"))
    with pytest.raises(Exception):
        raw.load_raw_tables(spark, bad, os.path.join(scratch_dir, "out"))


def test_load_raw_sets_aside_long_values(spark, scratch_dir):
    t = make_tables(spark, campaigns=[_campaign(1), _campaign(2, "x" * 201)])
    src = os.path.join(scratch_dir, "src")
    raw.save_tables_snapshot(t, src)
    summary = {r.table_name: tuple(r)[1:] for r in raw.load_raw_tables(spark, src, os.path.join(scratch_dir, "o")).collect()}
    assert summary["campaigns"] == (2, 1, 1)
    held = judged.read_judged(spark, os.path.join(scratch_dir, "o"), "campaigns", judged.REFUSED)
    assert [(r.table_name, r.column_name, r.campaign_id) for r in held.collect()] == [
        ("campaigns", "name", 2)
    ]


def test_quarantine_accounts_for_every_row(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    summary = audit.quarantine_invalid_rows(t, os.path.join(scratch_dir, "q")).collect()
    assert len(summary) == 12
    for r in summary:
        assert r.rows_in == r.rows_clean + r.rows_quarantined + r.copies_dropped


def test_quarantine_rules_on_hand_built_rows(spark, scratch_dir):
    t = make_tables(
        spark,
        campaigns=[_campaign(1), _campaign(1), _campaign(2), _campaign(2, "other")],
        funds=[_deposit(1, 1), _deposit(2, 9), _deposit(3, None, 5)] + [_deposit(None, 9)] * 3,
        donors=[(5, "d", None, "gold")],
    )
    out = os.path.join(scratch_dir, "q")
    summary = {r.table_name: tuple(r)[1:] for r in audit.quarantine_invalid_rows(t, out).collect()}
    assert summary["campaigns"] == (4, 1, 2, 1) and summary["funds"] == (6, 2, 2, 2)
    refused = [judged.read_judged(spark, out, name, judged.REFUSED) for name in TABLE_NAMES]
    held = {(r.table_name, r.rule) for df in refused for r in df.collect()}
    assert ("funds", "null_key") in held
    clean = judged.kept_tables(spark, out)
    assert ("campaigns", "duplicate_key") in held
    assert ("funds", "foreign_key") in held and ("donors", "tier") in held
    assert [r.campaign_id for r in clean.campaigns.collect()] == [1]
    # A deposit to a campaign that is quarantined still names an input parent.
    assert {r.deposit_id for r in clean.funds.collect()} == {1, 3}


def test_bulk_load_rejects_children_of_rejected_parents(spark, scratch_dir):
    t = make_tables(
        spark,
        campaigns=[_campaign(1), _campaign(2, "x" * 201)],
        volunteers=[(1, "v", 2, "Beginner", None)],
        participates_in=[(1, 1), (2, 1), (1, 1)],
    )
    out = os.path.join(scratch_dir, "bulk")
    summary = {r.table_name: (r.rows_loaded, r.rows_rejected) for r in
               bulk_load.bulk_load_with_rules(t, out).collect()}
    assert summary["campaigns"] == (1, 1)
    assert summary["participates_in"] == (1, 2)
    loaded = bulk_load.loaded_tables(spark, out).volunteers.collect()
    assert [(r.num_participated_in, r.tier) for r in loaded] == [(3, "Experienced")]


def test_replay_resumes_without_counting_twice(spark, scratch_dir):
    vols = [(i, f"v{i}", 1, None, None) for i in range(1, 6)]
    t = make_tables(spark, campaigns=[_campaign(c) for c in range(1, 5)], volunteers=vols)
    pairs = [(c, v) for c in range(1, 5) for v in range(1, 6) if (c + v) % 2 == 0] + [(9, 1)]
    log = spark.createDataFrame(pairs, SCHEMAS["participates_in"]).withColumn(
        "batch", F.col("campaign_id") % 3
    )
    expected = spark_rows(
        integrity.apply_participation(t.volunteers, log.drop("batch"), t.campaigns)
    )
    folder = os.path.join(scratch_dir, "replay")
    # Stop after the first batch, then resume with the whole log.
    replay.replay_enrolments(t, log.filter("batch = 0"), folder)
    final, counts = replay.replay_enrolments(t, log, folder)
    assert spark_rows(final) == expected
    per_batch = {r.batch: (r.accepted, r.rejected) for r in counts.collect()}
    assert sum(a for a, _ in per_batch.values()) == len(pairs) - 1
    again, _ = replay.replay_enrolments(t, log, folder)
    assert spark_rows(again) == expected


def _drop_file(spark, folder, name, table, rows):
    """Place one new Parquet file in a watched folder, as an exporter would."""
    os.makedirs(folder, exist_ok=True)
    pq.write_table(
        spark.createDataFrame(rows, SCHEMAS[table]).toArrow(), os.path.join(folder, f"{name}.parquet")
    )


def test_streams_count_each_deposit_once_across_restarts(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    state = os.path.join(scratch_dir, "state")
    quarantine_state = os.path.join(scratch_dir, "quarantine")
    t = make_tables(spark, campaigns=[_campaign(7)], donors=[(1, "d", None, None)])
    first = [_deposit(1, 7, 1, D("10.00")), _deposit(2, None, None, D("5.00"))]
    second = [_deposit(1, 7, 1, D("10.00")), _deposit(3, 7, 9, D("2.50")),
              _deposit(4, 8, None, D("1.00"), "x" * 151)]
    _drop_file(spark, source, "part1", "funds", first)
    streams.stream_campaign_inflows(spark, source, state)
    streams.stream_deposit_quarantine(spark, source, t, quarantine_state)
    _drop_file(spark, source, "part2", "funds", second)
    streams.stream_campaign_inflows(spark, source, state)
    streams.stream_deposit_quarantine(spark, source, t, quarantine_state)
    totals = {r.campaign_id: r.inflow for r in streams.current_campaign_inflows(spark, state).collect()}
    assert totals == {7: D("12.50"), None: D("5.00"), 8: D("1.00")}
    decisions = {r.deposit_id: r.rule for r in streams.deposit_decisions(spark, quarantine_state).collect()}
    assert decisions == {1: None, 2: None, 3: "donor_fk", 4: "campaign_fk"}


def test_participation_stream_matches_the_batch_rule(spark, scratch_dir):
    source = os.path.join(scratch_dir, "pairs")
    t = make_tables(spark, campaigns=[_campaign(1), _campaign(2)],
                    volunteers=[(1, "a", 1, None, None), (2, "b", None, None, None)])
    rows = [(1, 1), (2, 1), (1, 1), (9, 2), (1, 2)]
    _drop_file(spark, source, "a", "participates_in", rows[:3])
    streams.stream_participation_counter(spark, source, t, os.path.join(scratch_dir, "s"))
    _drop_file(spark, source, "b", "participates_in", rows)
    streams.stream_participation_counter(spark, source, t, os.path.join(scratch_dir, "s"))
    got = streams.current_participation(spark, t, os.path.join(scratch_dir, "s"))
    links = spark.createDataFrame(rows, SCHEMAS["participates_in"])
    want = integrity.apply_participation(t.volunteers, links, t.campaigns)
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_approx_donors_within_the_allowed_error(spark, small_dir):
    t = load_tables(spark, small_dir)
    exact = {
        r.campaign_id: r.n
        for r in t.funds.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.countDistinct("donor_id").alias("n"))
        .collect()
    }
    approx = {r.campaign_id: r.donors for r in summaries.approx_donors_per_campaign(t).collect()}
    assert approx.keys() == exact.keys()
    for cid, n in exact.items():
        if n <= 100:
            assert approx[cid] == n
        else:
            assert abs(approx[cid] - n) <= 0.10 * n


def test_event_staffing_counts_match_available_volunteers(spark, small_dir):
    t = load_tables(spark, small_dir)
    per_event = reports.available_volunteers(t).groupBy("event_id").count()
    staffing = summaries.event_staffing(t).filter(F.col("available") > 0)
    joined = staffing.join(per_event, "event_id", "full")
    assert joined.filter(F.col("available").isNull() | F.col("count").isNull()
                         | (F.col("available") != F.col("count"))).count() == 0


def test_bulk_load_keeps_one_row_per_key_and_counts_copies(spark, scratch_dir):
    t = make_tables(
        spark,
        campaigns=[_campaign(1, "b"), _campaign(1, "a"), _campaign(1, "a"), _campaign(2)] * 1,
        holds=[(2, 5)] * 4,
        gatherings=[(5, "e", None, None, None, None)],
    )
    out = os.path.join(scratch_dir, "bulk-dups")
    summary = {r.table_name: (r.rows_offered, r.rows_loaded, r.rows_rejected) for r in
               bulk_load.bulk_load_with_rules(t, out).collect()}
    assert summary["campaigns"] == (4, 2, 2) and summary["holds"] == (4, 1, 3)
    loaded = bulk_load.loaded_tables(spark, out).campaigns
    assert sorted((r.campaign_id, r.name) for r in loaded.collect()) == [(1, "a"), (2, "c2")]
    rejected = judged.read_judged(spark, out, "holds", judged.REFUSED).collect()
    assert [(r.rule, r.copies) for r in rejected] == [("duplicate_key", 3)]


def test_bulk_load_takes_the_valid_row_of_a_key(spark, scratch_dir):
    t = make_tables(
        spark, campaigns=[_campaign(1)], funds=[_deposit(5, 1, method="z"), _deposit(5, 9, method="a")]
    )
    out = os.path.join(scratch_dir, "bulk-valid")
    summary = {r.table_name: tuple(r)[1:] for r in bulk_load.bulk_load_with_rules(t, out).collect()}
    assert summary["funds"] == (2, 1, 1)
    assert [r.campaign_id for r in bulk_load.loaded_tables(spark, out).funds.collect()] == [1]
    rejected = judged.read_judged(spark, out, "funds", judged.REFUSED).collect()
    assert [(r.campaign_id, r.rule) for r in rejected] == [(9, "foreign_key")]


def test_replay_refuses_a_pair_of_an_earlier_batch(spark, scratch_dir):
    t = make_tables(spark, campaigns=[_campaign(1)], volunteers=[(1, "v", 0, None, None)])
    log = spark.createDataFrame([(1, 1, 0), (1, 1, 2), (1, 1, 2)], "campaign_id long, volunteer_id long, batch long")
    final, counts = replay.replay_enrolments(t, log, os.path.join(scratch_dir, "again"))
    assert {tuple(r) for r in counts.collect()} == {(0, 1, 0), (2, 0, 1)}
    assert [r.num_participated_in for r in final.collect()] == [1]


def test_replay_looks_up_parents_once_for_all_batches(spark, scratch_dir, monkeypatch):
    calls, judge = [], replay.judge_pairs
    monkeypatch.setattr(replay, "judge_pairs", lambda t, pairs: calls.append(1) or judge(t, pairs))
    t = make_tables(spark, campaigns=[_campaign(1), _campaign(2)], volunteers=[(1, "v", 0, None, None)])
    log = spark.createDataFrame(
        [(1, 1, 0), (2, 1, 1), (1, 1, 1), (3, 1, 2), (2, 9, 3)], "campaign_id long, volunteer_id long, batch long"
    )
    final, counts = replay.replay_enrolments(t, log, os.path.join(scratch_dir, "once"))
    assert {tuple(r) for r in counts.collect()} == {(0, 1, 0), (1, 1, 1), (2, 0, 1), (3, 0, 1)}
    assert [r.num_participated_in for r in final.collect()] == [2]
    assert len(calls) == 1


def test_loads_do_not_sort_rows_by_status(spark, scratch_dir, monkeypatch):
    seen, write = [], bulk_load.write_judged

    def watched(rows, name, out):
        seen.append(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
        write(rows, name, out)

    monkeypatch.setattr(bulk_load, "write_judged", watched)
    before = spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")
    bulk_load.bulk_load_with_rules(make_tables(spark, campaigns=[_campaign(1)]), os.path.join(scratch_dir, "load"))
    assert set(seen) == {"3"}
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == before


def test_micro_batches_are_planned_adaptively(spark, scratch_dir):
    source = os.path.join(scratch_dir, "incoming")
    _drop_file(spark, source, "a", "funds", [_deposit(1, 7), _deposit(2, 8), _deposit(3, None)])
    t = make_tables(spark, campaigns=[_campaign(7)])
    seen = []

    def on_batch(batch, batch_id):
        conf = batch.sparkSession.conf
        with streams.planned_as_batch(batch):
            missing = streams.missing_ids(batch, "campaign_id", t.campaigns)
            plan = missing._jdf.queryExecution().executedPlan().toString()
            seen.append(("AdaptiveSparkPlan" in plan, [r.campaign_id for r in missing.collect()]))
        seen.append(conf.get(streams.ADAPTIVE_KEY))

    stream = streams.read_stream(spark, source, "funds").dropDuplicates(["deposit_id"])
    streams.run_to_end(stream, os.path.join(scratch_dir, "state"), on_batch)
    assert seen == [(True, [8]), "false"]


def test_parent_ids_are_not_sent_whole_to_every_task(spark):
    t = make_tables(spark, funds=[_deposit(1, 7), _deposit(2, 8), _deposit(3, 8), _deposit(4, None)])
    parent = spark.range(8).union(spark.range(8)).withColumnRenamed("id", "campaign_id")
    missing = streams.missing_ids(t.funds, "campaign_id", parent)
    assert "Broadcast" not in missing._jdf.queryExecution().executedPlan().toString()
    assert [r.campaign_id for r in missing.collect()] == [8]
