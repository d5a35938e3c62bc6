"""Saved writes, dates in other time zones, load checks, and lookups by id lists."""

from __future__ import annotations

import os
from datetime import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from fundlens.functions import bar, day_of, ts_literal
from fundlens.operators import reports, summaries, writes
from fundlens.plans.saved_writes import apply_saved, save_write
from fundlens.sources import raw
from fundlens_frames import make_tables


def campaign(cid, name=None):
    return (cid, None, name or f"c{cid}", None, None, None)


def test_saved_events_come_with_their_links(spark, scratch_dir):
    t = make_tables(spark, campaigns=[campaign(1)], gatherings=[(5, "old", None, None, None, D(1))])
    batch = spark.createDataFrame(
        [(1, 1, "new"), (2, 9, "no campaign")], "seq long, campaign_id long, name string"
    ).selectExpr("*", "null as location", "null as description", "null as event_time")
    folder = os.path.join(scratch_dir, "write")
    outcome = save_write(t, writes.add_events(t, batch), folder)
    assert sorted((r.seq, r.event_id, r.rule) for r in outcome.collect()) == [
        (1, 6, None), (2, None, "campaign_fk"),
    ]
    after = apply_saved(spark, t, folder)
    assert {r.event_id for r in after.gatherings.collect()} == {5, 6}
    assert [tuple(r) for r in after.holds.collect()] == [(1, 6)]
    with pytest.raises(FileExistsError):
        save_write(t, writes.add_events(t, batch), folder)
    with pytest.raises(FileNotFoundError):
        apply_saved(spark, t, os.path.join(scratch_dir, "never"))


def test_saved_deletes_rewrite_only_what_changed(spark, scratch_dir):
    t = make_tables(spark, campaigns=[campaign(1), campaign(2)], holds=[(1, 5), (2, 5)])
    folder = os.path.join(scratch_dir, "write")
    save_write(t, writes.delete_campaigns(t, [1]), folder)
    after = apply_saved(spark, t, folder)
    assert [r.campaign_id for r in after.campaigns.collect()] == [2]
    assert [tuple(r) for r in after.holds.collect()] == [(2, 5)]
    assert after.gatherings is t.gatherings


def test_requests_for_refused_campaigns_get_an_outcome(spark):
    t = make_tables(spark, volunteers=[(7, "v", 0, None, None)])
    batch = spark.createDataFrame([(1, "ok"), (2, "x" * 201)], "seq long, name string").selectExpr(
        "*", "1 as cost", "null as description", "null as start_date", "null as end_date",
        "null as expense_date", "'p' as purpose", "'t' as expense_type",
    )
    asked = spark.createDataFrame([(1, 7), (2, 7)], "campaign_seq long, volunteer_id long")
    events = spark.createDataFrame([(1, 2, "e")], "seq long, campaign_seq long, name string").selectExpr(
        "*", "null as location", "null as description", "null as event_time"
    )
    done = writes.setup_campaigns(t, batch, "2025-06-15", asked, events)
    found = {(r.campaign_seq, r.rule) for r in done.follow_ups["volunteers"].collect()}
    assert found == {(1, None), (2, "campaign")}
    assert [r.rule for r in done.follow_ups["events"].collect()] == ["campaign"]


@pytest.mark.parametrize("zone", ["UTC", "Asia/Tokyo", "America/Los_Angeles"])
def test_dates_do_not_depend_on_the_time_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        row = spark.range(1).select(
            day_of("2025-06-15 12:30:00").cast("string"), ts_literal("2025-06-15 12:30:00").cast("string")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert tuple(row) == ("2025-06-15 00:00:00", "2025-06-15 12:30:00")


def test_fractional_bars_and_totals_with_undated_deposits(spark):
    assert spark.range(1).select(bar(F.lit(D("0.30")), 0.1)).first()[0] == "###"
    funds = [(1, 1, 1, D(5), dt(2020, 1, 1), None), (2, 1, 1, D(7), None, None)]
    t = make_tables(spark, donors=[(1, "d", None, None)], funds=funds)
    assert [r.total for r in summaries.lapsed_donors(t, "2025-06-15").collect()] == [D(12)]


def test_a_differing_second_file_is_refused(spark, small_dir, scratch_dir):
    path = os.path.join(scratch_dir, "donors.parquet")
    donors = spark.read.parquet(os.path.join(small_dir, "donors.parquet"))
    donors.write.parquet(path)
    raw.check_schema(spark, scratch_dir, "donors")
    donors.drop("tier").write.mode("append").parquet(path)
    with pytest.raises(raw.SchemaMismatch):
        raw.check_schema(spark, scratch_dir, "donors")


def test_lookups_take_repeated_and_unknown_ids(spark):
    t = make_tables(
        spark, campaigns=[campaign(1), campaign(2)], volunteers=[(7, "v", 0, None, None)],
        participates_in=[(1, 7), (2, 7)],
    )
    ids = spark.createDataFrame([(1,), (1,), (99,)], "id long")
    for asked in ([1, 1, 99, None], ids):
        assert [r.campaign_id for r in reports.campaign_details(t, asked).collect()] == [1]
        assert reports.campaign_roster(t, asked).count() == 1
