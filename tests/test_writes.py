"""Batch writes, id assignment, coercion and the participation counter."""

from __future__ import annotations

from datetime import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from fundlens_frames import make_tables
from fundlens.operators import integrity, writes
from fundlens.schema import SCHEMAS


def _volunteer(vid, n, tier=None):
    return (vid, f"v{vid}", n, tier, None)


def _campaign(cid):
    return (cid, None, f"c{cid}", None, None, None)


def test_assign_ids_never_collide_and_ignore_partitioning(spark):
    existing = spark.createDataFrame([(5,), (40,)], "deposit_id bigint")
    batch = spark.createDataFrame([(1,), (2,), (7,)], "seq bigint")
    one = integrity.assign_ids(batch, existing, "deposit_id")
    many = integrity.assign_ids(batch.repartition(3), existing.repartition(2), "deposit_id")
    assert sorted(tuple(r) for r in one.collect()) == [(1, 41), (2, 42), (7, 47)]
    assert sorted(tuple(r) for r in many.collect()) == sorted(tuple(r) for r in one.collect())


def test_assign_ids_start_at_zero_for_an_empty_table(spark):
    existing = spark.createDataFrame([], "k bigint")
    batch = spark.createDataFrame([(3,)], "seq bigint")
    assert integrity.assign_ids(batch, existing, "k").collect()[0].new_id == 3


def test_coerce_types_rules(spark):
    # Made-up deposits written as text, some deliberately malformed.
    rows = [
        (1, " 12 ", "3", "4", " 1.005 ", "2024-01-31 10:00:00", "card"),
        (2, "1", "1", "1", "abc", "2024-01-31 10:00:00", "card"),
        (3, "1", "1", "1", "1.00", "2024-02-30 10:00:00", "card"),
        (4, "1", "1", "1", "12345678901234.00", None, "card"),
        (5, "1", "1", "1", "", None, "card"),
        (6, "1", None, None, None, None, "x" * 151),
        (7, None, None, None, None, None, None),
    ]
    batch = spark.createDataFrame(
        rows, "seq bigint, deposit_id string, campaign_id string, donor_id string, amount string, "
        "deposit_date string, payment_method string",
    )
    got = {r.seq: (r.accepted, r.column_name, r.rule) for r in
           integrity.coerce_types(batch, "funds").collect()}
    assert got == {
        1: (True, None, None),
        2: (False, "amount", "type"),
        3: (False, "deposit_date", "type"),
        4: (False, "amount", "overflow"),
        5: (False, "amount", "type"),
        6: (False, "payment_method", "length"),
        7: (True, None, None),
    }
    typed = integrity.coerced_rows(batch, "funds").filter("seq = 1").collect()[0]
    assert typed.amount == D("1.01") and typed.deposit_id == 12
    assert typed.deposit_date == dt(2024, 1, 31, 10)


def test_apply_participation_in_parts_equals_whole(spark):
    volunteers = spark.createDataFrame(
        [_volunteer(1, 1), _volunteer(2, None), _volunteer(3, 2, "Experienced")],
        SCHEMAS["volunteers"],
    )
    campaigns = spark.createDataFrame([_campaign(10), _campaign(11)], SCHEMAS["campaigns"])
    links = spark.createDataFrame(
        [(10, 1), (11, 1), (10, 1), (10, 2), (99, 3), (10, 3)], "campaign_id bigint, volunteer_id bigint"
    )
    whole = integrity.apply_participation(volunteers, links, campaigns)
    first = integrity.apply_participation(volunteers, links.filter("campaign_id = 10"), campaigns)
    both = integrity.apply_participation(first, links.filter("campaign_id != 10"), campaigns)
    expected = {1: (3, "Experienced"), 2: (None, "Beginner"), 3: (3, "Experienced")}
    for df in (whole, both):
        assert {r.volunteer_id: (r.num_participated_in, r.tier) for r in df.collect()} == expected


def test_add_events_keeps_event_and_pair_together(spark):
    t = make_tables(spark, campaigns=[_campaign(1)], gatherings=[(4, "e", None, None, None, D("3"))])
    batch = spark.createDataFrame(
        [(1, 1, "fair", "park", None, "2025-01-01 10:00:00"),
         (2, 2, "fair", "park", None, "2025-01-01 10:00:00"),
         (3, 1, "x" * 201, "park", None, None),
         (4, 1, "fair", "park", None, "not a time")],
        "seq bigint, campaign_id bigint, name string, location string, description string, "
        "event_time string",
    )
    result = writes.add_events(t, batch)
    got = {r.seq: (r.event_id, r.rule) for r in result.outcome.collect()}
    assert got == {1: (5, None), 2: (None, "campaign_fk"), 3: (None, "length"), 4: (None, "type")}
    new = result.tables.gatherings.filter("event_id = 5").collect()
    assert len(new) == 1 and new[0].fundraised_amount == D("0.00")
    assert [tuple(r) for r in result.tables.holds.collect()] == [(1, 5)]
    assert t.gatherings.count() == 1


def test_enrol_twice_changes_nothing_the_second_time(spark):
    t = make_tables(
        spark,
        campaigns=[_campaign(1), _campaign(2)],
        volunteers=[_volunteer(1, 2), _volunteer(2, None)],
        participates_in=[(2, 1)],
    )
    batch = spark.createDataFrame(
        [(1, 1), (1, 2), (2, 1), (3, 1), (1, 9)], "volunteer_id bigint, campaign_id bigint"
    )
    first = writes.enrol_volunteers(t, batch)
    got = {(r.volunteer_id, r.campaign_id): (r.rule, r.new_count) for r in first.outcome.collect()}
    assert got == {
        (1, 1): (None, 3), (1, 2): ("duplicate", None), (2, 1): (None, None),
        (3, 1): ("volunteer_fk", None), (1, 9): ("campaign_fk", None),
    }
    tiers = {r.volunteer_id: r.tier for r in first.tables.volunteers.collect()}
    assert tiers == {1: "Experienced", 2: "Beginner"}
    second = writes.enrol_volunteers(first.tables, batch)
    assert second.outcome.filter("accepted").count() == 0
    assert sorted(tuple(r) for r in second.tables.volunteers.collect()) == sorted(
        tuple(r) for r in first.tables.volunteers.collect()
    )


def test_schedule_judges_against_the_state_before_the_batch(spark):
    t = make_tables(
        spark,
        campaigns=[_campaign(1)],
        gatherings=[(10, "e", None, None, None, None), (11, "f", None, None, None, None)],
        holds=[(1, 10)],
        volunteers=[_volunteer(1, 0), _volunteer(2, 0), _volunteer(3, 0)],
        participates_in=[(1, 1), (1, 2)],
        scheduled_for=[(2, 10)],
    )
    batch = spark.createDataFrame(
        [(1, 10), (3, 10), (2, 10), (1, 11), (4, 10)], "volunteer_id bigint, event_id bigint"
    )
    loose = {(r.volunteer_id, r.event_id): r.rule
             for r in writes.schedule_volunteers(t, batch).outcome.collect()}
    assert loose == {(1, 10): None, (3, 10): None, (2, 10): "duplicate",
                     (1, 11): "no_candidates", (4, 10): "volunteer_fk"}
    strict = {(r.volunteer_id, r.event_id): r.rule
              for r in writes.schedule_volunteers(t, batch, eligible_only=True).outcome.collect()}
    assert strict[(3, 10)] == "not_eligible" and strict[(1, 10)] is None


def test_delete_campaigns_removes_children_and_reports_unknown(spark):
    t = make_tables(
        spark,
        campaigns=[_campaign(1), _campaign(2)],
        holds=[(1, 10), (1, 10), (2, 11)],
        funds=[(1, 1, None, D("1"), None, None), (2, None, None, D("1"), None, None)],
        gatherings=[(10, "e", None, None, None, None)],
    )
    result = writes.delete_campaigns(t, [1, 0, 1])
    got = {(r.campaign_id, r.table_name): (r.known, r.rows_removed) for r in result.outcome.collect()}
    assert got[(1, "holds")] == (True, 2) and got[(1, "funds")] == (True, 1)
    assert got[(0, "campaigns")] == (False, 0) and len(got) == 12
    assert result.tables.funds.count() == 1 and result.tables.gatherings.count() == 1
    assert [r.campaign_id for r in result.tables.campaigns.collect()] == [2]


def test_delete_unreferenced_keeps_referenced_rows(spark):
    t = make_tables(spark, campaigns=[_campaign(1), _campaign(2)], manages=[(5, 1)])
    result = writes.delete_unreferenced(t, "campaigns", [1, 2, 3])
    got = {r.id: (r.removed, r.rule) for r in result.outcome.collect()}
    assert got == {1: (False, "referenced"), 2: (True, None), 3: (False, "unknown")}
    assert [r.campaign_id for r in result.tables.campaigns.collect()] == [1]


def test_cascade_key_update_rules_and_rewrites(spark):
    t = make_tables(
        spark,
        campaigns=[_campaign(1), _campaign(2), _campaign(3), _campaign(4)],
        holds=[(1, 10), (1, 10)],
        manages=[(7, 1)],
        funds=[(1, 3, None, None, None, None)],
    )
    mapping = spark.createDataFrame(
        [(1, 100), (2, 4), (3, 300), (9, 900), (4, 500), (4, 600)], "old_id bigint, new_id bigint"
    )
    result = writes.cascade_key_update(t, "campaigns", mapping)
    got = {(r.old_id, r.new_id): (r.rule, r.rows_changed) for r in result.outcome.collect()}
    assert got == {
        (1, 100): (None, 3), (2, 4): ("in_use", 0), (3, 300): ("blocked", 0),
        (9, 900): ("unknown", 0), (4, 500): ("duplicate", 0), (4, 600): ("duplicate", 0),
    }
    assert {r.campaign_id for r in result.tables.holds.collect()} == {100}
    assert [r.campaign_id for r in result.tables.manages.collect()] == [100]


def test_setup_campaigns_books_cost_and_follow_ups(spark):
    t = make_tables(spark, campaigns=[_campaign(3)], expenses=[(8, D("1"), None, None, "x")],
                    volunteers=[_volunteer(1, 2)])
    batch = spark.createDataFrame(
        [(1, "spring", "250.00", None, None, None, None, "campaign setup", "campaign")],
        "seq bigint, name string, cost string, description string, start_date string, "
        "end_date string, expense_date string, purpose string, expense_type string",
    )
    follow = spark.createDataFrame([(1, 1)], "campaign_seq bigint, volunteer_id bigint")
    result = writes.setup_campaigns(t, batch, "2025-06-15 12:00:00", volunteers=follow)
    out = result.outcome.collect()[0]
    assert (out.campaign_id, out.expense_id, out.accepted) == (4, 9, True)
    expense = result.tables.expenses.filter("expense_id = 9").collect()[0]
    assert expense.amount == D("250.00") and expense.expense_date == dt(2025, 6, 15)
    assert [tuple(r) for r in result.tables.incurs.collect()] == [(9, None, 4, None)]
    assert result.tables.volunteers.collect()[0].num_participated_in == 3


def test_add_campaign_expenses_defaults_the_date(spark):
    t = make_tables(spark, campaigns=[_campaign(1)])
    batch = spark.createDataFrame(
        [(1, 1, D("5"), None, "p", "travel"), (2, None, D("5"), None, "p", "travel")],
        "seq bigint, campaign_id bigint, amount decimal(15,2), expense_date timestamp_ntz, "
        "purpose string, expense_type string",
    )
    result = writes.add_campaign_expenses(t, batch, "2025-06-15 12:00:00")
    assert {r.seq: r.rule for r in result.outcome.collect()} == {1: None, 2: "campaign_fk"}
    assert result.tables.expenses.collect()[0].expense_date == dt(2025, 6, 15)
    assert result.tables.incurs.select(F.col("campaign_id")).collect()[0][0] == 1
