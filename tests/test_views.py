"""Edge cases of the views and reports on small hand-built tables."""

from __future__ import annotations

from datetime import datetime as dt
from decimal import Decimal as D

from fundlens_frames import duck_over, make_tables, spark_rows, sql_rows
from fundlens.operators import reports, summaries, views
from fundlens.plans import catalog

import pytest


def _campaign(cid, cost=None, name=None, start=None, end=None):
    return (cid, cost, name or f"c{cid}", None, start, end)


def _deposit(did, cid, donor, amount):
    return (did, cid, donor, amount, dt(2024, 1, 1), "card")


def test_above_average_uses_the_exact_mean(spark):
    # 29,999 costs of 10.00 and one of 9.99: the mean is just under 10.00,
    # so every 10.00 campaign is strictly above it.
    rows = [_campaign(i, D("10.00")) for i in range(1, 30000)] + [_campaign(30000, D("9.99"))]
    t = make_tables(spark, campaigns=rows)
    assert views.above_average_campaigns(t).count() == 29999


def test_above_average_ignores_null_costs(spark):
    t = make_tables(
        spark, campaigns=[_campaign(1, D("1.00")), _campaign(2, D("3.00")), _campaign(3)]
    )
    assert [r.campaign_name for r in views.above_average_campaigns(t).collect()] == ["c2"]


def test_top_donors_keeps_ties(spark):
    t = make_tables(
        spark,
        donors=[(1, "a", None, "GOLD"), (2, "b", None, "GOLD"), (3, "c", None, "GOLD")],
        funds=[_deposit(1, None, 1, D("5.00")), _deposit(2, None, 2, D("5.00")),
               _deposit(3, None, 3, D("1.00")), _deposit(3, None, 3, D("1.00"))],
    )
    got = sorted((r.name, r.total_donated) for r in views.top_donors(t).collect())
    assert got == [("a", D("5.00")), ("b", D("5.00"))]
    assert spark_rows(views.top_donors(t)) == sql_rows(duck_over(t), views.TOP_DONORS_SQL)


def test_top_donors_is_empty_when_the_anonymous_group_is_largest(spark):
    t = make_tables(
        spark,
        donors=[(1, "a", None, "GOLD")],
        funds=[_deposit(1, None, 1, D("5.00")), _deposit(2, None, None, D("9.00"))],
    )
    assert views.top_donors(t).count() == 0


def test_top_donors_without_deposits_lists_everyone_with_null(spark):
    t = make_tables(spark, donors=[(1, "a", None, None), (2, "b", None, None)])
    got = sorted((r.name, r.total_donated) for r in views.top_donors(t).collect())
    assert got == [("a", None), ("b", None)]


def test_copies_of_a_deposit_count_once(spark):
    t = make_tables(spark, funds=[_deposit(1, 7, 1, D("2.50"))] * 3)
    assert [(r.campaign_id, r.inflow) for r in reports.campaign_inflows(t).collect()] == [
        (7, D("2.50"))
    ]


def test_durations_count_whole_days_toward_zero(spark):
    t = make_tables(
        spark,
        campaigns=[
            _campaign(1, start=dt(2024, 1, 1, 23), end=dt(2024, 1, 3, 1)),  # 26 hours
            _campaign(2, start=dt(2024, 1, 3), end=dt(2024, 1, 1, 12)),  # -1.5 days
        ],
    )
    got = dict((r.campaign_name, r.duration_days) for r in views.campaign_durations(t).collect())
    assert got == {"c1": 1, "c2": -1}


def test_ongoing_and_past_compare_campaigns_with_midnight(spark):
    as_of = "2025-06-15 12:00:00"
    t = make_tables(
        spark,
        campaigns=[
            _campaign(1, start=dt(2025, 6, 15, 9), end=dt(2025, 7, 1)),  # starts later today
            _campaign(2, start=dt(2025, 1, 1), end=dt(2025, 6, 15, 9)),  # ended this morning
            _campaign(3, start=dt(2025, 1, 1), end=dt(2025, 6, 14, 23)),  # ended yesterday
            _campaign(4, start=dt(2025, 1, 1), end=None),
        ],
    )
    ongoing = {r.campaign_id for r in reports.ongoing_campaigns(t, as_of).collect()}
    past = {r.campaign_id for r in reports.past_campaigns(t, as_of).collect()}
    assert ongoing == {2}
    assert past == {3}


def test_upcoming_events_keep_campaigns_without_events(spark):
    t = make_tables(
        spark,
        campaigns=[_campaign(1, start=dt(2025, 1, 1), end=dt(2025, 12, 31))],
        gatherings=[(10, "gala", "hall", None, dt(2025, 1, 5), D("0"))],
        holds=[(1, 10)],
    )
    rows = reports.upcoming_events(t, "2025-06-15 12:00:00").collect()
    assert len(rows) == 1 and rows[0].campaign_id == 1 and rows[0].event_id is None


def test_fund_balance_bars(spark):
    t = make_tables(
        spark,
        funds=[_deposit(1, 1, None, D("2500.00")), _deposit(2, 2, None, D("100.00"))],
        expenses=[(1, D("3000.00"), None, None, "rent")],
        incurs=[(1, None, 2, None)],
    )
    got = {
        r.campaign_id: (r.inflow_bar, r.outflow_bar, r.net_bar, r.is_negative)
        for r in reports.fund_balance_bars(t, 1000).collect()
    }
    assert got == {1: ("##", "", "##", False), 2: ("", "###", "", True)}
    con = duck_over(t)
    assert spark_rows(reports.fund_balance_bars(t)) == sql_rows(con, reports.FUND_BALANCE_BARS_SQL)


def test_expense_breakdown_formats_money(spark):
    t = make_tables(spark, expenses=[(1, D("1234.5"), None, None, "rent"),
                                     (2, D("-2000"), None, None, "credit")])
    got = {r.expense_type: r.total_text for r in reports.expense_breakdown(t).collect()}
    assert got == {"rent": "1,234.50", "credit": "-2,000.00"}


def test_campaign_state_lists_are_empty_not_null(spark):
    t = make_tables(spark, campaigns=[_campaign(1)])
    row = reports.campaign_state(t).collect()[0]
    assert row.volunteers == [] and row.events == []


def test_event_campaign_takes_the_lowest_holder(spark):
    t = make_tables(spark, holds=[(5, 1), (3, 1), (3, 1), (9, 2)])
    got = {r.event_id: r.campaign_id for r in reports.event_campaign(t).collect()}
    assert got == {1: 3, 2: 9}


def test_campaign_status_on_hand_built_rows(spark):
    as_of = "2025-06-15 12:00:00"
    t = make_tables(
        spark,
        campaigns=[
            _campaign(1, start=dt(2025, 1, 1), end=dt(2025, 12, 31)),
            _campaign(2, start=dt(2024, 1, 1), end=dt(2024, 12, 31)),
            _campaign(3, start=dt(2026, 1, 1), end=dt(2026, 12, 31)),
            _campaign(4),
        ],
    )
    assert spark_rows(summaries.campaign_status(t, as_of)) == sql_rows(
        duck_over(t), summaries.CAMPAIGN_STATUS_SQL
    )


def test_named_views_match_case_insensitively(spark):
    t = make_tables(spark, campaigns=[_campaign(1, D("1.00"))])
    assert catalog.run_named_view(t, "q2").columns == ["campaign_name", "cost"]
    assert catalog.run_named_view(t, "Above_Average_Campaigns").count() == 0
    with pytest.raises(KeyError):
        catalog.run_named_view(t, "drop table campaigns")


def test_registered_views_answer_sql(spark):
    t = make_tables(
        spark,
        campaigns=[_campaign(1, D("5.00")), _campaign(2, D("1.00"))],
        gatherings=[(10, "gala", None, None, None, D("7.50"))],
        holds=[(1, 10), (1, 10)],
    )
    catalog.register_views(t)
    got = spark.sql("SELECT * FROM fundraised_per_campaign").collect()
    assert [(r.campaign_name, r.total_fundraised) for r in got] == [("c1", D("7.50"))]
    assert spark.sql("SELECT campaign_name FROM above_average_campaigns").collect()[0][0] == "c1"


def test_donor_sketches_merge_to_the_same_estimate(spark):
    from pyspark.sql import functions as F

    funds = [_deposit(i, 1 if i % 2 else 2, i % 7, D("1.00")) for i in range(1, 60)]
    t = make_tables(spark, funds=funds)
    direct = {r.campaign_id: r.donors for r in summaries.approx_donors_per_campaign(t).collect()}
    merged = (
        summaries.donor_sketches(t)
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
        .collect()[0]
        .n
    )
    exact = len({i % 7 for i in range(1, 60)})
    assert direct == {1: 7, 2: 7} and merged == exact


def test_available_volunteers_with_rosters_of_several_blocks(spark):
    t = make_tables(
        spark,
        volunteers=[(i, f"v{i}", None, "Beginner", i) for i in range(40)],
        participates_in=[(c, v) for v in range(40) for c in (1, 2) if v % (c + 1)] * 2,
        holds=[(c, e) for e in range(6) for c in (1, 2, 3) if e % 3 < c],
        scheduled_for=[(v, e) for v in range(40) for e in range(6) if (v + e) % 4 == 0] * 2,
    )
    got = reports.available_volunteers(t, block=3)
    assert got.count() == 70
    assert spark_rows(got) == sql_rows(duck_over(t), reports.AVAILABLE_VOLUNTEERS_SQL)
