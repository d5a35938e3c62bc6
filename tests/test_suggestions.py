"""Suggested campaigns, judged by the deposits that followed."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens import load_tables
from fundlens.operators import suggestions
from fundlens.operators.common import deposits
from fundlens.operators.reports import ongoing_campaigns
from fundlens_frames import make_tables, spark_rows

AS_OF = "2025-06-15 12:00:00"


def test_suggestions_hit_as_often_as_the_largest_campaigns(spark):
    t = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01"))
    found = suggestions.campaign_suggestions(t, AS_OF)
    rows = {(r.donor_id, r.campaign_id) for r in found.collect()}
    running = {r[0] for r in ongoing_campaigns(t, AS_OF).select("campaign_id").collect()}
    given = deposits(t).filter("donor_id IS NOT NULL")
    past, later = given.filter(f"deposit_date < '{AS_OF}'"), given.filter(
        f"deposit_date >= '{AS_OF}' AND deposit_date < '2025-09-15 12:00:00'"
    )
    donors = {d for d, _ in rows}
    assert len(rows) == 3 * len(donors)
    assert donors == {r[0] for r in past.join(t.donors, "donor_id").select("donor_id").distinct().collect()}
    gifts = {c: n for c, n in past.groupBy("campaign_id").count().collect() if c in running}
    largest = sorted(gifts, key=lambda c: (-gifts[c], c))[:3]
    came = {
        (d, c) for d, c in later.select("donor_id", "campaign_id").distinct().collect()
        if d in donors and c in running
    }
    plain = sum(c in largest for _, c in came) / len(came)
    assert len(came & rows) / len(came) >= plain - 0.02
    known = t.with_tables(funds=t.funds.filter(F.col("deposit_date") < F.lit(AS_OF).cast("timestamp_ntz")))
    assert spark_rows(suggestions.campaign_suggestions(known, AS_OF)) == spark_rows(found)


def test_faithful_donors_are_offered_their_own_campaigns(spark):
    # Made up: donor 100 + n gives to campaign n every month; campaign 7 is the most popular.
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2025, 12, 31)
    campaigns = [(c, None, None, None, start, end) for c in range(1, 61)] + [(99, None, None, None, end, end)]
    months = [dt.datetime(2025, m, 2) for m in range(1, 7)]
    gifts = [(100 + c, c, day) for c in range(1, 61) for day in months]
    gifts += [(donor, 7, months[-1]) for donor in range(100, 130)] + [(500, 99, months[0]), (501, 1, end)]
    funds = [(n, c, donor, Decimal(1), day, None) for n, (donor, c, day) in enumerate(gifts)]
    donors = [(donor, None, None, None) for donor in {g[0] for g in gifts}]
    t = make_tables(spark, campaigns=campaigns, funds=funds, donors=donors)
    found = {}
    for r in suggestions.campaign_suggestions(t, AS_OF, k=2).collect():
        found.setdefault(r.donor_id, {})[r.rank] = r.campaign_id
    assert all(found[100 + c][1] == c for c in range(31, 61))
    assert found[500][1] == 7 and 501 not in found
    assert all(sorted(ranks) == [1, 2] and len(set(ranks.values())) == 2 for ranks in found.values())


def test_without_running_campaigns_or_deposits(spark):
    assert suggestions.campaign_suggestions(make_tables(spark), AS_OF).count() == 0
    running = [(1, None, None, None, dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1))]
    given = [(1, None, 5, Decimal(1), dt.datetime(2025, 1, 1), None)]
    t = make_tables(spark, campaigns=running, donors=[(5, None, None, None)], funds=given)
    assert list(map(tuple, suggestions.campaign_suggestions(t, AS_OF).collect())) == [(5, 1, 1)]


def test_tasks_hold_a_bounded_number_of_donors(spark, monkeypatch):
    monkeypatch.setattr(suggestions, "DONORS_PER_TASK", 4)
    start, end = dt.datetime(2025, 1, 1), dt.datetime(2026, 1, 1)
    funds = [(n, n % 3, n, Decimal(1), start, None) for n in range(40)]
    t = make_tables(
        spark, campaigns=[(c, None, None, None, start, end) for c in range(4)],
        donors=[(n, None, None, None) for n in range(40)], funds=funds,
    )
    found = suggestions.campaign_suggestions(t, AS_OF)
    assert found.rdd.getNumPartitions() == 10
    assert found.count() == 120
