"""Merging double donors, profiles across tables, renewal scores and giving around posts."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

from pyspark.sql import functions as F

from fundlens import jobs, load_tables
from fundlens.operators import insights, people
from fundlens.operators.common import deposits
from fundlens.plans.saved_writes import apply_saved
from fundlens_frames import make_tables, spark_rows, sql_rows

AS_OF = "2025-06-15 12:00:00"


def test_sql_agrees(spark, small_dir, duck):
    for name in ("members", "updates", "website_posts"):
        duck.execute(
            f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM read_parquet('{small_dir}/{name}.parquet')"
        )
    for job, sql in [
        (jobs.merge_double_donors, people.MERGE_DOUBLE_DONORS_SQL),
        (jobs.constituent_profiles, people.CONSTITUENT_PROFILES_SQL),
        (jobs.post_giving_response, insights.POST_GIVING_RESPONSE_SQL),
    ]:
        assert spark_rows(job(spark, small_dir)) == sql_rows(duck, sql), job.__name__


def test_merge_loses_no_deposit_and_leaves_no_double(spark, small_dir, scratch_dir):
    folder = os.path.join(scratch_dir, "merged")
    retired = jobs.merge_double_donors(spark, small_dir, folder).count()
    before = load_tables(spark, small_dir)
    after = apply_saved(spark, before, folder)
    assert retired > 0
    assert after.donors.count() == before.donors.count() - retired
    assert people.double_donors(after.donors).count() == 0
    kept = [c for c in before.funds.columns if c != "donor_id"]
    assert spark_rows(after.funds.select(kept)) == spark_rows(before.funds.select(kept))


def test_donors_match_by_case_and_blanks_only(spark):
    # Made-up donors.
    rows = [
        (1, "Ana  Roe", "a@x"), (2, " ana\troe ", "A@X"), (3, "Aña Roe", "a@x"),
        (4, None, "a@x"), (5, None, "a@x"), (6, " ", "a@x"), (7, " ", "a@x"), (8, "ANA ROE", "a@x"),
    ]
    donors = spark.createDataFrame(rows, "donor_id bigint, name string, contact_info string")
    assert sorted(map(tuple, people.double_donors(donors).collect())) == [(2, 1), (8, 1)]


def test_span_ends_around_a_post(spark):
    posted = dt.datetime(2025, 3, 10, 12)
    week, tick = dt.timedelta(days=7), dt.timedelta(microseconds=1)
    times = [posted - week - tick, posted - week, posted - tick, posted, posted + week - tick, posted + week]
    funds = [(k, 7, 1, Decimal(10**k), at, None) for k, at in enumerate(times)] + [(9, 7, 1, None, posted, None)]
    t = make_tables(spark, funds=funds)
    updates = spark.createDataFrame([(7, 1), (7, 1), (8, 1), (7, 2)], "campaign_id bigint, post_id bigint")
    posts = spark.createDataFrame([(1, posted), (2, None)], "post_id bigint, posted_time timestamp_ntz")
    found = insights.post_giving_response(t, updates, posts).drop("posted_time").collect()
    assert sorted(map(tuple, found)) == [(7, 1, 2, Decimal(110), 3, Decimal(11000)), (8, 1, 0, 0, 0, 0)]


def ranked(pairs: list[tuple[float, bool]]) -> float:
    """How often one who gave again stands above one who did not; ties count half."""
    yes = [s for s, again in pairs if again]
    no = [s for s, again in pairs if not again]
    return sum((a > b) + (a == b) / 2 for a in yes for b in no) / (len(yes) * len(no))


def test_renewal_scores_hold_for_the_next_year(spark, small_dir):
    t = load_tables(spark, small_dir)
    later = deposits(t).filter(f"deposit_date >= '{AS_OF}' AND deposit_date < '2026-06-15 12:00:00'")
    again = {r[0] for r in later.select("donor_id").distinct().collect()}
    rows = people.donor_renewal_scores(t, AS_OF).collect()
    truth = [r.donor_id in again for r in rows]
    by_score = ranked([(r.score, x) for r, x in zip(rows, truth)])
    by_count = ranked([(r.past_deposits, x) for r, x in zip(rows, truth)])
    assert by_score >= by_count - 0.03
    assert abs(sum(r.score for r in rows) / len(rows) - sum(truth) / len(truth)) < 0.15
    known = t.with_tables(funds=t.funds.filter(F.col("deposit_date") < F.lit(AS_OF).cast("timestamp_ntz")))
    assert spark_rows(people.donor_renewal_scores(known, AS_OF)) == spark_rows(
        people.donor_renewal_scores(t, AS_OF)
    )


def test_renewal_scores_without_deposits(spark):
    assert people.donor_renewal_scores(make_tables(spark), AS_OF).count() == 0
