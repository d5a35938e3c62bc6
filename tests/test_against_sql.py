"""Every job with a plain-SQL statement of its result agrees with DuckDB on the small tables."""

from __future__ import annotations

import pytest

from fundlens_frames import spark_rows, sql_rows
from fundlens import jobs
from fundlens.operators import integrity, reports, summaries, views
from fundlens.plans import audit, bulk_load
from fundlens.sources import raw
from fundlens.streaming import jobs as streams

CASES = [
    (jobs.fundraised_per_campaign, views.FUNDRAISED_PER_CAMPAIGN_SQL),
    (jobs.above_average_campaigns, views.ABOVE_AVERAGE_CAMPAIGNS_SQL),
    (jobs.managed_events, views.MANAGED_EVENTS_SQL),
    (jobs.top_donors, views.TOP_DONORS_SQL),
    (jobs.volunteers_per_campaign, views.VOLUNTEERS_PER_CAMPAIGN_SQL),
    (jobs.fundraiser_events, views.FUNDRAISER_EVENTS_SQL),
    (jobs.expenses_by_type, views.EXPENSES_BY_TYPE_SQL),
    (jobs.campaign_durations, views.CAMPAIGN_DURATIONS_SQL),
    (jobs.volunteer_ranking, views.VOLUNTEER_RANKING_SQL),
    (jobs.multi_campaign_donors, views.MULTI_CAMPAIGN_DONORS_SQL),
    (jobs.campaign_total_cost, views.CAMPAIGN_TOTAL_COST_SQL),
    (jobs.campaign_inflows, reports.CAMPAIGN_INFLOWS_SQL),
    (jobs.campaign_outflows, reports.CAMPAIGN_OUTFLOWS_SQL),
    (jobs.fund_balance, reports.FUND_BALANCE_SQL),
    (jobs.fund_balance_bars, reports.FUND_BALANCE_BARS_SQL),
    (jobs.expense_breakdown, reports.EXPENSE_BREAKDOWN_SQL),
    (jobs.campaign_details, reports.CAMPAIGN_DETAILS_SQL),
    (jobs.campaign_roster, reports.CAMPAIGN_ROSTER_SQL),
    (jobs.campaign_event_list, reports.CAMPAIGN_EVENT_LIST_SQL),
    (jobs.campaign_state, reports.CAMPAIGN_STATE_SQL),
    (jobs.volunteer_history, reports.VOLUNTEER_HISTORY_SQL),
    (jobs.volunteer_history_by_name, reports.VOLUNTEER_HISTORY_BY_NAME_SQL),
    (jobs.donor_directory, reports.DONOR_DIRECTORY_SQL),
    (jobs.donor_history, reports.DONOR_HISTORY_SQL),
    (jobs.volunteer_directory, reports.VOLUNTEER_DIRECTORY_SQL),
    (jobs.event_campaign, reports.EVENT_CAMPAIGN_SQL),
    (jobs.available_volunteers, reports.AVAILABLE_VOLUNTEERS_SQL),
    (jobs.campaign_scorecard, summaries.CAMPAIGN_SCORECARD_SQL),
    (jobs.donor_giving_summary, summaries.DONOR_GIVING_SUMMARY_SQL),
    (jobs.volunteer_tier_drift, summaries.VOLUNTEER_TIER_DRIFT_SQL),
    (jobs.event_staffing, summaries.EVENT_STAFFING_SQL),
    (jobs.volunteer_activity, summaries.VOLUNTEER_ACTIVITY_SQL),
    (jobs.monthly_campaign_inflows, summaries.MONTHLY_CAMPAIGN_INFLOWS_SQL),
    (jobs.budget_vs_spend, summaries.BUDGET_VS_SPEND_SQL),
    (jobs.primary_key_violations, integrity.PRIMARY_KEY_VIOLATIONS_SQL),
    (jobs.foreign_key_violations, integrity.FOREIGN_KEY_VIOLATIONS_SQL),
    (jobs.donor_tier_violations, integrity.DONOR_TIER_VIOLATIONS_SQL),
    (jobs.expense_owner_violations, integrity.EXPENSE_OWNER_VIOLATIONS_SQL),
    (jobs.derive_volunteer_tier, integrity.DERIVE_VOLUNTEER_TIER_SQL),
    (jobs.integrity_audit, audit.INTEGRITY_AUDIT_SQL),
    (jobs.quarantine_invalid_rows, audit.QUARANTINE_INVALID_ROWS_SQL),
    (jobs.bulk_load_with_rules, bulk_load.BULK_LOAD_WITH_RULES_SQL),
    (jobs.load_raw_tables, raw.LOAD_RAW_TABLES_SQL),
    (jobs.save_tables_snapshot, raw.SAVE_TABLES_SNAPSHOT_SQL),
    (jobs.stream_campaign_inflows, reports.CAMPAIGN_INFLOWS_SQL),
    (jobs.stream_fund_balance, reports.FUND_BALANCE_SQL),
    (jobs.stream_deposit_quarantine, streams.DEPOSIT_DECISIONS_SQL),
    (jobs.stream_participation_counter, streams.PARTICIPATION_COUNTER_SQL),
]

# Reports that depend on the day, and the moment that their SQL is written for.
AS_OF = "2025-06-15 12:00:00"
DATED_CASES = [
    (jobs.ongoing_campaigns, reports.ONGOING_CAMPAIGNS_SQL),
    (jobs.upcoming_events, reports.UPCOMING_EVENTS_SQL),
    (jobs.past_campaigns, reports.PAST_CAMPAIGNS_SQL),
    (jobs.past_events, reports.PAST_EVENTS_SQL),
    (jobs.campaign_status, summaries.CAMPAIGN_STATUS_SQL),
    (jobs.lapsed_donors, summaries.LAPSED_DONORS_SQL),
]


@pytest.mark.parametrize("job, sql", CASES, ids=[job.__name__ for job, _ in CASES])
def test_job_matches_sql(spark, small_dir, duck, job, sql):
    assert spark_rows(job(spark, small_dir)) == sql_rows(duck, sql)


@pytest.mark.parametrize("job, sql", DATED_CASES, ids=[job.__name__ for job, _ in DATED_CASES])
def test_dated_job_matches_sql(spark, small_dir, duck, job, sql):
    assert spark_rows(job(spark, small_dir, as_of=AS_OF)) == sql_rows(duck, sql)
