"""Ready-to-run jobs: each reads the tables under a folder and returns a DataFrame.

Every job takes ``(spark, path)``, ``path`` holding one ``<table>.parquet``
per table, plus optional parameters. Jobs that write (snapshots, loads,
streams) put their files in a new folder under the shared
``spark.checkpoint.dir`` unless given one, and return a DataFrame read back
from what they wrote.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from fundlens.operators import insights, integrity, money, people, reports, suggestions, summaries, views
from fundlens.plans import audit, bulk_load, catalog
from fundlens.plans.saved_writes import save_write
from fundlens.plans.storage import new_folder
from fundlens.sources import raw
from fundlens.sources.parquet import load_tables, table_path
from fundlens.streaming import jobs as streams

AS_OF_SETTING = "fundlens.as_of"


def report_date(spark: SparkSession, as_of=None):
    """``as_of`` if given, else the session setting ``fundlens.as_of``, else now."""
    if as_of is not None:
        return as_of
    return spark.conf.get(AS_OF_SETTING, None) or dt.datetime.now()


# ---------------------------------------------------------------- views


def fundraised_per_campaign(spark: SparkSession, path: str) -> DataFrame:
    """Total event takings per campaign name."""
    return views.fundraised_per_campaign(load_tables(spark, path))


def above_average_campaigns(spark: SparkSession, path: str) -> DataFrame:
    """Campaigns costing strictly more than the exact mean cost."""
    return views.above_average_campaigns(load_tables(spark, path))


def managed_events(spark: SparkSession, path: str) -> DataFrame:
    """Every manager, campaign and held event combination, by name."""
    return views.managed_events(load_tables(spark, path))


def top_donors(spark: SparkSession, path: str) -> DataFrame:
    """Donors with the largest total deposits, ties kept."""
    return views.top_donors(load_tables(spark, path))


def volunteers_per_campaign(spark: SparkSession, path: str) -> DataFrame:
    """Enrolled volunteers per existing campaign."""
    return views.volunteers_per_campaign(load_tables(spark, path))


def fundraiser_events(spark: SparkSession, path: str) -> DataFrame:
    """Events that raised more than zero."""
    return views.fundraiser_events(load_tables(spark, path))


def expenses_by_type(spark: SparkSession, path: str) -> DataFrame:
    """Expense totals per type, largest first."""
    return views.expenses_by_type(load_tables(spark, path))


def campaign_durations(spark: SparkSession, path: str) -> DataFrame:
    """Campaign lengths in whole days."""
    return views.campaign_durations(load_tables(spark, path))


def volunteer_ranking(spark: SparkSession, path: str) -> DataFrame:
    """Volunteers by stored participation counter, highest first."""
    return views.volunteer_ranking(load_tables(spark, path))


def multi_campaign_donors(spark: SparkSession, path: str) -> DataFrame:
    """Donor and campaign names for donors who gave to two or more campaigns."""
    return views.multi_campaign_donors(load_tables(spark, path))


def campaign_total_cost(spark: SparkSession, path: str) -> DataFrame:
    """Linked expense amounts per campaign name."""
    return views.campaign_total_cost(load_tables(spark, path))


def run_named_view(spark: SparkSession, path: str, name: str = "fundraised_per_campaign") -> DataFrame:
    """A view by name (Q1 to Q12 or its descriptive name), matched case-insensitively."""
    members = _table(spark, path, "members") if catalog.needs_members(name) else None
    return catalog.run_named_view(load_tables(spark, path), name, members)


# ---------------------------------------------------------------- reports


def campaign_inflows(spark: SparkSession, path: str) -> DataFrame:
    """Deposits per campaign id, with a group for deposits without campaign."""
    return reports.campaign_inflows(load_tables(spark, path))


def campaign_outflows(spark: SparkSession, path: str) -> DataFrame:
    """Expenses per owning campaign id; office and staff costs form the NULL group."""
    return reports.campaign_outflows(load_tables(spark, path))


def fund_balance(spark: SparkSession, path: str) -> DataFrame:
    """Inflow, outflow and net balance per campaign that received a deposit."""
    return reports.fund_balance(load_tables(spark, path))


def fund_balance_bars(spark: SparkSession, path: str, scale=1000) -> DataFrame:
    """The fund balance with '#' bars, one per whole ``scale``."""
    return reports.fund_balance_bars(load_tables(spark, path), scale)


def expense_breakdown(spark: SparkSession, path: str) -> DataFrame:
    """Expense totals per type with formatted money text."""
    return reports.expense_breakdown(load_tables(spark, path))


def campaign_details(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Stored rows of the requested campaigns (all when ids is None)."""
    return reports.campaign_details(load_tables(spark, path), ids)


def campaign_roster(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Volunteers enrolled in each requested campaign."""
    return reports.campaign_roster(load_tables(spark, path), ids)


def campaign_event_list(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Events held by each requested campaign."""
    return reports.campaign_event_list(load_tables(spark, path), ids)


def campaign_state(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Each requested campaign with its roster and events as lists."""
    return reports.campaign_state(load_tables(spark, path), ids)


def volunteer_history(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Campaigns each requested volunteer took part in."""
    return reports.volunteer_history(load_tables(spark, path), ids)


def volunteer_history_by_name(spark: SparkSession, path: str, names=None) -> DataFrame:
    """Campaigns of volunteers matched by exact name (every non-NULL name when None)."""
    return reports.volunteer_history_by_name(load_tables(spark, path), names)


def ongoing_campaigns(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Campaigns running on the day of as_of."""
    return reports.ongoing_campaigns(load_tables(spark, path), report_date(spark, as_of))


def upcoming_events(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Each ongoing campaign with its events from as_of on."""
    return reports.upcoming_events(load_tables(spark, path), report_date(spark, as_of))


def past_campaigns(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Campaigns that ended before the day of as_of."""
    return reports.past_campaigns(load_tables(spark, path), report_date(spark, as_of))


def past_events(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Each past campaign with its events before as_of."""
    return reports.past_events(load_tables(spark, path), report_date(spark, as_of))


def donor_directory(spark: SparkSession, path: str) -> DataFrame:
    """All donors with id, name and tier."""
    return reports.donor_directory(load_tables(spark, path))


def donor_history(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Each requested donor's deposits to existing campaigns, newest first."""
    return reports.donor_history(load_tables(spark, path), ids)


def volunteer_directory(spark: SparkSession, path: str) -> DataFrame:
    """All volunteers with id, name and contact."""
    return reports.volunteer_directory(load_tables(spark, path))


def event_campaign(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """The lowest holding campaign id of each requested event."""
    return reports.event_campaign(load_tables(spark, path), ids)


def available_volunteers(spark: SparkSession, path: str, ids=None) -> DataFrame:
    """Enrolled volunteers of each event's campaign not yet booked for it."""
    return reports.available_volunteers(load_tables(spark, path), ids)


# ---------------------------------------------------------------- summaries


def campaign_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """One row per campaign with its money, people, events and duration."""
    return summaries.campaign_scorecard(load_tables(spark, path))


def donor_giving_summary(spark: SparkSession, path: str) -> DataFrame:
    """Per donor: deposits, total, campaigns, first and last deposit."""
    return summaries.donor_giving_summary(load_tables(spark, path))


def volunteer_tier_drift(spark: SparkSession, path: str) -> DataFrame:
    """Volunteers whose stored tier disagrees with the derived one."""
    return summaries.volunteer_tier_drift(load_tables(spark, path))


def event_staffing(spark: SparkSession, path: str) -> DataFrame:
    """Per event: chosen campaign, volunteers booked and still available."""
    return summaries.event_staffing(load_tables(spark, path))


def campaign_status(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """Each campaign as past, ongoing, not_started or undated."""
    return summaries.campaign_status(load_tables(spark, path), report_date(spark, as_of))


def volunteer_activity(spark: SparkSession, path: str) -> DataFrame:
    """Per volunteer: campaigns joined, events booked, counter and derived tier."""
    return summaries.volunteer_activity(load_tables(spark, path))


def approx_donors_per_campaign(spark: SparkSession, path: str) -> DataFrame:
    """Estimated distinct donors per campaign id."""
    return summaries.approx_donors_per_campaign(load_tables(spark, path))


# ---------------------------------------------------------------- integrity


def primary_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """Duplicated and NULL keys per keyed table."""
    return integrity.primary_key_violations(load_tables(spark, path))


def foreign_key_violations(spark: SparkSession, path: str) -> DataFrame:
    """References naming no parent row."""
    return integrity.foreign_key_violations(load_tables(spark, path))


def donor_tier_violations(spark: SparkSession, path: str) -> DataFrame:
    """Donors with a tier outside the four allowed values."""
    return integrity.donor_tier_violations(load_tables(spark, path))


def expense_owner_violations(spark: SparkSession, path: str) -> DataFrame:
    """Owner rows that do not name exactly one owner."""
    return integrity.expense_owner_violations(load_tables(spark, path))


def derive_volunteer_tier(spark: SparkSession, path: str) -> DataFrame:
    """Each volunteer's tier derived from the stored counter."""
    t = load_tables(spark, path)
    return integrity.derive_volunteer_tier(t.volunteers).select(
        "volunteer_id", "num_participated_in", "tier"
    )


def integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    """Violation counts per table and rule."""
    return audit.integrity_audit(load_tables(spark, path))


def quarantine_invalid_rows(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Write clean and quarantined rows of every table; return the per-table summary."""
    return audit.quarantine_invalid_rows(
        load_tables(spark, path), out or new_folder(spark, "quarantine")
    )


# ---------------------------------------------------------------- loading and saving


def load_raw_tables(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Strictly typed load of the exports, over-limit rows set aside."""
    return raw.load_raw_tables(spark, path, out or new_folder(spark, "raw-load"))


def save_tables_snapshot(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Copy all twelve tables to a new folder and report rows written."""
    return raw.save_tables_snapshot(load_tables(spark, path), out or new_folder(spark, "snapshot"))


def bulk_load_with_rules(spark: SparkSession, path: str, out: str | None = None) -> DataFrame:
    """Load every table parent-first with all rules; report offered, loaded and rejected rows."""
    return bulk_load.bulk_load_with_rules(
        load_tables(spark, path), out or new_folder(spark, "bulk-load")
    )


# ---------------------------------------------------------------- streams


def stream_campaign_inflows(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream the deposits file to the end and return the running totals it leaves."""
    folder = folder or new_folder(spark, "stream-inflows")
    streams.stream_campaign_inflows(spark, table_path(path, "funds"), folder)
    return streams.current_campaign_inflows(spark, folder)


def stream_fund_balance(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream the deposits file against stored expenses and return the balance."""
    folder = folder or new_folder(spark, "stream-balance")
    t = load_tables(spark, path)
    streams.stream_fund_balance(spark, table_path(path, "funds"), t, folder)
    return streams.current_fund_balance(spark, folder)


def stream_deposit_quarantine(spark: SparkSession, path: str, folder: str | None = None) -> DataFrame:
    """Stream deposits into accepted funds and a quarantine; return each deposit's decision."""
    folder = folder or new_folder(spark, "stream-quarantine")
    t = load_tables(spark, path)
    streams.stream_deposit_quarantine(spark, table_path(path, "funds"), t, folder)
    return streams.deposit_decisions(spark, folder)


def stream_participation_counter(
    spark: SparkSession, path: str, folder: str | None = None
) -> DataFrame:
    """Stream enrolments into volunteer counters and return the counters and tiers."""
    folder = folder or new_folder(spark, "stream-counter")
    t = load_tables(spark, path)
    streams.stream_participation_counter(spark, table_path(path, "participates_in"), t, folder)
    return streams.current_participation(spark, t, folder)


def monthly_campaign_inflows(spark: SparkSession, path: str) -> DataFrame:
    """Deposits per campaign and month with each campaign's running total."""
    return summaries.monthly_campaign_inflows(load_tables(spark, path))


def lapsed_donors(spark: SparkSession, path: str, as_of=None, months: int = 12) -> DataFrame:
    """Donors whose latest deposit is older than ``months`` before as_of."""
    return summaries.lapsed_donors(load_tables(spark, path), report_date(spark, as_of), months)


def budget_vs_spend(spark: SparkSession, path: str) -> DataFrame:
    """Each campaign's planned cost against the expenses booked to it."""
    return summaries.budget_vs_spend(load_tables(spark, path))


# ---------------------------------------------------------------- insights


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(path, name))


def donor_members(spark: SparkSession, path: str) -> DataFrame:
    """Names shared by donors who gave and members, to invite them as both."""
    return insights.donor_members(load_tables(spark, path), _table(spark, path, "members"))


def office_phone_violations(spark: SparkSession, path: str) -> DataFrame:
    """Offices whose phone number needs correcting."""
    return insights.office_phone_violations(_table(spark, path, "offices"))


def post_author_violations(spark: SparkSession, path: str) -> DataFrame:
    """Website posts whose author is no employee."""
    return insights.post_author_violations(
        load_tables(spark, path), _table(spark, path, "website_posts")
    )


def office_costs(spark: SparkSession, path: str) -> DataFrame:
    """Rent and booked expenses of each office."""
    return insights.office_costs(load_tables(spark, path), _table(spark, path, "offices"))


def donor_retention(spark: SparkSession, path: str) -> DataFrame:
    """How many donors stayed, came back, were new or lapsed in each year."""
    return insights.donor_retention(load_tables(spark, path))


def schedule_clashes(spark: SparkSession, path: str, hours: int = 2) -> DataFrame:
    """Volunteers booked for events that start too close together."""
    return insights.schedule_clashes(load_tables(spark, path), hours)


def campaign_cash_low_point(spark: SparkSession, path: str) -> DataFrame:
    """When each campaign's balance was lowest and when it first fell below zero."""
    return insights.campaign_cash_low_point(load_tables(spark, path))


def post_giving_response(spark: SparkSession, path: str, days: int = 7) -> DataFrame:
    """What a campaign received just before and just after each website post about it."""
    updates, posts = _table(spark, path, "updates"), _table(spark, path, "website_posts")
    return insights.post_giving_response(load_tables(spark, path), updates, posts, days)


def unusual_deposits(spark: SparkSession, path: str, factor=20) -> DataFrame:
    """Deposits far larger than is usual for their campaign, to correct or to thank for."""
    return money.unusual_deposits(load_tables(spark, path), factor)


def overhead_allocation(spark: SparkSession, path: str) -> DataFrame:
    """What each campaign cost per year with its share of the office and staff expenses."""
    return money.overhead_allocation(load_tables(spark, path))


# ---------------------------------------------------------------- people


def merge_double_donors(spark: SparkSession, path: str, output: str | None = None) -> DataFrame:
    """Donors registered twice; saves the tables with one record of each to a new folder."""
    t = load_tables(spark, path)
    return save_write(t, people.merge_double_donors(t), output or new_folder(spark, "merge"))


def constituent_profiles(spark: SparkSession, path: str) -> DataFrame:
    """One profile per person across donors, volunteers and members."""
    return people.constituent_profiles(load_tables(spark, path), _table(spark, path, "members"))


def donor_renewal_scores(spark: SparkSession, path: str, as_of=None) -> DataFrame:
    """How likely each past donor is to give again within a year."""
    return people.donor_renewal_scores(load_tables(spark, path), report_date(spark, as_of))


def campaign_suggestions(spark: SparkSession, path: str, as_of=None, k: int = 3) -> DataFrame:
    """The running campaigns to suggest to each past donor, likeliest first."""
    return suggestions.campaign_suggestions(load_tables(spark, path), report_date(spark, as_of), k)
