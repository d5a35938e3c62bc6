"""Per-entity summaries: one row per campaign, donor, event or volunteer.

Every measure is aggregated to one row per key on its own and then left
joined to the entity, so measures from different child tables never multiply
each other and a hot key is reduced by partial aggregation before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions import day_of, derived_tier, whole_days
from fundlens.operators.common import deposits, links
from fundlens.operators.reports import campaign_inflows, campaign_outflows
from fundlens.schema import Tables

def _zero_money():
    return F.lit(0).cast("decimal(25,2)")


def campaign_scorecard(t: Tables) -> DataFrame:
    """One row per campaign: takings, inflow, outflow, balance, volunteers, events, duration."""
    held = (
        links(t.holds)
        .join(t.gatherings.select("event_id", "fundraised_amount"), "event_id")
        .groupBy("campaign_id")
        .agg(
            F.sum("fundraised_amount").alias("event_takings"),
            F.count(F.lit(1)).alias("events"),
        )
    )
    inflows = campaign_inflows(t).filter(F.col("campaign_id").isNotNull())
    outflows = campaign_outflows(t).filter(F.col("campaign_id").isNotNull())
    enrolled = (
        links(t.participates_in)
        .groupBy("campaign_id")
        .agg(F.count("volunteer_id").alias("volunteers"))
    )
    out = (
        t.campaigns.select("campaign_id", "name", "start_date", "end_date")
        .join(held, "campaign_id", "left")
        .join(inflows, "campaign_id", "left")
        .join(outflows, "campaign_id", "left")
        .join(enrolled, "campaign_id", "left")
    )
    inflow = F.coalesce(F.col("inflow"), _zero_money())
    outflow = F.coalesce(F.col("outflow"), _zero_money())
    return out.select(
        "campaign_id",
        "name",
        F.coalesce(F.col("event_takings"), _zero_money()).alias("event_takings"),
        inflow.alias("inflow"),
        outflow.alias("outflow"),
        (inflow - outflow).alias("net_balance"),
        F.coalesce(F.col("volunteers"), F.lit(0)).cast("bigint").alias("volunteers"),
        F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
        whole_days(F.col("start_date"), F.col("end_date")).alias("duration_days"),
    )


CAMPAIGN_SCORECARD_SQL = """
WITH h AS (SELECT hh.campaign_id, SUM(g.fundraised_amount) AS takings, COUNT(*) AS events
           FROM (SELECT DISTINCT campaign_id, event_id FROM holds) hh
           JOIN gatherings g ON g.event_id = hh.event_id GROUP BY hh.campaign_id),
i AS (SELECT campaign_id, SUM(amount) AS s FROM (SELECT DISTINCT * FROM funds) GROUP BY campaign_id),
o AS (SELECT i.campaign_id, SUM(e.amount) AS s FROM incurs i
      JOIN expenses e ON e.expense_id = i.expense_id GROUP BY i.campaign_id),
v AS (SELECT campaign_id, COUNT(DISTINCT volunteer_id) AS n FROM participates_in GROUP BY campaign_id)
SELECT c.campaign_id, c.name,
       CAST(COALESCE(h.takings, 0) AS DECIMAL(25,2)) AS event_takings,
       CAST(COALESCE(i.s, 0) AS DECIMAL(25,2)) AS inflow,
       CAST(COALESCE(o.s, 0) AS DECIMAL(25,2)) AS outflow,
       CAST(COALESCE(i.s, 0) - COALESCE(o.s, 0) AS DECIMAL(26,2)) AS net_balance,
       COALESCE(v.n, 0) AS volunteers,
       COALESCE(h.events, 0) AS events,
       CAST(trunc((epoch_us(c.end_date) - epoch_us(c.start_date)) / 86400000000.0) AS BIGINT)
           AS duration_days
FROM campaigns c
LEFT JOIN h ON h.campaign_id = c.campaign_id
LEFT JOIN i ON i.campaign_id = c.campaign_id
LEFT JOIN o ON o.campaign_id = c.campaign_id
LEFT JOIN v ON v.campaign_id = c.campaign_id
"""


def donor_giving_summary(t: Tables) -> DataFrame:
    """Per donor with a deposit: deposits, total, campaigns supported, first and last date."""
    per_donor = (
        deposits(t)
        .filter(F.col("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(
            F.count(F.lit(1)).alias("deposits"),
            F.sum("amount").alias("total"),
            F.countDistinct("campaign_id").alias("campaigns"),
            F.min("deposit_date").alias("first_deposit"),
            F.max("deposit_date").alias("last_deposit"),
        )
    )
    return t.donors.select("donor_id", "name", "tier").join(per_donor, "donor_id").select(
        "donor_id",
        "name",
        "tier",
        "deposits",
        "total",
        "campaigns",
        "first_deposit",
        "last_deposit",
    )


DONOR_GIVING_SUMMARY_SQL = """
SELECT d.donor_id, d.name, d.tier, COUNT(DISTINCT f.deposit_id) AS deposits,
       CAST(SUM(f.amount) AS DECIMAL(25,2)) AS total,
       COUNT(DISTINCT f.campaign_id) AS campaigns,
       MIN(f.deposit_date) AS first_deposit, MAX(f.deposit_date) AS last_deposit
FROM donors d JOIN (SELECT DISTINCT * FROM funds) f ON f.donor_id = d.donor_id
GROUP BY d.donor_id, d.name, d.tier
"""


def volunteer_tier_drift(t: Tables) -> DataFrame:
    """Volunteers whose stored tier is not exactly the tier derived from their counter."""
    derived = derived_tier(F.col("num_participated_in"))
    return t.volunteers.select(
        "volunteer_id",
        "num_participated_in",
        F.col("tier").alias("stored_tier"),
        derived.alias("derived_tier"),
    ).filter(~F.col("stored_tier").eqNullSafe(F.col("derived_tier")))


VOLUNTEER_TIER_DRIFT_SQL = """
SELECT volunteer_id, num_participated_in, tier AS stored_tier,
       CASE WHEN num_participated_in >= 3 THEN 'Experienced' ELSE 'Beginner' END AS derived_tier
FROM volunteers
WHERE tier IS DISTINCT FROM
      (CASE WHEN num_participated_in >= 3 THEN 'Experienced' ELSE 'Beginner' END)
"""


def event_staffing(t: Tables) -> DataFrame:
    """Per event: chosen campaign, volunteers booked, and volunteers still available.

    ``available`` equals the row count of the available-volunteers report for
    the event but never builds those pairs: it is the size of the chosen
    campaign's roster minus the booked volunteers who are on that roster, two
    per-key counts that stay linear in the input however large a campaign grows.
    """
    chosen = t.holds.groupBy("event_id").agg(F.min("campaign_id").alias("campaign_id"))
    existing_volunteers = t.volunteers.select("volunteer_id")
    roster = links(t.participates_in).join(existing_volunteers, "volunteer_id", "left_semi")
    roster_size = roster.groupBy("campaign_id").agg(F.count(F.lit(1)).alias("roster_size"))
    booked = links(t.scheduled_for).join(existing_volunteers, "volunteer_id", "left_semi")
    scheduled = booked.groupBy("event_id").agg(F.count(F.lit(1)).alias("scheduled"))
    booked_on_roster = (
        booked.join(chosen, "event_id")
        .join(roster, ["campaign_id", "volunteer_id"], "left_semi")
        .groupBy("event_id")
        .agg(F.count(F.lit(1)).alias("booked_on_roster"))
    )
    return (
        t.gatherings.select("event_id")
        .join(chosen, "event_id", "left")
        .join(scheduled, "event_id", "left")
        .join(roster_size, "campaign_id", "left")
        .join(booked_on_roster, "event_id", "left")
        .select(
            "event_id",
            "campaign_id",
            F.coalesce(F.col("scheduled"), F.lit(0)).cast("bigint").alias("scheduled"),
            (
                F.coalesce(F.col("roster_size"), F.lit(0))
                - F.coalesce(F.col("booked_on_roster"), F.lit(0))
            )
            .cast("bigint")
            .alias("available"),
        )
    )


EVENT_STAFFING_SQL = """
WITH ec AS (SELECT event_id, MIN(campaign_id) AS campaign_id FROM holds GROUP BY event_id),
sch AS (SELECT s.event_id, COUNT(DISTINCT s.volunteer_id) AS n FROM scheduled_for s
        JOIN volunteers v ON v.volunteer_id = s.volunteer_id GROUP BY s.event_id),
av AS (SELECT ec.event_id, COUNT(DISTINCT p.volunteer_id) AS n
       FROM ec JOIN participates_in p ON p.campaign_id = ec.campaign_id
       JOIN volunteers v ON v.volunteer_id = p.volunteer_id
       WHERE NOT EXISTS (SELECT 1 FROM scheduled_for s
                         WHERE s.volunteer_id = p.volunteer_id AND s.event_id = ec.event_id)
       GROUP BY ec.event_id)
SELECT g.event_id, ec.campaign_id, COALESCE(sch.n, 0) AS scheduled, COALESCE(av.n, 0) AS available
FROM gatherings g
LEFT JOIN ec ON ec.event_id = g.event_id
LEFT JOIN sch ON sch.event_id = g.event_id
LEFT JOIN av ON av.event_id = g.event_id
"""


def campaign_status(t: Tables, as_of) -> DataFrame:
    """past, ongoing, not_started or undated on the day of as_of, first match wins."""
    day = day_of(as_of)
    status = (
        F.when(F.col("end_date") < day, F.lit("past"))
        .when((F.col("start_date") <= day) & (F.col("end_date") >= day), F.lit("ongoing"))
        .when(F.col("start_date") > day, F.lit("not_started"))
        .otherwise(F.lit("undated"))
    )
    return t.campaigns.select("campaign_id", status.alias("status"))


CAMPAIGN_STATUS_SQL = """
SELECT campaign_id,
       CASE WHEN end_date < TIMESTAMP '2025-06-15 00:00:00' THEN 'past'
            WHEN start_date <= TIMESTAMP '2025-06-15 00:00:00'
                 AND end_date >= TIMESTAMP '2025-06-15 00:00:00' THEN 'ongoing'
            WHEN start_date > TIMESTAMP '2025-06-15 00:00:00' THEN 'not_started'
            ELSE 'undated' END AS status
FROM campaigns
"""


def volunteer_activity(t: Tables) -> DataFrame:
    """Per volunteer: existing campaigns joined, existing events booked, counter, derived tier."""
    joined = (
        links(t.participates_in)
        .join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("volunteer_id")
        .agg(F.count(F.lit(1)).alias("campaigns"))
    )
    booked = (
        links(t.scheduled_for)
        .join(t.gatherings.select("event_id"), "event_id", "left_semi")
        .groupBy("volunteer_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )
    return (
        t.volunteers.select("volunteer_id", "name", "num_participated_in")
        .join(joined, "volunteer_id", "left")
        .join(booked, "volunteer_id", "left")
        .select(
            "volunteer_id",
            "name",
            F.coalesce(F.col("campaigns"), F.lit(0)).cast("bigint").alias("campaigns"),
            F.coalesce(F.col("events"), F.lit(0)).cast("bigint").alias("events"),
            "num_participated_in",
            derived_tier(F.col("num_participated_in")).alias("tier"),
        )
    )


VOLUNTEER_ACTIVITY_SQL = """
WITH pc AS (SELECT p.volunteer_id, COUNT(DISTINCT p.campaign_id) AS n FROM participates_in p
            JOIN campaigns c ON c.campaign_id = p.campaign_id GROUP BY p.volunteer_id),
se AS (SELECT s.volunteer_id, COUNT(DISTINCT s.event_id) AS n FROM scheduled_for s
       JOIN gatherings g ON g.event_id = s.event_id GROUP BY s.volunteer_id)
SELECT v.volunteer_id, v.name, COALESCE(pc.n, 0) AS campaigns, COALESCE(se.n, 0) AS events,
       v.num_participated_in,
       CASE WHEN v.num_participated_in >= 3 THEN 'Experienced' ELSE 'Beginner' END AS tier
FROM volunteers v
LEFT JOIN pc ON pc.volunteer_id = v.volunteer_id
LEFT JOIN se ON se.volunteer_id = v.volunteer_id
"""


def approx_donors_per_campaign(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """Estimated distinct donors per campaign id from mergeable HLL sketches.

    ``hll_sketch_agg`` builds one sketch per campaign with partial aggregation,
    so a campaign holding a large share of deposits is merged from many small
    sketches instead of shuffling its donor ids. With ``lg_config_k=14`` the
    relative standard error is about 0.8%, and small groups are counted in the
    sketch's exact list and set modes.
    """
    return (
        t.funds.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.hll_sketch_agg("donor_id", lg_config_k).alias("sketch"))
        .select(
            "campaign_id",
            F.round(F.hll_sketch_estimate("sketch")).cast("bigint").alias("donors"),
        )
    )


def donor_sketches(t: Tables, lg_config_k: int = 14) -> DataFrame:
    """The per-campaign donor sketches themselves, to store and merge later with hll_union_agg."""
    return (
        t.funds.filter(F.col("campaign_id").isNotNull())
        .groupBy("campaign_id")
        .agg(F.hll_sketch_agg("donor_id", lg_config_k).alias("sketch"))
    )


def monthly_campaign_inflows(t: Tables) -> DataFrame:
    """Deposits per campaign id and calendar month, with the campaign's running total.

    Deposits without a date are left out; the NULL campaign is its own group.
    The running total is a window over the monthly rows of one campaign, a few
    hundred rows at most, after the deposits have been aggregated.
    """
    monthly = (
        deposits(t)
        .filter(F.col("deposit_date").isNotNull())
        .groupBy("campaign_id", F.trunc(F.col("deposit_date").cast("date"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("deposits"), F.sum("amount").alias("inflow"))
    )
    running = (
        Window.partitionBy("campaign_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return monthly.select(
        "campaign_id",
        "month",
        "deposits",
        F.col("inflow").cast("decimal(25,2)").alias("inflow"),
        F.sum("inflow").over(running).cast("decimal(25,2)").alias("running_inflow"),
    )


MONTHLY_CAMPAIGN_INFLOWS_SQL = """
WITH monthly AS (
    SELECT campaign_id, CAST(date_trunc('month', deposit_date) AS DATE) AS month,
           COUNT(*) AS deposits, SUM(amount) AS inflow
    FROM (SELECT DISTINCT * FROM funds)
    WHERE deposit_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT campaign_id, month, deposits, CAST(inflow AS DECIMAL(25,2)) AS inflow,
       CAST(SUM(inflow) OVER (PARTITION BY campaign_id ORDER BY month
                              ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
            AS DECIMAL(25,2)) AS running_inflow
FROM monthly
"""


def lapsed_donors(t: Tables, as_of, months: int = 12) -> DataFrame:
    """Donors who gave before but not in the ``months`` before the day of as_of.

    A donor is lapsed when its latest dated deposit falls before the cutoff,
    the day of as_of moved back ``months`` calendar months. Donors who never
    gave, or only without a date, do not count; the total has all deposits.
    """
    cutoff = F.add_months(day_of(as_of).cast("date"), -int(months)).cast("timestamp_ntz")
    last = (
        deposits(t)
        .filter(F.col("donor_id").isNotNull())
        .groupBy("donor_id")
        .agg(F.max("deposit_date").alias("last_deposit"), F.sum("amount").alias("total"))
        .filter(F.col("last_deposit") < cutoff)
    )
    return t.donors.select("donor_id", "name", "tier").join(last, "donor_id").select(
        "donor_id",
        "name",
        "tier",
        "last_deposit",
        F.col("total").cast("decimal(25,2)").alias("total"),
    )


LAPSED_DONORS_SQL = """
SELECT d.donor_id, d.name, d.tier, l.last_deposit, CAST(l.total AS DECIMAL(25,2)) AS total
FROM donors d
JOIN (
    SELECT donor_id, MAX(deposit_date) AS last_deposit, SUM(amount) AS total
    FROM (SELECT DISTINCT * FROM funds)
    WHERE donor_id IS NOT NULL
    GROUP BY donor_id
) l ON l.donor_id = d.donor_id
WHERE l.last_deposit < TIMESTAMP '2025-06-15 00:00:00' - INTERVAL 12 MONTH
"""


def budget_vs_spend(t: Tables) -> DataFrame:
    """Each campaign's planned cost against the expenses booked to it.

    spent sums the amounts of expenses whose owner row names the campaign
    (repeated owner rows count each time, as in the outflow report);
    remaining is cost minus spent, and over_budget marks a campaign whose
    spending exceeds a known cost. Expenses are summed per campaign id before
    the join, so a campaign owning many expenses is reduced map-side.
    """
    spent = campaign_outflows(t).filter(F.col("campaign_id").isNotNull())
    total = F.coalesce(F.col("outflow"), _zero_money())
    return (
        t.campaigns.select("campaign_id", "name", "cost")
        .join(spent, "campaign_id", "left")
        .select(
            "campaign_id",
            "name",
            "cost",
            total.alias("spent"),
            (F.col("cost") - total).alias("remaining"),
            (F.col("cost").isNotNull() & (total > F.col("cost"))).alias("over_budget"),
        )
    )


BUDGET_VS_SPEND_SQL = """
WITH o AS (SELECT i.campaign_id, SUM(e.amount) AS s FROM incurs i
           JOIN expenses e ON e.expense_id = i.expense_id
           WHERE i.campaign_id IS NOT NULL GROUP BY i.campaign_id)
SELECT c.campaign_id, c.name, c.cost,
       CAST(COALESCE(o.s, 0) AS DECIMAL(25,2)) AS spent,
       c.cost - CAST(COALESCE(o.s, 0) AS DECIMAL(25,2)) AS remaining,
       COALESCE(c.cost IS NOT NULL AND COALESCE(o.s, 0) > c.cost, FALSE) AS over_budget
FROM campaigns c LEFT JOIN o ON o.campaign_id = c.campaign_id
"""
