"""The analytical views: campaign takings, costs, donors and volunteers.

Each view is a function of the table bundle that returns a lazy DataFrame.
Repeated pairs in link tables count once and exported copies of a deposit are
one deposit. Aggregates are taken per key before joining to names, so a hot
campaign or donor is reduced by map-side partial aggregation before any
shuffle and the joins that follow see one row per key.

The ``*_SQL`` constants state the same results in plain SQL over the tables
registered under their own names; the tests compare each view with its SQL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import whole_days
from fundlens.operators.common import deposits, links
from fundlens.schema import Tables

SUM_TYPE = "decimal(25,2)"


def _campaign_names(t: Tables) -> DataFrame:
    return t.campaigns.select("campaign_id", F.col("name").alias("campaign_name"))


def fundraised_per_campaign(t: Tables) -> DataFrame:
    """Event takings per campaign name over the events each campaign holds.

    Namesake campaigns merge; an event held by two campaigns counts for both.
    """
    per_campaign = (
        links(t.holds)
        .join(t.gatherings.select("event_id", "fundraised_amount"), "event_id")
        .groupBy("campaign_id")
        .agg(F.sum("fundraised_amount").alias("total"))
    )
    return (
        per_campaign.join(_campaign_names(t), "campaign_id")
        .groupBy("campaign_name")
        .agg(F.sum("total").cast(SUM_TYPE).alias("total_fundraised"))
    )


FUNDRAISED_PER_CAMPAIGN_SQL = """
SELECT c.name AS campaign_name,
       CAST(SUM(g.fundraised_amount) AS DECIMAL(25,2)) AS total_fundraised
FROM campaigns c
JOIN (SELECT DISTINCT campaign_id, event_id FROM holds) h ON h.campaign_id = c.campaign_id
JOIN gatherings g ON g.event_id = h.event_id
GROUP BY c.name
"""


def above_average_campaigns(t: Tables) -> DataFrame:
    """Campaigns whose cost is strictly above the exact mean of non-NULL costs.

    The mean is never rounded: ``cost * count > sum`` is compared in decimals.
    """
    stats = t.campaigns.agg(
        F.struct(F.sum("cost").alias("total"), F.count("cost").alias("n")).alias("stats")
    ).scalar()
    return (
        t.campaigns.select(F.col("name").alias("campaign_name"), "cost")
        .filter(F.col("cost") * stats["n"] > stats["total"])
    )


ABOVE_AVERAGE_CAMPAIGNS_SQL = """
SELECT name AS campaign_name, cost
FROM campaigns
WHERE cost * (SELECT COUNT(cost) FROM campaigns) > (SELECT SUM(cost) FROM campaigns)
"""


def managed_events(t: Tables) -> DataFrame:
    """Every (manager, campaign, held event) combination by name; a bag, not a set."""
    staff = (
        links(t.manages)
        .join(t.employees.select("employee_id", F.col("name").alias("employee_name")), "employee_id")
        .join(_campaign_names(t), "campaign_id")
    )
    held = links(t.holds).join(
        t.gatherings.select("event_id", F.col("name").alias("event_name")), "event_id"
    )
    return staff.join(held, "campaign_id").select("employee_name", "campaign_name", "event_name")


MANAGED_EVENTS_SQL = """
SELECT e.name AS employee_name, c.name AS campaign_name, g.name AS event_name
FROM (SELECT DISTINCT employee_id, campaign_id FROM manages) m
JOIN employees e ON e.employee_id = m.employee_id
JOIN campaigns c ON c.campaign_id = m.campaign_id
JOIN (SELECT DISTINCT campaign_id, event_id FROM holds) h ON h.campaign_id = c.campaign_id
JOIN gatherings g ON g.event_id = h.event_id
"""


def donor_totals(t: Tables) -> DataFrame:
    """Deposit totals per donor_id, the NULL donor and absent donors included."""
    return deposits(t).groupBy("donor_id").agg(F.sum("amount").alias("total"))


def top_donors(t: Tables) -> DataFrame:
    """Donors whose total is at least every group total, ties kept.

    Over the group totals take ``m = max``, ``a = count(*)`` and ``b = count(total)``.
    A donor qualifies when ``a = 0`` (no deposits: every donor, NULL total) or
    when no total is NULL (``a = b``) and its own total reaches ``m``. So the
    NULL-donor group or an absent donor that is strictly largest empties the result.
    """
    totals = donor_totals(t)
    stats = totals.agg(
        F.struct(
            F.max("total").alias("m"),
            F.count(F.lit(1)).alias("a"),
            F.count("total").alias("b"),
        ).alias("stats")
    ).scalar()
    keep = (stats["a"] == 0) | ((stats["a"] == stats["b"]) & (F.col("total") >= stats["m"]))
    return (
        t.donors.select("donor_id", "name")
        .join(totals, "donor_id", "left")
        .filter(keep)
        .select("name", F.col("total").cast(SUM_TYPE).alias("total_donated"))
    )


TOP_DONORS_SQL = """
WITH d AS (SELECT DISTINCT * FROM funds),
t AS (SELECT donor_id, SUM(amount) AS total FROM d GROUP BY donor_id)
SELECT dn.name, CAST(t1.total AS DECIMAL(25,2)) AS total_donated
FROM donors dn LEFT JOIN t t1 ON t1.donor_id = dn.donor_id
WHERE t1.total >= ALL (SELECT total FROM t)
   OR NOT EXISTS (SELECT 1 FROM t)
"""


def volunteers_per_campaign(t: Tables) -> DataFrame:
    """Distinct enrolled volunteer ids per existing campaign; namesakes stay apart."""
    counts = (
        links(t.participates_in)
        .groupBy("campaign_id")
        .agg(F.count("volunteer_id").alias("volunteer_count"))
    )
    return counts.join(_campaign_names(t), "campaign_id").select("campaign_name", "volunteer_count")


VOLUNTEERS_PER_CAMPAIGN_SQL = """
SELECT c.name AS campaign_name, COUNT(DISTINCT p.volunteer_id) AS volunteer_count
FROM campaigns c JOIN participates_in p ON p.campaign_id = c.campaign_id
GROUP BY c.campaign_id, c.name
"""


def fundraiser_events(t: Tables) -> DataFrame:
    """Events that raised strictly more than zero."""
    return t.gatherings.filter(F.col("fundraised_amount") > 0).select(
        F.col("name").alias("event_name"), "fundraised_amount"
    )


FUNDRAISER_EVENTS_SQL = """
SELECT name AS event_name, fundraised_amount FROM gatherings WHERE fundraised_amount > 0
"""


def expenses_by_type(t: Tables) -> DataFrame:
    """Total expense amount per exact expense type, largest first, NULL totals first."""
    return (
        t.expenses.groupBy("expense_type")
        .agg(F.sum("amount").alias("total_expenses"))
        .orderBy(F.desc_nulls_first("total_expenses"), F.asc_nulls_first("expense_type"))
    )


EXPENSES_BY_TYPE_SQL = """
SELECT expense_type, CAST(SUM(amount) AS DECIMAL(25,2)) AS total_expenses
FROM expenses GROUP BY expense_type
ORDER BY total_expenses DESC NULLS FIRST, expense_type ASC NULLS FIRST
"""


def campaign_durations(t: Tables) -> DataFrame:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    return t.campaigns.select(
        F.col("name").alias("campaign_name"),
        whole_days(F.col("start_date"), F.col("end_date")).alias("duration_days"),
    )


CAMPAIGN_DURATIONS_SQL = """
SELECT name AS campaign_name,
       CAST(trunc((epoch_us(end_date) - epoch_us(start_date)) / 86400000000.0) AS BIGINT)
           AS duration_days
FROM campaigns
"""


def volunteer_ranking(t: Tables) -> DataFrame:
    """All volunteers by stored counter, highest first with NULL first, then by id."""
    return t.volunteers.orderBy(
        F.desc_nulls_first("num_participated_in"), F.asc("volunteer_id")
    ).select(F.col("name").alias("volunteer_name"), "num_participated_in")


VOLUNTEER_RANKING_SQL = """
SELECT name AS volunteer_name, num_participated_in
FROM volunteers ORDER BY num_participated_in DESC NULLS FIRST, volunteer_id
"""


def multi_campaign_donors(t: Tables) -> DataFrame:
    """(donor name, campaign name) pairs for donors who gave to two or more campaigns.

    Instead of a self-join, which is quadratic per donor, distinct
    (donor, campaign) pairs are counted per donor and the qualifying donors
    are kept with a semi join. Absent campaigns count toward the two.
    """
    pairs = (
        t.funds.filter(F.col("donor_id").isNotNull() & F.col("campaign_id").isNotNull())
        .select("donor_id", "campaign_id")
        .distinct()
    )
    qualifying = (
        pairs.groupBy("donor_id").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= 2)
    )
    return (
        pairs.join(qualifying.select("donor_id"), "donor_id", "left_semi")
        .join(t.donors.select("donor_id", F.col("name").alias("donor_name")), "donor_id")
        .join(_campaign_names(t), "campaign_id")
        .select("donor_name", "campaign_name")
        .distinct()
    )


MULTI_CAMPAIGN_DONORS_SQL = """
SELECT DISTINCT dn.name AS donor_name, c.name AS campaign_name
FROM donors dn
JOIN funds f ON f.donor_id = dn.donor_id
JOIN campaigns c ON c.campaign_id = f.campaign_id
WHERE EXISTS (
    SELECT 1 FROM funds f2
    WHERE f2.donor_id = dn.donor_id AND f2.campaign_id IS NOT NULL
      AND f2.campaign_id <> f.campaign_id)
"""


def campaign_total_cost(t: Tables) -> DataFrame:
    """Linked expense amounts per campaign name; a repeated incurs row counts twice."""
    per_campaign = (
        t.incurs.filter(F.col("campaign_id").isNotNull())
        .select("expense_id", "campaign_id")
        .join(t.expenses.select("expense_id", "amount"), "expense_id")
        .groupBy("campaign_id")
        .agg(F.sum("amount").alias("total"))
    )
    return (
        per_campaign.join(_campaign_names(t), "campaign_id")
        .groupBy("campaign_name")
        .agg(F.sum("total").cast(SUM_TYPE).alias("total_cost"))
    )


CAMPAIGN_TOTAL_COST_SQL = """
SELECT c.name AS campaign_name, CAST(SUM(e.amount) AS DECIMAL(25,2)) AS total_cost
FROM campaigns c
JOIN incurs i ON i.campaign_id = c.campaign_id
JOIN expenses e ON e.expense_id = i.expense_id
GROUP BY c.name
"""
