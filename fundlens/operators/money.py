"""What campaigns really cost, and deposits that stand out."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.common import deposits, running_total
from fundlens.plans.storage import cut_lineage
from fundlens.schema import MONEY, Tables

# A median's rank is off by at most one in this many deposits.
MEDIAN_ACCURACY = 10_000


def unusual_deposits(t: Tables, factor=20) -> DataFrame:
    """Deposits of more than ``factor`` times the median deposit of their campaign.

    Only amounts above zero count; deposits without a campaign are one group. Medians come
    from sketches that tasks fill and merge, so a campaign with most deposits is no heavy
    group. Copies of a deposit are removed before the medians, and again from the few found.
    """
    given = t.funds.filter("amount > 0")
    typical = (
        deposits(t.with_tables(funds=given))
        .groupBy(F.col("campaign_id").alias("_campaign"))
        # Whole cents, as sketches hold floating-point numbers.
        .agg(F.percentile_approx((F.col("amount") * 100).cast("bigint"), 0.5, MEDIAN_ACCURACY).alias("_cents"))
        .select("_campaign", (F.col("_cents") / F.lit(Decimal(100))).cast(MONEY).alias("typical"))
    )
    return (
        given.join(typical, F.col("campaign_id").eqNullSafe(F.col("_campaign")))
        .filter(F.col("amount") > F.col("typical") * F.lit(Decimal(str(factor))))
        .dropDuplicates(["deposit_id"])
        .select("deposit_id", "campaign_id", "donor_id", "amount", "typical")
    )


UNUSUAL_DEPOSITS_SQL = """
WITH given AS (SELECT DISTINCT * FROM funds WHERE amount > 0),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY campaign_id ORDER BY amount) AS place,
           count(*) OVER (PARTITION BY campaign_id) AS n
    FROM given
),
typical AS (SELECT campaign_id, amount AS typical FROM ranked WHERE place = (n + 1) // 2)
SELECT g.deposit_id, g.campaign_id, g.donor_id, g.amount, t.typical
FROM given g JOIN typical t ON t.campaign_id IS NOT DISTINCT FROM g.campaign_id
WHERE g.amount > 20 * t.typical
"""


def overhead_allocation(t: Tables) -> DataFrame:
    """Per year and campaign: its own expenses and its share of those without a campaign.

    Shares are in proportion to own expenses, among campaigns that have any. To the cent
    they add up to what is shared out: each campaign gets the difference between the rounded
    shares of all campaigns up to it and of those before it. What no campaign can bear stays
    in a row without one.
    """
    # Three sums follow, so the expenses are joined once and their totals kept.
    booked = cut_lineage(
        t.incurs.select("expense_id", "campaign_id")
        .join(t.expenses.select("expense_id", "amount", F.year("expense_date").alias("year")), "expense_id")
        .groupBy("year", "campaign_id")
        .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("direct"))
        .withColumn("_weight", F.greatest(F.col("direct") * 100, F.lit(0)).cast("decimal(19,0)"))
    )
    own = F.col("campaign_id").isNotNull()
    years = booked.groupBy(F.col("year").alias("_year")).agg(
        F.coalesce(F.sum(F.when(~own, F.col("direct") * 100)), F.lit(0)).cast("decimal(19,0)").alias("_pool"),
        F.coalesce(F.sum(F.when(own, F.col("_weight"))), F.lit(0)).cast("decimal(19,0)").alias("_all"),
    )
    upto = F.col("_upto").cast("decimal(19,0)")

    def share(weight):
        return F.call_function("div", F.col("_pool") * weight, F.nullif("_all", F.lit(0)))

    campaigns = (
        running_total(booked.filter(own), "year", "campaign_id", "_weight", "_upto")
        .join(years, F.col("year").eqNullSafe(F.col("_year")))
        .withColumn("_cents", F.coalesce(share(upto) - share(upto - F.col("_weight")), F.lit(0)))
        .select("year", "campaign_id", "direct", "_cents")
    )
    left_over = years.filter("_all = 0 AND _pool <> 0").select(
        F.col("_year").alias("year"), F.lit(None).cast("bigint").alias("campaign_id"),
        F.lit(0).cast("decimal(25,2)").alias("direct"), F.col("_pool").cast("bigint").alias("_cents"),
    )
    overhead = (F.col("_cents").cast("decimal(19,0)") / F.lit(Decimal(100))).cast("decimal(25,2)")
    return (
        campaigns.unionByName(left_over)
        .withColumn("overhead", overhead)
        .select(
            "year", "campaign_id", "direct", "overhead",
            (F.col("direct") + F.col("overhead")).cast("decimal(26,2)").alias("full_cost"),
        )
    )


OVERHEAD_ALLOCATION_SQL = """
WITH booked AS (
    SELECT year(e.expense_date) AS year, i.campaign_id,
           CAST(COALESCE(SUM(e.amount), 0) * 100 AS HUGEINT) AS direct
    FROM incurs i JOIN expenses e ON e.expense_id = i.expense_id GROUP BY ALL
),
summed AS (
    SELECT *, COALESCE(SUM(direct) FILTER (campaign_id IS NULL) OVER (PARTITION BY year), 0) AS pool,
           COALESCE(SUM(greatest(direct, 0)) FILTER (campaign_id IS NOT NULL) OVER (PARTITION BY year), 0) AS total,
           COALESCE(SUM(greatest(direct, 0)) FILTER (campaign_id IS NOT NULL)
                    OVER (PARTITION BY year ORDER BY campaign_id NULLS FIRST), 0) AS upto
    FROM booked
),
shares AS (
    SELECT year, campaign_id, CASE WHEN campaign_id IS NULL THEN 0 ELSE direct END AS direct,
           CASE WHEN campaign_id IS NULL THEN pool WHEN total = 0 THEN 0
                ELSE CAST(pool AS HUGEINT) * CAST(upto AS HUGEINT) // CAST(total AS HUGEINT)
                   - CAST(pool AS HUGEINT) * CAST(upto - greatest(direct, 0) AS HUGEINT) // CAST(total AS HUGEINT)
           END AS overhead
    FROM summed WHERE campaign_id IS NOT NULL OR (total = 0 AND pool <> 0)
)
SELECT CAST(year AS INT) AS year, campaign_id, CAST(direct AS DECIMAL(30,0)) * 0.01 AS direct,
       CAST(overhead AS DECIMAL(30,0)) * 0.01 AS overhead, CAST(direct + overhead AS DECIMAL(30,0)) * 0.01 AS full_cost
FROM shares
"""
