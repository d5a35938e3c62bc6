"""Which running campaigns to suggest to people who have given before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.functions.columns import ts_literal
from fundlens.operators.common import dealt, deposits
from fundlens.operators.reports import ongoing_campaigns
from fundlens.plans.storage import cut_lineage
from fundlens.schema import Tables

# Donors who are taken not to have given again, so that a few chance gifts don't count as a habit.
DOUBT = 20
# Each has k offers and the own campaigns in memory.
DONORS_PER_TASK = 100_000


def campaign_suggestions(t: Tables, as_of, k: int = 3, months: int = 3) -> DataFrame:
    """The ``k`` running campaigns that each past donor is likeliest to give to next.

    The last ``months`` before as_of show how likely any donor is to give to a campaign, and
    how likely those are who gave to it before. A donor is offered the campaigns most donors
    give to, and own former ones wherever giving again is likelier than that. Everybody gets
    ``k`` campaigns, or all if fewer are running; later deposits are never read.
    """
    now = ts_literal(as_of)
    lately = F.col("deposit_date") >= now - F.make_ym_interval(F.lit(0), F.lit(months))
    given = t.funds.filter((F.col("deposit_date") < now) & F.col("donor_id").isNotNull())
    past = deposits(t.with_tables(funds=dealt(given, "deposit_id", t.funds.count())))
    running = ongoing_campaigns(t, as_of).select("campaign_id").distinct()
    pairs = cut_lineage(
        past.join(running, "campaign_id", "left_semi")
        .groupBy("donor_id", "campaign_id")
        .agg(F.count_if(~lately).alias("before"), F.count_if(lately).alias("lately"))
    )
    counts = pairs.groupBy("campaign_id").agg(
        F.count_if(F.col("lately") > 0).alias("givers"),
        F.sum(F.col("before") + F.col("lately")).alias("gifts"),
    )
    popular = (
        running.join(counts, "campaign_id", "left")
        .orderBy(F.desc_nulls_last("givers"), F.desc_nulls_last("gifts"), "campaign_id")
        .limit(k)
        .collect()
    )
    # Copies of a deposit name the same donor, so they need not be removed here.
    givers = cut_lineage(given.select("donor_id").distinct())
    donors = t.donors.select("donor_id").distinct().join(givers, "donor_id", "left_semi")
    if not popular:
        return donors.selectExpr("donor_id", "0 AS rank", "0L AS campaign_id").limit(0)
    known, again = pairs.filter("before > 0").agg(F.count(F.lit(1)), F.count_if(F.col("lately") > 0)).first()
    everybody = max(1, givers.count())
    habit = again / (known + DOUBT)
    # The place in the list settles equal chances.
    offers = [
        F.struct(
            F.lit(row.campaign_id).cast("bigint").alias("campaign_id"),
            F.lit((row.givers or 0) / everybody).alias("chance"),
            F.lit(place).alias("place"),
        )
        for place, row in enumerate(popular)
    ]
    # Each donor is one row without a campaign, which stands for all offers.
    own = F.array(F.struct("campaign_id", F.lit(habit).alias("chance"), F.lit(k).alias("place")))
    known = donors.withColumn("campaign_id", F.lit(None).cast("bigint")).union(
        pairs.select("donor_id", "campaign_id").join(donors, "donor_id", "left_semi")
    )
    best = Window.partitionBy("donor_id").orderBy(F.desc("chance"), "place", "campaign_id")
    return (
        dealt(known, "donor_id", everybody, DONORS_PER_TASK)
        .select("donor_id", F.inline(F.when(F.col("campaign_id").isNull(), F.array(*offers)).otherwise(own)))
        .groupBy("donor_id", "campaign_id")
        .agg(F.max("chance").alias("chance"), F.min("place").alias("place"))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("donor_id", "rank", "campaign_id")
    )
