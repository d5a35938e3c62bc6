"""Financial, roster and calendar reports.

Lookups that take ids accept a list or a one-column DataFrame and apply it as a
left semi join; ``None`` selects every id. Reports that take ``as_of`` compare
campaigns with midnight of that day and events with ``as_of`` itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.functions import bar, day_of, money_text, ts_literal
from fundlens.operators.common import deposits, links, select_ids, select_names
from fundlens.schema import Tables

# ---------------------------------------------------------------- money


def campaign_inflows(t: Tables) -> DataFrame:
    """Deposits summed per campaign id, with one row for deposits without a campaign."""
    return deposits(t).groupBy("campaign_id").agg(F.sum("amount").alias("inflow"))


CAMPAIGN_INFLOWS_SQL = """
SELECT campaign_id, CAST(SUM(amount) AS DECIMAL(25,2)) AS inflow
FROM (SELECT DISTINCT * FROM funds) GROUP BY campaign_id
"""


def campaign_outflows(t: Tables) -> DataFrame:
    """Expense amounts per owning campaign id; office and staff expenses form the NULL group."""
    return (
        t.incurs.select("expense_id", "campaign_id")
        .join(t.expenses.select("expense_id", "amount"), "expense_id")
        .groupBy("campaign_id")
        .agg(F.sum("amount").alias("outflow"))
    )


CAMPAIGN_OUTFLOWS_SQL = """
SELECT i.campaign_id, CAST(SUM(e.amount) AS DECIMAL(25,2)) AS outflow
FROM incurs i JOIN expenses e ON e.expense_id = i.expense_id
GROUP BY i.campaign_id
"""


def fund_balance(t: Tables) -> DataFrame:
    """Inflow, outflow and net balance for every campaign id that received a deposit.

    Both sides are aggregated to one row per campaign before the left join, and
    NULL keys are dropped first, so the join never meets a hot NULL key.
    """
    inflow = campaign_inflows(t).filter(F.col("campaign_id").isNotNull())
    outflow = campaign_outflows(t).filter(F.col("campaign_id").isNotNull())
    return balance_of(inflow, outflow)


def balance_of(inflow: DataFrame, outflow: DataFrame) -> DataFrame:
    """Left join per-campaign inflows to outflows; a missing or NULL sum is 0."""
    zero = F.lit(0).cast("decimal(25,2)")
    joined = inflow.join(outflow, "campaign_id", "left").select(
        "campaign_id",
        F.coalesce(F.col("inflow"), zero).alias("inflow"),
        F.coalesce(F.col("outflow"), zero).alias("outflow"),
    )
    net = F.col("inflow") - F.col("outflow")
    return joined.withColumn("net_balance", net).withColumn(
        "is_negative", F.col("net_balance") < 0
    )


FUND_BALANCE_SQL = """
WITH i AS (SELECT campaign_id, SUM(amount) AS s FROM (SELECT DISTINCT * FROM funds)
           WHERE campaign_id IS NOT NULL GROUP BY campaign_id),
o AS (SELECT i.campaign_id, SUM(e.amount) AS s FROM incurs i
      JOIN expenses e ON e.expense_id = i.expense_id GROUP BY i.campaign_id)
SELECT i.campaign_id,
       CAST(COALESCE(i.s, 0) AS DECIMAL(25,2)) AS inflow,
       CAST(COALESCE(o.s, 0) AS DECIMAL(25,2)) AS outflow,
       CAST(COALESCE(i.s, 0) - COALESCE(o.s, 0) AS DECIMAL(26,2)) AS net_balance,
       COALESCE(i.s, 0) - COALESCE(o.s, 0) < 0 AS is_negative
FROM i LEFT JOIN o ON o.campaign_id = i.campaign_id
"""


def fund_balance_bars(t: Tables, scale=1000) -> DataFrame:
    """The fund balance with one '#' per whole ``scale``; empty when zero or negative."""
    if scale is None or float(scale) <= 0:
        raise ValueError("scale must be a positive number")
    return with_bars(fund_balance(t), scale)


def with_bars(balance: DataFrame, scale) -> DataFrame:
    return balance.select(
        "*",
        bar(F.col("inflow"), scale).alias("inflow_bar"),
        bar(F.col("outflow"), scale).alias("outflow_bar"),
        bar(F.col("net_balance"), scale).alias("net_bar"),
    )


FUND_BALANCE_BARS_SQL = f"""
WITH b AS ({FUND_BALANCE_SQL})
SELECT b.*,
       CASE WHEN trunc(inflow / 1000) > 0 THEN repeat('#', CAST(trunc(inflow / 1000) AS BIGINT)) ELSE '' END
           AS inflow_bar,
       CASE WHEN trunc(outflow / 1000) > 0 THEN repeat('#', CAST(trunc(outflow / 1000) AS BIGINT)) ELSE '' END
           AS outflow_bar,
       CASE WHEN trunc(net_balance / 1000) > 0
            THEN repeat('#', CAST(trunc(net_balance / 1000) AS BIGINT)) ELSE '' END AS net_bar
FROM b
"""


def expense_breakdown(t: Tables) -> DataFrame:
    """Expense totals per exact type with a formatted text such as 1,234.50."""
    return (
        t.expenses.groupBy("expense_type")
        .agg(F.sum("amount").alias("total"))
        .withColumn("total_text", money_text(F.col("total")))
    )


EXPENSE_BREAKDOWN_SQL = """
SELECT expense_type, CAST(SUM(amount) AS DECIMAL(25,2)) AS total,
       format('{:,.2f}', SUM(amount)) AS total_text
FROM expenses GROUP BY expense_type
"""

# ---------------------------------------------------------------- lookups


def campaign_details(t: Tables, ids=None) -> DataFrame:
    """The stored rows of the requested campaigns."""
    return select_ids(t.campaigns, "campaign_id", ids)


CAMPAIGN_DETAILS_SQL = "SELECT * FROM campaigns"


def campaign_roster(t: Tables, ids=None) -> DataFrame:
    """Volunteers enrolled in each requested campaign; the campaign need not exist."""
    return (
        select_ids(links(t.participates_in), "campaign_id", ids)
        .join(t.volunteers.select("volunteer_id", "name", "contact_info"), "volunteer_id")
        .select("campaign_id", "volunteer_id", "name", "contact_info")
    )


CAMPAIGN_ROSTER_SQL = """
SELECT p.campaign_id, p.volunteer_id, v.name, v.contact_info
FROM (SELECT DISTINCT campaign_id, volunteer_id FROM participates_in) p
JOIN volunteers v ON v.volunteer_id = p.volunteer_id
"""


def campaign_event_list(t: Tables, ids=None) -> DataFrame:
    """Events held by each requested campaign; the campaign need not exist."""
    return (
        select_ids(links(t.holds), "campaign_id", ids)
        .join(t.gatherings.select("event_id", "name", "location", "event_time"), "event_id")
        .select("campaign_id", "event_id", "name", "location", "event_time")
    )


CAMPAIGN_EVENT_LIST_SQL = """
SELECT h.campaign_id, h.event_id, g.name, g.location, g.event_time
FROM (SELECT DISTINCT campaign_id, event_id FROM holds) h
JOIN gatherings g ON g.event_id = h.event_id
"""


def campaign_state(t: Tables, ids=None) -> DataFrame:
    """One record per requested campaign with its roster and events as sorted lists.

    Roster and events are aggregated separately, each to one row per campaign,
    and then left joined, so the two lists never multiply each other. The
    list builders aggregate partially on the map side.
    """
    campaigns = select_ids(t.campaigns, "campaign_id", ids)
    roster = (
        campaign_roster(t, ids)
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("volunteer_id", "name", "contact_info"))
            ).alias("volunteers")
        )
    )
    events = (
        campaign_event_list(t, ids)
        .join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(
            F.sort_array(
                F.collect_list(F.struct("event_id", "name", "location", "event_time"))
            ).alias("events")
        )
    )
    empty_v = F.array().cast(roster.schema["volunteers"].dataType)
    empty_e = F.array().cast(events.schema["events"].dataType)
    return (
        campaigns.join(roster, "campaign_id", "left")
        .join(events, "campaign_id", "left")
        .withColumn("volunteers", F.coalesce(F.col("volunteers"), empty_v))
        .withColumn("events", F.coalesce(F.col("events"), empty_e))
    )



CAMPAIGN_STATE_SQL = """
SELECT c.*,
       COALESCE(r.volunteers, []) AS volunteers,
       COALESCE(e.events, []) AS events
FROM campaigns c
LEFT JOIN (
    SELECT p.campaign_id,
           LIST(STRUCT_PACK(volunteer_id := p.volunteer_id, name := v.name,
                            contact_info := v.contact_info) ORDER BY p.volunteer_id) AS volunteers
    FROM (SELECT DISTINCT campaign_id, volunteer_id FROM participates_in) p
    JOIN volunteers v ON v.volunteer_id = p.volunteer_id
    GROUP BY p.campaign_id
) r ON r.campaign_id = c.campaign_id
LEFT JOIN (
    SELECT h.campaign_id,
           LIST(STRUCT_PACK(event_id := h.event_id, name := g.name, location := g.location,
                            event_time := g.event_time) ORDER BY h.event_id) AS events
    FROM (SELECT DISTINCT campaign_id, event_id FROM holds) h
    JOIN gatherings g ON g.event_id = h.event_id
    GROUP BY h.campaign_id
) e ON e.campaign_id = c.campaign_id
WHERE c.campaign_id IS NOT NULL
"""

def volunteer_history(t: Tables, ids=None) -> DataFrame:
    """Campaigns each requested volunteer took part in, both sides existing."""
    return _history(select_ids(t.volunteers, "volunteer_id", ids), t)


def volunteer_history_by_name(t: Tables, names=None) -> DataFrame:
    """The same for volunteers matched by exact, case-sensitive name; namesakes all match."""
    return _history(select_names(t.volunteers, "name", names), t)


def _history(volunteers: DataFrame, t: Tables) -> DataFrame:
    return (
        links(t.participates_in)
        .join(volunteers.select("volunteer_id", F.col("name").alias("volunteer_name")), "volunteer_id")
        .join(t.campaigns.select("campaign_id", F.col("name").alias("campaign_name")), "campaign_id")
        .select("volunteer_id", "volunteer_name", "campaign_name", "campaign_id")
    )


VOLUNTEER_HISTORY_SQL = """
SELECT v.volunteer_id, v.name AS volunteer_name, c.name AS campaign_name, c.campaign_id
FROM (SELECT DISTINCT campaign_id, volunteer_id FROM participates_in) p
JOIN volunteers v ON v.volunteer_id = p.volunteer_id
JOIN campaigns c ON c.campaign_id = p.campaign_id
"""

VOLUNTEER_HISTORY_BY_NAME_SQL = """
SELECT v.volunteer_id, v.name AS volunteer_name, c.name AS campaign_name, c.campaign_id
FROM (SELECT DISTINCT campaign_id, volunteer_id FROM participates_in) p
JOIN volunteers v ON v.volunteer_id = p.volunteer_id
JOIN campaigns c ON c.campaign_id = p.campaign_id
WHERE v.name IN (SELECT name FROM volunteers)
"""

# ---------------------------------------------------------------- calendar


def ongoing_campaigns(t: Tables, as_of) -> DataFrame:
    """Campaigns with start <= day <= end, day being midnight of as_of's date."""
    day = day_of(as_of)
    return t.campaigns.filter((F.col("start_date") <= day) & (F.col("end_date") >= day))


def past_campaigns(t: Tables, as_of) -> DataFrame:
    """Campaigns that ended before midnight of as_of's date."""
    return t.campaigns.filter(F.col("end_date") < day_of(as_of))


def upcoming_events(t: Tables, as_of) -> DataFrame:
    """Each ongoing campaign with its events at or after as_of, in time order."""
    events = _held_events(t).filter(F.col("event_time") >= ts_literal(as_of))
    return _with_events(ongoing_campaigns(t, as_of), events)


def past_events(t: Tables, as_of) -> DataFrame:
    """Each past campaign with its events before as_of, in time order."""
    events = _held_events(t).filter(F.col("event_time") < ts_literal(as_of))
    return _with_events(past_campaigns(t, as_of), events)


def _held_events(t: Tables) -> DataFrame:
    return links(t.holds).join(
        t.gatherings.select(
            "event_id", F.col("name").alias("event_name"), "location", "event_time"
        ),
        "event_id",
    )


def _with_events(campaigns: DataFrame, events: DataFrame) -> DataFrame:
    # Events are filtered before the left join, so campaigns without any keep one row.
    return (
        campaigns.select("campaign_id", F.col("name").alias("campaign_name"))
        .join(events, "campaign_id", "left")
        .orderBy(
            F.asc("campaign_id"), F.asc_nulls_last("event_time"), F.asc_nulls_last("event_id")
        )
        .select(
            "campaign_id",
            "campaign_name",
            "event_id",
            "event_name",
            "location",
            F.date_format("event_time", "yyyy-MM-dd").alias("event_date"),
        )
    )


ONGOING_CAMPAIGNS_SQL = """
SELECT * FROM campaigns
WHERE start_date <= TIMESTAMP '2025-06-15 00:00:00' AND end_date >= TIMESTAMP '2025-06-15 00:00:00'
"""

PAST_CAMPAIGNS_SQL = """
SELECT * FROM campaigns WHERE end_date < TIMESTAMP '2025-06-15 00:00:00'
"""

UPCOMING_EVENTS_SQL = """
SELECT c.campaign_id, c.name AS campaign_name, e.event_id, e.name AS event_name, e.location,
       strftime(e.event_time, '%Y-%m-%d') AS event_date
FROM campaigns c
LEFT JOIN (SELECT DISTINCT h.campaign_id, g.event_id, g.name, g.location, g.event_time
           FROM holds h JOIN gatherings g ON g.event_id = h.event_id
           WHERE g.event_time >= TIMESTAMP '2025-06-15 12:00:00') e
  ON e.campaign_id = c.campaign_id
WHERE c.start_date <= TIMESTAMP '2025-06-15 00:00:00' AND c.end_date >= TIMESTAMP '2025-06-15 00:00:00'
ORDER BY c.campaign_id, e.event_time, e.event_id
"""

PAST_EVENTS_SQL = """
SELECT c.campaign_id, c.name AS campaign_name, e.event_id, e.name AS event_name, e.location,
       strftime(e.event_time, '%Y-%m-%d') AS event_date
FROM campaigns c
LEFT JOIN (SELECT DISTINCT h.campaign_id, g.event_id, g.name, g.location, g.event_time
           FROM holds h JOIN gatherings g ON g.event_id = h.event_id
           WHERE g.event_time < TIMESTAMP '2025-06-15 12:00:00') e
  ON e.campaign_id = c.campaign_id
WHERE c.end_date < TIMESTAMP '2025-06-15 00:00:00'
ORDER BY c.campaign_id, e.event_time, e.event_id
"""

# ---------------------------------------------------------------- directories


def donor_directory(t: Tables) -> DataFrame:
    """All donors with id, name and tier exactly as stored."""
    return t.donors.select("donor_id", "name", "tier")


DONOR_DIRECTORY_SQL = "SELECT donor_id, name, tier FROM donors"


def volunteer_directory(t: Tables) -> DataFrame:
    """All volunteers with id, name and contact exactly as stored."""
    return t.volunteers.select("volunteer_id", "name", "contact_info")


VOLUNTEER_DIRECTORY_SQL = "SELECT volunteer_id, name, contact_info FROM volunteers"


def donor_history(t: Tables, ids=None) -> DataFrame:
    """Each requested donor's deposits to existing campaigns, newest first."""
    return (
        select_ids(deposits(t), "donor_id", ids)
        .select("donor_id", "deposit_id", "amount", "deposit_date", "campaign_id")
        .join(t.campaigns.select("campaign_id", F.col("name").alias("campaign_name")), "campaign_id")
        .orderBy(F.asc("donor_id"), F.desc_nulls_first("deposit_date"), F.asc("deposit_id"))
        .select("donor_id", "deposit_id", "amount", "deposit_date", "campaign_name")
    )


DONOR_HISTORY_SQL = """
SELECT f.donor_id, f.deposit_id, f.amount, f.deposit_date, c.name AS campaign_name
FROM (SELECT DISTINCT * FROM funds) f JOIN campaigns c ON c.campaign_id = f.campaign_id
WHERE f.donor_id IS NOT NULL
ORDER BY f.donor_id, f.deposit_date DESC NULLS FIRST, f.deposit_id
"""

# ---------------------------------------------------------------- scheduling


def event_campaign(t: Tables, ids=None) -> DataFrame:
    """The one campaign chosen per event: the lowest holding campaign id."""
    return (
        select_ids(t.holds, "event_id", ids)
        .groupBy("event_id")
        .agg(F.min("campaign_id").alias("campaign_id"))
    )


EVENT_CAMPAIGN_SQL = "SELECT event_id, MIN(campaign_id) AS campaign_id FROM holds GROUP BY event_id"


def available_volunteers(t: Tables, ids=None, block: int = 1_000) -> DataFrame:
    """Volunteers enrolled in an event's chosen campaign and not yet booked for it.

    The output is every (event, enrolled volunteer) pair of a campaign, so a campaign with
    many events and many volunteers yields their product. These pairs are made last and
    never shuffled: rosters are cut into blocks of about ``block`` volunteers, and each event
    meets each block of its campaign together with the block's volunteers already booked.
    """
    chosen = event_campaign(t, ids)
    enrolled = links(t.participates_in).join(
        t.volunteers.select("volunteer_id", "name", "tier", "num_participated_in"), "volunteer_id"
    )
    sizes = enrolled.groupBy("campaign_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"))
    roster = enrolled.join(sizes, "campaign_id").withColumn(
        "_block", F.pmod(F.xxhash64("volunteer_id"), "_blocks")
    )
    booked = (
        chosen.join(links(t.scheduled_for), "event_id")
        .join(roster.select("campaign_id", "volunteer_id", "_block"), ["campaign_id", "volunteer_id"])
        .groupBy("event_id", "_block")
        .agg(F.collect_set("volunteer_id").alias("_booked"))
    )
    return (
        chosen.join(sizes, "campaign_id")
        .withColumn("_block", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("_blocks") - 1)))
        .join(booked, ["event_id", "_block"], "left")
        .join(roster.drop("_blocks"), ["campaign_id", "_block"])
        .where(F.col("_booked").isNull() | ~F.array_contains("_booked", F.col("volunteer_id")))
        .select("event_id", "volunteer_id", "name", "tier", "num_participated_in")
    )


AVAILABLE_VOLUNTEERS_SQL = """
WITH ec AS (SELECT event_id, MIN(campaign_id) AS campaign_id FROM holds GROUP BY event_id)
SELECT DISTINCT ec.event_id, v.volunteer_id, v.name, v.tier, v.num_participated_in
FROM ec JOIN participates_in p ON p.campaign_id = ec.campaign_id
JOIN volunteers v ON v.volunteer_id = p.volunteer_id
WHERE NOT EXISTS (SELECT 1 FROM scheduled_for s
                  WHERE s.volunteer_id = p.volunteer_id AND s.event_id = ec.event_id)
"""
