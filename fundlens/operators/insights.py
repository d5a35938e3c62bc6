"""Questions that staff ask across donors, members, offices, posts and schedules.

Members, offices and website posts are read on their own, as they are not part of the
twelve tables that writes and loads keep consistent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.operators.common import deposits
from fundlens.schema import Tables


def donor_members(t: Tables, members: DataFrame) -> DataFrame:
    """Distinct names that a donor with a deposit and a member have; NULL matches NULL."""
    givers = t.donors.join(t.funds.select("donor_id"), "donor_id", "left_semi")
    return givers.select("name").intersect(members.select("name"))


DONOR_MEMBERS_SQL = """
SELECT name FROM donors WHERE donor_id IN (SELECT donor_id FROM funds WHERE donor_id IS NOT NULL)
INTERSECT SELECT name FROM members
"""


def office_phone_violations(offices: DataFrame) -> DataFrame:
    """Offices whose phone number is not three, three and four characters with hyphens."""
    shape = r"(?s)\A.{3}-.{3}-.{4}\z"
    wrong = F.col("office_phone").isNotNull() & ~F.col("office_phone").rlike(shape)
    return offices.filter(wrong).select("office_id", "location", "office_phone")


OFFICE_PHONE_VIOLATIONS_SQL = """
SELECT office_id, location, office_phone FROM offices
WHERE office_phone IS NOT NULL AND NOT regexp_full_match(office_phone, '(?s).{3}-.{3}-.{4}')
"""


def post_author_violations(t: Tables, posts: DataFrame) -> DataFrame:
    """Website posts whose author is set but is no employee."""
    written = posts.select("post_id", "employee_id").filter(F.col("employee_id").isNotNull())
    return written.join(t.employees.select("employee_id"), "employee_id", "left_anti").select(
        "post_id", "employee_id"
    )


POST_AUTHOR_VIOLATIONS_SQL = """
SELECT post_id, employee_id FROM website_posts p
WHERE employee_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM employees e WHERE e.employee_id = p.employee_id)
"""


def office_costs(t: Tables, offices: DataFrame) -> DataFrame:
    """Rent of each office and the expenses booked to it, also for locations without an office.

    Expenses are summed per location first, so a location with many is no heavy join key.
    """
    booked = (
        t.incurs.filter(F.col("location").isNotNull())
        .select("location", "expense_id")
        .join(t.expenses.select("expense_id", "amount", F.lit(1).alias("_known")), "expense_id", "left")
        .groupBy("location")
        .agg(F.count("_known").alias("expenses"), F.sum("amount").alias("total"))
    )
    return (
        offices.select("office_id", "location", "rent")
        .join(booked, "location", "full")
        .select(
            "office_id",
            "location",
            "rent",
            F.coalesce("expenses", F.lit(0)).cast("bigint").alias("expenses"),
            F.coalesce("total", F.lit(0)).cast("decimal(25,2)").alias("total"),
        )
    )


OFFICE_COSTS_SQL = """
WITH booked AS (
    SELECT i.location, COUNT(e.expense_id) AS expenses, SUM(e.amount) AS total
    FROM incurs i LEFT JOIN expenses e ON e.expense_id = i.expense_id
    WHERE i.location IS NOT NULL GROUP BY i.location
)
SELECT o.office_id, COALESCE(o.location, b.location) AS location, o.rent,
       COALESCE(b.expenses, 0) AS expenses, CAST(COALESCE(b.total, 0) AS DECIMAL(25,2)) AS total
FROM offices o FULL JOIN booked b ON b.location = o.location
"""


def donor_retention(t: Tables) -> DataFrame:
    """Per year: donors who stayed, came back, were new or lapsed, and the share that stayed."""
    gave = (
        t.funds.filter("donor_id IS NOT NULL AND deposit_date IS NOT NULL AND amount > 0")
        .select("donor_id", F.year("deposit_date").alias("year"))
        .distinct()
    )
    before = F.lag("year").over(Window.partitionBy("donor_id").orderBy("year"))
    per_year = (
        gave.withColumn("_before", before)
        .groupBy("year")
        .agg(
            F.count(F.lit(1)).alias("donors"),
            F.count_if(F.col("_before") == F.col("year") - 1).alias("retained"),
            F.count_if(F.col("_before") < F.col("year") - 1).alias("returning"),
            F.count_if(F.col("_before").isNull()).alias("first_time"),
        )
    )
    last_year = per_year.select((F.col("year") + 1).alias("year"), F.col("donors").alias("_last"))
    return per_year.join(last_year, "year", "left").select(
        "year",
        "donors",
        "retained",
        "returning",
        "first_time",
        (F.coalesce("_last", F.lit(0)) - F.col("retained")).alias("lapsed"),
        (F.col("retained") / F.col("_last")).alias("retention_rate"),
    )


DONOR_RETENTION_SQL = """
WITH gave AS (
    SELECT DISTINCT donor_id, year(deposit_date) AS year FROM funds
    WHERE donor_id IS NOT NULL AND deposit_date IS NOT NULL AND amount > 0
),
marked AS (
    SELECT g.*, EXISTS (SELECT 1 FROM gave b WHERE b.donor_id = g.donor_id AND b.year = g.year - 1) AS kept,
           EXISTS (SELECT 1 FROM gave b WHERE b.donor_id = g.donor_id AND b.year < g.year) AS known
    FROM gave g
),
years AS (
    SELECT year, COUNT(*) AS donors, COUNT(*) FILTER (kept) AS retained,
           COUNT(*) FILTER (known AND NOT kept) AS returning, COUNT(*) FILTER (NOT known) AS first_time
    FROM marked GROUP BY year
)
SELECT CAST(y.year AS INT) AS year, y.donors, y.retained, y.returning, y.first_time,
       COALESCE(l.donors, 0) - y.retained AS lapsed, y.retained / l.donors AS retention_rate
FROM years y LEFT JOIN years l ON l.year = y.year - 1
"""


def schedule_clashes(t: Tables, hours: int = 2) -> DataFrame:
    """Pairs of events that a volunteer is booked for and that start within some hours.

    Bookings are matched by volunteer and slot of time, so a volunteer with very many
    bookings is compared only with those close in time.
    """
    booked = (
        t.scheduled_for.distinct()
        .join(t.gatherings.filter("event_time IS NOT NULL").select("event_id", "event_time"), "event_id")
        .withColumn("_slot", F.floor(F.timestamp_diff("SECOND", F.lit("2000-01-01 00:00:00").cast("timestamp_ntz"), F.col("event_time")) / (3600 * hours)))
    )
    first = booked.select(
        "volunteer_id",
        F.col("event_id").alias("first_event_id"),
        F.col("event_time").alias("_first"),
        F.explode(F.array(F.col("_slot"), F.col("_slot") + 1)).alias("_slot"),
    )
    second = booked.select(
        "volunteer_id", "_slot", F.col("event_id").alias("second_event_id"), F.col("event_time").alias("_second")
    )
    later = (F.col("_first") < F.col("_second")) | (
        (F.col("_first") == F.col("_second")) & (F.col("first_event_id") < F.col("second_event_id"))
    )
    near = F.timestamp_diff("MICROSECOND", "_first", "_second") < 3_600_000_000 * hours
    return (
        first.join(second, ["volunteer_id", "_slot"])
        .filter(later & near)
        .select(
            "volunteer_id",
            "first_event_id",
            "second_event_id",
            F.timestamp_diff("MINUTE", "_first", "_second").alias("minutes_apart"),
        )
    )


SCHEDULE_CLASHES_SQL = """
WITH booked AS (
    SELECT DISTINCT s.volunteer_id, s.event_id, g.event_time
    FROM scheduled_for s JOIN gatherings g ON g.event_id = s.event_id WHERE g.event_time IS NOT NULL
)
SELECT a.volunteer_id, a.event_id AS first_event_id, b.event_id AS second_event_id,
       CAST(floor(epoch_us(b.event_time - a.event_time) / 60000000) AS BIGINT) AS minutes_apart
FROM booked a JOIN booked b ON a.volunteer_id = b.volunteer_id AND a.event_id <> b.event_id
WHERE (a.event_time < b.event_time OR (a.event_time = b.event_time AND a.event_id < b.event_id))
  AND b.event_time < a.event_time + INTERVAL 2 HOUR
"""


def campaign_cash_low_point(t: Tables) -> DataFrame:
    """Each campaign's lowest balance, its day, and the first day below zero.

    Movements are summed per campaign and day before the running balance, which leaves
    at most one row per day for a campaign however many deposits it draws.
    """
    inflow = deposits(t).select("campaign_id", F.col("deposit_date").cast("date").alias("day"), "amount")
    outflow = (
        t.incurs.select("campaign_id", "expense_id")
        .join(t.expenses, "expense_id")
        .select("campaign_id", F.col("expense_date").cast("date").alias("day"), (-F.col("amount")).alias("amount"))
    )
    daily = (
        inflow.union(outflow)
        .filter("campaign_id IS NOT NULL AND day IS NOT NULL AND amount IS NOT NULL")
        .groupBy("campaign_id", "day")
        .agg(F.sum("amount").alias("change"))
    )
    running = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = daily.select("campaign_id", "day", F.sum("change").over(running).cast("decimal(26,2)").alias("balance"))
    low = F.min(F.struct("balance", "day")).alias("low")
    below = F.min(F.when(F.col("balance") < 0, F.col("day"))).alias("first_overdrawn_day")
    return balance.groupBy("campaign_id").agg(low, below).select(
        "campaign_id",
        F.col("low.balance").alias("lowest_balance"),
        F.col("low.day").alias("lowest_day"),
        "first_overdrawn_day",
    )


CAMPAIGN_CASH_LOW_POINT_SQL = """
WITH moves AS (
    SELECT campaign_id, CAST(deposit_date AS DATE) AS day, amount FROM (SELECT DISTINCT * FROM funds)
    UNION ALL
    SELECT i.campaign_id, CAST(e.expense_date AS DATE), -e.amount
    FROM incurs i JOIN expenses e ON e.expense_id = i.expense_id
),
daily AS (
    SELECT campaign_id, day, SUM(amount) AS change FROM moves
    WHERE campaign_id IS NOT NULL AND day IS NOT NULL AND amount IS NOT NULL GROUP BY campaign_id, day
),
balances AS (
    SELECT campaign_id, day, SUM(change) OVER (PARTITION BY campaign_id ORDER BY day) AS balance FROM daily
)
SELECT campaign_id, CAST(MIN(balance) AS DECIMAL(26,2)) AS lowest_balance,
       arg_min(day, (balance, day)) AS lowest_day, MIN(day) FILTER (balance < 0) AS first_overdrawn_day
FROM balances GROUP BY campaign_id
"""


def post_giving_response(t: Tables, updates: DataFrame, posts: DataFrame, days: int = 7) -> DataFrame:
    """Deposits of a campaign in the days before and after each website post about it.

    Each count is the difference of two running totals, read at the ends of a span. The
    totals run within a campaign's day and then over its days, so neither many posts nor
    many deposits of one campaign are ever paired with each other.
    """
    about = (
        updates.select("campaign_id", "post_id")
        .join(posts.filter("posted_time IS NOT NULL").select("post_id", "posted_time"), "post_id")
        .select("campaign_id", "post_id", "posted_time")
        .distinct()
    )
    posted, span = F.col("posted_time"), F.make_dt_interval(F.lit(days))
    ends = about.select(
        "*",
        F.posexplode(F.array(posted - span, posted, posted + span)).alias("end", "at"),
        F.lit(0).cast("bigint").alias("gifts"),
        F.lit(0).cast("decimal(15,2)").alias("given"),
    )
    gifts = (
        deposits(t)
        .filter("campaign_id IS NOT NULL AND deposit_date IS NOT NULL")
        .select(
            "campaign_id",
            F.col("deposit_date").alias("at"),
            F.lit(1).cast("bigint").alias("gifts"),
            F.coalesce("amount", F.lit(0)).cast("decimal(15,2)").alias("given"),
        )
    )
    moments = ends.unionByName(gifts, allowMissingColumns=True).withColumn("day", F.col("at").cast("date"))
    # An end comes before the deposits of its own moment, which it does not count.
    so_far = Window.partitionBy("campaign_id", "day").orderBy("at", F.col("end").isNull())
    so_far = so_far.rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("campaign_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days_before = (
        moments.groupBy("campaign_id", "day")
        .agg(F.sum("gifts").alias("_gifts"), F.sum("given").alias("_given"))
        .select(
            "campaign_id", "day",
            F.sum("_gifts").over(earlier).alias("_gifts"), F.sum("_given").over(earlier).alias("_given"),
        )
    )
    at_ends = (
        moments.withColumns({"gifts": F.sum("gifts").over(so_far), "given": F.sum("given").over(so_far)})
        .filter("end IS NOT NULL")
        .join(days_before, ["campaign_id", "day"], "left")
    )

    def between(first: int, column: str):
        total = F.col(column) + F.coalesce(f"_{column}", F.lit(0))
        return F.sum(F.when(F.col("end") == first + 1, total).when(F.col("end") == first, -total))

    return at_ends.groupBy("campaign_id", "post_id", "posted_time").agg(
        between(0, "gifts").alias("gifts_before"),
        between(0, "given").cast("decimal(25,2)").alias("given_before"),
        between(1, "gifts").alias("gifts_after"),
        between(1, "given").cast("decimal(25,2)").alias("given_after"),
    )


POST_GIVING_RESPONSE_SQL = """
WITH about AS (
    SELECT DISTINCT u.campaign_id, u.post_id, p.posted_time
    FROM updates u JOIN website_posts p ON p.post_id = u.post_id WHERE p.posted_time IS NOT NULL
),
near AS (
    SELECT a.*, f.deposit_id, f.amount, f.deposit_date < a.posted_time AS before
    FROM about a LEFT JOIN (SELECT DISTINCT * FROM funds) f ON f.campaign_id = a.campaign_id
     AND f.deposit_date >= a.posted_time - INTERVAL 7 DAY AND f.deposit_date < a.posted_time + INTERVAL 7 DAY
)
SELECT campaign_id, post_id, posted_time, COUNT(deposit_id) FILTER (before) AS gifts_before,
       CAST(COALESCE(SUM(amount) FILTER (before), 0) AS DECIMAL(25,2)) AS given_before,
       COUNT(deposit_id) FILTER (NOT before) AS gifts_after,
       CAST(COALESCE(SUM(amount) FILTER (NOT before), 0) AS DECIMAL(25,2)) AS given_after
FROM near GROUP BY campaign_id, post_id, posted_time
"""
