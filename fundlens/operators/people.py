"""Recognising one person in several records, and how likely donors are to give again."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.columns import matched_text, ts_literal
from fundlens.operators.common import deposits
from fundlens.operators.writes import WriteResult
from fundlens.schema import Tables


def double_donors(donors: DataFrame) -> DataFrame:
    """``donor_id`` and ``kept_id`` of every donor registered before under another id.

    Names and contacts match regardless of case and white space; blank ones match nothing.
    """
    known = donors.select(
        "donor_id", matched_text("name").alias("_name"), matched_text("contact_info").alias("_contact")
    ).dropna(subset=["_name", "_contact"])
    twice = (
        known.groupBy("_name", "_contact")
        .agg(F.min("donor_id").alias("kept_id"), F.max("donor_id").alias("_last"))
        .filter("kept_id < _last")
    )
    return (
        known.join(twice, ["_name", "_contact"])
        .filter("donor_id > kept_id")
        .groupBy("donor_id")
        .agg(F.min("kept_id").alias("kept_id"))
    )


def merge_double_donors(t: Tables) -> WriteResult:
    """Retire double registrations and move their deposits to the donor with the lowest id.

    The outcome has one row per retired donor with the deposits moved. ``donor_id`` must
    be a key of the donors; deposits change in nothing but their donor.
    """
    retired = double_donors(t.donors)
    given = (
        deposits(t)
        .groupBy("donor_id")
        .agg(F.count(F.lit(1)).alias("_deposits"), F.sum("amount").alias("_amount"))
    )
    outcome = retired.join(given, "donor_id", "left").select(
        "donor_id",
        "kept_id",
        F.coalesce("_deposits", F.lit(0)).cast("bigint").alias("deposits_moved"),
        F.coalesce("_amount", F.lit(0)).cast("decimal(25,2)").alias("amount_moved"),
    )
    funds = (
        t.funds.join(retired, "donor_id", "left")
        .withColumn("donor_id", F.coalesce("kept_id", "donor_id"))
        .select(*t.funds.columns)
    )
    donors = t.donors.join(retired, "donor_id", "left_anti")
    return WriteResult(t.with_tables(donors=donors, funds=funds), outcome)


MERGE_DOUBLE_DONORS_SQL = r"""
WITH known AS (
    SELECT donor_id, lower(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'))) AS n,
           lower(trim(regexp_replace(contact_info, '[ \t\r\n]+', ' ', 'g'))) AS c
    FROM donors
),
retired AS (
    SELECT a.donor_id, MIN(b.donor_id) AS kept_id
    FROM known a JOIN known b ON a.n = b.n AND a.c = b.c AND b.donor_id < a.donor_id
    WHERE a.n <> '' AND a.c <> '' GROUP BY a.donor_id
)
SELECT r.donor_id, r.kept_id, COUNT(f.deposit_id) AS deposits_moved,
       CAST(COALESCE(SUM(f.amount), 0) AS DECIMAL(25,2)) AS amount_moved
FROM retired r LEFT JOIN (SELECT DISTINCT * FROM funds) f ON f.donor_id = r.donor_id
GROUP BY r.donor_id, r.kept_id
"""


def person_of(source: str, key: str) -> Column:
    """What tells a record's person apart: name and contact, or its own id if either is blank."""
    # Matched texts hold no line break, so it separates them, and own ids from them.
    return F.coalesce(
        F.concat(matched_text("name"), F.lit("\n"), matched_text("contact_info")),
        F.concat(F.lit(source), F.col(key).cast("string")),
    )


def constituent_profiles(t: Tables, members: DataFrame) -> DataFrame:
    """One row per person among donors, volunteers and members, with all their ids.

    Records are one person when name and contact match as for double donors; a record
    without either is a person of its own. Deposits are summed per donor before they
    meet the persons, so a donor with very many is no heavy join key.
    """
    none = F.lit(None).cast("array<bigint>")
    parts = [
        (t.donors, "donor", "donor_id", none),
        (t.volunteers, "volunteer", "volunteer_id", none),
        (members, "member", "member_id", F.col("event_ids")),
    ]
    records = None
    for rank, (rows, source, key, events) in enumerate(parts):
        part = rows.select(
            F.lit(rank).alias("rank"), F.lit(source).alias("source"), F.col(key).alias("id"), "name",
            person_of(source, key).alias("person"),
            events.alias("event_ids"),
        )
        records = part if records is None else records.union(part)

    def ids(source: str):
        return F.sort_array(F.collect_set(F.when(F.col("source") == source, F.col("id"))))

    persons = records.groupBy("person").agg(
        F.min(F.struct("rank", "id", "source", "name")).alias("first"),
        *[ids(source).alias(f"{source}_ids") for _, source, _, _ in parts],
    )

    def ids_of(source: str) -> DataFrame:
        own = records.filter(F.col("source") == source)
        return own.select("person", F.col("id").alias(f"{source}_id")).distinct()

    given = deposits(t).groupBy("donor_id").agg(F.sum("amount").alias("amount"))
    given = ids_of("donor").join(given, "donor_id").groupBy("person").agg(F.sum("amount").alias("given"))
    joined = (
        ids_of("volunteer").join(t.participates_in.distinct(), "volunteer_id")
        .groupBy("person").agg(F.countDistinct("campaign_id").alias("joined"))
    )
    supported = (
        records.select("person", F.explode("event_ids").alias("event_id"))
        .groupBy("person").agg(F.countDistinct("event_id").alias("supported"))
    )
    for more in (given, joined, supported):
        persons = persons.join(more, "person", "left")
    return persons.select(
        "first.source",
        F.col("first.id").alias("source_id"),
        "first.name",
        "donor_ids",
        "volunteer_ids",
        "member_ids",
        F.coalesce("given", F.lit(0)).cast("decimal(25,2)").alias("total_given"),
        F.coalesce("joined", F.lit(0)).cast("bigint").alias("campaigns_joined"),
        F.coalesce("supported", F.lit(0)).cast("bigint").alias("events_supported"),
    )


CONSTITUENT_PROFILES_SQL = r"""
WITH people AS (
    SELECT 0 AS rank, 'donor' AS source, donor_id AS id, name, contact_info, NULL::BIGINT[] AS event_ids
    FROM donors
    UNION ALL SELECT 1, 'volunteer', volunteer_id, name, contact_info, NULL FROM volunteers
    UNION ALL SELECT 2, 'member', member_id, name, contact_info, event_ids FROM members
),
matched AS (
    SELECT *, NULLIF(lower(trim(regexp_replace(name, '[ \t\r\n]+', ' ', 'g'))), '') AS n,
           NULLIF(lower(trim(regexp_replace(contact_info, '[ \t\r\n]+', ' ', 'g'))), '') AS c
    FROM people
),
known AS (SELECT *, COALESCE(n || chr(10) || c, source || id) AS person FROM matched),
given AS (
    SELECT person, SUM(amount) AS total
    FROM (SELECT DISTINCT person, id FROM known WHERE source = 'donor') k
    JOIN (SELECT DISTINCT * FROM funds) f ON f.donor_id = k.id GROUP BY person
),
joined AS (
    SELECT person, COUNT(DISTINCT campaign_id) AS n
    FROM known JOIN participates_in p ON source = 'volunteer' AND p.volunteer_id = id GROUP BY person
),
supported AS (
    SELECT person, COUNT(DISTINCT event_id) AS n
    FROM (SELECT person, unnest(event_ids) AS event_id FROM known) GROUP BY person
),
persons AS (
    SELECT person, first(source ORDER BY rank, id) AS source, first(id ORDER BY rank, id) AS source_id,
           first(name ORDER BY rank, id, name NULLS FIRST) AS name,
           list_sort(COALESCE(list(DISTINCT id) FILTER (source = 'donor'), [])) AS donor_ids,
           list_sort(COALESCE(list(DISTINCT id) FILTER (source = 'volunteer'), [])) AS volunteer_ids,
           list_sort(COALESCE(list(DISTINCT id) FILTER (source = 'member'), [])) AS member_ids
    FROM known GROUP BY person
)
SELECT source, source_id, name, donor_ids, volunteer_ids, member_ids,
       CAST(COALESCE(g.total, 0) AS DECIMAL(25,2)) AS total_given,
       COALESCE(j.n, 0) AS campaigns_joined, COALESCE(s.n, 0) AS events_supported
FROM persons p LEFT JOIN given g ON g.person = p.person
LEFT JOIN joined j ON j.person = p.person LEFT JOIN supported s ON s.person = p.person
"""


def donor_renewal_scores(t: Tables, as_of, years: int = 3) -> DataFrame:
    """The chance that each past donor gives again in the 12 months from as_of.

    A logistic curve over deposits a year is fitted to the last ``years`` years before
    as_of: who had given before each, how often, and whether they gave in it. Several
    years even out a single busy or quiet one. Later deposits are never read. The fit
    sees a few hundred groups of donors, whatever their number.
    """
    now = ts_literal(as_of)
    past = deposits(t).filter((F.col("deposit_date") < now) & F.col("donor_id").isNotNull())
    starts = [now - F.make_ym_interval(F.lit(k)) for k in range(years + 1)]
    counts = past.groupBy("donor_id").agg(
        F.array(*[F.count_if(F.col("deposit_date") < start) for start in starts]).alias("n")
    )
    donors = t.donors.select("donor_id").join(counts, "donor_id")
    first = past.agg(F.min("deposit_date").alias("first"))
    spans = first.select(
        *[F.greatest(F.timestamp_diff("DAY", "first", start) / 365.25, F.lit(1.0)) for start in starts]
    ).first()
    spans = [span or 1.0 for span in spans]
    groups = (
        donors.select(
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.get("n", F.lit(k)).alias("before"),
                            F.lit(spans[k]).alias("span"),
                            (F.get("n", F.lit(k - 1)) > F.get("n", F.lit(k))).alias("again"),
                        )
                        for k in range(1, years + 1)
                    ]
                )
            ).alias("year")
        )
        .filter("year.before > 0")
        .groupBy((F.round(8 * F.ln(F.col("year.before") / F.col("year.span"))) / 8).alias("size"))
        .agg(F.count_if("year.again").alias("again"), F.count_if(~F.col("year.again")).alias("not_again"))
    )
    # One donor of each kind is assumed, so that the fit exists also for very few donors.
    assumed = t.donors.sparkSession.range(1).selectExpr("0D AS size", "1L AS again", "1L AS not_again")
    rows = groups.union(assumed).selectExpr(
        "size", "stack(2, 1D, CAST(again AS DOUBLE), 0D, CAST(not_again AS DOUBLE)) AS (label, weight)"
    )
    rows = rows.filter("weight > 0").coalesce(1).sortWithinPartitions("size", "label", "weight")
    curve = LogisticRegression(
        weightCol="weight", lowerBoundsOnCoefficients=Matrices.dense(1, 1, [0.0])
    ).fit(VectorAssembler(inputCols=["size"], outputCol="features").transform(rows))
    n = F.get("n", F.lit(0))
    logit = F.lit(float(curve.intercept)) + F.lit(float(curve.coefficients[0])) * F.ln(n / F.lit(spans[0]))
    return donors.select("donor_id", n.alias("past_deposits"), (1 / (1 + F.exp(-logit))).alias("score"))
