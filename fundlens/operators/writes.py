"""Validated batch writes.

A write takes the table bundle and a batch DataFrame and returns a
``WriteResult``: the new bundle (the input is never changed) and one outcome
row per batch row with the rule that rejected it, if any. Each row is judged
on its own, so one bad row never sinks the batch; rows that must stand or
fall together (an event and its holds pair, an expense and its owner row)
come from the same accepted set.

New keys are ``M + seq``, M being the largest existing key; rejected rows
leave gaps, as a database sequence does. Callers that delete rows and want
keys never reused should pass ``start`` themselves.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions import BEGINNER, day_of
from fundlens.operators.common import links
from fundlens.operators.integrity import apply_participation, coerce_batch, union_all
from fundlens.operators.summaries import event_staffing
from fundlens.schema import KEYS, SCHEMAS, Tables, referrers_of


@dataclass(frozen=True)
class WriteResult:
    """The new tables and an outcome per batch row.

    ``added`` has the new rows of each table that only grew, so that saving a
    write appends them and rewrites nothing. ``follow_ups`` has the outcomes of
    requests that went along with the batch.
    """

    tables: Tables
    outcome: DataFrame
    added: dict[str, DataFrame] = field(default_factory=dict)
    follow_ups: dict[str, DataFrame] = field(default_factory=dict)


def _appended(t: Tables, outcome: DataFrame, **rows: DataFrame) -> WriteResult:
    tables = t.with_tables(**{n: t.get(n).unionByName(df) for n, df in rows.items()})
    return WriteResult(tables, outcome, rows)


def _first_rule(*checks: tuple[Column, str]) -> Column:
    """The first rule whose condition holds, else NULL."""
    expr = None
    for cond, rule in checks:
        expr = F.when(cond, F.lit(rule)) if expr is None else expr.when(cond, F.lit(rule))
    return expr


def _max_key(df: DataFrame, key: str) -> Column:
    """The largest key, or 0 for an empty table, as a scalar subquery."""
    return df.agg(F.coalesce(F.max(key), F.lit(0)).cast("bigint").alias("_start")).scalar()


def _as_id(value: Column) -> Column:
    """An id from text or a number; NULL when it is not a whole number."""
    return F.trim(value.cast("string")).try_cast("bigint")


def _flag_parent(df: DataFrame, column: str, parent: DataFrame, key: str, flag: str) -> DataFrame:
    """Add a boolean column telling whether ``column`` names a row of ``parent``."""
    keys = parent.select(F.col(key).alias(column)).distinct().withColumn(flag, F.lit(True))
    return df.join(keys, column, "left").withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


# ---------------------------------------------------------------- inserts with new ids


def _insert(
    t: Tables,
    batch: DataFrame,
    table: str,
    rules: list[tuple[Column, str]],
    prepare=None,
    start=None,
) -> tuple[DataFrame, DataFrame]:
    """Coerce, check and number a batch; returns (checked rows with _rule and _new_id, key)."""
    key = KEYS[table][0]
    checked = coerce_batch(batch, table)
    if prepare is not None:
        checked = prepare(checked)
    all_rules = rules + [(F.col("_type_fail"), "type"), (F.col("_length_fail"), "length")]
    checked = checked.withColumn("_rule", _first_rule(*all_rules))
    if start is None:
        checked = checked.withColumn("_start", _max_key(t.get(table), key))
    else:
        checked = checked.withColumn("_start", F.lit(int(start)).cast("bigint"))
    checked = checked.withColumn(
        "_new_id", F.when(F.col("_rule").isNull(), F.col("_start") + F.col("seq"))
    ).drop("_start")
    return checked, key


def _outcome(checked: DataFrame, id_name: str) -> DataFrame:
    return checked.select(
        "seq",
        F.col("_new_id").alias(id_name),
        F.col("_rule").isNull().alias("accepted"),
        F.col("_rule").alias("rule"),
    )


def _accepted_rows(checked: DataFrame, table: str, key: str, **overrides: Column) -> DataFrame:
    cols = []
    for name in SCHEMAS[table].fieldNames():
        if name == key:
            cols.append(F.col("_new_id").alias(key))
        elif name in overrides:
            cols.append(overrides[name].cast(SCHEMAS[table][name].dataType).alias(name))
        else:
            cols.append(F.col(name))
    return checked.filter(F.col("_rule").isNull()).select(*cols)


def add_campaigns(t: Tables, batch: DataFrame, start=None) -> WriteResult:
    """Insert campaigns (seq, cost, name, description, start_date, end_date).

    Rules: 'type', then 'length' (name over 200). Date order is not checked.
    """
    checked, key = _insert(t, batch, "campaigns", [], start=start)
    rows = _accepted_rows(checked, "campaigns", key)
    return _appended(t, _outcome(checked, "campaign_id"), campaigns=rows)


def add_volunteers(t: Tables, batch: DataFrame, start=None) -> WriteResult:
    """Insert volunteers (seq, name, contact_info) with counter 0, tier Beginner, no enrolment."""
    checked, key = _insert(t, batch.drop("num_participated_in", "tier"), "volunteers", [], start=start)
    rows = _accepted_rows(
        checked,
        "volunteers",
        key,
        num_participated_in=F.lit(0),
        tier=F.lit(BEGINNER),
    )
    return _appended(t, _outcome(checked, "volunteer_id"), volunteers=rows)


def add_events(t: Tables, batch: DataFrame, start=None) -> WriteResult:
    """Insert events (seq, campaign_id, name, location, description, event_time).

    Each accepted row becomes an event with takings 0.00 plus its holds pair;
    both come from the same accepted rows, so neither exists without the other.
    Rules: 'campaign_fk' (NULL or absent campaign), 'type', 'length'.
    """
    body = batch.drop("fundraised_amount")

    def prepare(checked: DataFrame) -> DataFrame:
        typed = checked.withColumn("campaign_id", _as_id(F.col("campaign_id")))
        return _flag_parent(typed, "campaign_id", t.campaigns, "campaign_id", "_campaign_ok")

    checked, key = _insert(
        t, body, "gatherings", [(~F.col("_campaign_ok"), "campaign_fk")], prepare, start
    )
    events = _accepted_rows(checked, "gatherings", key, fundraised_amount=F.lit(0))
    pairs = checked.filter(F.col("_rule").isNull()).select(
        "campaign_id", F.col("_new_id").alias("event_id")
    )
    return _appended(t, _outcome(checked, "event_id"), gatherings=events, holds=pairs)


def add_donations(t: Tables, batch: DataFrame, start=None) -> WriteResult:
    """Insert deposits (seq, campaign_id, donor_id, amount, deposit_date, payment_method).

    Rules: 'campaign_fk' and 'donor_fk' (non-NULL and absent), 'type', 'length'.
    NULL campaign, donor, amount or date pass; negative amounts pass.
    """

    def prepare(checked: DataFrame) -> DataFrame:
        checked = _flag_parent(checked, "campaign_id", t.campaigns, "campaign_id", "_campaign_ok")
        return _flag_parent(checked, "donor_id", t.donors, "donor_id", "_donor_ok")

    rules = [
        (F.col("campaign_id").isNotNull() & ~F.col("_campaign_ok"), "campaign_fk"),
        (F.col("donor_id").isNotNull() & ~F.col("_donor_ok"), "donor_fk"),
    ]
    checked, key = _insert(t, batch.drop("deposit_id"), "funds", rules, prepare, start)
    rows = _accepted_rows(checked, "funds", key)
    return _appended(t, _outcome(checked, "deposit_id"), funds=rows)


def add_campaign_expenses(t: Tables, batch: DataFrame, as_of, start=None) -> WriteResult:
    """Insert expenses with their campaign owner row; a NULL date becomes as_of's day.

    Batch: seq, campaign_id, amount, expense_date, purpose, expense_type.
    Rules: 'campaign_fk' (NULL or absent), 'type', 'length' (expense_type over 75).
    """
    body = batch.drop("expense_id")

    def prepare(checked: DataFrame) -> DataFrame:
        typed = checked.withColumn("campaign_id", _as_id(F.col("campaign_id")))
        return _flag_parent(typed, "campaign_id", t.campaigns, "campaign_id", "_campaign_ok")

    checked, key = _insert(
        t, body, "expenses", [(~F.col("_campaign_ok"), "campaign_fk")], prepare, start
    )
    expenses = _accepted_rows(
        checked, "expenses", key, expense_date=F.coalesce(F.col("expense_date"), day_of(as_of))
    )
    owners = checked.filter(F.col("_rule").isNull()).select(
        F.col("_new_id").alias("expense_id"),
        F.lit(None).cast("string").alias("location"),
        F.col("campaign_id"),
        F.lit(None).cast("bigint").alias("employee_id"),
    )
    return _appended(t, _outcome(checked, "expense_id"), expenses=expenses, incurs=owners)


def setup_campaigns(
    t: Tables,
    batch: DataFrame,
    as_of,
    volunteers: DataFrame | None = None,
    events: DataFrame | None = None,
) -> WriteResult:
    """Create campaigns and book each one's cost as a campaign expense, all or nothing per row.

    Batch: seq, name, cost, description, start_date, end_date, expense_date,
    purpose, expense_type. A row is rejected for 'type' or 'length' in either
    the campaign or the expense part; otherwise it adds a campaign (id
    ``Mc + seq``), an expense of amount ``cost`` (id ``Me + seq``, dated
    expense_date or as_of's day) and an owner row naming only the campaign.

    Optional follow-ups refer to new campaigns by ``campaign_seq``:
    ``volunteers`` (campaign_seq, volunteer_id) go through enrol_volunteers
    and ``events`` (seq, campaign_seq, name, location, description,
    event_time) through add_events. Each request has an outcome in
    ``follow_ups``; where its campaign was refused or never asked for, the rule is
    'campaign'.
    """
    camp = coerce_batch(
        batch.select("seq", "name", "cost", "description", "start_date", "end_date"), "campaigns"
    )
    exp = coerce_batch(
        batch.select(
            "seq",
            F.col("cost").alias("amount"),
            "expense_date",
            "purpose",
            "expense_type",
        ),
        "expenses",
    ).select(
        "seq",
        F.col("expense_date"),
        F.col("purpose"),
        F.col("expense_type"),
        F.col("_type_fail").alias("_etype_fail"),
        F.col("_length_fail").alias("_elength_fail"),
    )
    checked = (
        camp.join(exp, "seq")
        .withColumn(
            "_rule",
            _first_rule(
                (F.col("_type_fail") | F.col("_etype_fail"), "type"),
                (F.col("_length_fail") | F.col("_elength_fail"), "length"),
            ),
        )
        .withColumn("_mc", _max_key(t.campaigns, "campaign_id"))
        .withColumn("_me", _max_key(t.expenses, "expense_id"))
    )
    ok = F.col("_rule").isNull()
    checked = checked.withColumn(
        "_campaign_id", F.when(ok, F.col("_mc") + F.col("seq"))
    ).withColumn("_expense_id", F.when(ok, F.col("_me") + F.col("seq")))
    accepted = checked.filter(ok)
    campaigns = accepted.select(
        F.col("_campaign_id").alias("campaign_id"),
        "cost",
        "name",
        "description",
        "start_date",
        "end_date",
    )
    expenses = accepted.select(
        F.col("_expense_id").alias("expense_id"),
        F.col("cost").alias("amount"),
        F.coalesce(F.col("expense_date"), day_of(as_of)).alias("expense_date"),
        "purpose",
        "expense_type",
    )
    owners = accepted.select(
        F.col("_expense_id").alias("expense_id"),
        F.lit(None).cast("string").alias("location"),
        F.col("_campaign_id").alias("campaign_id"),
        F.lit(None).cast("bigint").alias("employee_id"),
    )
    outcome = checked.select(
        "seq",
        F.col("_campaign_id").alias("campaign_id"),
        F.col("_expense_id").alias("expense_id"),
        ok.alias("accepted"),
        F.col("_rule").alias("rule"),
    )
    done = _appended(t, outcome, campaigns=campaigns, expenses=expenses, incurs=owners)
    tables, added, follow_ups = done.tables, dict(done.added), {}
    new_ids = accepted.select(
        F.col("seq").alias("campaign_seq"), F.col("_campaign_id").alias("campaign_id")
    )
    # A request for a campaign that was refused gets its outcome here and goes no further.
    refused = [F.lit(None).cast("bigint").alias("campaign_id"), F.lit(False).alias("accepted"),
               F.lit("campaign").alias("rule")]
    if volunteers is not None:
        asked = volunteers.select("campaign_seq", "volunteer_id").distinct()
        named = asked.join(new_ids, "campaign_seq")
        more = enrol_volunteers(tables, named.drop("campaign_seq"))
        tables, added = more.tables, added | more.added
        judged = more.outcome.join(new_ids, "campaign_id").select(
            "campaign_seq", "volunteer_id",
            F.when(F.col("accepted"), F.col("campaign_id")).alias("campaign_id"), "accepted", "rule",
        )
        lost = asked.join(new_ids, "campaign_seq", "left_anti")
        follow_ups["volunteers"] = judged.union(lost.select("campaign_seq", "volunteer_id", *refused))
    if events is not None:
        named = events.join(new_ids, "campaign_seq")
        more = add_events(tables, named.drop("campaign_seq"))
        tables, added = more.tables, added | more.added
        judged = more.outcome.join(named.select("seq", "campaign_seq", "campaign_id"), "seq").select(
            "seq", "campaign_seq", "event_id",
            F.when(F.col("accepted"), F.col("campaign_id")).alias("campaign_id"), "accepted", "rule",
        )
        lost = events.join(new_ids, "campaign_seq", "left_anti")
        no_event = F.lit(None).cast("bigint").alias("event_id")
        follow_ups["events"] = judged.union(lost.select("seq", "campaign_seq", no_event, *refused))
    return WriteResult(tables, outcome, added, follow_ups)


# ---------------------------------------------------------------- links


def judge_enrolments(t: Tables, batch: DataFrame) -> DataFrame:
    """Distinct (volunteer_id, campaign_id) pairs with the first rule broken in ``_rule``."""
    return judge_pairs(t, batch.select("volunteer_id", "campaign_id").distinct())


def judge_pairs(t: Tables, pairs: DataFrame) -> DataFrame:
    """Add the first enrolment rule that each row breaks; pairs may have further columns."""
    columns = pairs.columns
    pairs = _flag_parent(pairs, "volunteer_id", t.volunteers, "volunteer_id", "_v_ok")
    pairs = _flag_parent(pairs, "campaign_id", t.campaigns, "campaign_id", "_c_ok")
    existing = links(t.participates_in).withColumn("_dup", F.lit(True))
    return pairs.join(existing, ["campaign_id", "volunteer_id"], "left").select(
        *columns,
        _first_rule(
            (~F.col("_v_ok"), "volunteer_fk"),
            (~F.col("_c_ok"), "campaign_fk"),
            (F.coalesce(F.col("_dup"), F.lit(False)), "duplicate"),
        ).alias("_rule"),
    )


def enrol_volunteers(t: Tables, batch: DataFrame) -> WriteResult:
    """Enrol existing volunteers in campaigns, raising their counters and tiers.

    Batch: (volunteer_id, campaign_id), repeats counted once. Rules in order:
    'volunteer_fk', 'campaign_fk', 'duplicate' (already enrolled). Accepted
    pairs are appended and raise the counter by one each; new_count is the
    counter after the whole batch. A second run of the same batch is all
    'duplicate' and changes nothing.
    """
    pairs = judge_enrolments(t, batch)
    accepted = pairs.filter(F.col("_rule").isNull()).select("campaign_id", "volunteer_id")
    volunteers = apply_participation(t.volunteers, accepted, t.campaigns)
    counts = volunteers.select("volunteer_id", F.col("num_participated_in").alias("_count"))
    outcome = pairs.join(counts, "volunteer_id", "left").select(
        "volunteer_id",
        "campaign_id",
        F.col("_rule").isNull().alias("accepted"),
        F.col("_rule").alias("rule"),
        F.when(F.col("_rule").isNull(), F.col("_count")).alias("new_count"),
    )
    tables = t.with_tables(
        participates_in=t.participates_in.unionByName(accepted), volunteers=volunteers
    )
    return WriteResult(tables, outcome, {"participates_in": accepted})


def schedule_volunteers(t: Tables, batch: DataFrame, eligible_only: bool = False) -> WriteResult:
    """Book volunteers for events, judged against the state before the batch.

    Batch: (volunteer_id, event_id), repeats counted once. Rules in order:
    'volunteer_fk', 'event_fk', 'duplicate' (already booked), 'no_candidates'
    (the event has no available volunteer), and with ``eligible_only``
    'not_eligible' (the volunteer is not on the roster of the event's chosen
    campaign). Candidate checks use per-event counts and per-pair lookups, so
    the set of all available pairs is never built.
    """
    pairs = batch.select("volunteer_id", "event_id").distinct()
    pairs = _flag_parent(pairs, "volunteer_id", t.volunteers, "volunteer_id", "_v_ok")
    pairs = _flag_parent(pairs, "event_id", t.gatherings, "event_id", "_e_ok")
    booked = links(t.scheduled_for).withColumn("_dup", F.lit(True))
    candidates = (
        event_staffing(t).filter(F.col("available") > 0).select("event_id", F.lit(True).alias("_cand"))
    )
    chosen = t.holds.groupBy("event_id").agg(F.min("campaign_id").alias("_campaign"))
    roster = links(t.participates_in).select(
        F.col("campaign_id").alias("_campaign"), "volunteer_id", F.lit(True).alias("_eligible")
    )
    pairs = (
        pairs.join(booked, ["volunteer_id", "event_id"], "left")
        .join(candidates, "event_id", "left")
    )
    checks = [
        (~F.col("_v_ok"), "volunteer_fk"),
        (~F.col("_e_ok"), "event_fk"),
        (F.coalesce(F.col("_dup"), F.lit(False)), "duplicate"),
        (~F.coalesce(F.col("_cand"), F.lit(False)), "no_candidates"),
    ]
    if eligible_only:
        pairs = pairs.join(chosen, "event_id", "left").join(
            roster, ["_campaign", "volunteer_id"], "left"
        )
        checks.append((~F.coalesce(F.col("_eligible"), F.lit(False)), "not_eligible"))
    pairs = pairs.withColumn("_rule", _first_rule(*checks))
    accepted = pairs.filter(F.col("_rule").isNull()).select("volunteer_id", "event_id")
    outcome = pairs.select(
        "volunteer_id",
        "event_id",
        F.col("_rule").isNull().alias("accepted"),
        F.col("_rule").alias("rule"),
    )
    return _appended(t, outcome, scheduled_for=accepted)


# ---------------------------------------------------------------- deletes and key changes

CAMPAIGN_CHILDREN = ("holds", "funds", "participates_in", "manages", "incurs")


def delete_campaigns(t: Tables, ids) -> WriteResult:
    """Remove campaigns with their holds, deposits, enrolments, manager links and owner rows.

    Outcome per distinct requested id and table: known, and rows removed
    (repeats each counted). Unknown ids change nothing. Events, expenses,
    volunteers and bookings stay as they are.
    """
    spark = t.campaigns.sparkSession
    wanted = _id_frame(spark, ids, "campaign_id").distinct()
    known = wanted.join(t.campaigns.select("campaign_id"), "campaign_id", "left_semi")
    counts = [
        t.campaigns.join(known, "campaign_id", "left_semi")
        .groupBy("campaign_id")
        .agg(F.count(F.lit(1)).alias("rows_removed"))
        .withColumn("table_name", F.lit("campaigns"))
    ]
    for name in CAMPAIGN_CHILDREN:
        counts.append(
            t.get(name)
            .select("campaign_id")
            .join(known, "campaign_id", "left_semi")
            .groupBy("campaign_id")
            .agg(F.count(F.lit(1)).alias("rows_removed"))
            .withColumn("table_name", F.lit(name))
        )
    names = F.array(*[F.lit(n) for n in ("campaigns",) + CAMPAIGN_CHILDREN])
    flagged = wanted.join(known.withColumn("known", F.lit(True)), "campaign_id", "left")
    outcome = (
        flagged.withColumn("table_name", F.explode(names))
        .join(union_all(counts), ["campaign_id", "table_name"], "left")
        .select(
            "campaign_id",
            "table_name",
            F.coalesce(F.col("known"), F.lit(False)).alias("known"),
            F.coalesce(F.col("rows_removed"), F.lit(0)).cast("bigint").alias("rows_removed"),
        )
    )
    changes = {"campaigns": t.campaigns.join(known, "campaign_id", "left_anti")}
    for name in CAMPAIGN_CHILDREN:
        df = t.get(name)
        # NULL campaign ids never match a known id and must be kept.
        changes[name] = df.join(
            known.withColumn("_gone", F.lit(True)), "campaign_id", "left"
        ).filter(F.col("_gone").isNull()).drop("_gone").select(*df.columns)
    return WriteResult(t.with_tables(**changes), outcome)


def _id_frame(spark, ids, name: str) -> DataFrame:
    if isinstance(ids, DataFrame):
        return ids.select(F.col(ids.columns[0]).cast("bigint").alias(name))
    return spark.createDataFrame([(int(i),) for i in ids if i is not None], f"{name} bigint")


def delete_unreferenced(t: Tables, table: str, ids) -> WriteResult:
    """Delete requested parent rows only where no referring row names them.

    Outcome per distinct id: removed, and rule 'unknown' (absent),
    'referenced' (kept) or NULL when removed.
    """
    key = KEYS[table][0]
    spark = t.campaigns.sparkSession
    wanted = _id_frame(spark, ids, "id").distinct()
    parent = t.get(table).select(F.col(key).alias("id")).distinct().withColumn("_exists", F.lit(True))
    refs = referrers_of(table)
    used = union_all(
        [t.get(r.table).select(F.col(r.column).alias("id")).filter(F.col("id").isNotNull()) for r in refs]
    ).distinct().withColumn("_used", F.lit(True))
    flagged = (
        wanted.join(parent, "id", "left")
        .join(used, "id", "left")
        .withColumn(
            "rule",
            _first_rule(
                (F.col("_exists").isNull(), "unknown"),
                (F.col("_used").isNotNull(), "referenced"),
            ),
        )
    )
    outcome = flagged.select("id", F.col("rule").isNull().alias("removed"), "rule")
    removed = flagged.filter(F.col("rule").isNull()).select(F.col("id").alias(key))
    new_table = t.get(table).join(removed, key, "left_anti")
    return WriteResult(t.with_tables(**{table: new_table}), outcome)


# Link tables whose references follow a renumbered parent key.
CASCADING = ("holds", "participates_in", "scheduled_for", "manages")
# Tables whose references block a renumbering.
BLOCKING = ("funds", "incurs")


def cascade_key_update(t: Tables, table: str, mapping: DataFrame) -> WriteResult:
    """Renumber parent keys and carry each change into the link tables.

    Mapping: (old_id, new_id). Rules in order: 'unknown' (old_id absent),
    'duplicate' (old_id or new_id repeated in the mapping: all such rows),
    'in_use' (new_id already a key), 'blocked' (old_id referenced from funds
    or incurs). Accepted rows rename the key and every reference to it in
    holds, participates_in, scheduled_for and manages; rows_changed counts
    the link rows rewritten.
    """
    key = KEYS[table][0]
    m = mapping.select(F.col("old_id").cast("bigint"), F.col("new_id").cast("bigint"))
    keys = t.get(table).select(F.col(key)).distinct()
    old_n = m.groupBy("old_id").agg(F.count(F.lit(1)).alias("_old_n"))
    new_n = m.groupBy("new_id").agg(F.count(F.lit(1)).alias("_new_n"))
    refs = referrers_of(table)
    blocking = [r for r in refs if r.table in BLOCKING]
    cascading = [r for r in refs if r.table in CASCADING]
    flagged = (
        m.join(keys.select(F.col(key).alias("old_id"), F.lit(True).alias("_known")), "old_id", "left")
        .join(old_n, "old_id", "left")
        .join(new_n, "new_id", "left")
        .join(keys.select(F.col(key).alias("new_id"), F.lit(True).alias("_taken")), "new_id", "left")
    )
    if blocking:
        used = union_all(
            [t.get(r.table).select(F.col(r.column).alias("old_id")) for r in blocking]
        ).filter(F.col("old_id").isNotNull()).distinct().withColumn("_blocked", F.lit(True))
        flagged = flagged.join(used, "old_id", "left")
    else:
        flagged = flagged.withColumn("_blocked", F.lit(None).cast("boolean"))
    flagged = flagged.withColumn(
        "rule",
        _first_rule(
            (F.col("_known").isNull(), "unknown"),
            ((F.col("_old_n") > 1) | (F.col("_new_n") > 1), "duplicate"),
            (F.col("_taken").isNotNull(), "in_use"),
            (F.col("_blocked").isNotNull(), "blocked"),
        ),
    )
    accepted = flagged.filter(F.col("rule").isNull()).select("old_id", "new_id")
    changes: dict[str, DataFrame] = {}
    counted = []
    parent = t.get(table)
    changes[table] = (
        parent.join(accepted.withColumnRenamed("old_id", key), key, "left")
        .withColumn(key, F.coalesce(F.col("new_id"), F.col(key)))
        .select(*parent.columns)
    )
    for r in cascading:
        df = changes.get(r.table, t.get(r.table))
        counted.append(
            df.select(F.col(r.column).alias("old_id"))
            .join(accepted.select("old_id"), "old_id", "left_semi")
            .groupBy("old_id")
            .agg(F.count(F.lit(1)).alias("_n"))
        )
        renamed = (
            df.join(accepted.withColumnRenamed("old_id", r.column), r.column, "left")
            .withColumn(r.column, F.coalesce(F.col("new_id"), F.col(r.column)))
            .select(*df.columns)
        )
        changes[r.table] = renamed
    if counted:
        changed = union_all(counted).groupBy("old_id").agg(F.sum("_n").alias("_changed"))
        flagged = flagged.join(changed, "old_id", "left")
    else:
        flagged = flagged.withColumn("_changed", F.lit(None).cast("bigint"))
    outcome = flagged.select(
        "old_id",
        "new_id",
        F.col("rule").isNull().alias("accepted"),
        "rule",
        F.when(F.col("rule").isNull(), F.coalesce(F.col("_changed"), F.lit(0)))
        .otherwise(F.lit(0))
        .cast("bigint")
        .alias("rows_changed"),
    )
    return WriteResult(t.with_tables(**changes), outcome)
