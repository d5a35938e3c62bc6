"""Structured Streaming versions of the deposit and enrolment jobs.

Every job reads a table's Parquet files as a stream, removes repeats with
``dropDuplicates`` on the row's identity (the only state kept, one entry per
deposit or pair), and hands each micro-batch to ``foreachBatch``. A batch
writes its result to its own folder ``batch_id=<n>``, replacing that folder
if the batch is run again after a failure, so with the checkpoint every
row is counted exactly once across stops and restarts. Late rows are never
dropped: no watermark is used, because deposits arrive with old dates and
copies arrive far apart.

Running totals are kept as per-batch deltas rather than as a second
stateful aggregate: the current value of a key is the sum of its deltas, read
at any time with the matching ``current_*`` function.

For large streams use the RocksDB state store: the jobs select it when the
session has not chosen a provider.
"""

from __future__ import annotations

import itertools
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.functions import derived_tier
from fundlens.operators.reports import balance_of, campaign_outflows
from fundlens.plans.storage import is_file, path_exists
from fundlens.schema import LENGTH_LIMITS, SCHEMAS, Tables
from fundlens.streaming import merged

PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ADAPTIVE_KEY = "spark.sql.adaptive.enabled"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def read_stream(
    spark: SparkSession, location: str, table: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A table's Parquet file or folder as a stream with its declared schema, oldest files first."""
    reader = spark.readStream.schema(SCHEMAS[table]).option("latestFirst", "false")
    if is_file(spark, location):
        # A file stream watches a folder: watch the file's folder for files
        # of that name only.
        folder, name = location.rstrip("/").rsplit("/", 1)
        reader = reader.option("pathGlobFilter", name)
        location = folder
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(location)


def _prefer_rocksdb(spark: SparkSession) -> None:
    if not spark.conf.get(PROVIDER_KEY, "") or "HDFSBackedStateStoreProvider" in spark.conf.get(
        PROVIDER_KEY, ""
    ):
        try:
            spark.conf.set(PROVIDER_KEY, ROCKSDB)
        except Exception:
            pass


def run_to_end(
    stream: DataFrame,
    folder: str,
    on_batch: Callable[[DataFrame, int], None],
    available_now: bool = True,
) -> StreamingQuery:
    """Run a stream into ``on_batch`` with its checkpoint under ``folder``.

    With ``available_now`` the query processes everything present and stops;
    otherwise it keeps running and the caller owns the returned query.
    """
    _prefer_rocksdb(stream.sparkSession)
    writer = stream.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", os.path.join(folder, "checkpoint")
    )
    if available_now:
        query = writer.trigger(availableNow=True).start()
        query.awaitTermination()
        return query
    return writer.start()


@contextmanager
def planned_as_batch(batch: DataFrame) -> Iterator[DataFrame]:
    """A micro-batch, kept for several uses, whose joins Spark may re-plan as it runs.

    A stream's session has adaptive execution off for the sake of its stateful part,
    which is already planned when the micro-batch is handed over. What follows is an
    ordinary query, in which small sides are broadcast by measured size and hot keys split.
    """
    conf = batch.sparkSession.conf
    before = conf.get(ADAPTIVE_KEY)
    conf.set(ADAPTIVE_KEY, "true")
    batch.persist()
    try:
        yield batch
    finally:
        batch.unpersist()
        conf.set(ADAPTIVE_KEY, before)


def missing_ids(batch: DataFrame, column: str, parent: DataFrame) -> DataFrame:
    """The distinct ids in a column that name no row of ``parent``.

    Only these, as a rule few or none, are joined to the rows of a micro-batch, never
    the whole parent table. Ids compress so well that Spark would send millions of them
    to every task, so both sides are merged in parts. An outer join keeps the distinct
    ids as its input, where an anti join may be moved ahead of them to all rows.
    """
    ids = batch.select(column).where(F.col(column).isNotNull()).distinct()
    known = parent.select(column, F.lit(True).alias("_known")).hint("merge")
    missing = ids.join(known, column, "left").where("_known is null").select(column)
    # Dealt anew, so that Spark sees how few they are before it joins them to the rows.
    return missing.hint("rebalance")


def batch_path(folder: str, part: str, batch_id: int) -> str:
    return os.path.join(folder, part, f"batch_id={batch_id}")


def _ddl(table: str, extra: str) -> str:
    cols = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SCHEMAS[table].fields)
    return f"{cols}, {extra}"


def _read_parts(spark: SparkSession, folder: str, part: str, schema: str) -> DataFrame:
    return merged.read_part(spark, folder, part, schema)


# ---------------------------------------------------------------- deposits

DEPOSIT_PARTS = {
    "funds": _ddl("funds", "batch_id bigint"),
    "quarantine": _ddl("funds", "rule string, batch_id bigint"),
}

INFLOW_DELTAS = "campaign_id bigint, inflow decimal(25,2), amounts bigint, batch_id bigint"


def stream_campaign_inflows(
    spark: SparkSession, location: str, folder: str, max_files_per_trigger=None, available_now=True
) -> StreamingQuery:
    """Keep deposit totals per campaign id (NULL included) as deposits arrive.

    Each batch writes, per campaign it touched, the sum and the number of
    non-NULL amounts of its new deposits. A deposit_id seen before adds nothing.
    """
    deposits = read_stream(spark, location, "funds", max_files_per_trigger).dropDuplicates(
        ["deposit_id"]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        (
            batch.groupBy("campaign_id")
            .agg(F.sum("amount").alias("inflow"), F.count("amount").alias("amounts"))
            .write.mode("overwrite")
            .parquet(batch_path(folder, "inflows", batch_id))
        )

    return run_to_end(deposits, folder, on_batch, available_now)


def current_campaign_inflows(spark: SparkSession, folder: str) -> DataFrame:
    """Current totals from the delta folders: NULL when a campaign's amounts were all NULL."""
    deltas = _read_parts(spark, folder, "inflows", INFLOW_DELTAS)
    return deltas.groupBy("campaign_id").agg(
        F.when(F.sum("amounts") > 0, F.sum("inflow")).cast("decimal(25,2)").alias("inflow")
    )


def written_once(spark: SparkSession, folder: str, name: str) -> tuple[str, bool]:
    """Where a finished write of ``name`` is, or the next free place if none finished."""
    for attempt in itertools.count():
        path = os.path.join(folder, f"{name}-{attempt}")
        if path_exists(spark, os.path.join(path, "_SUCCESS")):
            return path, True
        if not path_exists(spark, path):
            return path, False


def stream_fund_balance(
    spark: SparkSession,
    location: str,
    t: Tables,
    folder: str,
    max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Keep the fund balance current as deposits arrive, against the stored expenses.

    Outflows are aggregated once per run and written beside the deltas, so
    each micro-batch only adds its new deposits.
    """
    outflow_path, finished = written_once(spark, folder, "outflows")
    if not finished:
        campaign_outflows(t).filter(F.col("campaign_id").isNotNull()).write.parquet(outflow_path)
    return stream_campaign_inflows(spark, location, folder, max_files_per_trigger, available_now)


def current_fund_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Balance per campaign id that received a deposit, from the deltas and stored outflows."""
    inflows = current_campaign_inflows(spark, folder).filter(F.col("campaign_id").isNotNull())
    outflows = spark.read.parquet(written_once(spark, folder, "outflows")[0])
    return balance_of(inflows, outflows)


def judged_deposits(batch: DataFrame, t: Tables) -> DataFrame:
    """Deposits with the first ``rule`` that each breaks, null for none."""
    no_campaign = missing_ids(batch, "campaign_id", t.campaigns)
    no_donor = missing_ids(batch, "donor_id", t.donors)
    return (
        batch.join(no_campaign.withColumn("_c", F.lit(True)), "campaign_id", "left")
        .join(no_donor.withColumn("_d", F.lit(True)), "donor_id", "left")
        .select(
            *[c for c in batch.columns if c not in ("_c", "_d")],
            F.when(F.col("_c"), "campaign_fk")
            .when(F.col("_d"), "donor_fk")
            .when(F.length("payment_method") > LENGTH_LIMITS[("funds", "payment_method")], "length")
            .alias("rule"),
        )
    )


QUARANTINE_SCHEMA = "deposit_id bigint, accepted boolean, rule string, batch_id bigint"


def stream_deposit_quarantine(
    spark: SparkSession,
    location: str,
    t: Tables,
    folder: str,
    max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Validate streamed deposits into ``folder/funds`` (accepted) and ``folder/quarantine``.

    Rules, first failing named: 'campaign_fk' (non-NULL campaign absent),
    'donor_fk' (non-NULL donor absent), 'length' (payment_method over its
    limit). One decision per deposit_id; later copies add nothing. Parent
    keys are read per batch, so parents added meanwhile are seen.
    """
    deposits = read_stream(spark, location, "funds", max_files_per_trigger).dropDuplicates(
        ["deposit_id"]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with planned_as_batch(batch):
            checked = judged_deposits(batch, t)
            checked.where("rule is null").drop("rule").write.mode("overwrite").parquet(
                batch_path(folder, "funds", batch_id)
            )
            checked.where("rule is not null").write.mode("overwrite").parquet(
                batch_path(folder, "quarantine", batch_id)
            )

    return run_to_end(deposits, folder, on_batch, available_now)


def deposit_parts(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The accepted deposits and those held back, each with its ``batch_id``."""
    return {name: _read_parts(spark, folder, name, ddl) for name, ddl in DEPOSIT_PARTS.items()}


def compact_deposits(
    spark: SparkSession, folder: str, rows_per_file: int = merged.ROWS_PER_FILE, upto: int | None = None
) -> DataFrame:
    """Merge the files of both tables of streamed deposits.

    Returns per table its ``rows``, the ``total`` of their amounts, and how many data files
    a reader opens before and after. May run while the stream and readers carry on.
    """
    found = []
    for name, ddl in DEPOSIT_PARTS.items():
        before = len(merged.read_part(spark, folder, name, ddl).inputFiles())
        merged.merge(spark, folder, name, ddl, "deposit_id", rows_per_file, upto)
        now = merged.read_part(spark, folder, name, ddl)
        found.append(
            now.agg(
                F.lit(name).alias("table_name"),
                F.count(F.lit(1)).alias("rows"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(25,2)").alias("total"),
                F.lit(before).cast("long").alias("files_before"),
                F.lit(len(now.inputFiles())).cast("long").alias("files_after"),
            )
        )
    return found[0].union(found[1])


def deposit_decisions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per streamed deposit: accepted, and the rule that rejected it."""
    funds, held = deposit_parts(spark, folder).values()
    return funds.select(
        "deposit_id", F.lit(True).alias("accepted"), F.lit(None).cast("string").alias("rule")
    ).unionByName(held.select("deposit_id", F.lit(False).alias("accepted"), "rule"))


# ---------------------------------------------------------------- enrolments

COUNTER_DELTAS = "volunteer_id bigint, delta bigint, batch_id bigint"


def stream_participation_counter(
    spark: SparkSession,
    location: str,
    t: Tables,
    folder: str,
    max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Count each new enrolment pair once per volunteer as participates_in arrives.

    Pairs naming an absent campaign are ignored; a pair arriving again adds nothing.
    """
    pairs = read_stream(spark, location, "participates_in", max_files_per_trigger).dropDuplicates(
        ["campaign_id", "volunteer_id"]
    )

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        with planned_as_batch(batch):
            (
                batch.where("campaign_id is not null")
                .join(missing_ids(batch, "campaign_id", t.campaigns), "campaign_id", "left_anti")
                .groupBy("volunteer_id")
                .agg(F.count(F.lit(1)).alias("delta"))
                .write.mode("overwrite")
                .parquet(batch_path(folder, "counters", batch_id))
            )

    return run_to_end(pairs, folder, on_batch, available_now)


def current_participation(spark: SparkSession, t: Tables, folder: str) -> DataFrame:
    """Volunteers with their stored counter raised by all streamed pairs, and the derived tier."""
    deltas = (
        _read_parts(spark, folder, "counters", COUNTER_DELTAS)
        .groupBy("volunteer_id")
        .agg(F.sum("delta").alias("delta"))
    )
    counter = (F.col("num_participated_in") + F.coalesce(F.col("delta"), F.lit(0))).cast("bigint")
    return (
        t.volunteers.select("volunteer_id", "num_participated_in")
        .join(deltas, "volunteer_id", "left")
        .select(
            "volunteer_id",
            counter.alias("num_participated_in"),
        )
        .withColumn("tier", derived_tier(F.col("num_participated_in")))
    )


# ---------------------------------------------------------------- results as plain SQL
# What each stream leaves once it has read the whole table, in plain SQL over
# the tables registered under their own names.

DEPOSIT_DECISIONS_SQL = """
SELECT deposit_id, rule IS NULL AS accepted, rule
FROM (
    SELECT f.deposit_id,
           CASE WHEN f.campaign_id IS NOT NULL
                  AND NOT EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = f.campaign_id)
                THEN 'campaign_fk'
                WHEN f.donor_id IS NOT NULL
                  AND NOT EXISTS (SELECT 1 FROM donors d WHERE d.donor_id = f.donor_id)
                THEN 'donor_fk'
                WHEN length(f.payment_method) > 150 THEN 'length' END AS rule
    FROM (SELECT DISTINCT * FROM funds) f
)
"""

PARTICIPATION_COUNTER_SQL = """
SELECT v.volunteer_id,
       CAST(v.num_participated_in + COALESCE(d.delta, 0) AS BIGINT) AS num_participated_in,
       CASE WHEN v.num_participated_in + COALESCE(d.delta, 0) >= 3
            THEN 'Experienced' ELSE 'Beginner' END AS tier
FROM volunteers v
LEFT JOIN (
    SELECT volunteer_id, COUNT(*) AS delta
    FROM (SELECT DISTINCT campaign_id, volunteer_id FROM participates_in) p
    WHERE EXISTS (SELECT 1 FROM campaigns c WHERE c.campaign_id = p.campaign_id)
    GROUP BY volunteer_id
) d ON d.volunteer_id = v.volunteer_id
"""
