"""Alerts for campaigns whose balance an arriving expense takes below zero.

Each micro-batch stores its alerts and what it spent per campaign in folders of its own,
which a repeated batch replaces. It reads only what earlier batches spent, so after a stop
it finds the same balances again, repeats no alert and misses none.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from fundlens.operators.common import running_total
from fundlens.operators.reports import campaign_inflows
from fundlens.schema import Tables
from fundlens.streaming import merged
from fundlens.streaming.jobs import batch_path, planned_as_batch, read_stream, run_to_end, written_once

ALERTS = "campaign_id bigint, expense_id bigint, balance decimal(26,2)"
SPENT = "campaign_id bigint, spent decimal(25,2)"
# Every so many batches, one stores the sums of all before it, and readers begin there.
SUM_EVERY = 50


def spent_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame:
    """What each campaign spent in the batches before ``batch_id``."""
    first = (batch_id - 1) // SUM_EVERY * SUM_EVERY
    batches = merged.later_batches(spark, folder, "spent", first - 1)
    paths = [path for n, path in sorted(batches.items()) if n < batch_id]
    if not paths:
        return spark.createDataFrame([], SPENT)
    rows = spark.read.schema(SPENT).parquet(*paths)
    return rows.groupBy("campaign_id").agg(F.sum("spent").cast("decimal(25,2)").alias("spent"))


def overdrafts(spent: DataFrame, balances: DataFrame) -> DataFrame:
    """Expenses that take a campaign from zero or more to below zero, and its balance then.

    ``spent`` has one amount per campaign and expense, booked in the order of their ids;
    ``balances`` holds what campaigns had before, 0 if absent.
    """
    after = F.coalesce("balance", F.lit(0)) - F.col("_upto")
    return (
        running_total(spent, "campaign_id", "expense_id", "spent", "_upto")
        .join(balances, "campaign_id", "left")
        .withColumn("balance", after.cast("decimal(26,2)"))
        .filter("balance < 0 AND balance + spent >= 0")
        .select("campaign_id", "expense_id", "balance")
    )


def stream_overdraft_alerts(
    spark: SparkSession,
    location: str,
    t: Tables,
    folder: str,
    max_files_per_trigger=None,
    available_now=True,
) -> StreamingQuery:
    """Watch expenses that arrive under ``location`` in ascending order of their ids.

    A campaign starts with its deposits, which are summed once, when the stream is first
    started. An expense counts once for each owner row that names the campaign.
    """
    inflows, finished = written_once(spark, folder, "inflows")
    if not finished:
        campaign_inflows(t).filter("campaign_id IS NOT NULL").write.parquet(inflows)
    owners = t.incurs.filter("campaign_id IS NOT NULL").select("expense_id", "campaign_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        with planned_as_batch(batch):
            spent = (
                batch.filter("amount IS NOT NULL").select("expense_id", "amount")
                .join(owners, "expense_id")
                .groupBy("campaign_id", "expense_id")
                .agg(F.sum("amount").alias("spent"))
                .persist()
            )
            before = spent_before(session, folder, batch_id)
            start = session.read.parquet(inflows).join(before, "campaign_id", "full").select(
                "campaign_id",
                (F.coalesce("inflow", F.lit(0)) - F.coalesce("spent", F.lit(0))).alias("balance"),
            )
            overdrafts(spent, start).write.mode("overwrite").parquet(batch_path(folder, "alerts", batch_id))
            sums = spent.select("campaign_id", "spent")
            if batch_id % SUM_EVERY == 0:
                sums = sums.union(before)
            sums.groupBy("campaign_id").agg(F.sum("spent").cast("decimal(25,2)").alias("spent")).write.mode(
                "overwrite"
            ).parquet(batch_path(folder, "spent", batch_id))
            spent.unpersist()

    return run_to_end(read_stream(spark, location, "expenses", max_files_per_trigger), folder, on_batch, available_now)


def overdraft_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """All alerts so far."""
    return merged.read_part(spark, folder, "alerts", ALERTS)


OVERDRAFT_ALERTS_SQL = """
WITH inflow AS (
    SELECT campaign_id, SUM(amount) AS inflow FROM (SELECT DISTINCT * FROM funds) GROUP BY campaign_id
),
spent AS (
    SELECT i.campaign_id, e.expense_id, SUM(COALESCE(e.amount, 0)) AS spent
    FROM incurs i JOIN expenses e ON e.expense_id = i.expense_id
    WHERE i.campaign_id IS NOT NULL GROUP BY ALL
),
booked AS (
    SELECT s.*, COALESCE(f.inflow, 0)
                - SUM(s.spent) OVER (PARTITION BY s.campaign_id ORDER BY s.expense_id) AS balance
    FROM spent s LEFT JOIN inflow f ON f.campaign_id = s.campaign_id
)
SELECT campaign_id, expense_id, balance FROM booked WHERE balance < 0 AND balance + spent >= 0
"""
