"""Apply an ordered log of enrolment batches, resumable without counting twice."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.integrity import apply_participation, union_all
from fundlens.operators.writes import judge_pairs
from fundlens.plans.storage import path_exists, write_marker
from fundlens.schema import Tables

OUTCOME = "volunteer_id bigint, campaign_id bigint, accepted boolean"
COUNTS = "batch bigint, accepted bigint, rejected bigint"


def replay_enrolments(t: Tables, log: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Apply the batches of ``log`` (volunteer_id, campaign_id, batch) in batch order.

    Each batch passes the enrolment rules against the state left by the batches
    before it. Its judged pairs are written under ``folder``, then a commit marker;
    a rerun skips committed batches, so a stop after any batch resumes without
    applying a batch twice. Parents do not change during a replay, so a pair that
    an earlier batch named is refused now, whether it was accepted then or not, and
    one pass over the log judges all open batches. Parents are looked up once, not
    once per batch, and no batch reads those before it again.

    Returns (final volunteers, per-batch accepted and rejected counts).
    """
    spark = t.campaigns.sparkSession
    found = [r["batch"] for r in log.select("batch").distinct().collect()]
    if None in found:
        raise ValueError("every row of the log needs a batch number")
    batches = sorted(found)
    if not batches:
        return t.volunteers, spark.createDataFrame([], COUNTS)
    open_batches = [b for b in batches if not path_exists(spark, _marker(folder, b))]
    if open_batches:
        pairs = log.groupBy("volunteer_id", "campaign_id").agg(
            F.min("batch").alias("first"), F.collect_set("batch").alias("batches")
        )
        pairs = pairs.where(F.array_max("batches") >= open_batches[0])
        accepted = F.col("_rule").isNull() & (F.col("batch") == F.col("first"))
        staged = os.path.join(folder, f"staged-{uuid.uuid4().hex}")
        judge_pairs(t, pairs).withColumn("batch", F.explode("batches")).where(
            F.col("batch") >= open_batches[0]
        ).select("volunteer_id", "campaign_id", accepted.alias("accepted"), "batch").write.partitionBy(
            "batch"
        ).parquet(staged)
        waiting = spark.read.parquet(staged)
    for b in open_batches:
        own = waiting.where(F.col("batch") == b).drop("batch")
        own.write.mode("overwrite").parquet(_outcome(folder, b))
        write_marker(spark, _marker(folder, b), str(b))
    outcomes = union_all(
        [
            spark.read.schema(OUTCOME).parquet(_outcome(folder, b)).withColumn(
                "batch", F.lit(b).cast("bigint")
            )
            for b in batches
        ]
    )
    counts = outcomes.groupBy("batch").agg(
        F.count_if("accepted").alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")
    )
    return apply_participation(t.volunteers, outcomes.where("accepted"), t.campaigns), counts


def _marker(folder: str, batch: int) -> str:
    return os.path.join(folder, f"_committed_{batch}")


def _outcome(folder: str, batch: int) -> str:
    return os.path.join(folder, f"batch={batch}", "outcome")
