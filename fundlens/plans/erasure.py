"""Removing names and contacts of people who asked for it, from every table that has them.

The three tables are written anew to a folder of their own, and a marker written last makes
them readable together. Besides them only ids are stored, so the former tables are the one
place that still holds what was erased; whoever keeps them deletes them once the new ones
are in use.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundlens.operators.common import select_ids
from fundlens.operators.people import person_of
from fundlens.plans.storage import path_exists, write_marker
from fundlens.schema import Tables

# Tables with people in them: what one record stands for, and its id.
PEOPLE = {
    "donors": ("donor", "donor_id"),
    "volunteers": ("volunteer", "volunteer_id"),
    "members": ("member", "member_id"),
}
ERASED = ("name", "contact_info")
COMMITTED = "_committed"


def erase_people(t: Tables, members: DataFrame, donor_ids, folder: str) -> DataFrame:
    """Write donors, volunteers and members without the names and contacts of some donors.

    ``donor_ids`` is a list or a one-column DataFrame. All records of one person, as the
    profiles tell persons, are erased together; their other values and everybody else's
    records stay. Returns the erased records with the lowest id of the person that asked.
    """
    spark = members.sparkSession
    if path_exists(spark, folder):
        raise FileExistsError(folder)
    rows = {"donors": t.donors, "volunteers": t.volunteers, "members": members}
    asked = (
        select_ids(t.donors, "donor_id", donor_ids)
        .groupBy(person_of(*PEOPLE["donors"]).alias("_person"))
        .agg(F.min("donor_id").alias("_asked"))
    )
    found = []
    for name, df in rows.items():
        marked = df.withColumn("_person", person_of(*PEOPLE[name])).join(asked, "_person", "left")
        kept = [F.when(F.col("_asked").isNull(), F.col(c)).alias(c) if c in ERASED else c for c in df.columns]
        marked.select(kept).write.parquet(os.path.join(folder, f"{name}.parquet"))
        ids = marked.filter("_asked IS NOT NULL").groupBy(F.col(PEOPLE[name][1]).alias("record_id"))
        found.append(
            ids.agg(F.min("_asked").alias("asked_id")).select(F.lit(name).alias("table_name"), "record_id", "asked_id")
        )
    reduce(DataFrame.union, found).write.parquet(os.path.join(folder, "erased"))
    write_marker(spark, os.path.join(folder, COMMITTED))
    return spark.read.parquet(os.path.join(folder, "erased"))


def erased_tables(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The three tables after an erasure; one that was never finished is refused."""
    if not path_exists(spark, os.path.join(folder, COMMITTED)):
        raise FileNotFoundError(f"no finished erasure in {folder}")
    return {name: spark.read.parquet(os.path.join(folder, f"{name}.parquet")) for name in PEOPLE}
