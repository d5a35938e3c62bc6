"""Building blocks shared by the operators: deduplicated inputs and id selection."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.schema import Tables

# About as many rows as one task holds in memory at once.
ROWS_PER_TASK = 500_000


def links(df: DataFrame) -> DataFrame:
    """A link table with repeated pairs counted once."""
    return df.distinct()


def deposits(t: Tables) -> DataFrame:
    """Funds with exported copies removed: rows sharing a deposit_id are one deposit.

    Copies are identical rows, so keeping any one is exact. Spark plans this as a
    partial aggregate before the shuffle on deposit_id, which spreads evenly even
    when one campaign or donor owns a large share of the rows.
    """
    return t.funds.dropDuplicates(["deposit_id"])


def dealt(df: DataFrame, key: str, rows: int, most: int = ROWS_PER_TASK) -> DataFrame:
    """Deal ``df`` by ``key`` into so many partitions that each gets about ``most`` of ``rows``.

    What a task holds then stays the same however large the table is.
    """
    return df.repartition(max(1, -(-rows // most)), key)


def select_ids(df: DataFrame, key: str, ids=None) -> DataFrame:
    """Keep rows whose ``key`` is among ``ids``; ``None`` means every non-NULL id.

    ``ids`` may be a Python iterable or a one-column DataFrame. A repeated id
    counts once and an unknown id matches nothing, because the selection is a
    left semi join; a long list is never turned into an ``IN`` literal.
    """
    if ids is None:
        return df.filter(F.col(key).isNotNull())
    spark = df.sparkSession
    if isinstance(ids, DataFrame):
        wanted = ids.select(F.col(ids.columns[0]).cast("bigint").alias(key))
    else:
        wanted = spark.createDataFrame([(int(i),) for i in _as_list(ids)], f"{key} bigint")
    return df.join(wanted, key, "left_semi")


def select_names(df: DataFrame, column: str, names=None) -> DataFrame:
    """Keep rows whose text column equals a listed name exactly; NULL matches nothing."""
    if names is None:
        return df.filter(F.col(column).isNotNull())
    spark = df.sparkSession
    if isinstance(names, DataFrame):
        wanted = names.select(F.col(names.columns[0]).cast("string").alias(column))
    else:
        wanted = spark.createDataFrame([(str(n),) for n in _as_list(names)], f"{column} string")
    return df.join(wanted, column, "left_semi")


def _as_list(values: Iterable) -> list:
    return [v for v in values if v is not None]


def running_total(
    df: DataFrame, group: str, order: str, value: str, name: str, block: int = 100_000
) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the group's rows up to each row.

    ``order`` is a bigint that is unique within a group; a NULL group is a group too. Rows
    are summed within blocks of ids, and only the blocks' totals are put in line per group,
    so a group that holds most rows is spread over many tasks.
    """
    cut = df.withColumn("_block", F.expr(f"`{order}` div {block}L"))
    in_block = Window.partitionBy(group, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    blocks = (
        cut.groupBy(F.col(group).alias("_group"), F.col("_block").alias("_of"))
        .agg(F.sum(value).alias("_sum"))
        .select("_group", "_of", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    )
    same = F.col(group).eqNullSafe(F.col("_group")) & (F.col("_block") == F.col("_of"))
    return (
        cut.withColumn("_within", F.sum(value).over(in_block))
        .join(blocks, same)
        .select(*df.columns, (F.col("_before") + F.col("_within")).alias(name))
    )
