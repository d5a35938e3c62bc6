"""Bounded samples of labelled documents for fitting models."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from fitting: a fifth of them, by a hash of ``doc_id``.

    Rows without a ``doc_id`` are never fitted to.
    """
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(True))


def in_share(value: Column, share: float) -> Column:
    """Whether a value is among a share of all values, chosen by its 64-bit hash.

    The whole hash is compared, so the smallest shares of the largest tables work too.
    """
    if share >= 1:
        return F.lit(True)
    return F.xxhash64(value) < F.lit(int(share * 2**64) - 2**63)


def labelled_sample(rows: DataFrame, label: str, per_label: int) -> pd.DataFrame:
    """About ``per_label`` texts of each label, chosen by a hash of ``doc_id``.

    ``rows`` has ``doc_id``, ``text`` and the label; the sample is fixed for given rows
    and comes to the driver. Labels with fewer rows come whole. The column
    ``stands_for`` has how many rows of its label each sampled row stands for.
    """
    rows = rows.where(F.col(label).isNotNull() & F.col("text").isNotNull())
    counts = {r[0]: r[1] for r in rows.groupBy(label).count().collect()}
    chosen = F.lit(False)
    for value, n in counts.items():
        chosen = chosen | ((F.col(label) == F.lit(value)) & in_share(F.col("doc_id"), per_label / n))
    sample = rows.where(chosen).select("doc_id", "text", label).toPandas()
    sample["stands_for"] = sample[label].map(counts) / sample.groupby(label)[label].transform("size")
    return sample.sort_values("doc_id", kind="stable").reset_index(drop=True)
