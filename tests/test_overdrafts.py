"""Overdraft alerts over streamed expenses; the bookings are made up."""

from __future__ import annotations

import os
import random
from decimal import Decimal

import pytest

from fundlens.schema import SCHEMAS
from fundlens.streaming import alerts
from fundlens_frames import duck_over, make_tables, spark_rows, sql_rows


def bookings(spark):
    rng = random.Random(3)
    expenses = [
        (k, rng.choice([None, Decimal(rng.randint(-30, 40))]) if k % 7 == 0 else Decimal(rng.randint(-30, 40)),
         None, None, None)
        for k in range(1, 121)
    ]
    # Some expenses have two campaigns, the same one twice, none or no owner at all.
    incurs = [(k, None, rng.choice([1, 2, 3, None]), None) for k in range(1, 119) for _ in range(rng.randint(0, 2))]
    funds = [(1, 1, None, Decimal(50), None, None), (1, 1, None, Decimal(50), None, None), (2, 2, None, None, None, None)]
    return make_tables(spark, expenses=expenses, incurs=incurs, funds=funds)


@pytest.mark.parametrize("cuts", [[0, 120], [0, 13, 14, 60, 120]])
def test_alerts_do_not_depend_on_the_batches(spark, scratch_dir, monkeypatch, cuts):
    monkeypatch.setattr(alerts, "SUM_EVERY", 2)
    t = bookings(spark)
    arriving, folder = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    for low, high in zip(cuts, cuts[1:]):
        t.expenses.filter(f"expense_id > {low} AND expense_id <= {high}").write.mode("append").parquet(arriving)
        alerts.stream_overdraft_alerts(spark, arriving, t, folder)
    found = alerts.overdraft_alerts(spark, folder).select("campaign_id", "expense_id", "balance")
    expected = sql_rows(duck_over(t), alerts.OVERDRAFT_ALERTS_SQL)
    assert len(expected) > 5
    assert spark_rows(found) == expected


def test_a_repeated_batch_finds_the_same_balances(spark, scratch_dir):
    for n, spent in enumerate([5, 7, 11]):
        rows = spark.createDataFrame([(1, Decimal(spent))], alerts.SPENT)
        rows.write.parquet(os.path.join(scratch_dir, "spent", f"batch_id={n}"))
    sums = [alerts.spent_before(spark, scratch_dir, n).collect() for n in range(4)]
    assert [int(s[0].spent) if s else 0 for s in sums] == [0, 5, 12, 23]


def test_stream_without_rows(spark, scratch_dir):
    t = make_tables(spark)
    arriving, folder = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "out")
    spark.createDataFrame([], SCHEMAS["expenses"]).write.parquet(arriving)
    alerts.stream_overdraft_alerts(spark, arriving, t, folder)
    assert alerts.overdraft_alerts(spark, folder).count() == 0
