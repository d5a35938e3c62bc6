"""Unusual deposits and the sharing out of overhead; all rows are made up."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from fundlens import jobs
from fundlens.operators import money
from fundlens.operators.common import running_total
from fundlens_frames import make_tables, spark_rows, sql_rows


@pytest.mark.parametrize(
    "job, sql",
    [
        (jobs.unusual_deposits, money.UNUSUAL_DEPOSITS_SQL),
        (jobs.overhead_allocation, money.OVERHEAD_ALLOCATION_SQL),
    ],
)
def test_sql_agrees(spark, small_dir, duck, job, sql):
    assert spark_rows(job(spark, small_dir)) == sql_rows(duck, sql)


def deposit(k, campaign, amount):
    return (k, campaign, None, None if amount is None else Decimal(amount), None, None)


def test_deposits_above_the_limit(spark):
    rows = [deposit(k, 7, "10") for k in range(5)]
    # The last one is stored twice, which neither moves the median nor gives two rows.
    rows += [deposit(10, 7, "200"), deposit(11, 7, "200.01"), deposit(11, 7, "200.01")]
    # Without a campaign: zero, refunds and unknown amounts don't lower the median.
    rows += [deposit(20 + k, None, a) for k, a in enumerate(["0", "-5", None, "1", "1", "21"])]
    found = money.unusual_deposits(make_tables(spark, funds=rows), factor=20).collect()
    assert sorted((r.deposit_id, r.campaign_id, r.typical) for r in found) == [(11, 7, 10), (25, None, 1)]


def test_no_deposits(spark):
    assert money.unusual_deposits(make_tables(spark)).count() == 0
    assert money.overhead_allocation(make_tables(spark)).count() == 0


def test_shares_add_up_to_the_pool(spark):
    day = {year: dt.datetime(year, 3, 1) for year in (2023, 2024, 2025)} | {None: None}
    booked = [
        # Three equal campaigns share 1.00, one with a refund and one without an amount get none.
        (2023, None, "1.00"), (2023, 1, "5"), (2023, 2, "5"), (2023, 3, "5"), (2023, 4, "-2"), (2023, 5, None),
        # A refund of overhead is shared out too.
        (2024, None, "-0.05"), (2024, 1, "1"), (2024, 2, "2"),
        # Nobody can bear this one; the undated pool of 0 leaves no row.
        (2025, None, "3"), (2025, 6, "0"), (None, None, "0"), (None, 8, "0"),
    ]
    t = make_tables(
        spark,
        expenses=[(k, amount and Decimal(amount), day[year], None, None) for k, (year, _, amount) in enumerate(booked)],
        incurs=[(k, None, campaign, None) for k, (_, campaign, _) in enumerate(booked)],
    )
    rows = {(r.year, r.campaign_id): r for r in money.overhead_allocation(t).collect()}
    assert set(rows) == {
        *((2023, c) for c in range(1, 6)), (2024, 1), (2024, 2), (2025, 6), (2025, None), (None, 8),
    }
    for year, pool in ((2023, "1.00"), (2024, "-0.05"), (2025, "3.00")):
        assert sum(r.overhead for key, r in rows.items() if key[0] == year) == Decimal(pool)
    assert {rows[2023, c].overhead for c in (1, 2, 3)} == {Decimal("0.33"), Decimal("0.34")}
    assert rows[2023, 4].overhead == rows[2023, 5].overhead == 0
    assert rows[2025, None].full_cost == 3 and rows[2025, None].direct == 0
    assert all(r.full_cost == r.direct + r.overhead for r in rows.values())


def test_running_total_over_several_blocks(spark):
    rows = [(g, k, k % 5 - 1) for g in (None, 1, 2) for k in range(-7, 40, 3)]
    df = spark.createDataFrame(rows, "g int, k bigint, v bigint")
    found = {(r.g, r.k): r.total for r in running_total(df, "g", "k", "v", "total", block=10).collect()}
    assert found == {(g, k): sum(v for h, j, v in rows if h == g and j <= k) for g, k, _ in rows}
