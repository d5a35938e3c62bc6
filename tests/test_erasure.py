"""Erasing people from all tables; the people are made up."""

from __future__ import annotations

import os

import pytest

from fundlens import load_tables
from fundlens.operators import people
from fundlens.plans import erasure
from fundlens_frames import make_tables, spark_rows

MEMBERS = "member_id bigint, name string, contact_info string, event_ids array<bigint>"


def test_one_person_is_erased_everywhere(spark, scratch_dir):
    donors = [
        (1, "Ana Roe", "a@x", "GOLD"), (2, " ana  ROE", "A@x", None), (3, "Ana Roe", "b@x", "GOLD"),
        (4, None, "a@x", None), (5, "Bo", None, "GOLD"), (6, "Bo", None, "GOLD"),
    ]
    volunteers = [(1, "ANA ROE", 4, "Experienced", "a@x"), (2, "Bo", 1, "Beginner", None)]
    t = make_tables(spark, donors=donors, volunteers=volunteers)
    members = spark.createDataFrame([(9, "Ana Roe", "a@x", [1]), (8, "Ana Roe", None, [2])], MEMBERS)
    folder = os.path.join(scratch_dir, "erased")
    # Donor 5 has no contact, so only this record is known to be that person's; 77 is unknown.
    found = erasure.erase_people(t, members, [2, 2, 5, 77], folder)
    assert sorted(map(tuple, found.collect())) == [
        ("donors", 1, 2), ("donors", 2, 2), ("donors", 5, 5), ("members", 9, 2), ("volunteers", 1, 2),
    ]
    after = erasure.erased_tables(spark, folder)
    assert spark_rows(after["donors"]) == sorted(
        [(1, None, None, "GOLD"), (2, None, None, None), *donors[2:4], (5, None, None, "GOLD"), donors[5]], key=repr
    )
    assert spark_rows(after["volunteers"]) == sorted([(1, None, 4, "Experienced", None), volunteers[1]], key=repr)
    assert spark_rows(after["members"]) == [(8, "Ana Roe", None, (2,)), (9, None, None, (1,))]
    assert after["members"].columns == members.columns


def test_no_value_is_left_and_no_row_lost(spark, small_dir, scratch_dir):
    t = load_tables(spark, small_dir)
    members = spark.read.parquet(f"{small_dir}/members.parquet")
    folder = os.path.join(scratch_dir, "erased")
    asked = t.donors.filter("donor_id % 3 = 0").select("donor_id")
    erasure.erase_people(t, members, asked, folder)
    after = erasure.erased_tables(spark, folder)

    def persons(name, df):
        return {r[0] for r in df.select(people.person_of(*erasure.PEOPLE[name])).collect() if "\n" in r[0]}

    gone = persons("donors", t.donors.join(asked, "donor_id", "left_semi"))
    for name, before in (("donors", t.donors), ("volunteers", t.volunteers), ("members", members)):
        assert after[name].count() == before.count()
        assert persons(name, after[name]) == persons(name, before) - gone


def test_unfinished_or_repeated_erasure_is_refused(spark, scratch_dir):
    t, members = make_tables(spark), spark.createDataFrame([], MEMBERS)
    with pytest.raises(FileNotFoundError):
        erasure.erased_tables(spark, os.path.join(scratch_dir, "none"))
    folder = os.path.join(scratch_dir, "empty")
    assert erasure.erase_people(t, members, [1], folder).count() == 0
    with pytest.raises(FileExistsError):
        erasure.erase_people(t, members, [1], folder)
