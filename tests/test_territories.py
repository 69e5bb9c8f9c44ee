"""Tests for rep succession on overlapping, skewed territory data, checked against reference SQL."""

import datetime
import random

import pytest

from tests.helpers import assert_matches_sql, write_tables
from tierbook.operators.joins import pair_up
from tierbook.plans import upkeep


@pytest.mark.parametrize(
    "name", ["rep_successors", "territory_timeline", "territory_conflicts"]
)
def test_skewed_account_with_same_day_handovers_matches_sql(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("tierbook.operators.joins.PAIRS_PER_TASK", 20)
    rng = random.Random(13)
    territories = []
    for territory_id in range(400):
        rep = rng.randrange(70)
        year = rng.randint(2020, 2023)
        customer = rng.choice(
            ["National", f"Clinic {rng.randrange(40)}", f" Clinic {rng.randrange(40)}"]
        )
        end_date = (
            datetime.date(year, 12, 31)
            if rep % 4
            else rng.choice([None, datetime.date(2025, 12, 31)])
        )
        territories.append(
            (
                territory_id,
                1,
                "direct",
                None,
                customer,
                f"Rep {rep}",
                datetime.date(year, 1, 1),
                end_date,
            )
        )
    input_dir = write_tables(tmp_path, territories=territories)
    assert_matches_sql(getattr(upkeep, name)(spark, input_dir), input_dir, name)


def test_join_pair_count_scales_linearly_with_rep_count(spark, tmp_path, monkeypatch):
    pair_counts = []

    def pair_up_spy(*args):
        joined_df = pair_up(*args)
        pair_counts[-1] += joined_df.count()
        return joined_df

    monkeypatch.setattr("tierbook.portfolio.territories.pair_up", pair_up_spy)
    date_ranges = {
        "Old": (datetime.date(2020, 1, 1), datetime.date(2022, 12, 31)),
        "New": (datetime.date(2023, 1, 1), None),
    }
    for num_reps in (100, 200):
        rows = [
            (account, f"{cohort} {rep}", *date_ranges[cohort])
            for account in "AB"
            for cohort in date_ranges
            for rep in range(num_reps)
        ]
        territories = [
            (territory_id, 1, "direct", None, *row)
            for territory_id, row in enumerate(rows)
        ]
        pair_counts.append(0)
        successors_df = upkeep.rep_successors(
            spark, write_tables(tmp_path / str(num_reps), territories=territories)
        )
        assert [row.successor for row in successors_df.collect()] == [
            "New 0"
        ] * num_reps
    assert pair_counts == [200, 400]


def test_pair_up_distributes_skewed_key_across_partitions(spark, monkeypatch):
    monkeypatch.setattr("tierbook.operators.joins.PAIRS_PER_TASK", 1000)
    left_df, right_df = (
        spark.range(201).selectExpr("id DIV 200 AS key", f"id AS {name}")
        for name in "ab"
    )
    partition_counts = (
        pair_up(left_df, right_df, ["key"])
        .selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert (
        sum(count for _, count in partition_counts) == 40_001
        and len(partition_counts) > 3
    )
