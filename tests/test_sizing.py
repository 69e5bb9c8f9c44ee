"""Test that shuffle partition counts scale with input size."""

import re

import pytest

from tests.helpers import assert_matches_sql, physical_plan
from tierbook.operators.sizing import TASK_BYTES_SETTING, estimate_task_count
from tierbook.operators.staging import materialize
from tierbook.plans import payouts, reporting
from tierbook.reports.performance import summary_grid
from tierbook.session import changed_settings
from tierbook.sources.warehouse import Warehouse


def assert_tasks_scale_with_input(
    spark, input_dir, query, shuffles, plan_of=physical_plan
):
    """Assert that halving the bytes per task roughly doubles the task count, in shuffles that AQE cannot coalesce."""
    partition_counts = []
    for task_bytes in ("4k", "8k"):
        with changed_settings(spark, {TASK_BYTES_SETTING: task_bytes}):
            result_df = query(spark, input_dir)
        partition_counts.append(
            [
                int(count)
                for count in re.findall(
                    r"(\d+)\), REPARTITION_BY_NUM", plan_of(result_df)
                )
            ]
        )
    assert [len(counts) for counts in partition_counts] == [shuffles, shuffles]
    cores = spark.sparkContext.defaultParallelism
    assert partition_counts[1] == [
        max(cores, (count + 1) // 2) for count in partition_counts[0]
    ]
    assert_matches_sql(result_df, input_dir, query.__name__)


def test_task_count_is_none_for_small_or_unknown_size_tables(spark):
    assert estimate_task_count(spark.sql("VALUES (1)")) is None
    assert (
        estimate_task_count(
            spark.createDataFrame(spark.sparkContext.parallelize([(1,)]), "id int")
        )
        is None
    )


def test_pay_run_history_repartitions_by_size(spark, sample_dir):
    assert_tasks_scale_with_input(
        spark, sample_dir, payouts.pay_run_history, shuffles=2
    )


def test_monthly_performance_repartitions_lines_and_objectives_by_size(
    spark, sample_dir
):
    assert_tasks_scale_with_input(
        spark, sample_dir, reporting.monthly_performance, shuffles=3
    )


def test_summary_grid_repartitions_lines_and_objectives_by_size(
    spark, sample_dir, monkeypatch
):
    plans, original_publish = {}, Warehouse.publish

    def publish_spy(warehouse, name, df):
        plans[name] = physical_plan(df)
        return original_publish(warehouse, name, df)

    monkeypatch.setattr(Warehouse, "publish", publish_spy)
    query = reporting.performance_summary_grid
    assert_tasks_scale_with_input(
        spark,
        sample_dir,
        query,
        shuffles=3,
        plan_of=lambda _: plans["monthly_performance"],
    )


def test_summary_grid_repartitions_materialized_metrics_before_aggregating(
    spark, awkward_dir
):
    metrics_df = materialize(
        reporting.monthly_performance(spark, awkward_dir), "figures"
    )
    with changed_settings(spark, {TASK_BYTES_SETTING: "1k"}):
        grid_df = summary_grid(metrics_df)
        task_count = estimate_task_count(metrics_df)
    _, pre_shuffle_plan = physical_plan(grid_df).split("Exchange")
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)
    assert grid_df.rdd.getNumPartitions() == task_count
    assert_matches_sql(grid_df, awkward_dir, "performance_summary_grid")


def test_summary_grid_reads_metrics_in_small_input_splits(
    spark, awkward_dir, tmp_path, monkeypatch
):
    partition_counts = []

    def summary_grid_spy(metrics_df):
        partition_counts.append(metrics_df.rdd.getNumPartitions())
        return summary_grid(metrics_df)

    monkeypatch.setattr("tierbook.reports.performance.summary_grid", summary_grid_spy)
    original_split_size = spark.conf.get("spark.sql.files.maxPartitionBytes")
    with changed_settings(spark, {TASK_BYTES_SETTING: "4k"}):
        grid_df = reporting.performance_summary_grid(spark, awkward_dir, str(tmp_path))
    total_bytes = sum(
        file.stat().st_size
        for file in (tmp_path / "monthly_performance").rglob("*.parquet")
    )
    assert total_bytes / partition_counts[0] <= 4096
    assert "Exchange" not in physical_plan(grid_df)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") == original_split_size
    assert_matches_sql(grid_df, awkward_dir, "performance_summary_grid")


def test_rate_change_impact_repartitions_by_size(spark, sample_dir):
    assert_tasks_scale_with_input(
        spark, sample_dir, payouts.rate_change_impact, shuffles=4
    )


def test_territory_payout_impact_repartitions_by_size(spark, sample_dir):
    assert_tasks_scale_with_input(
        spark, sample_dir, payouts.territory_payout_impact, shuffles=4
    )


@pytest.mark.parametrize(
    "query", [payouts.pay_run_history, payouts.tiered_payout, reporting.ytd_summary]
)
def test_partitioning_is_preserved_when_thresholds_are_not_broadcast(
    spark, awkward_dir, query
):
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "64",
    }
    with changed_settings(spark, settings | {TASK_BYTES_SETTING: "4k"}):
        result_df = query(spark, awkward_dir)
        assert (
            re.findall(
                r"hashpartitioning\(rep_key.*?\), (\w+)", physical_plan(result_df)
            )
            == ["REPARTITION_BY_NUM"] * 2
        )
        assert_matches_sql(result_df, awkward_dir, query.__name__)
