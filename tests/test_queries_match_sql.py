"""Test that every query with an exact result matches its reference SQL and uses scalable plans."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql.classic.dataframe import DataFrame

from tests.helpers import assert_matches_sql, physical_plan
from tierbook.operators.ordered import BLOCK_ROWS_SETTING
from tierbook.plans.catalog import QUERIES, QUERIES_WITH_SQL

# Simulate a large cluster: sheets span multiple blocks, nothing is broadcast, and sorts span several range partitions.
LARGE_INPUT_SETTINGS = {
    BLOCK_ROWS_SETTING: "3",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

# Matches Cartesian products, forced broadcasts, Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|Broadcast|EvalPython|Sort \[[^\n]*\n[^\n]*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def written_frames():
    """Capture the DataFrames each session writes, so that the plans of intermediate results are checked too."""
    dfs_by_session = defaultdict(list)
    original_write = DataFrame.write

    def write_spy(df):
        dfs_by_session[df.sparkSession].append(df)
        return original_write.fget(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrame, "write", property(write_spy))
        yield dfs_by_session


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, written_frames):
    """Run the selected cases concurrently, each in its own session, because small jobs leave most cores idle."""

    def compare(name, tables):
        input_dir, settings = (
            (sample_dir, {})
            if tables == "sample"
            else (awkward_dir, LARGE_INPUT_SETTINGS)
        )
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, input_dir)
        assert_matches_sql(result_df, input_dir, name, may_be_empty=tables == "awkward")
        dfs = [result_df, *written_frames.pop(session, [])]
        if settings:
            assert [
                plan
                for plan in map(physical_plan, dfs)
                if UNSCALABLE_PLAN_PATTERN.search(plan)
            ] == []

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(compare, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
