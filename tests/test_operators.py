"""Test the distributed operators against brute-force results and on skewed keys."""

import datetime
import itertools
import os
import random
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, parse_date, make_df, physical_plan
from tierbook.operators.graphs import connected_components, resolve_chains
from tierbook.operators.intervals import flatten_ranges, find_overlapping_ranges
from tierbook.operators.joins import lookup_join, salted_lookup_join
from tierbook.operators.ordered import (
    RowOrder,
    forward_fill,
    number_rows,
    rank_rows,
    with_running_totals,
    with_neighbours,
)
from tierbook.operators.similarity import find_fuzzy_matches
from tierbook.operators.staging import (
    run_concurrently,
    materialize,
    scratch_folder,
    scratch_scope,
)
from tierbook.session import changed_settings


@pytest.fixture(scope="module")
def gappy_rows(spark):
    """Build grouped rows with non-contiguous positions and mostly null values. One group has a null key."""
    rng = random.Random(3)
    rows = [
        (group, position, rng.choice([None, None, None, None, rng.randint(-5, 5)]))
        for group, count in (("a", 150), ("b", 12), (None, 30), ("c", 1))
        for position in rng.sample(range(-20, 200), count)
    ]
    return make_df(spark, "name string, place bigint, value bigint", rows)


@pytest.mark.parametrize("block_size", [1, 7, 1000])
def test_blockwise_windows_match_native_windows(gappy_rows, block_size):
    order = RowOrder(("name",), "place", block_size)
    window = Window.partitionBy("name").orderBy("place")
    offsets = {"up3": -3, "up1": -1, "down2": 2}
    assert_same_rows(
        forward_fill(gappy_rows, order, ["value"]),
        gappy_rows.withColumn("value", F.last("value", True).over(window)),
    )
    assert_same_rows(
        with_running_totals(gappy_rows, order, {"sum": "value"}),
        gappy_rows.withColumn("sum", F.zeroifnull(F.sum("value").over(window))),
    )
    assert_same_rows(
        with_neighbours(gappy_rows, order, ["place", "value"], offsets),
        gappy_rows.select(
            "*",
            *[
                F.lead(F.struct("place", "value"), offset).over(window)
                for offset in offsets.values()
            ],
        ),
    )


def test_row_number_and_rank_across_range_partitions(spark, gappy_rows):
    value_desc = F.desc_nulls_last("value")
    window = Window.partitionBy("name")
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            number_rows(gappy_rows, ["name"], [value_desc, "place"]),
            gappy_rows.withColumn(
                "position", F.row_number().over(window.orderBy(value_desc, "place"))
            ),
        )
        assert_same_rows(
            rank_rows(gappy_rows, ["name"], "value", "rank", descending=True),
            gappy_rows.withColumn("rank", F.rank().over(window.orderBy(value_desc))),
        )


def test_null_safe_join_is_opt_in(spark):
    df = make_df(spark, "name string", [("a",), (None,), ("",)])
    lookup_df = make_df(spark, "name string, value int", [("a", 1), (None, 2)])
    assert_same_rows(
        lookup_join(df, lookup_df, "name"), [("a", 1), (None, None), ("", None)]
    )
    assert_same_rows(
        lookup_join(df, lookup_df, "name", match_nulls=True),
        [("a", 1), (None, 2), ("", None)],
    )


def test_lookup_join_allows_aqe_skew_handling(spark):
    """AQE splits the skewed partition without being forced, even between two aggregations on the join key."""
    df = spark.range(0, 60_000, numPartitions=12).selectExpr(
        "if(id % 3 = 0, 0, id % 500) AS rep", "id AS amount"
    )
    lookup_df = (
        spark.range(1000)
        .groupBy((F.col("id") % 500).alias("rep"))
        .agg(F.min("id").alias("rate"))
    )
    skew_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "40",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    }
    with changed_settings(spark, skew_settings):
        totals_df = (
            lookup_join(df, lookup_df, "rep")
            .groupBy("rep")
            .agg(F.sum(F.col("amount") * F.col("rate")))
        )
        assert len(totals_df.collect()) == 500
    assert "skew=true" in physical_plan(totals_df)


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_salting_distributes_hot_key_without_aqe(spark, hot_key):
    df = spark.range(30_000).selectExpr(
        f"if(id % 3 = 0, {hot_key}, id % 5000) AS rep", "id AS line_id"
    )
    lookup_df = spark.range(4000).selectExpr("int(id) AS rep", "id * 2 AS rate")
    no_broadcast_or_aqe = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with changed_settings(
        spark, no_broadcast_or_aqe | {"spark.sql.shuffle.partitions": "40"}
    ):
        joined_rows = (
            salted_lookup_join(df, lookup_df, ["rep"])
            .withColumn("task", F.spark_partition_id())
            .collect()
        )
    assert_same_rows(
        [row[:-1] for row in joined_rows], df.join(lookup_df, "rep", "left")
    )
    assert (
        max(Counter(row.task for row in joined_rows).values()) < len(joined_rows) / 10
    )
    assert "_salt" not in physical_plan(salted_lookup_join(df, lookup_df, ["rep"]))


@pytest.mark.parametrize(
    ("limit", "is_salted"),
    [("-1", True), ("31k", True), ("33000b", False), ("1GB", False)],
)
def test_only_tables_above_broadcast_threshold_are_salted(spark, limit, is_salted):
    df = spark.range(3000).selectExpr("if(id % 3 = 0, 0, id) AS rep", "id AS line_id")
    lookup_32000_bytes_df = spark.range(4000).toDF("rep")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert (
            "_salt"
            in physical_plan(salted_lookup_join(df, lookup_32000_bytes_df, ["rep"]))
        ) == is_salted


@pytest.mark.parametrize(
    ("limit", "join"), [("10k", "ShuffledHashJoin"), ("1k", "SortMergeJoin")]
)
def test_lookup_uses_sort_merge_join_only_if_table_is_too_large_to_hash(
    spark, limit, join
):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 0, id * 2) AS rep", "id AS line_id"
    )
    lookup_32000_bytes_df = spark.range(4000).toDF("rep")
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        joined_df = salted_lookup_join(df, lookup_32000_bytes_df, ["rep"], "inner")
        assert join in physical_plan(joined_df)
        assert_same_rows(joined_df, df.filter("rep < 4000"))


def test_lookup_join_does_not_unpersist_cached_table(spark):
    lookup_df = spark.range(7).toDF("rep").cache()
    assert (
        salted_lookup_join(
            spark.range(9).toDF("rep"), lookup_df, ["rep"], "inner"
        ).count()
        == 7
    )
    assert lookup_df.storageLevel.useMemory
    lookup_df.unpersist()


def test_unique_keys_are_not_salted(spark):
    df = spark.range(20_000).selectExpr("id AS line_id")
    with changed_settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "900",
        },
    ):
        assert "_salt" not in physical_plan(salted_lookup_join(df, df, ["line_id"]))


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


@pytest.fixture(scope="module")
def ranges():
    """Return a calendar and each range's dates, including open ends, null starts, reversed bounds and duplicates."""
    rng = random.Random(5)
    first_date = parse_date("1969-12-01")
    calendar = [first_date + datetime.timedelta(offset) for offset in range(140)]
    rows = []
    for range_id in range(260):
        start = rng.choice([*calendar[3:100], None])
        end = (
            None
            if not start or rng.random() < 0.03
            else start + datetime.timedelta(rng.randint(-3, 25))
        )
        name = rng.choice(["hot", "hot", f"key {rng.randrange(25)}"])
        rows.append((range_id, name, rng.choice("AAB"), start, end))
    days_by_range = {
        row: {day for day in calendar if row[3] and row[3] <= day <= (row[4] or day)}
        for row in rows
    }
    return calendar, days_by_range


RANGE_SCHEMA = (
    "range_id bigint, name string, rep string, valid_from date, valid_until date"
)


def test_flatten_ranges_assigns_each_day_to_lowest_range_id(spark, ranges):
    calendar, days_by_range = ranges
    expected_ids = {
        (row[1], day): row[0]
        for row in sorted(days_by_range, reverse=True)
        for day in days_by_range[row]
    }
    segments = flatten_ranges(
        make_df(spark, RANGE_SCHEMA, days_by_range), ["name"], "range_id", ["rep"]
    ).collect()
    actual = [
        (segment.name, day, segment.range_id)
        for segment in segments
        for day in calendar
        if segment.valid_from <= day <= (segment.valid_until or day)
    ]
    assert_same_rows(
        actual, [(*key, range_id) for key, range_id in expected_ids.items()]
    )


def test_each_overlapping_range_pair_is_found_once(spark, ranges):
    _, days_by_range = ranges
    expected = [
        (left[0], right[0])
        for left, right in itertools.combinations(days_by_range, 2)
        if left[1] == right[1]
        and left[2] != right[2]
        and days_by_range[left] & days_by_range[right]
    ]
    pairs = find_overlapping_ranges(
        make_df(spark, RANGE_SCHEMA, days_by_range), ["name"], "range_id", "rep"
    ).collect()
    assert_same_rows(
        [sorted(side.range_id for side in pair) for pair in pairs], expected
    )


def test_connected_components_of_chain_star_and_ring_graphs(spark):
    nodes = random.Random(7).sample(range(-(10**12), 10**12), 420)
    chain = nodes[:300]
    star = nodes[300:400]
    ring = nodes[400:]
    edges = [
        *itertools.pairwise(chain),
        *[(leaf, star[0]) for leaf in star],
        *itertools.pairwise(ring * 2),
    ]
    labels_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    components_df = (
        labels_df.groupBy("component")
        .agg(F.sort_array(F.collect_list("node")))
        .drop("component")
    )
    assert_same_rows(
        components_df, [(sorted(members),) for members in (chain, star, ring)]
    )


def test_resolve_chains_stops_at_first_terminal_edge(spark):
    long_chain = [(node, node + 1, node == 36) for node in range(37)]
    other_edges = [
        (37, 0, False),
        (50, 51, False),
        (51, 50, False),
        (52, 50, False),
        (60, 61, False),
    ]
    paths_df = resolve_chains(
        make_df(
            spark, "node int, target int, arrived boolean", long_chain + other_edges
        )
    )
    assert_same_rows(
        paths_df, [(node, 37, 37 - node) for node in range(37)] + [(37, 37, 38)]
    )


def edit_distance(source, target):
    row = list(range(len(target) + 1))
    for i, source_char in enumerate(source, start=1):
        prev_row, row = row, [i]
        for j, target_char in enumerate(target):
            row.append(
                min(
                    prev_row[j] + (source_char != target_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def test_fuzzy_matching_finds_all_pairs_within_max_edit_distance(spark):
    rng = random.Random(11)
    alphabet = "abé\N{GRINNING FACE}"

    def add_typos(word):
        for _ in range(rng.randint(0, 3)):
            position = rng.randint(0, len(word))
            word = (
                word[:position]
                + rng.choice(["", *alphabet])
                + word[position + rng.randint(0, 1) :]
            )
        return word

    known_words = {
        "".join(rng.choices(alphabet, k=length))
        for length in range(20)
        for _ in range(5)
    }
    queries = {add_typos(word) for word in sorted(known_words) for _ in range(4)}
    distances = [
        (query, word, edit_distance(query, word))
        for query in queries
        for word in known_words
    ]
    matches_df = find_fuzzy_matches(
        make_df(spark, "query string", zip(queries)),
        make_df(spark, "known string", zip(known_words)),
    )
    assert_same_rows(matches_df, [match for match in distances if match[2] <= 2])


def test_scratch_scope_deletes_only_folders_created_in_scope(spark):
    unscoped_dir = scratch_folder(spark, "outside")
    with scratch_scope(spark):
        scoped_dir, staged_df = run_concurrently(
            spark,
            lambda: scratch_folder(spark, "inside"),
            lambda: materialize(spark.range(3), "numbers"),
        )
        assert staged_df.count() == 3 and os.path.isdir(scoped_dir)
    assert os.path.dirname(unscoped_dir) == spark.conf.get("spark.checkpoint.dir")
    assert os.path.isdir(unscoped_dir) and not os.path.exists(scoped_dir)
