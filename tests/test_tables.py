"""Tests for warehouse tables and CSV exports."""

from collections import Counter

import pytest
from pyspark.errors import AnalysisException, PySparkException
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df, physical_plan
from tierbook.session import changed_settings
from tierbook.sources.exports import read_csv, write_csv
from tierbook.sources.warehouse import Warehouse

SCHEMA = "source string, office int, amount int"
STORED_ROWS = [
    ("a", 1, 10),
    ("a", 1, 10),
    ("a", 2, 20),
    ("b/c", 1, 30),
    (None, None, 40),
]


@pytest.fixture(params=[[], ["source"]], ids=["flat", "partitioned"])
def table(request, spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(
        "sales", SCHEMA, ["source", "office"], request.param
    )
    assert not table.exists() and table.read().count() == 0
    table.store(make_df(spark, SCHEMA, STORED_ROWS))
    return table


def test_replace_overwrites_rows_by_key_without_deleting_files(spark, table, tmp_path):
    original_files = set(tmp_path.rglob("*"))
    snapshot_df = table.read()
    deletes_df = make_df(spark, SCHEMA, [("b/c", 1, 0)])
    for _ in range(2):
        table.replace(
            make_df(spark, SCHEMA, [("a", 1, 11), (None, None, 41)]), deletes_df
        )
        assert_same_rows(table.read(), [("a", 1, 11), ("a", 2, 20), (None, None, 41)])
    assert_same_rows(snapshot_df, STORED_ROWS)
    assert original_files < set(tmp_path.rglob("*"))


def test_store_overwrites_entire_table(spark, table):
    table.replace(make_df(spark, SCHEMA, [("a", 3, 5), ("b/c", 1, 31)]))
    table.store(make_df(spark, SCHEMA, [("a", 9, 1)]))
    assert_same_rows(table.read(), [("a", 9, 1)])


def test_store_overwrites_or_clears_only_specified_partitions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).table(
        "sales", SCHEMA, ["source", "office"], ["source"]
    )
    table.store(make_df(spark, SCHEMA, [*STORED_ROWS, ("d", 1, 50)]))
    table.store(
        make_df(spark, SCHEMA, [("a", 9, 1)]), partitions=[("a",), ("b/c",), (None,)]
    )
    assert_same_rows(table.read(), [("a", 9, 1), ("d", 1, 50)])
    assert_same_rows(table.read([("d",)]), [("d", 1, 50)])


def test_read_scans_bounded_number_of_directories_after_many_writes(
    spark, table, monkeypatch
):
    monkeypatch.setattr("tierbook.sources.tables.MAX_WRITES", 2)
    for amount in range(6):
        table.replace(
            make_df(spark, SCHEMA, [("a", 1, amount)]),
            cleared=make_df(spark, SCHEMA, [("b/c", 1, 0)]),
        )
        scanned_dirs = {file.rpartition("/")[0] for file in table.read().inputFiles()}
        assert (
            max(
                Counter(path.partition("/source=")[2] for path in scanned_dirs).values()
            )
            <= 2
        )
    assert_same_rows(table.read(), [("a", 1, 5), ("a", 2, 20), (None, None, 40)])


@pytest.mark.parametrize(
    ("limit", "join"), [("10k", "BroadcastHashJoin"), ("300b", "ShuffledHashJoin")]
)
def test_read_uses_hash_join_after_small_update(spark, tmp_path, limit, join):
    table = Warehouse(spark, str(tmp_path)).table(
        "sales", SCHEMA, ["source", "office"], ["source"]
    )
    table.store(
        spark.range(50_000).selectExpr("'a' AS source", "id AS office", "1 AS amount")
    )
    table.replace(make_df(spark, SCHEMA, [("a", 7, 3)]))
    with changed_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": limit}):
        assert join in physical_plan(table.read())
        assert_same_rows(table.read().groupBy("amount").count(), [(1, 49_999), (3, 1)])


def test_failed_write_leaves_table_unchanged(spark, table):
    with pytest.raises(PySparkException):
        table.store(
            table.read().withColumn(
                "amount",
                F.when(F.col("office") == 2, F.raise_error("lost")).otherwise(0),
            )
        )
    table.replace(make_df(spark, SCHEMA, [("d", 1, 50)]))
    assert_same_rows(table.read(), [*STORED_ROWS, ("d", 1, 50)])


def test_csv_round_trip_preserves_special_characters(spark, tmp_path):
    # These edge-case strings are synthetic.
    notes = [
        '"',
        '""',
        "\\",
        '\\"',
        "a\\",
        ",",
        " x ",
        "\t",
        "a\nb",
        "a\r\nb",
        "\r",
        "\n",
    ]
    notes += ["#1", "null", "Zoë", "x" * 99_999]
    rows = [("a", line, note) for line, note in enumerate([*notes, "", None])]
    df = make_df(spark, "source string, line int, note string", rows)
    schema = write_csv(df, str(tmp_path / "export"), "source", ["line"])
    reloaded_df = read_csv(spark, str(tmp_path / "export"), schema)
    assert [row.note for row in reloaded_df.orderBy("line").collect()] == [
        *notes,
        None,
        None,
    ]
    with pytest.raises(AnalysisException):
        write_csv(df, str(tmp_path / "export"), "source", ["line"])


def test_csv_file_name_order_matches_row_order(spark, tmp_path):
    df = spark.range(600).selectExpr(
        "string(id % 2) AS source", "(id * 7) % 600 AS line"
    )
    with changed_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_csv(df, str(tmp_path / "export"), "source", ["line"])
    file_lines = [
        file.read_text().splitlines()
        for file in sorted((tmp_path / "export/source=0").glob("*.csv"))
    ]
    assert len(file_lines) > 1 and {lines[0] for lines in file_lines} == {
        '"line","position"'
    }
    assert [line for lines in file_lines for line in lines[1:]] == [
        f'"{2 * n}","{n + 1}"' for n in range(300)
    ]
