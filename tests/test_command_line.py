import pytest

from tests.helpers import assert_matches_sql
from tierbook.__main__ import main
from tierbook.plans.catalog import QUERIES


def test_list_prints_every_query_with_description(capsys):
    main(["list"])
    lines = capsys.readouterr().out.splitlines()
    assert [line.split()[0] for line in lines] == list(QUERIES)
    assert all(line.endswith(".") for line in lines)


def test_run_saves_result_and_writes_warehouse_tables(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "harmonise_facts",
            sample_dir,
            "--warehouse",
            str(tmp_path),
            "--save",
            str(tmp_path / "result"),
        ]
    )
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "result")), sample_dir, "harmonise_facts"
    )
    assert (tmp_path / "facts").is_dir()


def test_rejects_warehouse_option_for_read_only_query(sample_dir, tmp_path):
    with pytest.raises(SystemExit):
        main(["run", "sales_cube", sample_dir, "--warehouse", str(tmp_path)])


def test_missing_warehouse_raises_instead_of_falling_back_to_inputs(
    spark, sample_dir, tmp_path
):
    with pytest.raises(FileNotFoundError):
        main(
            [
                "run",
                "sales_cube",
                sample_dir,
                "--read-from",
                str(tmp_path / "elsewhere"),
            ]
        )


def test_run_passes_arguments_to_query(spark, sample_dir, tmp_path):
    main(
        [
            "run",
            "ytd_summary",
            sample_dir,
            "--year",
            "2024",
            "--product-line",
            "STORAGE",
            "--save",
            f"{tmp_path}/a",
        ]
    )
    slices_df = (
        spark.read.parquet(f"{tmp_path}/a").select("report_year", "line_key").distinct()
    )
    assert slices_df.collect() == [(2024, "storage")]
    main(
        [
            "run",
            "threshold_scenarios",
            sample_dir,
            "--set",
            "percents=[37]",
            "--save",
            f"{tmp_path}/b",
        ]
    )
    assert all(
        37 in tuple(row) for row in spark.read.parquet(f"{tmp_path}/b").collect()
    )
    with pytest.raises(SystemExit):
        main(["run", "sales_cube", sample_dir, "--user", "1"])
