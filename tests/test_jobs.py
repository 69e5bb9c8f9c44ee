"""Test statement ingestion: overwrites, reruns, failure recovery and late-arriving uploads."""

import hashlib
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_matches_sql,
    assert_same_rows,
    parse_date,
    make_df,
    parse_utc_timestamp,
    physical_plan,
    make_sheet_rows,
    make_upload,
    write_tables,
)
from tierbook.jobs.current import CurrentInputs
from tierbook.jobs.ingest import IngestJob
from tierbook.plans import payouts, saving, upkeep
from tierbook.reports.history import get_source_history
from tierbook.session import changed_settings
from tierbook.sources.inputs import Inputs
from tierbook.sources.tables import Table
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.formats import direct, ledger
from tierbook.streaming.uploads import StatementIngestJob


def make_ledger_line(date, service, rep="Ann"):
    cells = {"Date": date, "Service Lines": service, "Sales Rep Name": rep}
    return cells | {"Customer": "Clinic", "Quantity": "1", "Amount line": "100"}


@pytest.fixture(scope="module")
def inputs(spark, tmp_path_factory):
    """Build inputs with stored January to March ledger lines for product lines X, Y and Z, plus one shipment line.

    Upload 1 contains (January, X) and (February, Y), upload 2 repeats (February, Y), upload 3 has an unknown rep,
    and upload 4 has an undated line.
    """
    common_fields = {
        "office_id": 1,
        "comm_period": "2025-03",
        "sales_rep": "Ann",
        "revenue_amount": Decimal(10),
    }
    stored_lines = [
        common_fields
        | {"line_id": month * 10 + index, "source": "ledger", "product_line": name}
        | {"rev_date": parse_date(f"2025-0{month}-01")}
        for month in (1, 2, 3)
        for index, name in enumerate("XYZ", start=1)
    ]
    rows = [
        *make_sheet_rows(
            1,
            ledger.LAYOUT,
            make_ledger_line("1/9/2025", "x"),
            make_ledger_line("2/9/2025", "y"),
        ),
        *make_sheet_rows(2, ledger.LAYOUT, make_ledger_line("2/10/2025", "y")),
        *make_sheet_rows(3, ledger.LAYOUT, make_ledger_line("3/9/2025", "z", rep="Bo")),
        *make_sheet_rows(4, direct.LAYOUT, {"Customer Number": "0042"}),
    ]
    input_dir = write_tables(
        tmp_path_factory.mktemp("inputs"),
        master_lines=[
            *stored_lines,
            common_fields
            | {"line_id": 99, "source": "shipment", "product_line": "Lighting"},
        ],
        uploads=[
            make_upload(1, "ledger"),
            make_upload(2, "ledger"),
            make_upload(3, "ledger"),
            make_upload(4, "direct"),
        ],
        statement_rows=rows,
        row_edits=[
            (
                1,
                2,
                5,
                False,
                None,
                None,
                "Lab",
                None,
                None,
                None,
                parse_utc_timestamp("2026-05-01"),
            )
        ],
        service_map=[(map_id, name.lower(), name) for map_id, name in enumerate("XYZ")],
        rep_rates=[(1, 1, "Ann", None, Decimal("0.1"), Decimal("0.2"))],
    )
    return Inputs(spark, input_dir)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


def assert_fully_saved(warehouse):
    """Assert that only Z remains of the stored January and February lines, and upload 2 overwrote (February, Y)."""
    expected = [(line_id, None, None) for line_id in (13, 23, 31, 32, 33, 99)]
    expected += [(None, 1, 5), (None, 2, 5), (None, 4, 3)]
    for table_name in ("master_lines", "facts"):
        lineage_df = warehouse.read(table_name).selectExpr(
            "nvl2(upload_id, NULL, line_id)", "upload_id", "row_no"
        )
        assert_same_rows(lineage_df, expected)
    log_df = (
        warehouse.read("save_log")
        .groupBy("upload_id")
        .sum("lines_removed", "lines_added")
    )
    assert_same_rows(log_df, [(None, 0, 10), (1, 4, 2), (2, 1, 1), (4, 0, 1)])


def test_ingest_writes_all_tables_and_is_idempotent(inputs, warehouse, tmp_path):
    IngestJob(inputs, warehouse).run()
    master_files = set((tmp_path / "master_lines").rglob("*"))
    IngestJob(inputs, warehouse).run()

    assert set((tmp_path / "master_lines").rglob("*")) == master_files
    assert_fully_saved(warehouse)
    assert_same_rows(
        warehouse.read("statement_quarantine"),
        [(3, "unknown_rep", "unknown_rep", None, "Bo")],
    )
    assert_same_rows(
        warehouse.read("threshold_notices").select("notice").distinct(), [("missing",)]
    )
    corrected_df = (
        warehouse.read("master_lines")
        .filter("upload_id = 2")
        .select("row_hash", "service_line")
    )
    assert_same_rows(
        corrected_df, [(hashlib.sha256(b"2025-02-10YyLabAnn").hexdigest(), "y")]
    )
    history_df = get_source_history(
        warehouse.read("master_lines"), "ledger", service_line=["x"], num=[]
    )
    assert_same_rows(history_df.select("upload_id", "quantity"), [(1, Decimal("1.00"))])


def run_with_write_failure(job, failing_table, monkeypatch):
    original_replace = Table.replace

    def failing_replace(table, *args, **kwargs):
        if table.path.endswith(failing_table):
            raise OSError("storage is gone")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="storage is gone"
    ):
        patch.setattr(Table, "replace", failing_replace)
        job.run()


@pytest.mark.parametrize("failing_table", ["master_lines", "upload_journal"])
def test_rerun_recovers_from_write_failure(
    inputs, warehouse, monkeypatch, failing_table
):
    run_with_write_failure(IngestJob(inputs, warehouse), failing_table, monkeypatch)
    IngestJob(inputs, warehouse).run()
    assert_fully_saved(warehouse)


def test_later_run_requires_confirmation_to_overwrite_and_does_not_reuse_ids(
    spark, inputs, warehouse, monkeypatch
):
    dates = {7: "6/1/2025", 8: "7/1/2025", 5: "6/2/2025", 9: "7/2/2025"}
    rows = [
        row
        for upload_id, date in dates.items()
        for row in make_sheet_rows(
            upload_id, ledger.LAYOUT, make_ledger_line(date, "x")
        )
    ]

    def make_job(*uploads):
        overrides = {
            "uploads": make_df(spark, "uploads", uploads),
            "statement_rows": make_df(spark, "statement_rows", rows),
        }
        return IngestJob(inputs.using(**overrides), warehouse)

    def get_line_ids_by_date():
        lines_df = CurrentInputs(inputs, warehouse)["master_lines"].filter(
            "month(rev_date) > 3"
        )
        return {str(row.rev_date): row.line_id for row in lines_df.collect()}

    new_month_uploads = [
        make_upload(7, "ledger", confirmed=False),
        make_upload(8, "ledger", confirmed=False),
    ]
    run_with_write_failure(make_job(*new_month_uploads), "upload_journal", monkeypatch)
    make_job(*new_month_uploads).save_statements()
    ids_before = get_line_ids_by_date()
    make_job(
        make_upload(5, "ledger", confirmed=False), make_upload(9, "ledger")
    ).save_statements()
    ids_after = get_line_ids_by_date()

    status_df = warehouse.read("upload_journal").select("upload_id", "status")
    assert_same_rows(
        status_df,
        [(7, "accepted"), (8, "accepted"), (5, "needs_confirmation"), (9, "accepted")],
    )
    assert sorted(ids_after) == ["2025-06-01", "2025-07-02"]
    assert (
        ids_after["2025-06-01"] == ids_before["2025-06-01"]
        and ids_after["2025-07-02"] not in ids_before.values()
    )


@pytest.mark.parametrize(
    "refresh", [saving.harmonise_facts, saving.refresh_source_facts]
)
def test_refresh_deletes_facts_for_source_with_no_lines(
    spark, inputs, warehouse, refresh
):
    saving.harmonise_facts(spark, inputs, warehouse.folder)
    inputs_without_ledger = inputs.using(
        master_lines=inputs["master_lines"].filter("source != 'ledger'")
    )
    assert_same_rows(
        refresh(spark, inputs_without_ledger, warehouse.folder).select("line_id"),
        [(99,)],
    )


def test_retried_upload_reprices_only_its_own_source(spark, inputs, warehouse):
    IngestJob(inputs, warehouse).run()
    rates_df = make_df(
        spark,
        "rep_rates",
        [(1, 1, rep, None, Decimal("0.5"), Decimal("0.6")) for rep in ("Ann", "Bo")],
    )
    IngestJob(inputs.using(rep_rates=rates_df), warehouse).run(retry_refused=True)

    assert warehouse.read("statement_quarantine").isEmpty()
    assert_same_rows(
        warehouse.read("upload_journal").select("run_no", "stage").distinct(),
        [(1, "priced")],
    )
    facts_df = warehouse.read("facts").filter(
        "line_id IN (13, 33, 99) OR upload_id = 3"
    )
    assert_same_rows(
        facts_df.selectExpr("coalesce(upload_id, line_id)", "tier1_amount"),
        [(13, 5), (99, 1), (3, 50)],
    )


def test_new_lines_are_filtered_by_superseded_slots_instead_of_full_log(
    spark, inputs, warehouse, monkeypatch
):
    job = IngestJob(inputs, warehouse)
    plans = []
    original_replace = Table.replace

    def replace_spy(table, df, cleared=None):
        if table.path == job.book.master.path:
            plans.append(physical_plan(df))
        original_replace(table, df, cleared)

    monkeypatch.setattr(Table, "replace", replace_spy)
    with changed_settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        job.run()
    [plan] = plans
    assert "lost-claims" in plan and "log-entries" not in plan
    assert_fully_saved(warehouse)


def test_late_upload_does_not_overwrite_newer_upload(inputs, warehouse):
    job = StatementIngestJob(inputs, warehouse)
    uploads_df = inputs["uploads"]
    IngestJob(inputs, warehouse).refresh_facts()
    job.save_batch(uploads_df.filter("upload_id > 1"), 0)
    for _ in range(2):
        job.save_batch(uploads_df.filter("upload_id = 1"), 1)
    assert_fully_saved(warehouse)


@pytest.mark.parametrize(
    "name",
    [
        "upload_territories",
        "upload_rates",
        "upload_service_map",
        "save_objective_grids",
    ],
)
def test_saving_reference_data_is_idempotent(spark, awkward_dir, tmp_path, name):
    save = getattr(upkeep, name)
    save(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(save(spark, awkward_dir, str(tmp_path)), awkward_dir, name)


def test_reports_can_run_on_saved_rates_and_thresholds(spark, awkward_dir, warehouse):
    current_inputs = CurrentInputs(Inputs(spark, awkward_dir), warehouse)
    upkeep.upload_rates(spark, awkward_dir, warehouse.folder)
    assert_same_rows(
        payouts.tiered_payout(spark, current_inputs)
        .groupBy("sales_rep", "comm_year")
        .sum("payout"),
        payouts.rate_change_impact(spark, awkward_dir).select(
            "sales_rep", "comm_year", "payout_after"
        ),
    )
    thresholds_df = upkeep.save_objective_grids(
        spark, awkward_dir, warehouse.folder
    ).filter("kind = 'threshold'")
    assert (
        current_inputs["tier_thresholds"].select("threshold_id").distinct().count()
        == thresholds_df.count()
    )


def test_service_map_is_unchanged_when_no_sheet_is_uploaded(spark, inputs, warehouse):
    assert upkeep.upload_service_map(spark, inputs, warehouse.folder).isEmpty()
    assert_same_rows(
        warehouse.read("service_map").drop("upload_id"), inputs["service_map"]
    )
