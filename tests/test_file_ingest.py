"""End-to-end tests from xlsx and PDF ingestion to payouts. All files, including the malformed ones, are synthetic."""

import csv
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    parse_date,
    make_sheet_rows,
    make_upload,
    write_tables,
)
from tests.test_files import make_pdf, make_pdf_content_stream, make_workbook
from tierbook.jobs.files import (
    FileIngestJob,
    read_files_from_folder,
    read_files_from_tables,
)
from tierbook.plans.saving import pay_statement_files
from tierbook.sources.inputs import UPLOAD_METADATA_SCHEMA, Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.formats import ledger


def make_ledger_workbook(*sales, rep="Ann"):
    """Build a ledger export with one line per `(month, amount)`. With no purchase cost, margin equals the amount."""
    common_fields = {
        "Service Lines": "x",
        "Sales Rep Name": rep,
        "Customer": "Clinic",
        "Quantity": "1",
    }
    records = [
        common_fields | {"Date": f"{month}/9/2025", "Amount line": str(amount)}
        for month, amount in sales
    ]
    rows_xml = ""
    for _, row_no, cells in make_sheet_rows(0, ledger.LAYOUT, *records):
        cells_xml = "".join(
            f'<c t="inlineStr"><is><t>{cell or ""}</t></is></c>' for cell in cells
        )
        rows_xml += f'<row r="{row_no + 1}">{cells_xml}</row>'
    return make_workbook(rows_xml)


REPORT_PAGE_CONTENT = make_pdf_content_stream(
    (20, 700, "Name    Invoice  Item    Net  Rate  Comm"),
    (20, 690, "State Zip"),
    (20, 680, "Clinic  9001     K-1   12.00  0.15  1.80"),
)

# (confirmed, content, expected outcome) for each file, in upload order. January already has a stored line.
# The remaining lines total 180 in sales against a threshold of 150, so all are paid at the tier 2 rate of 20%.
FILE_CASES = [
    (
        False,
        make_ledger_workbook((1, 10), (2, 10)),
        ("needs_confirmation", 2, 20, 0, 0, 0),
    ),
    (False, make_ledger_workbook((2, 20), (2, 20)), ("accepted", 2, 40, 0, 0, 0)),
    (
        False,
        make_ledger_workbook((2, 1), (3, 1)),
        ("needs_confirmation", 2, 2, 0, 0, 0),
    ),
    (False, make_ledger_workbook((3, 30)), ("accepted", 1, 30, 0, 1, 6)),
    (True, make_ledger_workbook((1, 100), (2, 50)), ("accepted", 2, 150, 3, 2, 30)),
    (True, make_ledger_workbook((3, 7), rep="Bo"), ("unknown_rep", 1, 7, 0, 0, 0)),
    (True, b"To follow.", ("no_rows", 0, 0, 0, 0, 0)),
    (True, make_pdf(REPORT_PAGE_CONTENT), ("blank_cells", 1, 12, 0, 0, 0)),
]
FILE_KINDS = ["xlsx"] * 7 + ["pdf"]
EXPECTED_OUTCOMES = [
    (FILE_KINDS[file_id], file_id, *outcome)
    for file_id, (_, _, outcome) in enumerate(FILE_CASES)
]


def make_upload_metadata(file_id):
    layout = "paged" if FILE_KINDS[file_id] == "pdf" else "ledger"
    return make_upload(
        file_id,
        layout,
        confirmed=FILE_CASES[file_id][0],
        file_name=f"March {file_id}.{FILE_KINDS[file_id]}",
    )


def write_manifest(inbox_dir, entries):
    with open(inbox_dir / "manifest.csv", "w", encoding="utf-8", newline="") as file:
        writer = csv.DictWriter(
            file,
            ["file_id", *UPLOAD_METADATA_SCHEMA.split()[::2]],
            extrasaction="ignore",
        )
        writer.writeheader()
        writer.writerows(entries)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = [
        make_upload_metadata(file_id)
        | {"workbook_id": file_id, "pdf_id": file_id, "content": case[1]}
        for file_id, case in enumerate(FILE_CASES)
    ]
    existing_line = {
        "line_id": 1,
        "office_id": 1,
        "source": "ledger",
        "comm_period": "2025-01",
        "product_line": "X",
    }
    return write_tables(
        tmp_path_factory.mktemp("inputs"),
        workbook_files=files[:-1],
        pdf_files=files[-1:],
        master_lines=[existing_line | {"rev_date": parse_date("2025-01-05")}],
        service_map=[(1, "x", "X")],
        rep_rates=[(1, 1, "Ann", None, Decimal("0.1"), Decimal("0.2"))],
        tier_thresholds=[(1, 1, "X", "Ann", 2025, Decimal(150))],
    )


def test_folder_ingestion_validates_files_in_order_and_saves_payouts(
    spark, folder, tmp_path
):
    inbox_dir = tmp_path / "inbox"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    inbox_dir.mkdir()
    entries = [
        make_upload_metadata(file_id) | {"file_id": file_id}
        for file_id in range(len(FILE_CASES))
    ]
    null_confirmed_entry = entries[0] | {"confirmed": None}
    write_manifest(inbox_dir, [null_confirmed_entry, *entries[1:]])
    for entry, (_, content, _) in zip(entries, FILE_CASES):
        (inbox_dir / entry["file_name"]).write_bytes(content)

    assert_same_rows(
        pay_statement_files(spark, folder, warehouse.folder, str(inbox_dir)),
        EXPECTED_OUTCOMES,
    )
    report_df = warehouse.read("commission_report")
    assert_same_rows(
        report_df.select("product_line", "total"), [("X", 36), ("Sub-total", 36)]
    )
    assert_same_rows(
        warehouse.read("quarantined_lines").select("sales_amount"),
        zip([10, 10, 1, 1, 7, 12]),
    )


@pytest.mark.parametrize(
    ("change", "fault"),
    [
        ({"file_id": 0}, "more than one entry for xlsx file 0"),
        (
            {"office_id": None, "uploaded_at": None},
            "no office_id, no uploaded_at for xlsx file 1",
        ),
    ],
)
def test_rejects_manifest_with_duplicate_or_incomplete_entry(
    spark, tmp_path, change, fault
):
    write_manifest(
        tmp_path,
        [
            make_upload_metadata(0) | {"file_id": 0},
            make_upload_metadata(1) | {"file_id": 1} | change,
        ],
    )
    with pytest.raises(ValueError, match=fault):
        read_files_from_folder(spark, str(tmp_path))


def test_incremental_ingestion_matches_single_run_and_is_idempotent(
    spark, folder, tmp_path
):
    inputs = Inputs(spark, folder)
    warehouse = Warehouse(spark, str(tmp_path))
    FileIngestJob(
        read_files_from_tables(inputs).filter("file_id < 2"), inputs, warehouse
    ).save_statements()
    for _ in range(2):
        assert_same_rows(
            pay_statement_files(spark, folder, warehouse.folder), EXPECTED_OUTCOMES
        )
