"""Test statement format loaders on small sheets with hand-calculated results."""

from decimal import Decimal

from tests.helpers import (
    assert_same_rows,
    parse_date,
    make_sheet_rows,
    make_upload,
    write_tables,
)
from tierbook.plans import loading
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.batch import StatementBatch, get_source_columns
from tierbook.statements.formats import FORMATS, ledger, payment, project, remittance


def test_payments_are_matched_to_client_and_invoice(spark, tmp_path):
    def make_transaction(transaction_type, date, **cells):
        return {"Transaction Type": transaction_type, "Date": date} | cells

    rows = make_sheet_rows(
        1,
        payment.LAYOUT,
        {"": "Clinic A"},
        make_transaction("Payment", "2025-02-10", Paid="100"),
        {},
        make_transaction("Invoice", "2025-01-05", Num="1,001", Invoiced="120"),
        make_transaction("Payment", "2025-02-11", Paid="5"),
        make_transaction("Payment", "2025-03-01", Paid="50"),
        make_transaction("Invoice", "2025-02-07", Num="1002.0", Invoiced="50"),
        {"": "Report footer"},
    )
    input_dir = write_tables(
        tmp_path, uploads=[make_upload(1, "payment")], statement_rows=rows
    )
    records_df = loading.load_payment(spark, input_dir)
    assert_same_rows(
        records_df.select(
            "client_name",
            "rev_date",
            "invoice_date",
            "num",
            "invoiced",
            "paid",
            "comm_amount",
        ),
        [
            (
                "Clinic A",
                parse_date("2025-02-10"),
                parse_date("2025-01-05"),
                "1001",
                120,
                100,
                7,
            ),
            ("Clinic A", parse_date("2025-02-11"), None, None, 0, 5, Decimal("0.35")),
            (
                "Clinic A",
                parse_date("2025-03-01"),
                parse_date("2025-02-07"),
                "1002",
                50,
                50,
                Decimal("3.5"),
            ),
        ],
    )


def test_paged_format_reads_address_across_page_break(spark, tmp_path):
    def make_page_header(date_range):
        return [
            ["", "Vendor"],
            ["", "Commissions"],
            ["", "", date_range],
            ["Name", "Invoice"],
            ["State Zip"],
        ]

    record = ["Clinic A", "9001", "K-1", "1,200.00", "0.15", "180.00"]
    cells = [
        *make_page_header("To date"),
        ["42.00"],
        record,
        *make_page_header("3/9/2025 to 3/31/2025"),
        ["MN 55101"],
        ["Total", *record[1:]],
    ]
    rows = [(1, row_no, row) for row_no, row in enumerate(cells)]
    input_dir = write_tables(
        tmp_path, uploads=[make_upload(1, "paged")], statement_rows=rows
    )
    expected = (
        "Clinic A",
        "9001",
        "K-1",
        1200,
        Decimal("0.15"),
        180,
        "42",
        "MN",
        "55101",
        None,
    )
    assert_same_rows(
        loading.load_paged(spark, input_dir),
        [(1, 6, "2025-03", parse_date("2025-03-01"), *expected)],
    )


def test_remittance_forward_fills_customer_but_not_doc_num_from_row_without_rate(
    spark, tmp_path
):
    rows = make_sheet_rows(
        1,
        remittance.LAYOUT,
        {
            "Doc Num": "D1",
            "Customer": "First",
            "Ship To Zip": "4100.0",
            "Comm Rate": "7,0%",
        },
        {"Doc Num": "D2", "Customer": "Second"},
        {"Comm Rate": "5"},
    )
    input_dir = write_tables(
        tmp_path, uploads=[make_upload(1, "remittance")], statement_rows=rows
    )
    records_df = loading.load_remittance(spark, input_dir).select(
        "doc_num", "territory_key", "comm_rate"
    )
    assert_same_rows(
        records_df,
        [
            ("D1", "4100; First", Decimal("0.07")),
            ("D1", "4100; Second", Decimal("0.05")),
        ],
    )


def test_ledger_margin_uses_full_price_precision(spark, tmp_path):
    margins = {
        ("10", "3.335"): Decimal("66.65"),
        ("1", "1.005"): Decimal("99.00"),
        ("1", "1.0050000000000001"): Decimal("98.99"),
        ("2", "n/a"): Decimal("100.00"),
        ("9999999999", "9999999999"): None,
    }
    sale = {"Date": "1/5/2025", "Amount line": "$100"}
    records = [
        sale | {"Quantity": quantity, "Purchase price": price}
        for quantity, price in margins
    ]
    input_dir = write_tables(
        tmp_path,
        uploads=[make_upload(1, "ledger")],
        statement_rows=make_sheet_rows(1, ledger.LAYOUT, *records),
    )
    ledger_df = loading.load_ledger(spark, input_dir).orderBy("row_no")
    assert [row.margin for row in ledger_df.collect()] == list(margins.values())


def test_rejected_uploads_are_recorded_with_reason(spark, tmp_path):
    valid_record = {"Name": "Ann  Lee", "Date": "1/5/2025"}
    rows = make_sheet_rows(1, project.LAYOUT, valid_record, {"Date": "Total"})
    rows += make_sheet_rows(
        2, project.LAYOUT, valid_record, valid_record | {"Date": "soon"}
    )
    rows.append(
        (3, 0, [header for header in project.LAYOUT.columns if header != "Total"])
    )
    input_dir = write_tables(
        tmp_path / "in",
        uploads=[make_upload(n, "project") for n in (1, 2, 3)],
        statement_rows=rows,
    )
    records_df = loading.load_project(spark, input_dir, str(tmp_path / "out"))
    assert_same_rows(records_df.select("upload_id", "sales_rep"), [(1, "Ann Lee")])
    rejected_df = Warehouse(spark, str(tmp_path / "out")).read(
        "refused_project_uploads"
    )
    assert_same_rows(
        rejected_df, [(2, "bad_date", 2, "soon"), (3, "missing_columns", 0, "Total")]
    )


def test_master_source_column_types_match_loaded_schema(spark, tmp_path):
    batch = StatementBatch(Inputs(spark, write_tables(tmp_path)))
    for layout, statement_format in FORMATS.items():
        assert get_source_columns(statement_format).items() <= set(
            batch.records(layout).dtypes
        )
