"""Small test cases with hand-computed results, independent of the reference SQL. The malformed cells are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

import pytest

from tests.helpers import (
    assert_same_rows,
    parse_date,
    make_sheet_rows,
    make_upload,
    write_tables,
)
from tierbook.plans.catalog import QUERIES
from tierbook.portfolio import rates, territories
from tierbook.statements.formats import FORMATS


def make_statement_tables(layout, *records, upload_id=1, **upload_fields):
    layouts = {name: fmt.layout for name, fmt in FORMATS.items()} | {
        sheet.name: sheet for sheet in SETUP_SHEETS
    }
    rows = make_sheet_rows(upload_id, layouts[layout], *records)
    return {
        "uploads": [make_upload(upload_id, layout, **upload_fields)],
        "statement_rows": rows,
    }


def concat_tables(first, second):
    return {name: first[name] + second[name] for name in first}


def make_territories(source, field, value):
    return {
        "territories": [
            (n, 1, source, field, value, rep, None, None)
            for n, rep in enumerate(["Ann", "Bo"])
        ]
    }


def make_line(line_id, sales, period="2025-01", sold_on="2025-01-10", **overrides):
    """Build a stored ledger line for Ann, with revenue equal to 10% of sales."""
    keys = {
        "line_id": line_id,
        "office_id": 1,
        "source": "ledger",
        "sales_rep": "Ann",
        "product_line": "Storage",
    }
    sale = {
        "comm_period": period,
        "rev_date": parse_date(sold_on),
        "customer_key": "Clinic",
        "item_code": "K",
    }
    return (
        keys
        | sale
        | {"sales_amount": Decimal(sales), "revenue_amount": Decimal(sales) / 10}
        | overrides
    )


def make_shipment_record(amount, date="1/5/2025"):
    return {"Customer ID": "C1", "Invoice Date": date, "Line Amount": amount}


SETUP_SHEETS = (rates.SHEET, territories.SHEET)

GROUPED_STATEMENT = make_statement_tables(
    "grouped",
    {
        "Cust. ID": "C1",
        "Name": " Clinic ",
        "Invoice": "77.0",
        "Rep %": "7,5%",
        "Invoice Total": "$1,000.005",
    },
    {
        "SKU": "B",
        "ClosedDate": "2/30/2025",
        "Invoice Total": "(12.00)",
        "Total Rep Due": "5",
    },
    {
        "Cust. ID": "C1 TOTAL",
        "Name": "Sum",
        "Invoice Total": "1000.01",
        "Total Rep Due": "5.00",
    },
    {},
    {"ClosedDate": "3-4-2025", "Invoice Total": "10"},
    {"": "Grand total", "Invoice Total": "1010.00", "Total Rep Due": "5"},
)
PIVOT_KEYS = {"St": "MN", "ZIP Code": "05510.0", "Invoice #": "9", "Item": "K"}
PIVOT_STATEMENT = make_statement_tables(
    "pivot",
    PIVOT_KEYS
    | {
        "Row Labels": "Clinic",
        "CommRate": "0.075",
        "Sum of Net Sales Amount": "0",
        "Sum of Comm $": "1",
    },
    PIVOT_KEYS
    | {"CommRate": "15%", "Sum of Net Sales Amount": "2", "Sum of Comm $": "1"},
    {"Row Labels": "Clinic Total", "Sum of Comm $": "2"},
    rev_year=2024,
    rev_month="May",
)

# Ann earns 6, 4 and 1 at tier 1, plus a tier 2 differential of twice that, and reaches her threshold in February.
COMMISSION_PLAN_TABLES = {
    "master_lines": [
        make_line(1, 600),
        make_line(2, 400, "2025-02", product_line="storage"),
        make_line(3, 100, "2025-03"),
    ],
    "rep_rates": [(1, 1, "Ann", None, Decimal("0.1"), Decimal("0.3"))],
    "tier_thresholds": [(1, 1, "Storage", "Ann", 2025, Decimal(1000))],
}
TERRITORY = {
    "Source": "direct",
    "Customer field": "Customer Number",
    "Data field value": "1",
    "Sales Rep name": "Ann",
}

# Maps each query name to (input tables, result columns to compare, expected rows).
EXAMPLES = {
    "load_grouped": (
        GROUPED_STATEMENT | make_territories("grouped", "Name", "Clinic "),
        "row_no cust_id invoice sales_rep rev_date rep_rate invoice_total",
        [
            (4, "C1", "77", "Ann", None, Decimal("7.5"), Decimal("1000.01")),
            (5, "C1", "77", "Ann", None, None, None),
            (8, "C1", "77", "Ann", parse_date("2025-03-04"), None, 10),
        ],
    ),
    "reconcile_statement_totals": (
        GROUPED_STATEMENT,
        "level line_count line_sales agrees",
        [
            ("customer", 2, Decimal("1000.01"), True),
            ("grand", 3, Decimal("1010.01"), False),
        ],
    ),
    "load_pivot": (
        PIVOT_STATEMENT,
        "client_name zip comm_rate rev_date rep_code",
        [
            ("Clinic", "05510", Decimal("0.08"), parse_date("2024-05-01"), "AGENCY"),
            (None, "05510", None, parse_date("2024-05-01"), "AGENCY"),
        ],
    ),
    "blank_cells": (
        PIVOT_STATEMENT,
        "row_no blank_columns",
        [(1, ["sales_rep"]), (2, ["client_name", "comm_rate", "sales_rep"])],
    ),
    "load_shipment": (
        make_statement_tables(
            "shipment",
            make_shipment_record("5") | {"Sales Rep Name": "Cy", "Commission %": "12%"},
            {"Line Amount": "5"},
        )
        | make_territories("shipment", None, "C1"),
        "sales_rep ship_qty unit_price commission_rate",
        [("Ann", 0, None, 12)],
    ),
    "load_direct": (
        make_statement_tables(
            "direct",
            {
                "Customer Number": "0042",
                "Commission Percentage": "0,5%",
                "Extension": "n/a",
            },
            {"Customer Number": "42", "Commission Percentage": "1"},
            {"Commission Percentage": "0.12345"},
            {},
        )
        | make_territories("direct", "Customer Number", "0042"),
        "sales_rep commission_rate extension",
        [
            ("Ann", Decimal("0.005"), 0),
            (None, Decimal("0.01"), 0),
            (None, Decimal("0.1235"), 0),
            (None, 0, 0),
        ],
    ),
    "load_tracing": (
        make_statement_tables(
            "tracing",
            {"Source ID": "42.0", "Sales Total": "200", "Commission": "25"},
            {},
            {"Commission": "1"},
        )
        | make_territories("tracing", "Source ID", "0042"),
        "source_id sales_rep comm_rate",
        [("42", "Ann", Decimal("0.13")), (None, None, 0)],
    ),
    "missing_columns": (
        {
            "uploads": [make_upload(1, "payment")],
            "statement_rows": [(1, 4, [" Date", "paid", "Num", "Transaction Type"])],
        },
        "column_name fits_layout",
        [("Memo/Description", None), ("Invoiced", None), ("Paid", None)],
    ),
    "overwrite_preview": (
        make_statement_tables(
            "shipment",
            make_shipment_record("5"),
            make_shipment_record("5"),
            make_shipment_record("7", "2/5/2025"),
        )
        | {
            "master_lines": [
                make_line(1, 30, source="shipment"),
                make_line(2, 40),
                make_line(3, 50, source="shipment", office_id=2),
            ]
        },
        "rev_period stored_lines stored_sales new_lines new_sales",
        [("2025-01", 1, 30, 2, 10)],
    ),
    "reupload_changes": (
        concat_tables(
            make_statement_tables(
                "shipment",
                make_shipment_record("5"),
                make_shipment_record("5"),
                make_shipment_record("7"),
            ),
            make_statement_tables(
                "shipment",
                make_shipment_record("$7.00", "2025-01-05"),
                make_shipment_record("5"),
                make_shipment_record("9"),
                upload_id=2,
            ),
        ),
        "upload_id previous_id sales_amount lines_before lines_after",
        [(2, 1, 5, 2, 1), (2, 1, 9, 0, 1)],
    ),
    "match_returns": (
        concat_tables(
            {
                "master_lines": [
                    make_line(1, 50, "2024-12", "2024-12-31"),
                    make_line(2, 80),
                ]
            },
            {"master_lines": [make_line(3, -50), make_line(4, -5, sales_rep="Bo")]},
        ),
        "line_id sale_line_id days_between same_rep same_year",
        [(3, 1, 10, True, False), (4, 2, 0, False, True)],
    ),
    "repeated_lines": (
        {
            "master_lines": [
                make_line(1, 50, "2025-02"),
                make_line(2, 50),
                make_line(3, 50),
                make_line(4, 60),
            ]
        },
        "line_id first_line_id copies later_period",
        [(1, 2, 3, True), (3, 2, 3, False)],
    ),
    "provisional_tier2": (
        {
            "master_lines": [
                make_line(1, 100),
                make_line(2, 400, "2025-03"),
                make_line(3, 90, sold_on="2025-02-01", source="direct"),
            ],
            "tier_thresholds": [(1, 1, "Storage", "Ann", 2025, Decimal(90))],
        },
        "line_id prior_revenue qualifies provisional_period",
        [(1, 50, False, "2025-03"), (2, 50, True, "2025-03")],
    ),
    "payout_by_stamp": (
        COMMISSION_PLAN_TABLES,
        "stamp_payout payout shortfall",
        [(19, 33, 14)],
    ),
    "rep_commission_reports": (
        COMMISSION_PLAN_TABLES,
        "position product_line threshold january february march april total",
        [
            (1, "Storage", 1000, 6, 24, 3, 0, 33),
            (2, "Sub-total", 1000, 6, 24, 3, 0, 33),
        ],
    ),
    "objective_grid": (
        COMMISSION_PLAN_TABLES
        | {
            "rep_objectives": [
                (1, "Storage", rep, 2025, 1, Decimal(5)) for rep in ("Ann", "Ann", None)
            ]
        },
        "position sales_rep threshold january february annual_objective",
        [
            (1, "Ann", 1000, 10, None, 10),
            (2, None, None, 5, None, 5),
            (3, "Sub-Total", None, 15, 0, 15),
        ],
    ),
    "validate_territories": (
        COMMISSION_PLAN_TABLES
        | make_statement_tables(
            "territory_sheet",
            TERRITORY | {"Valid from": "2026-02-30"},
            {},
            TERRITORY | {"Sales Rep name": "ann"},
        ),
        "sheet_row column_name rule",
        [
            (4, "Valid from", "blank"),
            (4, "Valid from", "bad_date"),
            (4, "Sales Rep name", "unknown_rep"),
        ],
    ),
    "validate_rates": (
        make_statement_tables(
            "rate_sheet",
            {
                "Sales Rep Name": "Ann",
                "Commission tier 1 rate": "0",
                "Commission tier 2 rate": "100",
            },
            {"Sales Rep Name": " Ann", "Commission tier 1 rate": "30%"},
        ),
        "sheet_row rule",
        [(3, "repeated"), (3, "bad_rate"), (3, "blank")],
    ),
    "audit_upload_status": (
        {
            "master_lines": [
                make_line(1, 5),
                make_line(2, 5, sold_on="2025-03-01"),
                make_line(3, 5, sold_on="2024-02-01"),
            ],
            "upload_status": [
                {"product_line": "STORAGE", "january": True, "february": True}
            ],
        },
        "month_no ticked line_count",
        [(2, True, 0), (3, False, 1)],
    ),
    "audit_user_access": (
        COMMISSION_PLAN_TABLES
        | {
            "user_access": [
                (1, "Ann", "A@x.test", "user"),
                (2, "Bo", "a@x.test", "User"),
                (3, None, "", "x"),
            ]
        },
        "user_id problem",
        [
            (1, "shared_email"),
            (2, "shared_email"),
            (2, "unknown_rep"),
            (3, "no_email"),
            (3, "unknown_permission"),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected examples concurrently, since each small job leaves most cores idle."""
    base_dir = tmp_path_factory.mktemp("examples")

    def run_example(name):
        tables, columns, _ = EXAMPLES[name]
        return (
            QUERIES[name](spark, write_tables(base_dir / name, **tables))
            .select(*columns.split())
            .collect()
        )

    selected_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_example, name) for name in selected_names}


@pytest.mark.parametrize("name", EXAMPLES)
def test_query_returns_expected_rows(results, name):
    assert_same_rows(results[name].result(), EXAMPLES[name][2])
