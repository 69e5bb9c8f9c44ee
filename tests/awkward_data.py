"""Generate random input tables from small pools of edge-case values. All names and malformed cells are synthetic."""

import datetime
import random
from decimal import Decimal

from tests.helpers import parse_date, parse_utc_timestamp, make_upload
from tierbook.functions.periods import MONTH_COLUMNS, MONTH_NAMES
from tierbook.portfolio import objectives, rates, services, territories
from tierbook.statements.formats import FORMATS

NBSP = "\N{NO-BREAK SPACE}"

SHEET_LAYOUTS = [fmt.layout for fmt in FORMATS.values()]
SHEET_LAYOUTS += [
    territories.SHEET,
    rates.SHEET,
    objectives.SHEET_LAYOUT,
    services.SHEET,
]

# Each pair holds the clean values, followed by the dirty ones (blank, misspelled or invalid).
REP_POOLS = ["Ann Lee", "Björn Ek", "Cy"], [
    "ANN LEE",
    " Ann  Lee",
    "Bjorn Ek",
    "Anne Le",
    "C",
    "Nobody Known",
    "",
    None,
]
PRODUCT_LINE_POOLS = ["Storage", "Décor", "Lighting"], ["storage", "DÉCOR", "Lighting "]
CUSTOMER_POOLS = ["Clinic", "42", "Lab, Inc."], [
    "0042",
    "42.0",
    "clinic",
    f"{NBSP}Clinic\t",
    "000",
    "Total Care",
    "",
    None,
]
SERVICE_POOLS = ["Rent", "Fix"], ["rent", "Blank", "Unmapped", None]
AMOUNT_POOLS = ["100", "$1,250.50", "12.345", "-40", "0.005", "+7"], [
    *[
        "0",
        "-0.004",
        "(12.00)",
        "n/a",
        "nan",
        "1e3",
        ".5",
        "5.",
        "$ 5",
        "-$3",
        "٣",
        "99999999999999",
        "",
        None,
    ]
]
RATE_POOLS = ["5%", "0.05", "7.5%"], [
    "7,5%",
    "1",
    "0.99995",
    "12.34565",
    "-5",
    "-5%",
    "5 %",
    "1000",
    "101",
    "x",
    None,
]
DATE_POOLS = ["1/5/2025", "02/28/2025", "12/31/2024"], [
    *[
        "2025-01-05",
        "2025-03-01 23:59:59",
        "3-1-2025",
        "2/30/2025",
        "2025-1-5",
        "1/5/25",
        "1/5-2025",
        "TBD",
        " ",
        None,
    ]
]
ISO_DATE_POOLS = ["2024-01-01", "2025-02-30", "2025-06-30"], [
    "1/1/2024",
    "2025-01-01 00:00:00",
    "",
    None,
]
TEXT_POOLS = ["A-1", "1234.0", "007"], [
    "1,234.00",
    "12E5",
    "0.0",
    'say "hi",\r\nback\\slash ',
    "SubTOTAL",
    "Shipping",
    None,
]

_POOLS_BY_HEADER_WORD = [
    (("Valid",), ISO_DATE_POOLS),
    (("Date Paid",), (["1-5-2025", "02-28-2025"], DATE_POOLS[0] + DATE_POOLS[1])),
    (("Date",), DATE_POOLS),
    (
        ("tier 1 rate", "tier 2 rate"),
        (["0.3", "0.4500005", "100", "0"], RATE_POOLS[0] + RATE_POOLS[1]),
    ),
    (("%", "Rate", "Percentage"), RATE_POOLS),
    (("Sales Rep",), REP_POOLS),
    (("Transaction Type",), (["Payment", "Invoice"], ["payment", "Credit", None])),
    (("Service Lines",), SERVICE_POOLS),
    (("Product line", "Product Lines"), PRODUCT_LINE_POOLS),
    (("Company name",), (["Acme"], ["Internal Transfers", None])),
    (
        ("Name", "Customer", "Company", "Source ID", "Row Labels", "field value"),
        CUSTOMER_POOLS,
    ),
    (
        (
            "Am",
            "Total",
            "rice",
            "Q",
            "Comm",
            "Extension",
            "Formula",
            "Days",
            "Net",
            *MONTH_NAMES,
        ),
        AMOUNT_POOLS,
    ),
]


class _RandomDataGenerator(random.Random):
    def value(self, pools, dirty_rate=0.3):
        return self.choice(pools[self.random() < dirty_rate])

    def money(self):
        text = self.choice(
            ["100", "100", "-100", "250.50", "0.05", "0", "-30.25", "1234.56", None]
        )
        return text and Decimal(text)

    def date(self):
        start = parse_date(
            self.choice(
                ["2023-11-30", "2024-12-30", "2025-01-04", "2025-02-27", "2025-12-29"]
            )
        )
        return (
            None
            if self.random() < 0.1
            else start + datetime.timedelta(self.randrange(4))
        )

    def cell(self, layout, header, dirty_rate):
        if (layout.name, header) == ("project", "Name"):
            return self.value(REP_POOLS, dirty_rate)
        matching_pools = (
            pools
            for keywords, pools in _POOLS_BY_HEADER_WORD
            if any(keyword in header for keyword in keywords)
        )
        return self.value(next(matching_pools, TEXT_POOLS), dirty_rate)


def _generate_paged_rows(rng, dirty_rate):
    layout = FORMATS["paged"].layout
    banners = ["Vendor", "2/1/2025 to 2/28/2025", "2/30/2025", "1/5/2025", " "]
    rows = []
    for _ in range(12):
        rows += rng.choice(
            [
                [
                    [rng.choice(["", None]), None, rng.choice(banners), "x"]
                    for _ in range(rng.randint(1, 5))
                ],
                [
                    [
                        rng.choice(
                            [
                                "Name",
                                "Total 42",
                                "total",
                                "42.00",
                                "Named Clinic",
                                "é",
                                "",
                            ]
                        )
                    ]
                ],
                [
                    [rng.cell(layout, header, dirty_rate) for header in layout.columns],
                    ["MN 55101"],
                ],
                [[rng.cell(layout, header, dirty_rate) for header in layout.columns]],
            ]
        )
    return rows


def _generate_sheet_rows(rng, layout, dirty_rate):
    if layout.header_row is None:
        return _generate_paged_rows(rng, dirty_rate)
    headers = list(layout.columns)
    if rng.random() < dirty_rate:
        rng.shuffle(headers)
        headers = rng.choice(
            [headers[1:], [*headers, "Notes"], [*headers, headers[0]], headers]
        )
    padding = [None] if layout.name in ("payment", "direct") else []
    rows = [["Banner"]] * layout.header_row + [
        padding + [rng.choice([name, f" {name}{NBSP}"]) for name in headers]
    ]
    for _ in range(rng.randint(5, 25) if dirty_rate else rng.randint(0, 3)):
        cells = padding + [rng.cell(layout, header, dirty_rate) for header in headers]
        client_row = [rng.value(CUSTOMER_POOLS, dirty_rate)]
        if layout.name == "payment" and not dirty_rate:
            rows += [
                client_row,
                *[
                    [*cells[:2], transaction_type, *cells[3:]]
                    for transaction_type in ("Payment", "Invoice")
                ],
            ]
        else:
            dirty_rows = [
                [],
                [None, " "],
                client_row,
                cells[:4],
                [None] * 30 + ["note"],
                rows[-1],
                ["Total", *cells[1:]],
            ]
            rows.append(rng.value(([cells], dirty_rows), dirty_rate))
    return rows


def _generate_upload_tables(rng):
    uploads = []
    rows = [(0, 0, ["Belongs to no upload"])]
    edits = []
    upload_specs = [
        (layout, dirty_rate)
        for layout in SHEET_LAYOUTS
        for dirty_rate in (0, 0, 0, 0, 0.03, 0.2, 0.4, 0.6)
    ]
    for upload_id, (layout, dirty_rate) in enumerate(upload_specs, start=1):
        overrides = {
            "office_id": rng.randint(1, 2),
            "confirmed": rng.random() < 0.8,
            "period_year": rng.value(([2025], [2024, None]), 0.15),
            "rev_year": rng.value(([2025], [None]), 0.2),
            "rev_month": "January",
            "uploaded_at": parse_utc_timestamp(
                rng.choice(["2026-04-30 23:59:59", "2026-05-01", "2026-06-01"])
            ),
        }
        uploads.append(
            make_upload(
                upload_id,
                layout.name,
                **overrides,
                **rng.value(([{}], [{"source": None}]), 0.08),
            )
        )
        sheet_rows = (
            _generate_sheet_rows(rng, layout, dirty_rate) if rng.random() < 0.97 else []
        )
        rows += [(upload_id, row_no, row) for row_no, row in enumerate(sheet_rows)]
        for row_no in range(len(sheet_rows) + 1):
            if (
                layout.name in ("paged", "pivot")
                and row_no < len(sheet_rows)
                and len(sheet_rows[row_no]) > 5
                and row_no
            ):
                edits.append(
                    {
                        "upload_id": upload_id,
                        "row_no": row_no,
                        "deleted": False,
                        "sales_rep": "Cy",
                    }
                )
            while rng.random() < (0.3 if dirty_rate else 0.05):
                values = {
                    "sales_rep": rng.value(REP_POOLS, dirty_rate),
                    "product_line": rng.value(PRODUCT_LINE_POOLS),
                    "customer_key": "42",
                }
                values |= {
                    "rev_date": rng.date(),
                    "sales_amount": rng.money(),
                    "revenue_amount": rng.money(),
                }
                edited_fields = {
                    name: value
                    for name, value in values.items()
                    if rng.random() >= dirty_rate
                }
                edits.append(
                    {
                        "upload_id": upload_id,
                        "row_no": row_no,
                        "deleted": rng.random() < 0.3,
                    }
                    | edited_fields
                )
    rng.shuffle(edits)
    for edit_id, edit in enumerate(edits):
        edit.update(
            edit_id=edit_id,
            edited_at=parse_utc_timestamp(rng.choice(["2026-07-01", "2026-07-02"])),
        )
    return {"uploads": uploads, "statement_rows": rows, "row_edits": edits + edits[::7]}


def _generate_master_line(rng, line_id):
    return {
        "line_id": line_id,
        "office_id": rng.randint(1, 2),
        "source": rng.choice(
            ["ledger", "ledger", "shipment", "grouped", "remittance", "report"]
        ),
        "comm_period": rng.choice(
            ["2024-03", "2024-12", "2025-01", "2025-02", "2025-03", "2025-12"]
        ),
        "rev_date": rng.date(),
        "sales_rep": rng.value(REP_POOLS),
        "product_line": rng.value(PRODUCT_LINE_POOLS),
        "customer_key": rng.value(CUSTOMER_POOLS),
        "customer": rng.value(CUSTOMER_POOLS),
        "state": rng.choice(["CA", "ca", "MN", "", None]),
        "contract": rng.choice(["GPO-A", "LIST", None]),
        "item_code": rng.choice(["A", "A", "A", None]),
        "description": rng.value(TEXT_POOLS, 0.8),
        "sales_amount": rng.money(),
        "stated_rate": rng.choice(
            [Decimal("1"), Decimal("0.9999"), Decimal("0.05"), None]
        ),
        "revenue_amount": rng.money(),
        "saved_at": parse_utc_timestamp("2026-01-01")
        + datetime.timedelta(minutes=40 * rng.randrange(6)),
    }


def _generate_territory(rng, territory_id):
    field_by_source = {
        "payment": "Client Name",
        "direct": "Customer Number",
        "tracing": "Source ID",
    }
    source = rng.value(
        (["grouped", "remittance", "shipment", *field_by_source], [None]), 0.05
    )
    value = rng.value(CUSTOMER_POOLS)
    if source == "remittance":
        value = f"{rng.choice(['A-1', '01234', '7'])}; {value}"
    field = rng.value(([field_by_source.get(source, "Name")], ["Other", None]), 0.1)
    validity_range = rng.value(
        ([(parse_date("2023-01-01"), None)], [(rng.date(), rng.date())]), 0.8
    )
    return (
        territory_id,
        rng.randint(1, 3),
        source,
        field,
        value,
        rng.value(REP_POOLS, 0.1),
        *validity_range,
    )


def generate_edge_case_tables(seed):
    rng = _RandomDataGenerator(seed)

    def generate_plan_key():
        return (
            rng.randint(1, 3),
            rng.choice([*PRODUCT_LINE_POOLS[0], *PRODUCT_LINE_POOLS[1], None]),
            rng.value(REP_POOLS),
            rng.randint(2024, 2025),
        )

    def generate_rate():
        return Decimal(rng.choice(["0.1", "0.25", "0.333333"]))

    lines = [_generate_master_line(rng, line_id) for line_id in range(700)]
    lines += [
        rng.choice(lines[:20]) | {"line_id": -copy_no, "comm_period": "2025-02"}
        for copy_no in range(1, 30)
    ]
    reps_with_rates = ["Ann Lee", "Björn Ek", "Cy", "Ann Lee", "ANN LEE", "Anna Lee"]
    permissions = ["admin", "user", "User", "auditor", None]
    emails = ["ann@example.com", " ANN@example.com", " ", None]
    service_mappings = [
        ("Rent", "Storage"),
        ("Fix", "Storage"),
        ("Fix", "Décor"),
        ("Blank", "Lighting"),
        ("Blank", " "),
    ]
    tables = _generate_upload_tables(rng) | {
        "master_lines": lines,
        "territories": [
            _generate_territory(rng, territory_id) for territory_id in range(400)
        ],
        "rep_rates": [
            (
                rate_id,
                rng.randint(1, 3),
                rep,
                rng.choice(["Inside", "", None]),
                generate_rate(),
                generate_rate(),
            )
            for rate_id, rep in enumerate(reps_with_rates)
        ],
        "tier_thresholds": [
            (threshold_id, *generate_plan_key(), rng.money())
            for threshold_id in range(70)
        ],
        "rep_objectives": [
            (*generate_plan_key(), rng.randint(1, 12), rng.money() or Decimal(3))
            for _ in range(500)
        ],
        "user_access": [
            (
                user_id,
                rng.value(REP_POOLS, 0.5),
                rng.choice([f"{user_id}@example.com", *emails]),
                rng.choice(permissions),
            )
            for user_id in range(25)
        ],
        "service_map": [
            (map_id, *entry)
            for map_id, entry in enumerate([*service_mappings, (None, "Storage")])
        ],
        "upload_status": [
            (name, *[rng.choice([True, False, None]) for _ in MONTH_COLUMNS])
            for name in ["Storage", "Storage", "décor", "Éclat", "", None, None]
        ],
    }
    for rows in tables.values():
        rng.shuffle(rows)
    return tables
