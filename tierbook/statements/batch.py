"""Load a batch of uploaded statements, parsing each with the format for its layout."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.money import MONEY_TYPE, RATE_TYPE
from tierbook.operators.joins import lookup_join, union_all, filter_not_null
from tierbook.operators.staging import run_concurrently
from tierbook.portfolio.attribution import attribute_rep, map_product_line
from tierbook.sources.inputs import Inputs
from tierbook.statements.formats import FORMATS
from tierbook.statements.formats.spec import StatementFormat
from tierbook.statements.sheets import UPLOAD_CONTEXT_COLUMNS, Sheets

LINE_KEY = ("upload_id", "row_no")

# Inputs to the commission calculation. These columns can be corrected manually.
LINE_VALUE_COLUMNS = (
    "rev_date",
    "sales_rep",
    "product_line",
    "customer_key",
    "sales_amount",
    "revenue_amount",
)

LINE_COLUMNS = (*LINE_KEY, "office_id", "source", "comm_period", *LINE_VALUE_COLUMNS)

# Additional master table columns, populated when the line's format provides them.
DETAIL_COLUMN_TYPES = {
    **dict.fromkeys(
        "customer state zip invoice_no item_code description service_line contract".split(),
        "string",
    ),
    "quantity": MONEY_TYPE,
    "stated_rate": RATE_TYPE,
}


def _get_column_mapping(statement: StatementFormat) -> dict[str, str]:
    """Map each common schema column that the format populates to its source record column."""
    return {name: name for name in ("rev_date", "sales_rep", "product_line")} | dict(
        statement.line_columns
    )


def _get_correctable_columns(statement: StatementFormat) -> dict[str, str]:
    """Map each correctable record column to its name in the common schema."""
    return {_get_column_mapping(statement)[name]: name for name in LINE_VALUE_COLUMNS}


def get_source_columns(statement: StatementFormat) -> dict[str, str]:
    """Return the names and types of the record columns not used to calculate commission, such as addresses."""
    names = [
        name
        for name in statement.columns
        if name not in _get_correctable_columns(statement)
    ]
    return {name: statement.own_types.get(name, "string") for name in names}


def get_source_struct_name(statement: StatementFormat) -> str:
    """Return the name of the master table struct column that holds the fields from `get_source_columns`."""
    return f"{statement.source or statement.name}_fields"


SOURCE_STRUCT_TYPES = {
    get_source_struct_name(
        statement
    ): f"struct<{', '.join(map(' '.join, get_source_columns(statement).items()))}>"
    for statement in FORMATS.values()
}


def build_source_structs() -> dict[str, Column]:
    """Build a detailed line's `SOURCE_STRUCT_TYPES` columns from `own_values`, the string array used until saving."""
    cases: dict[str, list[str]] = {name: [] for name in SOURCE_STRUCT_TYPES}
    for layout, statement in FORMATS.items():
        values = ", ".join(
            f"own_values[{index}]"
            for index in range(len(get_source_columns(statement)))
        )
        cases[get_source_struct_name(statement)].append(
            f"WHEN layout = '{layout}' AND isnotnull(own_values) THEN struct({values})"
        )
    return {
        name: F.expr(f"CAST(CASE {' '.join(cases[name])} END AS {dtype})")
        for name, dtype in SOURCE_STRUCT_TYPES.items()
    }


def _cast_to_strings_sql(expressions: Sequence[str]) -> str:
    return ", ".join(f"string({expression})" for expression in expressions)


def _to_common_schema(
    statement: StatementFormat, records: DataFrame, detailed: bool
) -> DataFrame:
    mapping = _get_column_mapping(statement)
    columns = [
        *LINE_KEY,
        *UPLOAD_CONTEXT_COLUMNS,
        *[f"{mapping[name]} AS {name}" for name in LINE_VALUE_COLUMNS],
    ]
    if detailed:
        columns += [
            f"try_cast({mapping.get(name, 'NULL')} AS {dtype}) AS {name}"
            for name, dtype in DETAIL_COLUMN_TYPES.items()
        ]
        columns.append(
            f"array({_cast_to_strings_sql(list(get_source_columns(statement)))}) AS own_values"
        )
    return records.selectExpr(*columns)


def _build_hash_expr(
    case_column: str, hash_inputs: Mapping[str, Sequence[str]]
) -> Column:
    cases = " ".join(
        f"WHEN '{value}' THEN concat_ws('', {_cast_to_strings_sql(exprs)})"
        for value, exprs in hash_inputs.items()
    )
    return F.expr(f"sha2(CASE {case_column} {cases} END, 256)")


def row_hash() -> Column:
    """Return the SHA-256 hash of a detailed line, computed over its format's `hashed` columns.

    Correctable columns use the line's current values; the others are read from `own_values`.
    Duplicate lines have the same hash and all of them count: the hash is never used to deduplicate.
    """

    def get_hash_inputs(statement: StatementFormat) -> list[str]:
        source_exprs = {
            name: f"own_values[{index}]"
            for index, name in enumerate(get_source_columns(statement))
        }
        return [
            (source_exprs | _get_correctable_columns(statement)).get(name, name)
            for name in statement.hashed
        ]

    return _build_hash_expr(
        "layout",
        {name: get_hash_inputs(statement) for name, statement in FORMATS.items()},
    )


def stored_row_hash() -> Column:
    """Hash a line whose statement is no longer available, using only the hash inputs stored in the master table."""

    def get_hash_inputs(statement: StatementFormat) -> list[str]:
        stored_columns = {
            source: name for name, source in _get_column_mapping(statement).items()
        } | _get_correctable_columns(statement)
        return [
            stored_columns.get(name, name)
            for name in statement.hashed
            if name in stored_columns or name in UPLOAD_CONTEXT_COLUMNS
        ]

    return _build_hash_expr(
        "source",
        {fmt.source or name: get_hash_inputs(fmt) for name, fmt in FORMATS.items()},
    )


class StatementBatch:
    """The statement uploads in `inputs` that use one of the given `layouts`."""

    def __init__(self, inputs: Inputs, layouts: Sequence[str] = tuple(FORMATS)):
        self._inputs = inputs
        self._formats = [FORMATS[name] for name in layouts]
        first, *others = self._formats
        read_once = not (others or first.ordered or first.bad_date)
        self.sheets = Sheets(
            inputs,
            *[statement.layout for statement in self._formats],
            read_once=read_once,
        )

    def records(self, layout: str) -> DataFrame:
        """Return the cleaned records of one layout in its format-specific schema."""
        statement = FORMATS[layout]
        return self._load(statement).select(
            *LINE_KEY, "comm_period", *statement.columns
        )

    def lines(self, *, detailed: bool = False) -> DataFrame:
        """Return the records of all layouts with `LINE_COLUMNS` and `UPLOAD_CONTEXT_COLUMNS`.

        If `detailed` is set, also include the remaining master table columns and the inputs to `row_hash`.
        """
        return self.gather(partial(_to_common_schema, detailed=detailed))

    def gather(
        self, transform: Callable[[StatementFormat, DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply `transform` to each layout's records and union the results. Evaluate the result only once.

        Layouts without a complete upload are excluded from the query plan to keep small batches fast.
        """

        def load_and_transform(statement: StatementFormat) -> DataFrame:
            return transform(statement, self._load(statement))

        uploaded_layouts = {
            row.layout
            for row in self.sheets.complete_uploads.select("layout")
            .distinct()
            .collect()
        }
        formats = [
            fmt for fmt in self._formats if fmt.name in uploaded_layouts
        ] or self._formats[:1]
        return union_all(
            run_concurrently(
                self._inputs.spark,
                *[partial(load_and_transform, fmt) for fmt in formats],
            )
        )

    def refusals(self) -> DataFrame:
        """Return the errors that reject an entire upload, as `(upload_id, reason, row_no, detail)`."""
        missing_headers = self.sheets.missing_headers().selectExpr(
            "upload_id",
            "'missing_columns' AS reason",
            "header_row AS row_no",
            "column_name AS detail",
        )
        return union_all(
            [
                missing_headers,
                *[self._bad_dates(fmt) for fmt in self._formats if fmt.bad_date],
            ]
        )

    def _bad_dates(self, statement: StatementFormat) -> DataFrame:
        dates = self.sheets.data_rows(statement.layout).select(
            "upload_id",
            F.lit("bad_date").alias("reason"),
            "row_no",
            statement.bad_date().alias("detail"),
        )
        return filter_not_null(dates, "detail")

    def _load(self, statement: StatementFormat) -> DataFrame:
        rows = self.sheets.data_rows(statement.layout)
        if statement.bad_date:
            rejected_uploads = self._bad_dates(statement).select("upload_id").distinct()
            rows = lookup_join(rows, rejected_uploads, "upload_id", "left_anti")
        order_args = [self.sheets.order(statement.layout)] if statement.ordered else []
        records = statement.clean(rows, *order_args)
        if statement.territory:
            records = attribute_rep(
                records, self._inputs["territories"], statement.territory
            )
        if statement.product_line is None:
            return map_product_line(records, self._inputs["service_map"])
        return records.withColumn("product_line", F.lit(statement.product_line))
