"""Browse and export stored sales lines."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.money import format_money
from tierbook.functions.periods import (
    month_index_to_period,
    period_to_month_index,
    period_year,
)
from tierbook.operators.joins import all_of, union_all
from tierbook.operators.ordered import number_rows
from tierbook.statements.batch import (
    DETAIL_COLUMN_TYPES,
    LINE_VALUE_COLUMNS,
    get_source_columns,
    get_source_struct_name,
)
from tierbook.statements.formats import FORMATS

# Maps source -> column -> allowed values.
Filters = Mapping[str, Mapping[str, Sequence[object]]]

# Maps each option list to its parent filter columns, followed by the column that supplies its values.
_REP_FILTER_COLUMNS = {
    "commission_rep": ["sales_rep"],
    "commission_year": ["sales_rep", "comm_year"],
    "commission_line": ["sales_rep", "comm_year", "product_line"],
    "performance_rep": ["rev_year", "sales_rep"],
    "performance_line": ["rev_year", "sales_rep", "line_key"],
    "history_rep": ["source", "sales_rep"],
}
_SOURCE_FILTER_COLUMNS = {
    "history_state": ["source", "state"],
    "history_contract": ["source", "contract"],
}
_OBJECTIVE_FILTER_COLUMNS = {"objective_year": ["plan_year"]}


def filter_lines(lines: DataFrame, filters: Filters) -> DataFrame:
    """Keep lines that match all filters for their source. An empty list allows any value; other lists reject nulls."""
    predicates = [
        (F.col("source") != source) | F.col(column).isin(list(allowed_values))
        for source, column_filters in filters.items()
        for column, allowed_values in column_filters.items()
        if allowed_values
    ]
    return lines.filter(all_of(predicates)) if predicates else lines


def get_sales_history(lines: DataFrame, filters: Filters) -> DataFrame:
    """Return the filtered lines with formatted sales and revenue amounts."""
    detail_columns = "sales_rep comm_period rev_date customer state contract invoice_no item_code description".split()
    formatted_amounts = format_money("sales_amount").alias("sales_text"), format_money(
        "revenue_amount"
    ).alias("revenue_text")
    return filter_lines(lines, filters).select(
        "line_id", "source", *detail_columns, *formatted_amounts
    )


def get_source_history(
    master: DataFrame, source: str, **column_filters: Sequence[object]
) -> DataFrame:
    """Return one source's lines from a saved master table with its typed columns, filtered on any of them.

    Lines stored before any upload take their values from the columns shared by all sources; the rest are null.
    """
    statement_format = next(
        fmt for fmt in FORMATS.values() if source == (fmt.source or fmt.name)
    )
    shared_columns = {
        source_column: name
        for name, source_column in statement_format.line_columns.items()
        if name in DETAIL_COLUMN_TYPES
    }

    def resolve_column(name: str, data_type: str) -> Column:
        fallback = (
            F.col(shared_columns[name]).try_cast(data_type)
            if name in shared_columns
            else F.lit(None)
        )
        return F.coalesce(
            f"{get_source_struct_name(statement_format)}.{name}", fallback
        ).alias(name)

    columns = [
        resolve_column(name, data_type)
        for name, data_type in get_source_columns(statement_format).items()
    ]
    lines = master.filter(F.col("source") == source)
    lines = lines.select(
        "line_id",
        "upload_id",
        "row_no",
        "office_id",
        "source",
        "comm_period",
        *LINE_VALUE_COLUMNS,
        *columns,
    )
    return filter_lines(lines, {source: column_filters})


def format_source_fields() -> Column:
    """Format the non-null source fields of a saved master table line as `name=value` strings, sorted by name."""

    def build_array_sql(prefix: str, names: Iterable[str]) -> str:
        fields = [
            f"coalesce('{name}=' || string({prefix}{name}), '')"
            for name in sorted(names)
        ]
        return f"array({', '.join(fields)})"

    sql_by_layout = {
        layout: build_array_sql(
            f"{get_source_struct_name(fmt)}.", get_source_columns(fmt)
        )
        for layout, fmt in FORMATS.items()
    }
    cases = " ".join(
        f"WHEN '{layout}' THEN {fields}" for layout, fields in sql_by_layout.items()
    )
    # Avoid `array_compact`: it would force interpreted evaluation of the whole expression instead of codegen.
    return F.array_remove(
        F.expr(
            f"CASE layout {cases} ELSE {build_array_sql('', DETAIL_COLUMN_TYPES)} END"
        ),
        "",
    )


def summarize_sources(lines: DataFrame) -> DataFrame:
    """Return the line counts, rep count and date range of each source that has lines."""
    by_rep = lines.groupBy("source", "sales_rep").agg(
        F.count("*").alias("lines"),
        F.count_if(F.isnull("rev_date")).alias("undated"),
        F.min("rev_date").alias("first_day"),
        F.max("rev_date").alias("last_day"),
        F.max(period_to_month_index("comm_period")).alias("last_month"),
    )
    return by_rep.groupBy("source").agg(
        F.initcap("source").alias("label"),
        F.sum("lines").alias("line_count"),
        F.sum("undated").alias("undated_lines"),
        F.count("sales_rep").alias("rep_count"),
        F.min("first_day").alias("first_rev_date"),
        F.max("last_day").alias("last_rev_date"),
        month_index_to_period(F.max("last_month")).alias("last_comm_period"),
    )


def _explode_options(
    rows: DataFrame, filter_columns: Mapping[str, Sequence[str]]
) -> DataFrame:
    def build_option(list_name: str, columns: Sequence[str]) -> Column:
        *parents, value = [F.col(name).cast("string") for name in columns]
        parent1, parent2, *_ = [*parents, *[F.lit(None).cast("string")] * 2]
        entry = F.struct(
            F.lit(list_name).alias("list_name"),
            parent1.alias("parent1"),
            parent2.alias("parent2"),
            value.alias("option_value"),
        )
        return F.when(all_of(map(F.isnotnull, columns)), entry)

    options = F.array(
        *[build_option(name, columns) for name, columns in filter_columns.items()]
    )
    return rows.select(F.inline(F.array_compact(options)))


def build_filter_options(lines: DataFrame, objectives: DataFrame) -> DataFrame:
    """Build the cascading options for every report filter. Objective years sort descending, all others ascending."""
    years = (
        period_year("comm_period").alias("comm_year"),
        F.year("rev_date").alias("rev_year"),
    )
    by_rep = lines.select("source", "sales_rep", "product_line", *years).distinct()
    options = union_all(
        [
            _explode_options(
                by_rep.withColumn("line_key", F.lower("product_line")),
                _REP_FILTER_COLUMNS,
            ),
            _explode_options(
                lines.select("source", "state", "contract").distinct(),
                _SOURCE_FILTER_COLUMNS,
            ),
            _explode_options(
                objectives.select("plan_year").distinct(), _OBJECTIVE_FILTER_COLUMNS
            ),
        ]
    ).distinct()
    latest_first = F.when(
        F.col("list_name").isin(list(_OBJECTIVE_FILTER_COLUMNS)), F.col("option_value")
    ).desc()
    return number_rows(
        options, ["list_name", "parent1", "parent2"], [latest_first, "option_value"]
    )
