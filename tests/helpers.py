"""Helpers for building small test inputs and comparing results."""

import datetime
from collections import Counter

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from tierbook.plans.catalog import get_reference_sql
from tierbook.sources.inputs import SCHEMAS
from tierbook.statements.formats import FORMATS

parse_date = datetime.date.fromisoformat

_SPARK_TYPES = {
    "VARCHAR": "string",
    "VARCHAR[]": "array<string>",
    "INTEGER": "int",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
}


def parse_utc_timestamp(text):
    return datetime.datetime.fromisoformat(text).replace(tzinfo=datetime.timezone.utc)


def make_arrow_table(schema, rows):
    """Build an Arrow table from a Spark DDL schema and tuples or dicts. Missing dict keys become null."""
    ddl = schema.replace("array<string>", "string[]").replace(
        "timestamp", "timestamptz"
    )
    with duckdb.connect() as conn:
        conn.execute(f"SET TimeZone = 'UTC'; CREATE TABLE shape ({ddl})")
        arrow_schema = pa.table(conn.sql("FROM shape")).schema
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(spark, schema, rows):
    """Build a DataFrame from `rows`. `schema` is a DDL string or the name of an input table."""
    return spark.createDataFrame(make_arrow_table(SCHEMAS.get(schema, schema), rows))


def write_tables(data_dir, **tables):
    """Write every input table to `data_dir` as Parquet. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def make_upload(upload_id, layout, **overrides):
    """Build an upload record, by default confirmed, for office 1 and March 2025. Higher ids get later timestamps."""
    source = {"paged": "report", "pivot": "report"}.get(
        layout, layout if layout in FORMATS else None
    )
    defaults = {
        "office_id": 1,
        "source": source,
        "file_name": "statement",
        "confirmed": True,
        "uploaded_by": 1,
    }
    uploaded_at = parse_utc_timestamp("2026-04-01") + datetime.timedelta(
        hours=upload_id
    )
    time_fields = {
        "period_year": 2025,
        "period_month": "March",
        "uploaded_at": uploaded_at,
    }
    return (
        {"upload_id": upload_id, "layout": layout} | defaults | time_fields | overrides
    )


def make_sheet_rows(upload_id, layout, *records):
    """Build statement rows for a `Layout`: the header row, then one row per record (a header-to-value dict)."""
    rows = [
        [None, *layout.columns],
        *[[record.get(""), *map(record.get, layout.columns)] for record in records],
    ]
    return [
        (upload_id, row_no, cells)
        for row_no, cells in enumerate(rows, start=layout.header_row)
    ]


def _to_hashable(value):
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, datetime.datetime):
        return value.timestamp()
    return tuple(value) if isinstance(value, list) else value


def to_multiset(rows):
    """Convert a DataFrame or list of rows to a multiset."""
    return Counter(
        tuple(map(_to_hashable, row))
        for row in (rows.collect() if hasattr(rows, "collect") else rows)
    )


def assert_same_rows(actual, expected):
    actual = to_multiset(actual)
    expected = to_multiset(expected)
    unexpected = list(actual - expected)
    missing = list(expected - actual)
    assert (
        not unexpected and not missing
    ), f"surplus: {unexpected[:5]}\nlacking: {missing[:5]}"


def run_sql(data_dir, query):
    """Run a DuckDB query on the input tables and return its (column name, Spark type) pairs and rows."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
            )
        result = conn.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        return list(zip(result.columns, types)), result.fetchall()


def assert_matches_sql(result_df, data_dir, query_name, may_be_empty=False):
    expected_dtypes, rows = run_sql(data_dir, get_reference_sql(query_name))
    assert result_df.dtypes == expected_dtypes
    assert rows or may_be_empty, "an empty result shows nothing"
    assert_same_rows(result_df, rows)


def physical_plan(rows):
    return rows._jdf.queryExecution().executedPlan().toString()
