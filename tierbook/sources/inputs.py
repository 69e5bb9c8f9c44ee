"""The agency's input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierbook.functions.money import MONEY_TYPE, RATE_TYPE
from tierbook.functions.periods import MONTH_COLUMNS

UPLOAD_METADATA_SCHEMA = """
    office_id bigint, layout string, source string, file_name string, period_year int, period_month string,
    rev_year int, rev_month string, confirmed boolean, uploaded_by bigint, uploaded_at timestamp"""

SCHEMAS = {
    # Stored, cleaned lines from all sources.
    "master_lines": f"""
        line_id bigint, office_id bigint, source string, comm_period string, rev_date date, sales_rep string,
        product_line string, customer_key string, customer string, state string, zip string,
        invoice_no string, item_code string, description string, service_line string, contract string,
        quantity {MONEY_TYPE}, sales_amount {MONEY_TYPE}, stated_rate {RATE_TYPE}, revenue_amount {MONEY_TYPE},
        saved_at timestamp""",
    # Pending uploads and their worksheet rows as raw strings.
    "uploads": f"upload_id bigint, {UPLOAD_METADATA_SCHEMA}",
    "statement_rows": "upload_id bigint, row_no bigint, cells array<string>",
    # Statements as raw xlsx bytes.
    "workbook_files": f"workbook_id bigint, {UPLOAD_METADATA_SCHEMA}, content binary",
    # Paginated statements as raw PDF bytes. The revenue month comes from the document itself.
    "pdf_files": """
        pdf_id bigint, office_id bigint, layout string, source string, file_name string, period_year int,
        period_month string, confirmed boolean, uploaded_by bigint, uploaded_at timestamp, content binary""",
    # Manual edits to an upload's cleaned lines; null leaves a field unchanged.
    "row_edits": f"""
        edit_id bigint, upload_id bigint, row_no bigint, deleted boolean, sales_rep string,
        product_line string, customer_key string, rev_date date, sales_amount {MONEY_TYPE},
        revenue_amount {MONEY_TYPE}, edited_at timestamp""",
    # Effective-dated customer-to-rep assignments per source.
    "territories": """
        territory_id bigint, office_id bigint, source string, customer_field string, field_value string,
        sales_rep string, valid_from date, valid_until date""",
    # The commission plan: each rep's two tier rates on revenue, annual thresholds and monthly objectives.
    "rep_rates": f"""
        rate_id bigint, office_id bigint, sales_rep string, rep_category string, tier1_rate {RATE_TYPE},
        tier2_rate {RATE_TYPE}""",
    "tier_thresholds": f"""
        threshold_id bigint, office_id bigint, product_line string, sales_rep string, plan_year int,
        threshold {MONEY_TYPE}""",
    "rep_objectives": f"""
        office_id bigint, product_line string, sales_rep string, plan_year int, plan_month int,
        objective {MONEY_TYPE}""",
    "user_access": "user_id bigint, sales_rep string, email string, permission string",
    "service_map": "map_id bigint, service_line string, product_line string",
    "upload_status": "product_line string, "
    + ", ".join(f"{month} boolean" for month in MONTH_COLUMNS),
}


class Inputs:
    """Access to the input tables by name, e.g. `inputs["uploads"]`.

    Tables are read from `origin`, either a folder containing `<name>.parquet` for each table or another `Inputs`.
    DataFrames passed as `overrides` take precedence.
    """

    def __init__(
        self, spark: SparkSession, origin: str | Inputs, **overrides: DataFrame
    ):
        self.spark = spark
        self.origin = origin
        self._given = overrides

    def __getitem__(self, name: str) -> DataFrame:
        return self._given[name] if name in self._given else self._read(name)

    def using(self, **overrides: DataFrame) -> Inputs:
        """Return new `Inputs` with some tables overridden, e.g. from a database or a streaming micro-batch."""
        return Inputs(self.spark, self, **overrides)

    def _read(self, name: str) -> DataFrame:
        if isinstance(self.origin, Inputs):
            return self.origin[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.origin}/{name}.parquet"
        )
