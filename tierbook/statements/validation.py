"""Validate statement uploads before they are saved."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.money import as_total, total
from tierbook.functions.periods import date_to_period
from tierbook.functions.text import is_blank
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.staging import materialize
from tierbook.sources.inputs import Inputs
from tierbook.statements.batch import LINE_VALUE_COLUMNS, StatementBatch
from tierbook.statements.corrections import filter_corrected_lines, merge_edits
from tierbook.statements.overwrites import (
    with_revenue_month,
    get_upload_months,
    find_intra_batch_overwrites,
    find_unconfirmed_overwrites,
)

ACCEPTED = "accepted"

# Rejection reasons in priority order. The first one that applies becomes the upload's status.
REJECTION_REASONS = (
    "no_rows",
    "missing_columns",
    "bad_date",
    "empty",
    "unknown_rep",
    "blank_cells",
    "needs_confirmation",
)

# For each column, the layouts whose lines may be saved with that column blank.
_BLANK_ALLOWED_LAYOUTS = {"sales_rep": ["direct"], "rev_date": ["direct", "tracing"]}


def find_reps_without_rates(lines: DataFrame, rates: DataFrame) -> DataFrame:
    """Return each upload's reps that have no exact name match in `rates`, with their line count and revenue."""
    rep_totals = (
        lines.filter(~is_blank("sales_rep"))
        .groupBy("upload_id", "sales_rep")
        .agg(F.count("*").alias("line_count"), total("revenue_amount").alias("revenue"))
    )
    return lookup_join(
        rep_totals, rates.select("sales_rep").distinct(), "sales_rep", "left_anti"
    )


def _find_blank_required_values(lines: DataFrame) -> DataFrame:
    """Return one row per line and blank required column, with the column name in `detail`."""
    dtypes = dict(lines.dtypes)
    blank_conditions = {
        name: is_blank(name) if dtypes[name] == "string" else F.isnull(name)
        for name in LINE_VALUE_COLUMNS
    }
    blank_columns = [
        F.when(
            blank_conditions[name]
            & ~F.col("layout").isin(_BLANK_ALLOWED_LAYOUTS.get(name, [])),
            name,
        )
        for name in LINE_VALUE_COLUMNS
    ]
    invalid_lines = lines.filter(F.isnotnull(F.coalesce(*blank_columns)))
    return invalid_lines.select(
        "upload_id",
        "row_no",
        F.explode(F.array_compact(F.array(*blank_columns))).alias("detail"),
    )


def _build_confirmation_findings(overwrites: DataFrame) -> DataFrame:
    months = overwrites.select("upload_id", date_to_period("rev_month").alias("detail"))
    return months.withColumn("reason", F.lit("needs_confirmation"))


def _build_verdicts(
    uploads: DataFrame, merged_lines: DataFrame, findings: DataFrame
) -> DataFrame:
    is_loaded = F.bool_or("loaded")
    is_active = ~F.col("deleted")
    upload_stats = (
        union_all(
            [
                merged_lines.select("upload_id", "loaded", "deleted", "sales_amount"),
                findings,
            ]
        )
        .groupBy("upload_id")
        .agg(
            F.when(is_loaded, F.count_if(is_active)).alias("line_count"),
            F.when(is_loaded, total("sales_amount", where=is_active)).alias("sales"),
            F.min(F.find_in_set("reason", F.lit(",".join(REJECTION_REASONS)))).alias(
                "first_reason"
            ),
        )
    )
    line_count = F.zeroifnull("line_count")
    first_reason = F.least(
        "first_reason", F.when(line_count == 0, REJECTION_REASONS.index("empty") + 1)
    )
    status = F.coalesce(
        F.elt(first_reason, *map(F.lit, REJECTION_REASONS)), F.lit(ACCEPTED)
    )
    summary_columns = (
        status.alias("status"),
        line_count.alias("line_count"),
        as_total("sales").alias("sales"),
    )
    return uploads.join(upload_stats, "upload_id", "left").select(
        "upload_id", "layout", "source", *summary_columns
    )


@dataclass(frozen=True)
class ValidationResult:
    """The materialized results of statement validation.

    Attributes:
        verdicts: `upload_id`, `layout`, `source`, `status`, `line_count` and `sales` of every statement.
        findings: `upload_id`, `reason`, `row_no` and `detail` of every validation failure.
        merged: The lines of all statements, as returned by `merge_edits`.
    """

    verdicts: DataFrame
    findings: DataFrame
    merged: DataFrame

    @property
    def lines(self) -> DataFrame:
        return filter_corrected_lines(self.merged)

    @property
    def accepted_lines(self) -> DataFrame:
        accepted_ids = self.verdicts.filter(F.col("status") == ACCEPTED).select(
            "upload_id"
        )
        return lookup_join(
            self.merged.filter("NOT deleted"), accepted_ids, "upload_id", "left_semi"
        )


def validate_statements(
    inputs: Inputs,
    *,
    detailed: bool = False,
    filled_months: Callable[[DataFrame], DataFrame] | None = None,
    in_turn: bool = False,
    known_findings: DataFrame | None = None,
) -> ValidationResult:
    """Load, correct and validate every statement upload, without modifying any stored table.

    An upload requires confirmation if it has lines in a month that already has data. `filled_months` takes the new
    lines and returns those months; by default they come from the `master_lines` input. Uploads are validated
    independently unless `in_turn` is set, in which case the months of earlier accepted uploads also count.
    Zero and negative amounts never cause a rejection.
    """
    batch = StatementBatch(inputs)
    uploads = batch.sheets.uploads
    merged_lines = merge_edits(
        batch.lines(detailed=detailed), uploads, inputs["row_edits"]
    )
    lines = merged_lines.filter("NOT deleted")

    loaded_and_current_reps = F.explode(
        F.array("loaded_rep", F.when(~F.col("deleted"), F.col("sales_rep")))
    )
    unknown_reps = find_reps_without_rates(
        merged_lines.withColumn("sales_rep", loaded_and_current_reps),
        inputs["rep_rates"],
    )
    upload_months = get_upload_months(lines, uploads)
    stored_months = (
        filled_months(lines)
        if filled_months
        else with_revenue_month(inputs["master_lines"])
    )
    checks = [
        batch.refusals(),
        unknown_reps.selectExpr(
            "upload_id", "'unknown_rep' AS reason", "sales_rep AS detail"
        ),
        _find_blank_required_values(lines).selectExpr("*", "'blank_cells' AS reason"),
        _build_confirmation_findings(
            find_unconfirmed_overwrites(upload_months, stored_months)
        ),
    ]
    findings = materialize(
        union_all(checks if known_findings is None else [*checks, known_findings]),
        "findings",
    )
    if in_turn:
        rejected_ids = findings.select("upload_id").distinct()
        valid_upload_months = get_upload_months(
            filter_corrected_lines(merged_lines),
            uploads.join(rejected_ids, "upload_id", "left_anti"),
        )
        findings = union_all(
            [
                findings,
                _build_confirmation_findings(
                    find_intra_batch_overwrites(valid_upload_months)
                ),
            ]
        )
    verdicts = materialize(_build_verdicts(uploads, merged_lines, findings), "verdicts")

    empty_uploads = verdicts.filter("line_count = 0")
    is_line_finding = F.col("reason").isin(
        *REJECTION_REASONS[REJECTION_REASONS.index("empty") :]
    )
    applicable_findings = lookup_join(
        findings, empty_uploads, "upload_id", "left_anti", where=is_line_finding
    )
    empty_upload_findings = empty_uploads.filter("status = 'empty'").selectExpr(
        "upload_id", "status AS reason"
    )
    return ValidationResult(
        verdicts, union_all([applicable_findings, empty_upload_findings]), merged_lines
    )
