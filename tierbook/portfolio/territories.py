"""Validate and parse territory sheets, and analyze customer ownership over time."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions.cells import parse_iso_date
from tierbook.functions.text import trimmed
from tierbook.operators.graphs import resolve_chains
from tierbook.operators.intervals import flatten_ranges, find_overlapping_ranges
from tierbook.operators.joins import lookup_join, pair_up, union_all, filter_not_null
from tierbook.operators.staging import materialize
from tierbook.portfolio.uploads import build_header_findings, validate_rows
from tierbook.statements.sheets import Layout, Sheets, drop_empty_rows

# A mass handover is a customer and day whose outgoing and incoming rep counts both exceed this limit.
_SMALL_GROUP_MAX_REPS = 8

SHEET = Layout(
    "territory_sheet",
    header_row=0,
    columns={
        "Source": "territory_source",
        "Customer field": "customer_field",
        "Data field value": "field_value",
        "Sales Rep name": "sales_rep",
        "Valid from": "valid_from",
        "Valid until": "valid_until",
    },
    optional=("Valid until",),
)

COLUMNS = (
    "source",
    "customer_field",
    "field_value",
    "sales_rep",
    "valid_from",
    "valid_until",
)

_CUSTOMER_KEYS = ("source", "field_value")


def sheet_findings(sheets: Sheets, rates: DataFrame) -> DataFrame:
    """Return blocking findings for territory sheets. Rows are validated only if no header is missing or unexpected."""
    headers = F.array_remove(F.array_compact("header"), "")
    unexpected_headers = F.array_except(headers, F.lit(list(SHEET.columns)))
    extra_column_uploads = sheets.uploads.filter(F.size(unexpected_headers) > 0).select(
        "upload_id"
    )
    rows = lookup_join(
        drop_empty_rows(sheets.data_rows(SHEET)),
        extra_column_uploads,
        "upload_id",
        "left_anti",
    )
    known_reps = rates.select("sales_rep", F.lit(True).alias("has_rates")).distinct()

    def is_malformed_date(column: str) -> Column:
        return ~F.col(column).rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z")

    rules = [
        *[
            (header, "blank", F.isnull(SHEET.columns[header]))
            for header in SHEET.required
        ],
        (
            "Valid from",
            "bad_date",
            F.isnull("valid_from") | is_malformed_date("valid_from"),
        ),
        ("Valid until", "bad_date", is_malformed_date("valid_until")),
        ("Sales Rep name", "unknown_rep", F.isnull("has_rates")),
    ]
    return union_all(
        [
            build_header_findings(sheets.uploads, F.col("missing"), "missing_column"),
            build_header_findings(
                sheets.uploads, unexpected_headers, "unexpected_column"
            ),
            validate_rows(lookup_join(rows, known_reps, "sales_rep"), rules),
        ]
    )


def read_entries(rows: DataFrame) -> DataFrame:
    """Parse the rows of validated sheets into the territory table's `COLUMNS`."""
    dates = {name: parse_iso_date(name) for name in ("valid_from", "valid_until")}
    return rows.withColumns({"source": F.col("territory_source"), **dates})


def _get_valid_assignments(territories: DataFrame) -> DataFrame:
    """Return rows with a non-null customer, rep and start date. Customers are keyed by source and trimmed value."""
    return filter_not_null(
        territories, *_CUSTOMER_KEYS, "sales_rep", "valid_from"
    ).select(
        "territory_id",
        "source",
        trimmed("field_value").alias("field_value"),
        "sales_rep",
        "valid_from",
        "valid_until",
    )


def find_ownership_conflicts(territories: DataFrame) -> DataFrame:
    """Find pairs of overlapping assignments of a customer to different reps. The lower territory ID takes precedence."""
    pairs = find_overlapping_ranges(
        _get_valid_assignments(territories), _CUSTOMER_KEYS, "territory_id", "sales_rep"
    )
    # Structs compare by their first field, the territory ID.
    return pairs.withColumns(
        {"winner": F.least("earlier", "later"), "loser": F.greatest("earlier", "later")}
    ).select(
        F.col("winner.territory_id").alias("winner_id"),
        F.col("loser.territory_id").alias("loser_id"),
        "winner.source",
        "winner.field_value",
        F.col("winner.sales_rep").alias("winner_rep"),
        F.col("loser.sales_rep").alias("loser_rep"),
        F.col("later.valid_from").alias("overlap_from"),
        F.least("earlier.valid_until", "later.valid_until").alias("overlap_until"),
    )


def build_ownership_history(territories: DataFrame) -> DataFrame:
    """Merge each customer's contiguous date ranges with the same owner; `valid_until` is null if open-ended."""
    ranges = flatten_ranges(
        _get_valid_assignments(territories),
        _CUSTOMER_KEYS,
        "territory_id",
        ["sales_rep"],
    )
    customer_window = Window.partitionBy(*_CUSTOMER_KEYS).orderBy("valid_from")
    same_owner = F.lag("sales_rep").over(customer_window) == F.col("sales_rep")
    is_contiguous = F.date_add(F.lag("valid_until").over(customer_window), 1) == F.col(
        "valid_from"
    )
    return (
        ranges.withColumn(
            "opens_run", ~F.coalesce(same_owner & is_contiguous, F.lit(False))
        )
        .withColumn(
            "run_start",
            F.max(F.when(F.col("opens_run"), F.col("valid_from"))).over(
                customer_window
            ),
        )
        .groupBy(*_CUSTOMER_KEYS, "run_start", "sales_rep")
        .agg(F.max_by("valid_until", "valid_from").alias("valid_until"))
        .select(
            *_CUSTOMER_KEYS,
            F.col("run_start").alias("valid_from"),
            "valid_until",
            "sales_rep",
        )
    )


def _count_ownership_changes(
    assignments: DataFrame, departed_reps: DataFrame
) -> DataFrame:
    """Count assignments `ended` the previous day and `begun` that day, per customer, day and rep.

    Only departed reps count towards `ended`. A customer and day is kept only if it has both kinds of event.
    """
    end_events = lookup_join(
        assignments, departed_reps, "sales_rep", "left_semi"
    ).withColumn("day", F.date_add("valid_until", 1))
    events = [
        end_events.withColumn("ended", F.lit(1)),
        assignments.withColumns({"day": F.col("valid_from"), "begun": F.lit(1)}),
    ]
    by_rep = (
        filter_not_null(union_all(events), "day")
        .groupBy(F.struct(*_CUSTOMER_KEYS, "day").alias("change"), "sales_rep")
        .agg(F.sum("ended").alias("ended"), F.sum("begun").alias("begun"))
    )
    min_rep_counts = by_rep.groupBy("change").agg(
        F.least(F.count("ended"), F.count("begun")).alias("reps")
    )
    changes = min_rep_counts.filter("reps > 0").select(
        "change", (F.col("reps") > _SMALL_GROUP_MAX_REPS).alias("is_mass")
    )
    return materialize(
        lookup_join(by_rep, changes, "change", "inner"), "changes-of-hands"
    )


def _count_handovers(
    outgoing: DataFrame, incoming: DataFrame, outgoing_key: str
) -> DataFrame:
    pairs = pair_up(outgoing, incoming, ["change"]).groupBy(outgoing_key, "successor")
    return pairs.agg(F.sum(F.col("ended") * F.col("begun")).alias("handovers"))


def _find_successors(assignments: DataFrame, departed_reps: DataFrame) -> DataFrame:
    """Find the rep who received the most handovers from each departed rep, breaking ties by ascending name.

    A handover is a pair of assignments for one customer where one starts the day after the other ends. To avoid a
    row-level self-join, assignments are counted per rep and day and the counts multiplied. Mass handovers, such as
    reassignments of national accounts, also avoid pairing reps: outgoing reps with identical mass handovers and
    counts form a *cohort*, whose incoming reps are ranked once. The only possible successors are the cohort's top
    two and the reps who received other handovers from the departed rep.
    """
    changes = _count_ownership_changes(assignments, departed_reps)
    outgoing = filter_not_null(changes, "ended").drop("begun")
    incoming = filter_not_null(changes, "begun").select(
        "change", F.col("sales_rep").alias("successor"), "begun"
    )

    cohort_signature = F.sort_array(F.collect_list(F.struct("change", "ended"))).alias(
        "parts"
    )
    members = outgoing.filter("is_mass").groupBy("sales_rep").agg(cohort_signature)
    members = materialize(
        members.withColumn("cohort", F.sha2(F.to_json("parts"), 256)), "cohorts"
    )
    cohorts = members.dropDuplicates(["cohort"]).select("cohort", F.inline("parts"))
    cohort_handovers = materialize(
        _count_handovers(cohorts, incoming, "cohort").withColumnRenamed(
            "handovers", "shared"
        ),
        "handovers",
    )
    rank = F.row_number().over(
        Window.partitionBy("cohort").orderBy(F.desc("shared"), "successor")
    )
    top_successors = (
        cohort_handovers.withColumn("place", rank)
        .filter("place <= 2")
        .select("cohort", "successor")
    )

    members = members.drop("parts")
    rep_handovers = _count_handovers(
        outgoing.filter("NOT is_mass"), incoming, "sales_rep"
    )
    candidates = union_all(
        [
            lookup_join(rep_handovers, members, "sales_rep"),
            lookup_join(members, top_successors, "cohort"),
        ]
    )
    total_handovers = F.zeroifnull("handovers") + F.zeroifnull("shared")
    return (
        lookup_join(
            candidates.filter("sales_rep != successor"),
            cohort_handovers,
            ["cohort", "successor"],
        )
        .groupBy("sales_rep")
        .agg(
            F.min_by("successor", F.struct(-total_handovers, "successor")).alias(
                "successor"
            )
        )
    )


def resolve_active_successors(
    territories: DataFrame, as_of: datetime.date
) -> DataFrame:
    """Return each departed rep's direct `successor` and the first active rep in the succession chain (`heir`).

    A rep has departed if all of their assignments end before `as_of`.
    """
    assignments = _get_valid_assignments(territories)
    is_expired = F.coalesce(F.col("valid_until") < as_of, F.lit(False))
    departed_reps = (
        assignments.groupBy("sales_rep")
        .agg(F.bool_and(is_expired).alias("departed"))
        .filter("departed")
    )
    succession = materialize(
        departed_reps.join(
            _find_successors(assignments, departed_reps), "sales_rep", "left"
        ),
        "succession",
    )
    departed_targets = succession.select(F.col("sales_rep").alias("target"), "departed")
    edges = filter_not_null(succession, "successor").selectExpr(
        "sales_rep AS node", "successor AS target"
    )
    edges = lookup_join(edges, departed_targets, "target").select(
        "node", "target", F.isnull("departed").alias("arrived")
    )
    active_successors = resolve_chains(edges).selectExpr(
        "node AS sales_rep", "target AS heir", "int(hops) AS hops"
    )
    return succession.join(active_successors, "sales_rep", "left").select(
        "sales_rep", "successor", "heir", "hops"
    )
