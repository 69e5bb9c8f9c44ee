"""Sales rep suggestions for statement lines that have no rep."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.functions.periods import period_to_month_index, period_year
from tierbook.functions.text import name_key
from tierbook.operators.joins import lookup_join, filter_not_null
from tierbook.operators.staging import materialize

# Join keys in fallback order, from most to least specific.
_MATCH_KEYS = (
    ("office_id", "name"),
    ("office_id", "zip"),
    ("office_id", "state"),
    ("office_id",),
)

# Territories get reassigned, so vote weights decay exponentially with this half-life.
_HALF_LIFE_MONTHS = 9

# Weights are scaled to integers so that sums don't depend on aggregation order.
_MAX_VOTE_WEIGHT = 4096


def _get_top_voted_reps(
    votes: DataFrame, match_keys: tuple[str, ...], output_col: str
) -> DataFrame:
    """Return the top-voted rep and their smoothed vote share per `match_keys`, as the struct `output_col`."""
    votes_by_rep = (
        filter_not_null(votes, *match_keys)
        .groupBy(*match_keys, "sales_rep")
        .agg(F.sum("votes").alias("votes"))
    )
    confidence = F.max("votes") / (F.sum("votes") + _MAX_VOTE_WEIGHT / 16)
    top_rep = F.min_by("sales_rep", F.struct(-F.col("votes"), "sales_rep"))
    return votes_by_rep.groupBy(*match_keys).agg(
        F.struct(top_rep.alias("suggested_rep"), confidence.alias("confidence")).alias(
            output_col
        )
    )


def suggest_reps(history: DataFrame, lines: DataFrame, year: int) -> DataFrame:
    """Add `suggested_rep` and `confidence` to `lines`, based on `history` commissioned before `year`.

    Uses a recency-weighted vote over historical lines with the same office and customer. New customers fall
    back to zip code, then state, then office. Both columns are null for an office without history.
    """
    age_months = year * 12 - period_to_month_index("comm_period")
    votes = (
        filter_not_null(history, "sales_rep")
        .filter(period_year("comm_period") < year)
        .groupBy(
            "office_id", name_key("customer").alias("name"), "zip", "state", "sales_rep"
        )
        .agg(
            F.sum(
                F.ceil(F.pow(0.5, age_months / _HALF_LIFE_MONTHS) * _MAX_VOTE_WEIGHT)
            ).alias("votes")
        )
    )
    votes = materialize(votes, "votes")
    suggestion_cols = {
        f"_proposal_{rank}": match_keys for rank, match_keys in enumerate(_MATCH_KEYS)
    }
    with_suggestions = lines.withColumn("name", name_key("customer"))
    for output_col, match_keys in suggestion_cols.items():
        with_suggestions = lookup_join(
            with_suggestions,
            _get_top_voted_reps(votes, match_keys, output_col),
            match_keys,
        )
    return with_suggestions.withColumn("best", F.coalesce(*suggestion_cols)).select(
        *lines.columns, "best.*"
    )
