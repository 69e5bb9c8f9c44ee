"""Mid-year forecast of the probability that a group reaches tier 2 by year end."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.commission.tiers import (
    aggregate_by_group,
    compute_threshold_progress,
    with_group_key,
)
from tierbook.functions.money import total
from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import materialize

CUTOFF_MONTH = 6

# Pseudocount added to each half-year's line count to smooth the seasonality of small product lines.
_SEASONALITY_PRIOR_LINES = 150


def _build_features() -> list[Column]:
    """Build the features known in June: threshold size and progress, activity, prior-year sales and seasonality."""
    threshold = F.greatest(F.col("threshold").cast("double"), F.lit(1.0))

    def threshold_progress(sales_col: str) -> Column:
        return F.least(F.greatest(F.col(sales_col) / threshold, F.lit(0.0)), F.lit(3.0))

    return [
        threshold_progress("half_year_sales"),
        F.sqrt(threshold_progress("half_year_sales")),
        F.col("active_months") / CUTOFF_MONTH,
        F.sqrt(threshold_progress("last_year_sales")),
        F.isnull("last_year_sales").cast("double"),
        F.log10(threshold),
        F.zeroifnull("season_ahead"),
    ]


def _select_candidates(lines: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Select groups that have first-half lines and a threshold they had not crossed by mid-year."""
    is_first_half = F.col("comm_month") <= CUTOFF_MONTH
    groups = aggregate_by_group(
        compute_threshold_progress(lines, thresholds),
        total("sales", where=is_first_half).alias("half_year_sales"),
        F.count_if(is_first_half).alias("active_months"),
        total("sales").alias("year_sales"),
    )
    prior_year_window = (
        Window.partitionBy("sales_rep", "line_key")
        .orderBy("comm_year")
        .rangeBetween(-1, -1)
    )
    not_crossed_by_cutoff = F.isnull("crossing_month") | (
        F.col("crossing_month") > CUTOFF_MONTH
    )
    return (
        groups.withColumn(
            "last_year_sales", F.sum("year_sales").over(prior_year_window)
        )
        .filter(
            F.isnotnull("threshold")
            & (F.col("active_months") > 0)
            & not_crossed_by_cutoff
        )
        .withColumn("crossed", F.isnotnull("crossing_month"))
    )


def _compute_second_half_seasonality(lines: DataFrame, year: int) -> DataFrame:
    """Compute each product line's smoothed log ratio of second-half to first-half line counts before `year`."""
    is_first_half = F.col("comm_month") <= CUTOFF_MONTH
    ratio = (F.count_if(~is_first_half) + _SEASONALITY_PRIOR_LINES) / (
        F.count_if(is_first_half) + _SEASONALITY_PRIOR_LINES
    )
    history = with_group_key(lines).filter(F.col("comm_year") < year)
    return history.groupBy("line_key").agg(F.log(ratio).alias("season_ahead"))


def _fit_logistic_regression(examples: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Falls back to a smoothed base rate if `examples` has fewer than two classes.
    """
    num_examples, num_crossed = examples.agg(
        F.count("*"), F.count_if("crossed")
    ).first()
    if num_crossed in (0, num_examples):
        return F.lit((num_crossed + 1) / (num_examples + 2))
    features = _build_features()
    training_data = examples.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.col("crossed").cast("double").alias("label"),
    )
    model = LogisticRegression(regParam=4 / num_examples, maxIter=50, tol=1e-5).fit(
        training_data
    )
    # Partial sums reach the solver in nondeterministic order. Round off the noise to keep runs reproducible.
    weights = [round(float(weight), 4) for weight in model.coefficients]
    logit = sum(
        (feature * weight for feature, weight in zip(features, weights)),
        F.lit(round(model.intercept, 4)),
    )
    return 1 / (1 + F.exp(-logit))


def predict_crossing_probabilities(
    lines: DataFrame, thresholds: DataFrame, year: int
) -> DataFrame:
    """Train on earlier years and return the `probability` and actual `crossed` flag of each candidate in `year`."""
    candidates = lookup_join(
        _select_candidates(lines, thresholds),
        _compute_second_half_seasonality(lines, year),
        "line_key",
    )
    candidates = materialize(candidates, "tier2-candidates")
    probability = _fit_logistic_regression(candidates.filter(F.col("comm_year") < year))
    return candidates.filter(F.col("comm_year") == year).select(
        "sales_rep",
        "line_key",
        "threshold",
        "half_year_sales",
        "crossed",
        probability.alias("probability"),
    )
