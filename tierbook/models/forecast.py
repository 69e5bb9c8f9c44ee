"""Forecast a year of monthly sales per rep and product line, for use as proposed sales targets.

The forecast is a level times a seasonal index. Most series have only one or two sales lines a month, too few to
estimate their own trend or seasonality, so both estimates are shrunk according to sample size: the level toward
the long-run mean, and the seasonal index toward that of the whole product line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.functions.money import total
from tierbook.functions.periods import date_to_month_index
from tierbook.operators.joins import lookup_join, filter_not_null
from tierbook.operators.reshape import fill_missing_months
from tierbook.operators.staging import materialize

_SERIES_KEYS = ("sales_rep", "line_key")

# Sales lines per calendar month at which a product line's or series' observed seasonality gets 50% weight.
_PRODUCT_SEASONALITY_PRIOR_LINES = 90
_SERIES_SEASONALITY_PRIOR_LINES = 500

# Number of standard errors at which the change from earlier years to the last year gets 50% weight.
_TREND_STANDARD_ERRORS = 7

# Months with at most this many sales lines are never treated as outliers.
_OUTLIER_LINE_FLOOR = 7


def _series_sum(column: str) -> Column:
    return F.sum(column).over(Window.partitionBy(*_SERIES_KEYS)).cast("double")


def _downweight_outlier_months(lines: DataFrame, year: int) -> DataFrame:
    """Aggregate each series by revenue month and add a `weight` for historical months (null from `year` onward).

    A month with far more lines than the series' second-highest count is an outlier, such as a bulk order or a
    statement saved many times. Its weight scales it down to a cap derived from that count.
    """
    months = (
        filter_not_null(lines, "sales_rep", "rev_date")
        .groupBy(
            "sales_rep",
            F.lower("product_line").alias("line_key"),
            date_to_month_index("rev_date").alias("month"),
        )
        .agg(
            F.count("*").alias("count"),
            F.sum("sales_amount").alias("sales"),
            F.sum(F.col("sales_amount") * F.col("sales_amount")).alias(
                "sum_of_squares"
            ),
        )
        .withColumn("age", year * 12 - F.col("month"))
        .withColumn("past_count", F.when(F.col("age") > 0, F.col("count")))
    )
    count_window = Window.partitionBy(*_SERIES_KEYS).orderBy(F.desc("past_count"))
    second_highest_count = F.nth_value("past_count", 2).over(
        count_window.rowsBetween(Window.unboundedPreceding, 1)
    )
    count_cap = 2 * F.zeroifnull(second_highest_count) + _OUTLIER_LINE_FLOOR
    return months.withColumn(
        "weight",
        (F.least("past_count", count_cap) / F.col("past_count")).cast("decimal(10,9)"),
    )


def _aggregate_by_calendar_month(lines: DataFrame, year: int) -> DataFrame:
    """Aggregate history and `actual` sales by calendar month, giving 12 rows per series with lines before `year`."""
    age, weight = F.col("age"), F.col("weight")
    aggregations = {
        "lines": F.sum(weight * F.col("count")),
        "squares": F.sum(weight * F.col("sum_of_squares")),
        "months_back": F.max(age),
        "earlier_years": F.sum(F.when(age > 12, weight * F.col("sales"))),
        "last_year": F.sum(F.when(age <= 12, weight * F.col("sales"))),
        "actual": total("sales", where=age.between(-11, 0)),
    }
    months = (
        _downweight_outlier_months(lines, year)
        .groupBy(*_SERIES_KEYS, (F.col("month") % 12 + 1).alias("rev_month"))
        .agg(*[expr.alias(name) for name, expr in aggregations.items()])
    )
    all_months = fill_missing_months(
        months, _SERIES_KEYS, "rev_month", list(aggregations)
    )
    return all_months.withColumn("series_lines", _series_sum("lines")).filter(
        "series_lines > 0"
    )


def _compute_product_seasonality(months: DataFrame) -> DataFrame:
    """Compute each product line's monthly seasonal index, where 1 is average.

    Uses line counts rather than amounts so that a single large sale cannot skew the index.
    """
    weights = months.groupBy("line_key", "rev_month").agg(
        (F.sum("lines") + _PRODUCT_SEASONALITY_PRIOR_LINES).alias("weight")
    )
    seasonal_index = F.col("weight") / F.avg("weight").over(
        Window.partitionBy("line_key")
    )
    return weights.select("line_key", "rev_month", seasonal_index.alias("line_season"))


def _trend_adjusted_level() -> Column:
    """Return the series' mean monthly sales over the years it spans, extrapolated by a significance-weighted trend."""
    history_months = 12 * F.ceil(
        F.max("months_back").over(Window.partitionBy(*_SERIES_KEYS)) / 12
    )
    earlier_sales = _series_sum("earlier_years")
    last_year_sales = _series_sum("last_year")
    change = F.zeroifnull(
        last_year_sales / 12 - F.try_divide(earlier_sales, history_months - 12)
    )
    variance = F.try_divide(_series_sum("squares"), 12 * (history_months - 12))
    trend_weight = F.zeroifnull(
        F.try_divide(
            change * change, change * change + variance * _TREND_STANDARD_ERRORS**2
        )
    )
    return (
        earlier_sales + last_year_sales
    ) / history_months + trend_weight * change * (1 + 12 / history_months)


def forecast_seasonal_sales(lines: DataFrame, year: int) -> DataFrame:
    """Return monthly `forecast` and `actual` sales in `year` for each series with prior history."""
    months = materialize(_aggregate_by_calendar_month(lines, year), "calendar-months")
    seasonal_index = (
        F.col("lines") + F.col("line_season") * _SERIES_SEASONALITY_PRIOR_LINES
    ) / (F.col("series_lines") / 12 + _SERIES_SEASONALITY_PRIOR_LINES)
    with_level = months.withColumn(
        "level", F.greatest(_trend_adjusted_level(), F.lit(0.0))
    )
    return lookup_join(
        with_level, _compute_product_seasonality(months), ["line_key", "rev_month"]
    ).select(
        *_SERIES_KEYS,
        "rev_month",
        "actual",
        (F.col("level") * seasonal_index).alias("forecast"),
    )
