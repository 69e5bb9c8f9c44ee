"""Test sketches against exact counts and models against held-out data."""

import bisect
import math
from collections import Counter, defaultdict
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, make_df, run_sql
from tierbook.analytics import sketches
from tierbook.models.forecast import forecast_seasonal_sales
from tierbook.models.line_rep import suggest_reps
from tierbook.models.product_line import predict_product_lines
from tierbook.models.tier2 import predict_crossing_probabilities
from tierbook.plans import predictions
from tierbook.plans.catalog import get_reference_sql
from tierbook.sources.inputs import Inputs


@pytest.fixture(scope="module")
def many_lines(spark):
    """Build lines, including nulls and blanks, with enough distinct customers and amounts that no sketch is exact."""
    lines_df = spark.range(0, 120_000, numPartitions=6).selectExpr(
        "'shipment' AS source",
        "if(id % 2 = 0, 'Lighting', 'LIGHTING') AS product_line",
        "if(id % 101 = 0, NULL, add_months(DATE '2024-01-15', int(pmod(hash(id, 1), 5)) * 4)) AS rev_date",
        "if(id % 103 = 0, NULL, CAST(pow(pmod(hash(id, 2), 9999), 2) / 100 - 50 AS decimal(15,2))) AS sales_amount",
        """CASE WHEN id % 107 = 0 THEN ' ' WHEN id % 97 = 0 THEN 'Just  Above' WHEN id % 131 = 0 THEN 'Just below'
            WHEN id % 3 = 0 THEN 'HOT' ELSE concat('Clinic ', pmod(hash(id), 60000)) END AS customer""",
    )
    return lines_df, [
        (" ".join(row.customer.lower().split()), row.rev_date, row.sales_amount)
        for row in lines_df.collect()
    ]


def test_distinct_customer_estimates_are_within_five_percent(many_lines):
    lines_df, rows = many_lines
    customers_by_month = defaultdict(list)
    for name, rev_date, amount in rows:
        if name and rev_date and amount and amount > 0:
            customers_by_month[rev_date.year * 12 + rev_date.month].append(name)
    estimates = (
        sketches.estimate_active_customers(lines_df).orderBy("rev_period").collect()
    )
    for row, month in zip(estimates, sorted(customers_by_month), strict=True):
        trailing_customers = {
            name
            for window_month in range(month - 11, month + 1)
            for name in customers_by_month.get(window_month, [])
        }
        assert row.line_count == len(customers_by_month[month])
        assert row.month_customers == pytest.approx(
            len(set(customers_by_month[month])), rel=0.05
        )
        assert row.trailing_customers == pytest.approx(
            len(trailing_customers), rel=0.05
        )


def test_quantiles_are_observed_amounts_within_rank_error_bound(many_lines):
    lines_df, rows = many_lines
    for row in sketches.estimate_sale_quantiles(lines_df).collect():
        amounts = sorted(
            amount
            for _, rev_date, amount in rows
            if rev_date and rev_date.year == row.rev_year and amount is not None
        )
        assert (row.line_count, row.min_sale, row.max_sale) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            ranks = range(
                bisect.bisect_left(amounts, row[name]) + 1,
                bisect.bisect_right(amounts, row[name]) + 1,
            )
            assert (
                min(abs(rank - quantile * len(amounts)) for rank in ranks)
                <= 0.002 * len(amounts) + 1
            )


def test_finds_customers_above_one_percent_frequency(many_lines):
    lines_df, rows = many_lines
    counts = Counter(name for name, _, _ in rows if name)
    frequent_customers = sketches.find_frequent_customers(lines_df).collect()
    assert {row.customer_name for row in frequent_customers} == {"hot", "just above"}
    for row in frequent_customers:
        assert row.source_lines == counts.total()
        assert (
            abs(row.estimated_lines - counts[row.customer_name])
            <= 0.002 * counts.total()
        )


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


def test_forecast_beats_prior_year_and_zero_baselines_without_leakage(
    spark, sample_dir, inputs
):
    forecast_df = predictions.forecast_monthly_sales(spark, sample_dir)
    _, monthly_totals = run_sql(
        sample_dir,
        """SELECT sales_rep, lower(product_line), year(rev_date), month(rev_date), coalesce(sum(sales_amount), 0)
        FROM master_lines WHERE sales_rep IS NOT NULL AND rev_date IS NOT NULL GROUP BY ALL""",
    )
    sales = {tuple(key): amount for *key, amount in monthly_totals}
    series_keys = {key[:2] for key in sales if key[2] < 2025}
    expected = [
        (*key, month, sales.get((*key, 2025, month), 0))
        for key in series_keys
        for month in range(1, 13)
    ]
    rows = forecast_df.collect()
    assert_same_rows([row[:4] for row in rows], expected)

    def compute_l2_error(predict):
        return math.dist([row.actual for row in rows], [predict(row) for row in rows])

    prior_year_error = compute_l2_error(
        lambda row: sales.get((row.sales_rep, row.line_key, 2024, row.rev_month), 0)
    )
    assert compute_l2_error(lambda row: row.forecast) < min(
        prior_year_error, compute_l2_error(lambda row: 0)
    )
    assert all(0 <= row.forecast < math.inf for row in rows)
    cutoff_forecast_df = forecast_seasonal_sales(
        inputs["master_lines"].filter("rev_date < '2025-01-01'").repartition(5), 2025
    )
    assert sorted(cutoff_forecast_df.drop("actual").collect()) == sorted(
        (*row[:3], row.forecast) for row in rows
    )


def test_forecast_follows_sustained_trend_and_ignores_outlier(spark):
    def make_lines_df(rep, lines_per_month, start_date, n_months):
        return spark.range(lines_per_month * n_months).selectExpr(
            f"'{rep}' AS sales_rep",
            "'Storage' AS product_line",
            f"add_months(DATE '{start_date}', int(id % {n_months})) AS rev_date",
            "CAST(10 AS decimal(15,2)) AS sales_amount",
        )

    growing_df = make_lines_df("Ann", 2000, "2023-01-01", 12).union(
        make_lines_df("Ann", 3000, "2024-01-01", 12)
    )
    steady_df = make_lines_df("Bo", 50, "2023-01-01", 24).union(
        make_lines_df("Bo", 30_000, "2024-03-01", 1)
    )
    for row in forecast_seasonal_sales(growing_df.union(steady_df), 2025).collect():
        assert row.forecast == pytest.approx(
            {"Ann": 40_000, "Bo": 500}[row.sales_rep], rel=0.2
        )


def test_tier2_probabilities_beat_baseline_without_using_data_after_june(
    spark, sample_dir, inputs
):
    rows = predictions.predict_tier2(spark, sample_dir).collect()
    _, candidates = run_sql(
        sample_dir,
        f"""SELECT comm_year, sales_rep, line_key, threshold, sum(sales), crossing IS NOT NULL
        FROM ({get_reference_sql("group_months")})
        WHERE comm_month <= 6 AND threshold IS NOT NULL AND coalesce(crossing, 13) > 6 GROUP BY ALL""",
    )
    assert_same_rows(
        [row[:5] for row in rows],
        [candidate[1:] for candidate in candidates if candidate[0] == 2025],
    )

    positives, negatives = (
        [row.probability for row in rows if row.crossed == label]
        for label in (True, False)
    )
    assert (
        sum((pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives)
        / len(positives)
        / len(negatives)
        >= 0.65
    )
    train_labels = [candidate[-1] for candidate in candidates if candidate[0] < 2025]
    baseline_error = sum(
        (row.crossed - sum(train_labels) / len(train_labels)) ** 2 for row in rows
    )
    assert sum((row.crossed - row.probability) ** 2 for row in rows) < baseline_error

    cutoff_lines_df = (
        inputs["master_lines"].filter("comm_period <= '2025-06'").repartition(5)
    )
    cutoff_predictions_df = predict_crossing_probabilities(
        cutoff_lines_df, inputs["tier_thresholds"], 2025
    )
    assert sorted(cutoff_predictions_df.drop("crossed").collect()) == sorted(
        (*row[:4], row.probability) for row in rows
    )


def test_tier2_probability_defaults_to_half_without_history(spark):
    line = {"sales_rep": "Ann", "product_line": "X", "comm_period": "2025-01"}
    thresholds_df = make_df(
        spark, "tier_thresholds", [(1, 1, "X", "Ann", 2025, Decimal(5))]
    )
    probabilities_df = predict_crossing_probabilities(
        make_df(spark, "master_lines", [line]), thresholds_df, 2025
    )
    assert_same_rows(probabilities_df, [("Ann", "x", 5, 0, False, 0.5)])


def test_rep_suggestions_meet_accuracy_threshold(spark, sample_dir):
    rows = (
        predictions.suggest_line_rep(spark, sample_dir)
        .filter(F.isnotnull("actual_rep"))
        .collect()
    )
    assert sum(row.suggested_rep == row.actual_rep for row in rows) / len(rows) >= 0.85
    assert all(0 <= row.confidence <= 1 for row in rows)


def test_rep_suggestions_prefer_recent_lines_and_fall_back_to_location(spark):
    def make_line(period, rep, customer, zip_code, office_id=1):
        return {
            "comm_period": period,
            "sales_rep": rep,
            "customer": customer,
            "zip": zip_code,
            "office_id": office_id,
        }

    history = [make_line("2023-01", "Ann", "Clinic", "1")] * 3 + [
        make_line("2024-12", "Bo", "Clinic", "1")
    ]
    history += [make_line("2024-12", "Cy", "Lab", "2")] * 2
    new_lines = [
        make_line("2025-01", "Di", *features)
        for features in [(" CLINIC", "2"), ("New", "1"), (None, None), ("Lab", "2", 7)]
    ]
    suggestions_df = suggest_reps(
        make_df(spark, "master_lines", history + new_lines),
        make_df(spark, "master_lines", new_lines),
        2025,
    )
    expected = [(" CLINIC", "Bo"), ("New", "Bo"), (None, "Cy"), ("Lab", None)]
    assert_same_rows(suggestions_df.select("customer", "suggested_rep"), expected)


def test_product_line_classifier_meets_accuracy_threshold(spark, sample_dir):
    rows = predictions.classify_product_line(spark, sample_dir).collect()
    assert (
        sum(row.predicted_line == row.actual_line for row in rows) / len(rows) >= 0.85
    )


def test_product_line_classifier_uses_last_token_of_long_description(spark):
    def make_lines_df(*rows):
        return make_df(spark, "description string, product_line string", rows)

    train_df = make_lines_df(
        *[("Wide shelf, note", "Storage")] * 5,
        *[("Wide LAMPE, note", "Lighting")] * 3,
        (None, "STORAGE"),
    )
    test_df = make_lines_df(
        ("note " * 20_000 + "lampe", "lighting"),
        (None, "storage"),
        ("unheard of", "storage"),
    )
    assert all(
        row.predicted_line == row.product_line
        for row in predict_product_lines(train_df, test_df).collect()
    )
    assert_same_rows(
        predict_product_lines(make_lines_df(), test_df).select("predicted_line"),
        [(None,)] * 3,
    )
