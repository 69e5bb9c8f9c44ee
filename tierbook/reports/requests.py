"""Batch reports for multiple requests or users, computed in a single pass over the lines."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.functions.money import totals
from tierbook.functions.periods import explode_months
from tierbook.operators.joins import lookup_join, union_all
from tierbook.operators.reshape import with_subtotals
from tierbook.reports.commission import build_reports_by_keys
from tierbook.reports.explore import get_access_grants
from tierbook.reports.performance import AMOUNT_COLUMNS, metric_columns, matches_slice
from tierbook.reports.selection import Selection

_ACCESS_SCOPE_KEYS = ["sees_all", "sales_rep"]


def _explode_by_request(
    df: DataFrame,
    requests: Sequence[Selection],
    predicate: Callable[[Selection], Column],
) -> DataFrame:
    """Emit each row once per request for which `predicate` is true, tagged with a 1-based `request_no`."""
    request_numbers = [
        F.when(predicate(request), request_no)
        for request_no, request in enumerate(requests, start=1)
    ]
    return df.withColumn(
        "request_no", F.explode(F.array_compact(F.array(*request_numbers)))
    )


def performance_by_request(
    performance: DataFrame, requests: Sequence[Selection]
) -> DataFrame:
    """Return twelve zero-filled months of `performance_by_month` per request, plus a total row with a null month."""
    matched = _explode_by_request(
        performance,
        requests,
        lambda request: matches_slice(request.year, request.rep, request.product_line),
    )
    request_numbers = performance.sparkSession.range(1, len(requests) + 1).select(
        F.col("id").cast("int").alias("request_no")
    )
    monthly = union_all(
        [matched, request_numbers.withColumn("month_no", explode_months())]
    )
    aggregated = with_subtotals(
        monthly, ["request_no"], "month_no", *totals(*AMOUNT_COLUMNS)
    )
    return aggregated.select("request_no", "month_no", *metric_columns())


def commission_by_request(
    payouts: DataFrame, requests: Sequence[Selection]
) -> DataFrame:
    """Build a commission report per request, including thresholds if the request specifies a rep."""
    matched = _explode_by_request(
        payouts, requests, lambda request: request.covers("comm_year")
    )
    single_rep_requests = [
        request_no
        for request_no, request in enumerate(requests, start=1)
        if request.rep is not None
    ]
    return build_reports_by_keys(
        matched,
        ["request_no"],
        is_one_rep=F.col("request_no").isin(single_rep_requests),
    )


def _explode_by_access_scope(df: DataFrame, in_unrestricted_scope: Column) -> DataFrame:
    """Emit each row for its rep's scope, if it has a rep, and for unrestricted users if `in_unrestricted_scope`."""
    scopes = F.array_compact(
        F.array(
            F.when(F.isnotnull("sales_rep"), False), F.when(in_unrestricted_scope, True)
        )
    )
    return df.withColumn("sees_all", F.explode(scopes)).withColumn(
        "sales_rep", F.when(~F.col("sees_all"), F.col("sales_rep"))
    )


def _join_user_grants(reports: DataFrame, access: DataFrame) -> DataFrame:
    return lookup_join(
        get_access_grants(access),
        reports,
        _ACCESS_SCOPE_KEYS,
        "inner",
        match_nulls=True,
    ).drop("sales_rep")


def performance_by_user(
    performance: DataFrame, access: DataFrame, rep: str | None = None
) -> DataFrame:
    """Return each user's slices: their own rep's if restricted, otherwise those for `rep` or the all-rep totals."""
    return _join_user_grants(
        _explode_by_access_scope(
            performance.drop("scope"), F.col("sales_rep").eqNullSafe(rep)
        ),
        access,
    )


def commission_by_user(
    payouts: DataFrame, access: DataFrame, rep: str | None = None
) -> DataFrame:
    """Build each user's commission report from the `payouts` they can access, pre-filtered to `rep` if one is given."""
    is_one_rep = ~F.col("sees_all") | F.lit(rep is not None)
    return _join_user_grants(
        build_reports_by_keys(
            _explode_by_access_scope(payouts, F.lit(True)),
            [*_ACCESS_SCOPE_KEYS, "comm_year"],
            is_one_rep,
        ),
        access,
    )
