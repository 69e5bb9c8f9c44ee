"""Year, rep and product line filters, applied to a report's inputs before any computation."""

from __future__ import annotations

import datetime
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import all_of, any_of
from tierbook.reports.explore import get_access_grants
from tierbook.sources.inputs import Inputs


@dataclass(frozen=True)
class Selection:
    """A report filter on year, rep (exact match) and product line (case-insensitive).

    A field set to None matches all values. If `allowed` is false, the selection matches no rows.
    """

    year: int | None = None
    rep: str | None = None
    product_line: str | None = None
    allowed: bool = True

    def for_user(self, access: DataFrame, user_id: int) -> Selection:
        """Restrict the selection to a user's access grant, which is collected eagerly to allow predicate pushdown."""
        grant = get_access_grants(access).filter(F.col("user_id") == user_id).first()
        if grant is not None and grant.sees_all:
            return self
        if grant is None or self.rep not in (None, grant.sales_rep):
            return replace(self, allowed=False)
        return replace(self, rep=grant.sales_rep)

    def has_year(self, column: str) -> Column:
        return F.lit(self.allowed) & (
            F.lit(True) if self.year is None else F.col(column) == self.year
        )

    def has_rep(
        self, normalize: Callable[[Column], Column] = lambda name: name
    ) -> Column:
        return (
            F.lit(True)
            if self.rep is None
            else normalize(F.col("sales_rep")) == normalize(F.lit(self.rep))
        )

    def has_line(self, column: str = "product_line") -> Column:
        return (
            F.lit(True)
            if self.product_line is None
            else F.lower(column) == F.lower(F.lit(self.product_line))
        )

    def covers(self, year_column: str, product_line_column: str = "line_key") -> Column:
        """Return a predicate that matches the selection against `sales_rep` and the two given columns."""
        return all_of(
            [
                self.has_year(year_column),
                self.has_rep(),
                self.has_line(product_line_column),
            ]
        )

    def is_commissioned(self) -> Column:
        """Return a predicate for stored lines whose commission period is in the selected year."""
        return (
            F.lit(True)
            if self.year is None
            else F.col("comm_period").startswith(f"{self.year:04}-")
        )

    def needs_line(self) -> Column:
        """Return the predicate for stored lines, matching the year on either revenue date or commission period."""
        base_filter = all_of([F.lit(self.allowed), self.has_rep(), self.has_line()])
        if self.year is None:
            return base_filter
        in_revenue_year = F.col("rev_date").between(
            datetime.date(self.year, 1, 1), datetime.date(self.year, 12, 31)
        )
        return base_filter & (in_revenue_year | self.is_commissioned())


class SelectedInputs(Inputs):
    """Inputs that use predicate pushdown to read only the lines and commission plan rows needed by `selections`.

    Results within a selection match those from the unfiltered tables. Results outside it are incomplete, and
    `Selection.covers` filters them out.
    """

    _NEEDED: dict[str, Callable[[Selection], Column]] = {
        "master_lines": Selection.needs_line,
        "rep_rates": Selection.has_rep,
        "rep_objectives": lambda selection: selection.covers(
            "plan_year", "product_line"
        ),
        "tier_thresholds": lambda selection: selection.has_year("plan_year")
        & selection.has_rep(F.lower)
        & selection.has_line(),
    }

    def __init__(self, inputs: Inputs, selections: Sequence[Selection]):
        super().__init__(inputs.spark, inputs)
        self._selections = selections

    def _read(self, name: str) -> DataFrame:
        df = super()._read(name)
        return (
            df.filter(any_of(map(self._NEEDED[name], self._selections)))
            if name in self._NEEDED
            else df
        )


def select_inputs(
    inputs: Inputs, selection: Selection, user_id: int | None = None
) -> tuple[Inputs, Selection]:
    """Return the filtered inputs and the selection, both restricted to the user's access if `user_id` is given."""
    if user_id is not None:
        selection = selection.for_user(inputs["user_access"], user_id)
    return SelectedInputs(inputs, [selection]), selection
