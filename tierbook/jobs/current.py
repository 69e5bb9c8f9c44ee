"""Run queries against the latest tables written by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.operators.joins import filter_not_null
from tierbook.operators.ordered import number_rows
from tierbook.sources.folders import exists
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse

# Maps each table with an id column to that column and the sort order used to assign missing ids.
_ENTRY_ORDER = {
    "tier_thresholds": ("threshold_id", ["upload_id", "row_no"]),
    "territories": ("territory_id", ["office_id", "position"]),
    "rep_rates": ("rate_id", ["office_id", "position"]),
}


def _assign_missing_ids(
    df: DataFrame, id_column: str, order_by: Sequence[str]
) -> DataFrame:
    """Assign sequential ids to rows without one, starting after the current maximum."""
    if id_column not in df.columns:
        return number_rows(df, [], order_by, id_column)
    max_id = df.agg(F.zeroifnull(F.max(id_column))).scalar()
    numbered = number_rows(df.filter(F.isnull(id_column)), [], order_by, id_column)
    return filter_not_null(df, id_column).unionByName(
        numbered.withColumn(id_column, F.col(id_column) + max_id)
    )


class CurrentInputs(Inputs):
    """Input tables read from the warehouse if a job has saved them, falling back to `inputs`.

    Every built-in query accepts this in place of its data folder.
    """

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        if not exists(inputs.spark, warehouse.folder):
            raise FileNotFoundError(f"There is no warehouse at {warehouse.folder}")
        super().__init__(inputs.spark, inputs)
        self._warehouse = warehouse

    def _read(self, name: str) -> DataFrame:
        input_df = super()._read(name)
        if not self._warehouse.has(name):
            return input_df
        saved_df = self._warehouse.read(name)
        return (
            _assign_missing_ids(saved_df, *_ENTRY_ORDER[name])
            if name in _ENTRY_ORDER
            else saved_df
        ).select(*input_df.columns)
