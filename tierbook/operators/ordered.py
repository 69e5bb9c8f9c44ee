"""Window operations over groups of any size.

A plain window processes each group in a single task. These operators split groups into blocks of consecutive
positions, run windows within each block, and use only a row or two per block to carry state across boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tierbook.functions import ColumnOrName
from tierbook.operators.joins import all_of, lookup_join, filter_not_null
from tierbook.operators.staging import materialize

BLOCK_ROWS_SETTING = "spark.tierbook.blockRows"
DEFAULT_BLOCK_ROWS = 16_384

_BLOCK_COLUMN = "_block"


@dataclass(frozen=True)
class RowOrder:
    """An ordering of rows, partitioned by `keys` and sorted by an integer `position` unique within each group.

    Each block spans `block_size` positions, defaulting to the session's `spark.tierbook.blockRows`.
    """

    keys: tuple[str, ...]
    position: str
    block_size: int | None = None
    spans_blocks: bool = True

    def _size(self, df: DataFrame) -> int:
        return self.block_size or int(
            df.sparkSession.conf.get(BLOCK_ROWS_SETTING, str(DEFAULT_BLOCK_ROWS))
        )

    def in_blocks(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            _BLOCK_COLUMN, F.expr(f"floor({self.position} / {self._size(df)})")
        )

    def fitted_to(self, df: DataFrame) -> RowOrder:
        """Return a copy, valid for `df` or any subset, that skips cross-block work if all rows are in block 0.

        For a stored table, the check uses Parquet statistics without scanning the rows.
        """
        outside_first_block = df.filter(
            f"{self.position} < 0 OR {self.position} >= {self._size(df)}"
        )
        return replace(self, spans_blocks=not outside_first_block.isEmpty())

    @property
    def within_block(self) -> WindowSpec:
        return Window.partitionBy(*self.keys, _BLOCK_COLUMN).orderBy(self.position)

    @property
    def block_so_far(self) -> WindowSpec:
        return self.within_block.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )

    @property
    def earlier_blocks(self) -> WindowSpec:
        return (
            Window.partitionBy(*self.keys)
            .orderBy(_BLOCK_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )


def _with_block_carry(
    df: DataFrame, summaries: DataFrame, order: RowOrder, carry_exprs: Sequence[Column]
) -> DataFrame:
    """Add a struct `_above` of `carry_exprs` from preceding blocks. It is null in first blocks, which hold most rows."""
    has_prior_block = F.count("*").over(order.earlier_blocks) > 0
    carry = summaries.select(
        *order.keys,
        _BLOCK_COLUMN,
        F.when(has_prior_block, F.struct(*carry_exprs)).alias("_above"),
    )
    return lookup_join(
        df,
        filter_not_null(carry, "_above"),
        [*order.keys, _BLOCK_COLUMN],
        match_nulls=True,
    )


def forward_fill(df: DataFrame, order: RowOrder, columns: Sequence[str]) -> DataFrame:
    """Replace each null in `columns` with the last preceding non-null value in its group."""
    blocks = order.in_blocks(df)
    running_window = order.block_so_far
    filled = blocks.withColumns(
        {name: F.last(name, True).over(running_window) for name in columns}
    )
    if order.spans_blocks:
        last_values = blocks.groupBy(*order.keys, _BLOCK_COLUMN).agg(
            *[
                F.max_by(name, F.when(F.isnotnull(name), F.col(order.position))).alias(
                    name
                )
                for name in columns
            ]
        )
        preceding_window = order.earlier_blocks
        carry_exprs = [
            F.last(name, True).over(preceding_window).alias(name) for name in columns
        ]
        filled = _with_block_carry(filled, last_values, order, carry_exprs).withColumns(
            {name: F.coalesce(name, f"_above.{name}") for name in columns}
        )
    return filled.drop(_BLOCK_COLUMN, "_above")


def with_running_totals(
    df: DataFrame, order: RowOrder, sums: Mapping[str, ColumnOrName]
) -> DataFrame:
    """Add a running total, including the current row, for each name and value in `sums`. Nulls count as 0."""
    blocks = order.in_blocks(df)
    running_window = order.block_so_far
    summed = blocks.withColumns(
        {
            name: F.sum(F.zeroifnull(value)).over(running_window)
            for name, value in sums.items()
        }
    )
    if order.spans_blocks:
        block_sums = blocks.groupBy(*order.keys, _BLOCK_COLUMN).agg(
            *[F.sum(value).alias(name) for name, value in sums.items()]
        )
        carry_exprs = [
            F.sum(name).over(order.earlier_blocks).alias(name) for name in sums
        ]
        summed = _with_block_carry(summed, block_sums, order, carry_exprs).withColumns(
            {name: F.col(name) + F.zeroifnull(f"_above.{name}") for name in sums}
        )
    return summed.drop(_BLOCK_COLUMN, "_above")


def with_neighbours(
    df: DataFrame, order: RowOrder, columns: Sequence[str], offsets: Mapping[str, int]
) -> DataFrame:
    """Add a lead/lag struct of `columns` for each of `offsets`, or null if the group has no row at that offset.

    The first window resolves neighbours within a block. The second moves each group's few block-boundary
    rows into one partition to resolve the rest, while interior rows stay partitioned by block.
    """
    block_window = order.within_block
    result = (
        order.in_blocks(df)
        .withColumn("_own", F.struct(*columns))
        .withColumns(
            {
                name: F.lead("_own", offset).over(block_window)
                for name, offset in offsets.items()
            }
        )
    )
    if order.spans_blocks:
        max_offset = max(abs(offset) for offset in offsets.values())
        is_interior = all_of(
            F.lead(order.position, offset).over(block_window).isNotNull()
            for offset in (-max_offset, max_offset)
        )
        result = result.withColumn(
            _BLOCK_COLUMN, F.when(is_interior, F.col(_BLOCK_COLUMN))
        ).withColumns(
            {
                name: F.coalesce(name, F.lead("_own", offset).over(block_window))
                for name, offset in offsets.items()
            }
        )
    return result.drop(_BLOCK_COLUMN, "_own")


def _range_sort_and_materialize(
    df: DataFrame, order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Range-partition and sort `df`, adding the partition ID `_range` and a `_sequence` consecutive within it.

    Range boundaries are sampled and can change on recomputation, so the result is materialized before use.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    numbered = sorted_df.withColumns(
        {"_range": F.spark_partition_id(), "_sequence": F.monotonically_increasing_id()}
    )
    return materialize(numbered, "sorted")


def _with_constant_key(df: DataFrame) -> DataFrame:
    """Add a constant key to avoid Spark's unpartitioned window warning on the few block summary rows."""
    return df.withColumn("_group", F.lit(0))


def number_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    output_col: str = "position",
) -> DataFrame:
    """Add a 1-based bigint row number within each group. `order_by` should have no ties."""
    if not keys:
        return number_rows(
            _with_constant_key(df), ["_group"], order_by, output_col
        ).drop("_group")
    sorted_df = _range_sort_and_materialize(df, [*keys, *order_by])
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_offsets = (
        sorted_df.groupBy(*keys, "_range")
        .agg(F.count("*").alias("size"), F.min("_sequence").alias("first"))
        .select(
            *keys,
            "_range",
            (F.zeroifnull(F.sum("size").over(preceding_window)) - F.col("first")).alias(
                "_shift"
            ),
        )
    )
    return (
        lookup_join(sorted_df, partition_offsets, [*keys, "_range"], match_nulls=True)
        .withColumn(output_col, F.col("_sequence") + F.col("_shift") + 1)
        .drop("_range", "_sequence", "_shift")
    )


def rank_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    output_col: str,
    *,
    descending: bool = False,
) -> DataFrame:
    """Rank rows within each group by `order_col`, with gaps after ties as in SQL `RANK`. Nulls sort last."""
    if not keys:
        return rank_rows(
            _with_constant_key(df),
            ["_group"],
            order_col,
            output_col,
            descending=descending,
        ).drop("_group")
    sort_expr = (
        F.desc_nulls_last(order_col) if descending else F.asc_nulls_last(order_col)
    )
    value_counts = _range_sort_and_materialize(
        df.groupBy(*keys, order_col).agg(F.count("*").alias("tied")), [*keys, sort_expr]
    )
    ranks = with_running_totals(
        value_counts, RowOrder(tuple(keys), "_sequence"), {"through": "tied"}
    ).select(*keys, order_col, (F.col("through") - F.col("tied") + 1).alias(output_col))
    return lookup_join(df, ranks, [*keys, order_col], match_nulls=True)
