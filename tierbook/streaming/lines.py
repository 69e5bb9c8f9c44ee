"""Streaming jobs that consume saved statement lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tierbook.commission.pricing import (
    get_effective_rates,
    price_lines,
    pricing_error_reason,
)
from tierbook.commission.tiers import (
    GROUP_KEY,
    THRESHOLD_KEY,
    apply_tier_rule,
    get_effective_thresholds,
    aggregate_monthly_totals,
    with_threshold_progress,
    with_group_key,
)
from tierbook.functions.money import (
    MONEY_TYPE,
    TOTAL_TYPE,
    as_total,
    attainment,
    total,
    totals,
)
from tierbook.functions.periods import make_period, date_to_period
from tierbook.operators.joins import lookup_join, union_all, filter_not_null
from tierbook.operators.ordered import RowOrder, with_running_totals
from tierbook.operators.staging import materialize, scratch_scope
from tierbook.sources.inputs import Inputs
from tierbook.sources.tables import Table
from tierbook.sources.warehouse import Warehouse
from tierbook.streaming.base import StreamingJob

_GROUP_SCHEMA = "sales_rep string, line_key string, comm_year int"

NUM_REP_BUCKETS = 4

_MICROSECONDS_PER_HOUR = 3_600_000_000


class _PartitionedJob(StreamingJob):
    """A job with tables partitioned by commission year and rep bucket, so batches read only the affected partitions.

    `rep_buckets` is encoded in the partition column name, so an existing table keeps its original bucket count.
    """

    source = "master_lines"

    def __init__(self, inputs: Inputs, warehouse: Warehouse, rep_buckets: int):
        super().__init__(inputs, warehouse)
        if warehouse.has(self.name):
            rep_buckets = int(
                Table.at(self.spark, warehouse.path(self.name))
                .partition_by[-1]
                .rpartition("_")[2]
            )
        self._buckets = rep_buckets
        self._bucket = f"bucket_of_{rep_buckets}"
        self._thresholds = materialize(
            get_effective_thresholds(inputs["tier_thresholds"]), "thresholds"
        )

    def _table(self, name: str, columns_ddl: str, key: Sequence[str]) -> Table:
        schema = f"{_GROUP_SCHEMA}, {columns_ddl}, {self._bucket} int"
        return self.warehouse.table(
            name, schema, [*key, self._bucket], ["comm_year", self._bucket]
        )

    def _bucketed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            self._bucket,
            F.pmod(F.xxhash64("sales_rep"), F.lit(self._buckets)).cast("int"),
        )


class PricedFactsJob(StreamingJob):
    """Prices each line and appends it to a Parquet table. The file sink's metadata log ensures exactly-once output."""

    name = "priced_lines"
    source = "master_lines"

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        super().__init__(inputs, warehouse)
        self._rates = materialize(get_effective_rates(inputs["rep_rates"]), "rates")

    def _priced(self, lines: DataFrame) -> DataFrame:
        return price_lines(lines, self._rates).select(
            *"line_id comm_period sales_rep product_line revenue_amount tier1_amount tier2_diff".split(),
            pricing_error_reason().alias("problem"),
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return (
            self._priced(stream)
            .writeStream.format("parquet")
            .option("path", self.warehouse.path(self.name))
        )

    def result(self) -> DataFrame:
        schema = self._priced(self.inputs[self.source]).schema
        return self.spark.read.schema(schema).parquet(self.warehouse.path(self.name))


class MonthlyAttainmentJob(StreamingJob):
    """Maintains each rep's sales and attainment per revenue month, upserting the months that a batch changes.

    The stateful aggregation emits totals rather than increments, so replaying a batch is idempotent.
    """

    name = "monthly_attainment"
    source = "master_lines"

    def __init__(self, inputs: Inputs, warehouse: Warehouse):
        super().__init__(inputs, warehouse)
        amounts_ddl = ", ".join(
            f"{name} {TOTAL_TYPE}"
            for name in ("sales", "revenue", "objective", "attainment")
        )
        schema = (
            f"sales_rep string, rev_period string, line_count bigint, {amounts_ddl}"
        )
        self.table = warehouse.table(self.name, schema, key=["sales_rep", "rev_period"])
        grouped_objectives = inputs["rep_objectives"].groupBy(
            "sales_rep", make_period("plan_year", "plan_month").alias("rev_period")
        )
        self._objectives = materialize(
            grouped_objectives.agg(F.sum("objective").alias("objective")), "objectives"
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        monthly_totals = (
            filter_not_null(stream, "sales_rep", "rev_date")
            .groupBy("sales_rep", date_to_period("rev_date").alias("rev_period"))
            .agg(
                F.count("*").alias("line_count"),
                *totals(sales="sales_amount", revenue="revenue_amount"),
            )
        )
        return monthly_totals.writeStream.outputMode("update").foreachBatch(
            self.save_batch
        )

    def save_batch(self, monthly_totals: DataFrame, batch_id: int) -> None:
        monthly_attainment = monthly_totals.join(
            self._objectives, list(self.table.key), "left"
        ).withColumns(
            {
                "objective": as_total("objective"),
                "attainment": attainment("sales", "objective"),
            }
        )
        self.table.replace(monthly_attainment)

    def result(self) -> DataFrame:
        return self.table.read()


class TieredPayoutJob(_PartitionedJob):
    """Maintains monthly payouts. Each batch recomputes the full year for every affected group.

    Monthly totals are stored in the payout table rather than Spark's state store, because stateful queries run
    without adaptive query execution, which the rate lookup needs to handle skewed reps. Each group records
    the ID of the last batch applied to it, so a replayed batch is not double-counted.
    """

    name = "current_payouts"

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, rep_buckets: int = NUM_REP_BUCKETS
    ):
        super().__init__(inputs, warehouse, rep_buckets)
        amounts_ddl = ", ".join(
            f"{name} {TOTAL_TYPE}"
            for name in ("sales", "tier1", "tier2_diff", "cum_sales", "payout")
        )
        self.table = self._table(
            self.name,
            f"comm_month int, phase string, {amounts_ddl}, batch_id bigint",
            GROUP_KEY,
        )
        self._rates = materialize(get_effective_rates(inputs["rep_rates"]), "rates")

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.save_batch)

    def save_batch(self, lines: DataFrame, batch_id: int) -> None:
        facts = price_lines(filter_not_null(lines, "sales_rep"), self._rates)
        with scratch_scope(self.spark):
            batch_totals = materialize(aggregate_monthly_totals(facts), "added-months")
            affected_partitions = self.table.partitions_of(self._bucketed(batch_totals))
            stored_totals = self.table.read(affected_partitions).join(
                batch_totals, list(GROUP_KEY), "left_semi"
            )
            is_replayed = F.bool_or(F.col("batch_id").eqNullSafe(batch_id)).over(
                Window.partitionBy(*GROUP_KEY)
            )
            merged_totals = (
                union_all(
                    [
                        batch_totals,
                        stored_totals.withColumn("rep_key", F.lower("sales_rep")),
                    ]
                )
                .withColumn("is_replayed", is_replayed)
                .filter("NOT is_replayed")
                .groupBy("rep_key", *GROUP_KEY, "comm_month")
                .agg(*totals("sales", "tier1", "tier2_diff"))
            )
            payouts = apply_tier_rule(
                with_threshold_progress(merged_totals, self._thresholds)
            )
            self.table.replace(
                self._bucketed(payouts).withColumn("batch_id", F.lit(batch_id))
            )

    def result(self) -> DataFrame:
        return self.table.read().select(
            *GROUP_KEY, "comm_month", "cum_sales", "phase", "payout"
        )


class ThresholdAlertsJob(_PartitionedJob):
    """Tracks the earliest `saved_at` at which each group's cumulative sales reached its threshold.

    Sales returns saved later do not retract an alert, but an out-of-order line can move or remove one. The job
    therefore stores each group's sales per timestamp, and each batch re-evaluates the affected groups.
    These sales are keyed by batch ID, so a replay overwrites them. Spark's state store is not used.
    """

    name = "sales_by_moment"

    def __init__(
        self, inputs: Inputs, warehouse: Warehouse, rep_buckets: int = NUM_REP_BUCKETS
    ):
        super().__init__(inputs, warehouse, rep_buckets)
        self.moments = self._table(
            self.name,
            f"saved_at timestamp, sales {TOTAL_TYPE}, batch_id bigint",
            ["comm_year", "batch_id"],
        )
        self.alerts = self._table(
            "threshold_alerts",
            f"threshold {MONEY_TYPE}, alert_at timestamp, sales_at_alert {TOTAL_TYPE}",
            GROUP_KEY,
        )

    def writer(self, stream: DataFrame) -> DataStreamWriter:
        return stream.writeStream.foreachBatch(self.save_batch)

    def save_batch(self, lines: DataFrame, batch_id: int) -> None:
        lines_by_timestamp = with_group_key(
            filter_not_null(lines, "sales_rep")
        ).groupBy(*GROUP_KEY, "saved_at")
        with scratch_scope(self.spark):
            batch_sales = materialize(
                self._bucketed(
                    lines_by_timestamp.agg(total("sales_amount").alias("sales"))
                ),
                "added-moments",
            )
            self.moments.replace(batch_sales.withColumn("batch_id", F.lit(batch_id)))
            affected_groups = (
                batch_sales.select(*GROUP_KEY, F.lower("sales_rep").alias("rep_key"))
                .distinct()
                .join(
                    filter_not_null(self._thresholds, "threshold"), list(THRESHOLD_KEY)
                )
            )
            sales_history = (
                lookup_join(
                    self.moments.read(self.moments.partitions_of(batch_sales)),
                    affected_groups,
                    GROUP_KEY,
                    "inner",
                )
                .groupBy(
                    *GROUP_KEY,
                    "threshold",
                    "saved_at",
                    F.unix_micros("saved_at").alias("at"),
                )
                .agg(*totals("sales"))
            )
            time_order = RowOrder(GROUP_KEY, "at", block_size=_MICROSECONDS_PER_HOUR)
            alerts = (
                with_running_totals(
                    materialize(sales_history, "moments"),
                    time_order,
                    {"sales_so_far": "sales"},
                )
                .filter(F.col("sales_so_far") >= F.col("threshold"))
                .groupBy(*GROUP_KEY, "threshold")
                .agg(
                    F.min("saved_at").alias("alert_at"),
                    F.min_by("sales_so_far", "at").alias("sales_at_alert"),
                )
            )
            self.alerts.replace(
                self._bucketed(alerts), cleared=self._bucketed(affected_groups)
            )

    def result(self) -> DataFrame:
        return self.alerts.read().drop(self._bucket)
