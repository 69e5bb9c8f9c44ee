"""Storage for sales lines and facts, where each statement overwrites the revenue months it covers.

Data is replaced by *overwrite key*: office, source, revenue month and, for the ledger, the exact product
line. The latest upload for each key wins, so any number of uploads can be applied in one pass, and the
result is independent of arrival order and batching. Lines with a null date or source are keyed by their
upload ID, so other uploads never overwrite them.
"""

from __future__ import annotations

import logging
import threading
from collections.abc import Collection
from dataclasses import replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierbook.commission.pricing import build_facts
from tierbook.functions.money import MONEY_TYPE
from tierbook.functions.periods import date_to_period, period_year
from tierbook.operators.joins import lookup_join, union_all, filter_not_null
from tierbook.operators.staging import run_concurrently, materialize
from tierbook.sources.inputs import SCHEMAS
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.batch import (
    SOURCE_STRUCT_TYPES,
    build_source_structs,
    row_hash,
    stored_row_hash,
)
from tierbook.statements.sheets import upload_sort_key

logger = logging.getLogger(__name__)

OVERWRITE_KEY = ("source", "rev_year", "rev_period", "office_id", "slot_part")

# Exports from this source cover only some product lines and must not overwrite the others.
SOURCE_OVERWRITTEN_BY_PRODUCT_LINE = "ledger"

# IDs of uploaded lines start here, so the IDs of the initial lines must be lower.
FIRST_UPLOADED_LINE_ID = 1 << 62
_UPLOAD_BITS, _ROW_BITS = 35, 26

_PARTITION_COLUMNS = ("source", "rev_year")
_LINEAGE_SCHEMA = (
    "upload_id bigint, row_no bigint, rev_year int, rev_period string, slot_part string"
)
_LOG_SCHEMA = """
    upload_id bigint, uploaded_at timestamp, source string, rev_year int, rev_period string, office_id bigint,
    slot_part string, lines_removed bigint, lines_added bigint"""
_SOURCE_SPECIFIC_SCHEMA = ", ".join(
    f"{name} {kind}" for name, kind in SOURCE_STRUCT_TYPES.items()
)
_MASTER_SCHEMA = f"{SCHEMAS['master_lines']}, {_LINEAGE_SCHEMA}, layout string, row_hash string, {_SOURCE_SPECIFIC_SCHEMA}"
_FACT_SCHEMA = f"""
    line_id bigint, office_id bigint, source string, data_source string, comm_period string, comm_year int,
    comm_month int, rev_date date, rev_month int, sales_rep string, product_line string,
    sales_amount {MONEY_TYPE}, revenue_amount {MONEY_TYPE}, tier1_amount {MONEY_TYPE}, tier2_diff {MONEY_TYPE}, {_LINEAGE_SCHEMA}"""


def _with_overwrite_key(lines: DataFrame) -> DataFrame:
    has_null_key = F.isnull("rev_date") | F.isnull("source")
    subkey = F.when(has_null_key, F.col("upload_id").cast("string")).when(
        F.col("source") == SOURCE_OVERWRITTEN_BY_PRODUCT_LINE, F.col("product_line")
    )
    return lines.withColumns(
        {
            "rev_year": F.year("rev_date"),
            "rev_period": date_to_period("rev_date"),
            "slot_part": subkey,
        }
    )


def _uploaded_line_id() -> Column:
    """Build a stable, unique line ID from the upload ID and row number.

    Values too large to bit-pack are hashed into a separate ID range.
    """
    total_bits = _UPLOAD_BITS + _ROW_BITS
    can_pack = (F.shiftright("upload_id", _UPLOAD_BITS) == 0) & (
        F.shiftright("row_no", _ROW_BITS) == 0
    )
    packed_id = F.shiftleft("upload_id", _ROW_BITS) + F.col("row_no")
    hashed_id = F.shiftrightunsigned(
        F.xxhash64("upload_id", "row_no"), 64 - total_bits
    ) + (1 << total_bits)
    return F.when(can_pack, packed_id).otherwise(hashed_id) + FIRST_UPLOADED_LINE_ID


def _get_overwrite_keys(lines: DataFrame) -> DataFrame:
    """Return the overwrite keys covered by each upload, with a `lines_added` count per key.

    A ledger upload covers every combination of its product lines and months, including those with no lines.
    Collecting its months into one array is safe because the number of calendar months is bounded.
    """
    upload_columns = ["upload_id", "uploaded_at"]
    line_counts = lines.groupBy(*upload_columns, *OVERWRITE_KEY).agg(
        F.count("*").alias("lines_added")
    )
    ledger = lines.filter(F.col("source") == SOURCE_OVERWRITTEN_BY_PRODUCT_LINE)
    months = ledger.groupBy("upload_id").agg(
        F.collect_set("rev_period").alias("months")
    )
    product_lines = ledger.select(
        *upload_columns, "source", "office_id", F.col("product_line").alias("slot_part")
    ).distinct()
    ledger_keys = (
        lookup_join(product_lines, months, "upload_id")
        .withColumn("rev_period", F.explode("months"))
        .withColumns({"rev_year": period_year("rev_period"), "lines_added": F.lit(0)})
    )
    return line_counts.unionByName(ledger_keys.drop("months"))


def _find_superseded_keys(log_entries: DataFrame) -> DataFrame:
    """Return the overwrite keys for which a new upload's lines are superseded by a later upload.

    There are usually far fewer superseded keys than winning keys, so the lines can be filtered without a shuffle.
    """
    grouped_entries = log_entries.filter("is_new").groupBy(*OVERWRITE_KEY, "upload_id")
    key_status = grouped_entries.agg(
        F.bool_or("is_latest").alias("is_won"), F.max("lines_added").alias("lines")
    )
    return materialize(
        key_status.filter("NOT is_won AND lines > 0").select(
            *OVERWRITE_KEY, "upload_id"
        ),
        "lost-claims",
    )


def _source_filter(sources: Collection[str | None]) -> Column:
    matches_source = F.col("source").isin(
        [source for source in sources if source is not None]
    )
    return matches_source | F.isnull("source") if None in sources else matches_source


class SalesStore:
    """A warehouse's sales tables, seeded with the previously stored lines in `initial_lines`.

    Multiple stores can share a warehouse by using a different table name `prefix` for each.

    Attributes:
        master: Cleaned lines, partitioned by source and revenue year. Uploaded lines also keep their
            source-specific columns in the `<source>_fields` struct.
        facts: The same lines with pricing applied. Each source can be overwritten independently.
        save_log: The number of lines each upload removed and added per overwrite key, in upload order. It is seeded
            with the initial lines under a null upload ID, so saving never has to read the master table.
    """

    def __init__(
        self, warehouse: Warehouse, initial_lines: DataFrame, prefix: str = ""
    ):
        self._spark = warehouse.spark
        null_lineage = dict.fromkeys(
            ("upload_id", "uploaded_at", "row_no", "layout"), F.lit(None)
        )
        self._opening_lines = _with_overwrite_key(
            initial_lines.withColumns(null_lineage | {"row_hash": stored_row_hash()})
        )
        master = warehouse.table(
            f"{prefix}master_lines", _MASTER_SCHEMA, OVERWRITE_KEY, _PARTITION_COLUMNS
        )
        self.master = replace(master, optional=tuple(SOURCE_STRUCT_TYPES))
        self.facts = warehouse.table(
            f"{prefix}facts", _FACT_SCHEMA, OVERWRITE_KEY, _PARTITION_COLUMNS
        )
        self.save_log = warehouse.table(
            f"{prefix}save_log", _LOG_SCHEMA, OVERWRITE_KEY, ["rev_year"]
        )
        self._opening_log = threading.Lock()

    def open_log(self) -> None:
        """Seed the save log from the initial lines if it doesn't exist. Blocks while another thread is seeding it."""
        with self._opening_log:
            if not self.save_log.exists():
                lines_by_key = self._opening_lines.groupBy(
                    *OVERWRITE_KEY, "upload_id", "uploaded_at"
                )
                self.save_log.store(
                    lines_by_key.agg(
                        F.lit(0).alias("lines_removed"),
                        F.count("*").alias("lines_added"),
                    )
                )

    def open_master(self) -> None:
        """Seed the master table with the initial lines if it doesn't exist."""
        if not self.master.exists():
            self.master.store(self._opening_lines)

    def filled_months(self, lines: DataFrame) -> DataFrame:
        """Return the `rev_month` values loaded by each `upload_id`, per office and source, for the years in `lines`."""
        self.open_log()
        log_entries = self.save_log.read(
            self.save_log.partitions_of(_with_overwrite_key(lines))
        )
        month = F.to_date(F.concat("rev_period", F.lit("-01"))).alias("rev_month")
        return filter_not_null(log_entries, "rev_period").select(
            "upload_id", "office_id", "source", month
        )

    def save(self, statement_lines: DataFrame, rates: DataFrame | None = None) -> None:
        """Save detailed statement lines, overwriting each key for which their upload is the latest.

        Only new lines are written; other offices, months and product lines are not read.
        If `rates` is given, the same keys are overwritten in the fact table. No other lines are repriced.
        """
        run_concurrently(self._spark, self.open_log, self.open_master)
        lines = _with_overwrite_key(statement_lines)
        log_entries = self._log_entries(lines)
        overwrite_keys = log_entries.filter("is_new AND is_latest")
        latest_lines = lookup_join(
            lines,
            _find_superseded_keys(log_entries),
            [*OVERWRITE_KEY, "upload_id"],
            "left_anti",
            match_nulls=True,
        ).withColumns(
            {"line_id": _uploaded_line_id(), "saved_at": F.col("uploaded_at")}
        )
        master_lines = latest_lines.withColumns(
            {"row_hash": row_hash(), **build_source_structs()}
        )
        writes = [
            lambda: self.save_log.replace(log_entries),
            lambda: self.master.replace(master_lines, cleared=overwrite_keys),
        ]
        if rates is not None:
            writes.append(
                lambda: self.facts.replace(
                    build_facts(latest_lines, rates), cleared=overwrite_keys
                )
            )
        run_concurrently(self._spark, *writes)
        if logger.isEnabledFor(logging.INFO):
            for totals in (
                log_entries.filter("is_new")
                .groupBy("source")
                .sum("lines_removed", "lines_added")
                .collect()
            ):
                logger.info("Source %s: removed %d lines and added %d", *totals)

    def refresh_facts(
        self, rates: DataFrame, sources: Collection[str | None] | None = None
    ) -> None:
        """Reprice all master lines for `sources` (default: all). Facts for other sources are unchanged."""
        partitions = None if sources is None else [(source,) for source in sources]
        lines = (
            self.master.read(partitions)
            if self.master.exists()
            else self._opening_lines
        )
        self.facts.store(
            build_facts(
                lines if sources is None else lines.filter(_source_filter(sources)),
                rates,
            ),
            partitions,
        )

    def _log_entries(self, lines: DataFrame) -> DataFrame:
        """Rebuild the log for each overwrite key covered by `lines`. Each upload removes what the previous one added.

        Late-arriving uploads are inserted in upload order, and a reprocessed upload replaces its original entry.
        """
        new_entries = _get_overwrite_keys(lines)
        existing_entries = self.save_log.read(
            self.save_log.partitions_of(lines)
        ).withColumn("is_new", F.lit(False))
        latest_attempt = F.max(F.struct("is_new", "lines_added")).alias("newest")
        key_window = Window.partitionBy(*OVERWRITE_KEY)
        ordered_window = key_window.orderBy(upload_sort_key())
        log_entries = (
            union_all([new_entries.withColumn("is_new", F.lit(True)), existing_entries])
            .repartition(*OVERWRITE_KEY)
            .groupBy(*OVERWRITE_KEY, "upload_id", "uploaded_at")
            .agg(latest_attempt)
            .select(
                *OVERWRITE_KEY,
                "upload_id",
                "uploaded_at",
                "newest.*",
                F.zeroifnull(F.lag("newest.lines_added").over(ordered_window)).alias(
                    "lines_removed"
                ),
                F.isnull(F.lead("newest.lines_added").over(ordered_window)).alias(
                    "is_latest"
                ),
                F.bool_or("newest.is_new").over(key_window).alias("is_claimed"),
            )
        )
        return materialize(log_entries.filter("is_claimed"), "log-entries")
