"""Ingestion job: clean, correct, validate, save and price statements, then close the commission run."""

from __future__ import annotations

import logging
from enum import Enum, auto
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierbook.commission.pricing import get_effective_rates, price_lines
from tierbook.commission.scenarios import compute_payout_adjustments
from tierbook.commission.tiers import build_threshold_notices, compute_monthly_payouts
from tierbook.functions.money import TOTAL_TYPE
from tierbook.jobs.sales_book import SalesStore
from tierbook.operators.joins import lookup_join
from tierbook.operators.staging import run_concurrently, scratch_scope
from tierbook.reports.commission import build_agency_report
from tierbook.sources.inputs import Inputs
from tierbook.sources.warehouse import Warehouse
from tierbook.statements.formats import FORMATS
from tierbook.statements.validation import (
    ACCEPTED,
    ValidationResult,
    validate_statements,
)

logger = logging.getLogger(__name__)

# Processing stages of an upload.
REFUSED = "refused"
SAVED = "saved"
PRICED = "priced"


class OverwriteProtection(Enum):
    """Which existing months require confirmation to overwrite. Each level includes the previous ones."""

    OPENING_LINES = auto()
    EARLIER_RUNS = auto()
    EARLIER_UPLOADS = auto()


class IngestJob:
    """Ingest the statements in `inputs` into a warehouse.

    All state is stored in the warehouse. The `journal` records each stage of an upload after it completes,
    and every stage is idempotent, so a new job resumes where a failed one stopped.

    By default, overwriting a month requires confirmation if it had lines at the start of the run. With
    `OverwriteProtection.OPENING_LINES`, validation results are independent of upload order and batching.

    Attributes:
        book: The master and fact tables.
        journal: Each upload's status, stage and the number of the run that first processed it.
        quarantine: The rejected uploads and their validation findings.
    """

    def __init__(
        self,
        inputs: Inputs,
        warehouse: Warehouse,
        protection: OverwriteProtection = OverwriteProtection.EARLIER_RUNS,
    ):
        self._spark = inputs.spark
        self._inputs = inputs
        self._warehouse = warehouse
        self._protect = protection
        self._rates = get_effective_rates(inputs["rep_rates"])
        self.book = SalesStore(warehouse, inputs["master_lines"])
        self.journal = warehouse.table(
            "upload_journal",
            f"""upload_id bigint, source string, run_no int, status string, line_count bigint, sales {TOTAL_TYPE},
                stage string""",
            key=["upload_id"],
        )
        self.quarantine = warehouse.table(
            "statement_quarantine",
            "upload_id bigint, status string, reason string, row_no bigint, detail string",
            key=["upload_id"],
        )

    def run(self, *, retry_refused: bool = False) -> None:
        """Save new statements, reprice the affected sources, and write the threshold notices."""
        self.save_statements(retry_refused=retry_refused)
        self.refresh_facts()
        notices = build_threshold_notices(
            self.book.facts.read(), self._inputs["tier_thresholds"]
        )
        self._warehouse.publish("threshold_notices", notices)

    def save_statements(
        self, *, retry_refused: bool = False, price: bool = False
    ) -> None:
        """Validate statements not yet in the journal, quarantine the rejected ones and save the rest.

        `retry_refused` also revalidates rejected uploads, for use once their corrections have arrived. With
        `price`, the overwritten months are priced into the existing fact table immediately, so they need no
        `refresh_facts` call.
        """
        journal = self.journal.read()
        processed = (
            journal.filter(F.col("stage") != REFUSED) if retry_refused else journal
        )
        pending = self._statements().join(processed, "upload_id", "left_anti")
        min_upload_id, max_upload_id = pending.agg(
            F.min("upload_id"), F.max("upload_id")
        ).first()
        if min_upload_id is None:
            logger.info("No new statements")
            run_concurrently(self._spark, self.book.open_master, self.book.open_log)
            return

        def validate() -> ValidationResult:
            batch, findings = self._batch(pending, min_upload_id, max_upload_id)
            return validate_statements(
                batch,
                detailed=True,
                filled_months=partial(self._protected_months, pending),
                in_turn=self._protect is OverwriteProtection.EARLIER_UPLOADS,
                known_findings=findings,
            )

        with scratch_scope(self._spark):
            *_, validation = run_concurrently(
                self._spark, self.book.open_master, self.book.open_log, validate
            )
            run_concurrently(
                self._spark,
                lambda: self._quarantine(validation),
                lambda: self.book.save(
                    validation.accepted_lines, self._rates if price else None
                ),
            )
            self._enter(validation.verdicts, journal, PRICED if price else SAVED)

    def refresh_facts(self) -> None:
        """Reprice, at the current rates, every source with uploads that are saved but not yet priced."""
        unpriced = self.journal.read().filter(F.col("stage") == SAVED)
        sources = [row.source for row in unpriced.select("source").distinct().collect()]
        logger.info("Sources with new lines to price: %s", sources)
        if not self.book.facts.exists():
            self.book.refresh_facts(self._rates)
        elif sources:
            self.book.refresh_facts(self._rates, sources)
        if sources:
            self.journal.replace(unpriced.withColumn("stage", F.lit(PRICED)))

    def publish_payouts(self) -> DataFrame:
        """Publish the monthly payouts and commission report from the fact table, and return the payouts."""
        payouts = compute_monthly_payouts(
            self.book.facts.read(), self._inputs["tier_thresholds"]
        )
        payouts = self._warehouse.publish("payouts", payouts)
        self._warehouse.publish("commission_report", build_agency_report(payouts))
        return payouts

    def _statements(self) -> DataFrame:
        return self._inputs["uploads"].filter(F.col("layout").isin(list(FORMATS)))

    def _batch(
        self, pending: DataFrame, min_upload_id: int, max_upload_id: int
    ) -> tuple[Inputs, DataFrame | None]:
        """Return the inputs for the `pending` uploads and any findings known before validation.

        The id range filter is pushed down to Parquet to skip the rows and edits of previously processed uploads.
        """
        in_id_range = F.col("upload_id").between(min_upload_id, max_upload_id)
        filtered_tables = {
            name: self._inputs[name].filter(in_id_range)
            for name in ("statement_rows", "row_edits")
        }
        return self._inputs.using(uploads=pending, **filtered_tables), None

    def _protected_months(self, pending: DataFrame, lines: DataFrame) -> DataFrame:
        """Return the months that require confirmation to overwrite.

        Partial writes from a failed run belong to uploads that are still `pending`, so they are excluded.
        """
        months = self.book.filled_months(lines)
        if self._protect is OverwriteProtection.OPENING_LINES:
            return months.filter(F.isnull("upload_id"))
        return lookup_join(
            months, pending.select("upload_id"), "upload_id", "left_anti"
        )

    def _quarantine(self, validation: ValidationResult) -> None:
        findings = lookup_join(
            validation.findings,
            validation.verdicts.select("upload_id", "status"),
            "upload_id",
        )
        self.quarantine.replace(findings, cleared=validation.verdicts)

    def _enter(self, verdicts: DataFrame, journal: DataFrame, stage: str) -> None:
        current_run_no = journal.agg(F.zeroifnull(F.max("run_no")) + 1).scalar()
        entries = verdicts.join(
            journal.select("upload_id", "run_no"), "upload_id", "left"
        ).withColumns(
            {
                "run_no": F.coalesce("run_no", current_run_no),
                "stage": F.when(F.col("status") == ACCEPTED, stage).otherwise(REFUSED),
            }
        )
        self.journal.replace(entries)


def run_commission_close(inputs: Inputs, warehouse: Warehouse) -> DataFrame:
    """Ingest pending statements, publish the new payouts and report, and return the published adjustments.

    Adjustments are computed against the input `master_lines`, so the close is idempotent. Overwriting a
    month can shift a threshold crossing, so adjustments can also occur in months that no upload changed.
    """
    job = IngestJob(inputs, warehouse)
    job.run()
    thresholds = inputs["tier_thresholds"]
    baseline_payouts = compute_monthly_payouts(
        price_lines(inputs["master_lines"], get_effective_rates(inputs["rep_rates"])),
        thresholds,
    )
    return warehouse.publish(
        "payout_adjustments",
        compute_payout_adjustments(baseline_payouts, job.publish_payouts()),
    )
