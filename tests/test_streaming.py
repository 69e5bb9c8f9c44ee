"""Tests for streaming jobs across restarts, with late-arriving and duplicate records."""

import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    parse_utc_timestamp,
    write_tables,
)
from tierbook.sources.inputs import SCHEMAS, Inputs
from tierbook.sources.tables import Table
from tierbook.sources.warehouse import Warehouse
from tierbook.streaming.lines import ThresholdAlertsJob, TieredPayoutJob
from tierbook.streaming.uploads import EditStateJob


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Return a helper that writes rows to the inbox, runs a new job instance to completion and returns its result."""
    input_dir = write_tables(
        tmp_path / "inputs",
        rep_rates=[(1, 1, "Ann", None, Decimal("0.1"), Decimal("0.3"))],
        tier_thresholds=[(1, 1, "Storage", "Ann", 2025, Decimal(100))],
    )
    monkeypatch.setattr("tierbook.sources.tables.MAX_WRITES", 2)
    inbox_dir = tmp_path / "inbox"
    inbox_dir.mkdir()

    def run_job(job_type, *rows):
        job = job_type(
            Inputs(spark, input_dir), Warehouse(spark, str(tmp_path / "warehouse"))
        )
        if rows:
            pq.write_table(
                make_arrow_table(SCHEMAS[job.source], rows),
                inbox_dir / f"{uuid.uuid4()}.parquet",
            )
        job.start(str(inbox_dir)).awaitTermination()
        return job.result()

    return run_job


def make_sale(month, amount, saved_at="2025-06-01"):
    keys = {
        "sales_rep": "Ann",
        "product_line": "Storage",
        "comm_period": f"2025-0{month}",
    }
    return keys | {
        "sales_amount": Decimal(amount),
        "revenue_amount": Decimal(amount),
        "saved_at": parse_utc_timestamp(saved_at),
    }


def test_late_return_reverts_threshold_crossing_after_batch_replay(deliver):
    class FailAfterWriteJob(TieredPayoutJob):
        def save_batch(self, batch_df, batch_id):
            assert (
                batch_df.sparkSession.conf.get("spark.sql.adaptive.enabled") == "true"
            )
            super().save_batch(batch_df, batch_id)
            raise OSError("stopped before the batch was committed")

    payouts_df = deliver(
        TieredPayoutJob, make_sale(2, 60), make_sale(3, 40), make_sale(4, 10)
    )
    assert_same_rows(
        payouts_df.select("phase", "payout"),
        [("tier1", 6), ("crossing", 24), ("tier2", 3)],
    )
    with pytest.raises(StreamingQueryException, match="OSError: stopped before"):
        deliver(FailAfterWriteJob, make_sale(2, -20))
    assert_same_rows(
        deliver(TieredPayoutJob).select("phase", "payout"),
        [("tier1", 4), ("tier1", 4), ("tier1", 1)],
    )


def test_only_earlier_saved_lines_update_or_retract_alert(deliver):
    def run_alerts_job(*rows):
        return deliver(ThresholdAlertsJob, *rows).select("alert_at", "sales_at_alert")

    initial_df = run_alerts_job(
        make_sale(1, 90, "2025-02-01"),
        make_sale(1, 30, "2025-04-01"),
        make_sale(1, -50, "2025-05-01"),
    )
    assert_same_rows(initial_df, [(parse_utc_timestamp("2025-04-01"), 120)])
    assert_same_rows(
        run_alerts_job(make_sale(1, 10, "2025-02-01")),
        [(parse_utc_timestamp("2025-02-01"), 100)],
    )
    assert_same_rows(run_alerts_job(make_sale(1, -31, "2025-01-01")), [])


@pytest.mark.parametrize("job_type", [TieredPayoutJob, ThresholdAlertsJob])
def test_single_line_batch_prunes_partitions_and_is_idempotent(
    spark, tmp_path, monkeypatch, job_type
):
    input_dir = write_tables(
        tmp_path / "inputs",
        tier_thresholds=[(1, 1, "Storage", "Ann", 2025, Decimal(100))],
    )
    job = job_type(
        Inputs(spark, input_dir), Warehouse(spark, str(tmp_path / "warehouse"))
    )
    other_sales = [
        make_sale(1, 5) | {"sales_rep": f"Rep {n}", "comm_period": f"202{4 + n % 2}-01"}
        for n in range(20)
    ]
    job.save_batch(make_df(spark, "master_lines", [make_sale(1, 60), *other_sales]), 0)

    scanned_paths, original_scan = [], Table._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            Table,
            "_scan",
            lambda table, paths: scanned_paths.extend(paths)
            or original_scan(table, paths),
        )
        for _ in range(2):
            job.save_batch(make_df(spark, "master_lines", [make_sale(1, 50)]), 1)
    assert len({path.partition("/comm_year=")[2] for path in scanned_paths}) == 1
    assert 110 in tuple(job.result().filter("sales_rep = 'Ann'").first())


def test_edits_are_deduplicated_and_applied_in_event_time_order(deliver):
    line_key = {"upload_id": 1, "row_no": 5}
    restore_edit = line_key | {
        "edit_id": 1,
        "deleted": False,
        "sales_rep": "Ann",
        "edited_at": parse_utc_timestamp("2026-05-02"),
    }
    delete_edit = line_key | {
        "edit_id": 2,
        "deleted": True,
        "sales_rep": "Bo",
        "customer_key": "Lab",
    }
    deliver(EditStateJob, restore_edit)
    state_df = deliver(
        EditStateJob,
        restore_edit,
        delete_edit | {"edited_at": parse_utc_timestamp("2026-05-01")},
    )
    columns = ("deleted", "sales_rep", "customer_key", "last_edit_id", "edit_count")
    assert_same_rows(state_df.select(*columns), [(False, "Ann", "Lab", 1, 2)])
