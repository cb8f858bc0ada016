"""Check that live tables reach the same state regardless of batching, batch order and restarts."""

from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from spendwright.plans.ingest import LOAD_LOG, RAW_TABLE
from spendwright.sources.schemas import INPUT_SCHEMAS
from spendwright.sources.store import Store
from spendwright.streaming import archives, arrivals, queries, runner, transactions
from spendwright.streaming.jobs import JOBS
from spendwright.warehouse import Warehouse
from tests import plain_loading as plain
from tests import tangled
from tests.builders import (
    make_arrow_table,
    make_input_df,
    read_input,
    make_record,
    make_archive_rows,
    zip_records,
)
from tests.compare import assert_tables_equal, run_reference_query, values


def stream_batches(
    store: Store, job: runner.StreamingJob, table: str, *batches: list
) -> Store:
    """Write each batch to a Parquet file, then restart the job with one file per micro-batch."""
    input_dir = Path(store.root).with_name("inbox")
    input_dir.mkdir(exist_ok=True)
    for rows in batches:
        pq.write_table(
            make_arrow_table(table, rows),
            input_dir / f"{len(list(input_dir.iterdir()))}.parquet",
        )
    reader = store.spark.readStream.schema(INPUT_SCHEMAS[table]).option(
        "maxFilesPerTrigger", 1
    )
    reopened_store = Store(store.spark, store.root)
    runner.run_available_now(reopened_store, job, reader.parquet(str(input_dir)))
    return reopened_store


@pytest.mark.parametrize(
    ("name", "statement"),
    [
        (transactions.CURRENT_TABLE, "stream_current_transactions"),
        (transactions.TOTALS_TABLE, "stream_category_month_totals"),
        (transactions.ALERTS_TABLE, "stream_extension_alerts"),
        (arrivals.ARRIVALS, "stream_late_arrivals"),
    ],
)
def test_handles_out_of_order_overlapping_batches_across_restart(
    spark, store, tangled_data, name, statement
):
    rows = tangled.generate_records()
    job = JOBS[name](Warehouse.open(spark, tangled_data))
    stream_batches(store, job, RAW_TABLE, rows[:300], rows[250:500])
    final_store = stream_batches(store, job, RAW_TABLE, rows[500:] + rows[:40])
    assert_tables_equal(final_store[name], run_reference_query(tangled_data, statement))


def test_failed_batch_is_applied_exactly_once_on_retry(store):
    job = archives.ingest_job()

    def update_then_fail(change, batch):
        job.update(change, batch)
        raise InterruptedError

    batch = make_archive_rows(("a.zip", "2026-01-01", zip_records(make_record("a"))))
    with pytest.raises(StreamingQueryException):
        stream_batches(
            store, replace(job, update=update_then_fail), "source_archives", batch
        )
    resumed_store = stream_batches(store, job, "source_archives")

    replayed_df = make_input_df(store.spark, "source_archives", batch)
    runner.apply_batch_idempotently(resumed_store, job, replayed_df, 0)
    assert (resumed_store[RAW_TABLE].count(), resumed_store[LOAD_LOG].count()) == (1, 1)


def test_late_corrupt_volume_rolls_back_to_previous_delivery(store):
    # The invalid ZIP payloads are synthetic.
    volumes = make_archive_rows(
        ("a.zip", "2026-02-01", zip_records(make_record("new"))),
        ("b.zip", "2026-02-01", zip_records(make_record("only"))),
        ("a.zip", "2026-01-01", zip_records(make_record("old 1"))),
        ("a.zip", "2026-01-01", zip_records(make_record("old 2"))),
        ("a.zip", "2026-02-01", b"no zip"),
        ("b.zip", "2026-02-01", b"no zip"),
    )
    job = archives.ingest_job()
    key = "contract_transaction_unique_key"
    store = stream_batches(store, job, "source_archives", volumes[:3])
    assert values(store[RAW_TABLE], key) == [("new",), ("only",)]
    unused_folders = store.unused_folders(archives.get_fallback_folders(store))
    assert all(folder.endswith("receipts") for folder in unused_folders)

    store = stream_batches(store, job, "source_archives", volumes[3:4], volumes[4:])
    assert values(store[RAW_TABLE], key) == [("old 1",), ("old 2",)]
    assert values(store[LOAD_LOG], "source_file", "rows_loaded") == [("a.zip", 2)]
    unused_folders = store.unused_folders(archives.get_fallback_folders(store))
    rejected_df = store.read(
        [folder for folder in unused_folders if "delivery=" in folder], f"{key} string"
    )
    assert values(rejected_df.dropna()) == [("new",), ("only",)]
    status_df = archives.summarize_file_status(store).drop("loaded_at")
    assert values(status_df) == [("a.zip", 1, 1, 2, 200), ("b.zip", 0, 1, 0, 0)]


def test_archive_stream_keeps_latest_accepted_delivery_per_file(spark, sample_data):
    deliveries = plain.parse_deliveries(read_input(sample_data, "source_archives"))

    def get_expected_status(file_name: str) -> tuple:
        fetch_times = [
            fetched_at for file, fetched_at in deliveries if file == file_name
        ]
        accepted_times = [
            fetched_at
            for fetched_at in fetch_times
            if deliveries[file_name, fetched_at] is not None
        ]
        loaded_rows = plain.filter_in_scope(
            plain.latest_accepted(deliveries).get(file_name, [])
        )
        counts = len(accepted_times), len(fetch_times) - len(accepted_times)
        return (
            file_name,
            *counts,
            max(accepted_times, default=None),
            len(loaded_rows),
            plain.net_obligation(loaded_rows),
        )

    expected = [
        get_expected_status(name) for name in sorted({name for name, _ in deliveries})
    ]
    assert values(queries.stream_archive_ingest(spark, sample_data)) == expected
