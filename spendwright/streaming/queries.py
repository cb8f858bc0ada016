"""One-off runs of the streaming jobs, each streaming an input table into a temporary store."""

from pyspark.sql import DataFrame, SparkSession

from spendwright.sources.folder import InputFolder
from spendwright.sources.store import Store
from spendwright.streaming import archives, runner
from spendwright.streaming.arrivals import ARRIVALS
from spendwright.streaming.jobs import JOBS
from spendwright.streaming.transactions import ALERTS_TABLE, CURRENT_TABLE, TOTALS_TABLE
from spendwright.warehouse import Warehouse


def _run_streaming_job(
    spark: SparkSession, folder: str, name: str, table: str = "contract_transactions"
) -> Store:
    store = Store.scratch(spark, "trial")
    job = JOBS[name](Warehouse.open(spark, folder))
    runner.run_available_now(store, job, InputFolder(spark, folder).stream(table))
    return store


def stream_archive_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest a stream of archives and return each file's load status and raw table totals."""
    return archives.summarize_file_status(
        _run_streaming_job(spark, folder, archives.DELIVERIES, "source_archives")
    )


def stream_current_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Stream raw rows and return the latest version of each transaction."""
    return _run_streaming_job(spark, folder, CURRENT_TABLE)[CURRENT_TABLE]


def stream_category_month_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally aggregate monthly spend by category group and supplier, net of corrections."""
    return _run_streaming_job(spark, folder, TOTALS_TABLE)[TOTALS_TABLE]


def stream_extension_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return alerts for streamed modifications that significantly extend an award's end date."""
    return _run_streaming_job(spark, folder, ALERTS_TABLE)[ALERTS_TABLE]


def stream_late_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the new, late, corrected, unchanged and stale transactions in each load."""
    return _run_streaming_job(spark, folder, ARRIVALS)[ARRIVALS]
