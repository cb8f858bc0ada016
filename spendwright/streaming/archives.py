"""Maintain each file's latest valid delivery in the raw table as volumes arrive in any order."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.operators.changes import REMOVED
from spendwright.operators.joins import semi_join, union_all
from spendwright.plans import ingest
from spendwright.plans.ingest import DELIVERY_KEYS, LOAD_LOG, LOG_KEYS, RAW_TABLE
from spendwright.session import materialize
from spendwright.settings import Scope
from spendwright.sources.archives import read_zip_files
from spendwright.sources.schemas import RAW_SCHEMA
from spendwright.sources.store import Transaction, Table, Tables
from spendwright.streaming.runner import StreamingJob

DELIVERIES = "deliveries"


def _merge_delivery_batches(delivery_batches: DataFrame) -> DataFrame:
    """Aggregate per-batch delivery rows into one row per delivery."""
    return delivery_batches.groupBy(*DELIVERY_KEYS).agg(
        F.expr("sum(rows_read) AS rows_read"),
        F.expr("sum(rows_loaded) AS rows_loaded"),
        money.total("net_obligation_loaded").alias("net_obligation_loaded"),
        F.expr("min(error) AS error"),
        F.expr("sort_array(flatten(collect_list(folders))) AS folders"),
    )


def _ingest_volumes(
    change: Transaction, volumes: DataFrame, scope: Scope, inbox: str | None
) -> None:
    """Ingest a batch of volumes and revalidate their deliveries against all volumes seen so far.

    A late-arriving invalid volume can invalidate a delivery already in the raw table, in which case
    the file falls back to its previous valid delivery. ``DELIVERIES`` therefore tracks every
    delivery with its error and folders, and the raw table only references the accepted folders,
    so no record is written twice.
    """
    if inbox is not None:
        volumes = volumes.unionByName(
            read_zip_files(change.spark, [inbox]).filter("size = 0")
        )
    affected_deliveries = materialize(ingest.land_volumes(change, volumes, scope))

    previous_folders: dict[str, list[str]] = {}
    if DELIVERIES in change:
        existing_deliveries = semi_join(
            change[DELIVERIES], affected_deliveries.select("file_name")
        )
        previous_folders = ingest.get_accepted_folders(existing_deliveries)
        affected_deliveries = materialize(
            _merge_delivery_batches(
                union_all([existing_deliveries, affected_deliveries])
            )
        )
    change.merge(
        "raw",
        DELIVERIES,
        affected_deliveries.withColumn(REMOVED, F.lit(False)),
        DELIVERY_KEYS,
    )

    folders_by_file = {
        name: [] for name in previous_folders
    } | ingest.get_accepted_folders(affected_deliveries)
    change.replace_source_files(
        RAW_TABLE, Table("raw", RAW_SCHEMA, source_files=folders_by_file)
    )
    log_entries = ingest.to_log_entries(affected_deliveries).withColumn(
        REMOVED, F.expr("error IS NOT NULL")
    )
    change.merge("raw", LOAD_LOG, log_entries.drop("error"), LOG_KEYS)


def ingest_job(scope: Scope = Scope(), inbox: str | None = None) -> StreamingJob:
    """Create a job that updates the raw table and load log from a stream of volumes.

    Spark triggers a micro-batch for an empty file but emits no row for it. When streaming zip
    files, pass their ``inbox`` directory so that each batch finds and rejects the empty files.
    """
    update = partial(_ingest_volumes, scope=scope, inbox=inbox)
    return StreamingJob(DELIVERIES, lambda volumes: volumes, update)


def count_rejected_deliveries(tables: Tables) -> int:
    """Return the number of streamed deliveries rejected so far."""
    return (
        tables[DELIVERIES].filter("error IS NOT NULL").count()
        if DELIVERIES in tables
        else 0
    )


def get_fallback_folders(tables: Tables) -> list[str]:
    """Return the folders of streamed deliveries to fall back on if a later one is rejected."""
    if DELIVERIES not in tables:
        return []
    accepted = tables[DELIVERIES].filter("error IS NULL")
    return [folder for (folder,) in accepted.select(F.explode("folders")).collect()]


def summarize_file_status(tables: Tables) -> DataFrame:
    """Return accepted and rejected delivery counts and raw table totals for each file."""
    deliveries_by_file = tables[DELIVERIES].groupBy("file_name")
    delivery_stats = deliveries_by_file.agg(
        F.expr("count_if(error IS NULL) AS accepted_deliveries"),
        F.expr("count(error) AS rejected_deliveries"),
        F.expr("max(fetched_at) FILTER (WHERE error IS NULL) AS loaded_at"),
    )
    raw_totals = ingest.compute_file_totals(tables[RAW_TABLE]).selectExpr(
        "source_file AS file_name", "row_count", "net_obligation"
    )
    return delivery_stats.join(raw_totals, "file_name", "left").withColumns(
        {
            "row_count": F.expr("coalesce(row_count, 0)"),
            "net_obligation": money.zero_if_null("net_obligation"),
        }
    )
