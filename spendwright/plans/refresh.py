"""Scheduled refresh jobs, from file ingestion through to the dashboard's CSV export."""

import logging
from collections.abc import Iterable
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money, periods
from spendwright.plans import incremental, ingest
from spendwright.plans.build import build_warehouse
from spendwright.plans.exports import export_report, resolve_report_root
from spendwright.settings import Scope
from spendwright.sources.csv_tables import CsvExport
from spendwright.sources.store import Store
from spendwright.warehouse import Warehouse

NONE = "none"
LOADED = "loaded"
REFUSED = "refused"

_RUN_OUTCOME_SCHEMA = f"""
    run_date date, archives string, prices string, succeeded boolean, published_run date,
    group_rows bigint, net_obligation {money.TOTAL_DECIMAL_TYPE}, price_rows bigint"""

logger = logging.getLogger(__name__)


class Refresh(NamedTuple):
    """The export produced by a refresh, and whether it is stale because input was rejected."""

    export: CsvExport
    is_stale: bool


def _reload_year(store: Store, volumes: DataFrame, run_date: date, scope: Scope) -> str:
    """Reload the fiscal year of ``run_date``, whose files change monthly, and return the status."""
    year = scope.fiscal_year_of(run_date)
    deliveries = ingest.reload_fiscal_year(store, volumes, year, scope).collect()
    rejected = [delivery for delivery in deliveries if delivery.status == "rejected"]
    for delivery in rejected:
        logger.warning("%s was rejected: %s", delivery.file_name, delivery.error)
    return REFUSED if rejected else LOADED if deliveries else NONE


def full_refresh(
    store: Store, inputs: Warehouse, price_downloads: DataFrame
) -> Refresh:
    """Reload prices, then rebuild, test and export everything from the raw rows already loaded."""
    prices_loaded = ingest.load_prices(store, price_downloads)
    return Refresh(
        export_report(store, build_warehouse(store, inputs)), not prices_loaded
    )


def monthly_refresh(
    store: Store,
    inputs: Warehouse,
    volumes: DataFrame,
    price_downloads: DataFrame,
    run_date: date,
    merge: bool = False,
) -> Refresh:
    """Reload the fiscal year of ``run_date`` and the prices, then refresh all downstream tables.

    With ``merge``, tables are updated incrementally instead of rebuilt. The result is the same.
    """
    archive_status = _reload_year(store, volumes, run_date, inputs.settings.scope)
    prices_loaded = ingest.load_prices(store, price_downloads)
    (incremental.merge_new_loads if merge else build_warehouse)(store, inputs)
    return Refresh(
        export_report(store, inputs.over(store)),
        archive_status == REFUSED or not prices_loaded,
    )


def _load_latest_prices(store: Store, downloads: DataFrame) -> str:
    (latest_micros,) = downloads.selectExpr("unix_micros(max(fetched_at))").first()
    if latest_micros is None:
        return NONE
    latest_batch = downloads.filter(f"fetched_at = timestamp_micros({latest_micros:d})")
    return LOADED if ingest.load_prices(store, latest_batch) else REFUSED


def _get_published_stats(store: Store, folder: str | None) -> tuple:
    try:
        export = CsvExport(store.spark, resolve_report_root(store, folder))
    except FileNotFoundError:
        return None, None, None, None
    aggregations = F.count("*"), money.sum_or_zero("month_obligation")
    group_stats = export["category_group_monthly"].agg(*aggregations).first()
    return (
        export.label and date.fromisoformat(export.label),
        *group_stats,
        export["price_index"].count(),
    )


def execute_scheduled_runs(
    store: Store,
    inputs: Warehouse,
    volumes: DataFrame,
    price_downloads: DataFrame,
    run_dates: Iterable[date],
    report_folder: str | None = None,
) -> DataFrame:
    """Execute the monthly runs in date order, and return one row per run.

    A run reads input fetched up to the end of its UTC day, and never falls back to older input if
    the latest is rejected. Accepted input stays loaded, but any rejection skips the rebuild and
    publish steps. Statistics are read from whichever report is published when the run ends.
    """
    outcomes = []
    for run_date in sorted(set(run_dates)):
        is_visible = periods.to_utc_date("fetched_at") <= run_date
        archive_status = _reload_year(
            store, volumes.filter(is_visible), run_date, inputs.settings.scope
        )
        price_status = _load_latest_prices(store, price_downloads.filter(is_visible))
        if succeeded := REFUSED not in (archive_status, price_status):
            export_report(
                store, build_warehouse(store, inputs), report_folder, str(run_date)
            )
        stats = _get_published_stats(store, report_folder)
        outcomes.append((run_date, archive_status, price_status, succeeded, *stats))
    return store.spark.createDataFrame(outcomes, _RUN_OUTCOME_SCHEMA)
