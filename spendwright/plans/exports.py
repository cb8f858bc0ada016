"""CSV exports for the dashboard and for analysts."""

from pyspark.sql import DataFrame

from spendwright.models.risk import SCORE_COLUMNS
from spendwright.plans.build import (
    SCORES,
    STAGED,
    compute_stored_table_stats,
    compute_table_stats,
)
from spendwright.quality import summaries
from spendwright.reports.tables import ReportTables
from spendwright.sources.csv_tables import CsvExport, export_csv
from spendwright.sources.search_pages import REJECTED_PAGES_FOLDER
from spendwright.sources.store import Store
from spendwright.warehouse import Warehouse

REPORT_FOLDER = "exports/report"
ANALYST_FOLDER = "exports/analyst"
FOLDERS = (REPORT_FOLDER, ANALYST_FOLDER, REJECTED_PAGES_FOLDER)

_REPORT_AMOUNTS = {
    "category_group_monthly": "month_obligation",
    "category_detail_monthly": "month_obligation",
    "supplier_monthly": "net_obligation",
    "contracts": "net_obligation",
}
ANALYST_TABLES = (
    "category_monthly_metrics",
    "supplier_monthly_metrics",
    "category_risk_scores",
    "fact_price_index",
    "dim_supplier",
    "dim_product_service",
)


def resolve_report_root(store: Store, folder: str | None = None) -> str:
    """Return the dashboard export path: ``folder`` if given, otherwise the store's report folder."""
    return folder or store.files.absolute(REPORT_FOLDER)


def export_report(
    store: Store,
    warehouse: Warehouse,
    folder: str | None = None,
    label: str | None = None,
) -> CsvExport:
    """Export the dashboard's seven tables, replacing the previous export."""
    return export_csv(
        store.spark, ReportTables(warehouse), resolve_report_root(store, folder), label
    )


def compute_report_export_stats(export: CsvExport) -> DataFrame:
    """Read a report export back and return per-table statistics for verification."""
    return compute_table_stats(
        export, {name: _REPORT_AMOUNTS.get(name) for name in export}
    )


def export_for_analysts(store: Store, warehouse: Warehouse) -> CsvExport:
    """Export the marts, two dimensions, the quality summaries and the sizes of all stored tables."""
    staged_df = warehouse[STAGED]
    thresholds = warehouse.settings.thresholds
    qa_tables = {
        "qa_yearly_totals": summaries.yearly_totals(staged_df),
        "qa_field_coverage": summaries.field_coverage(staged_df),
        "qa_supplier_by_year": summaries.large_supplier_years(staged_df, thresholds),
        "qa_reported_names": summaries.large_reported_names(staged_df, thresholds),
        "qa_table_sizes": compute_stored_table_stats(store, list(store)).drop(
            "net_obligation"
        ),
    }
    tables = {
        **{name: warehouse[name] for name in ANALYST_TABLES},
        SCORES: warehouse[SCORES].select(*SCORE_COLUMNS),
        "qa_top_suppliers": summaries.top_suppliers(staged_df),
        **{name: df.orderBy(df.columns[:2]) for name, df in qa_tables.items()},
    }
    return export_csv(store.spark, tables, store.files.absolute(ANALYST_FOLDER))


def compute_analyst_export_stats(export: CsvExport) -> DataFrame:
    """Read an analyst export's data tables back and return their statistics for verification."""
    amount_cols = {
        name: "net_obligation" if "net_obligation" in export[name].columns else None
        for name in export
        if name != "qa_table_sizes"
    }
    return compute_table_stats(export, amount_cols)
