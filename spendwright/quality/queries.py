"""Data quality report queries. ``location`` is a store or a folder of input tables."""

from pyspark.sql import DataFrame, SparkSession

from spendwright.quality import checks, loads, profiles, reconciliation, summaries
from spendwright.session import materialize
from spendwright.sources import search_pages
from spendwright.sources.csv_tables import export_csv
from spendwright.sources.store import Store
from spendwright.warehouse import Warehouse


def quarantine_transactions(spark: SparkSession, location: str) -> DataFrame:
    """Quarantine transactions that are missing a required field, and list them for repair."""
    warehouse = Warehouse.open(spark, location)
    if not warehouse.is_at_hand("quarantine"):
        store = Store.scratch(spark, "quarantine")
        with store.change() as txn:
            txn.replace("staging", "quarantine", warehouse["quarantine"])
        warehouse = warehouse.over(store)
    return profiles.build_repair_list(
        warehouse["quarantine"], warehouse["checked_copies"]
    )


def qa_yearly_totals(spark: SparkSession, location: str) -> DataFrame:
    """Total the transactions, awards, suppliers and spend per reported fiscal year and scope rule."""
    return summaries.yearly_totals(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def qa_field_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return the coverage of the competition, offer and program fields per fiscal year."""
    return summaries.field_coverage(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def qa_top_suppliers(spark: SparkSession, location: str) -> DataFrame:
    """Return the 200 largest suppliers, with the IDs and names merged into each."""
    return summaries.top_suppliers(
        Warehouse.open(spark, location)["stage_transactions"]
    )


def qa_supplier_by_year(spark: SparkSession, location: str) -> DataFrame:
    """Return high-spend supplier years, to check that ownership changes fall in the right year."""
    warehouse = Warehouse.open(spark, location)
    staged = warehouse["stage_transactions"]
    return summaries.large_supplier_years(staged, warehouse.settings.thresholds)


def qa_reported_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the reported parents and recipients for each high-spend supplier year."""
    warehouse = Warehouse.open(spark, location)
    staged = warehouse["stage_transactions"]
    return summaries.large_reported_names(staged, warehouse.settings.thresholds)


def supplier_name_variants(spark: SparkSession, location: str) -> DataFrame:
    """Count the contractors, names and spellings per parent ID."""
    staged = Warehouse.open(spark, location)["stage_transactions"]
    return summaries.count_name_variants(
        materialize(summaries.aggregate_name_spellings(staged))
    )


def archive_scope_profile(spark: SparkSession, location: str) -> DataFrame:
    """Summarize the archives' records, awards, contractors and obligations per scope rule."""
    warehouse = Warehouse.open(spark, location)
    return profiles.profile_scope(
        warehouse["source_archives"], warehouse.settings.scope
    )


def field_fill_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each source column's fill rate, cardinality and most frequent value."""
    return profiles.profile_fields(
        Warehouse.open(spark, location)["contract_transactions"]
    )


def transaction_revisions(spark: SparkSession, location: str) -> DataFrame:
    """Return transactions the publisher revised after their first load, with the amount change."""
    return profiles.find_revisions(
        Warehouse.open(spark, location)["contract_transactions"]
    )


def ownership_rule_overlaps(spark: SparkSession, location: str) -> DataFrame:
    """Return ownership rules with the same name and overlapping dates, and the affected spend."""
    warehouse = Warehouse.open(spark, location)
    overlaps = materialize(
        checks.find_overlapping_rules(warehouse["supplier_ownership"])
    )
    return checks.with_overlap_spend(overlaps, warehouse["stage_transactions"])


def unnamed_material_groups(spark: SparkSession, location: str) -> DataFrame:
    """Return category groups that reach material spend but have no name in the lookup table."""
    warehouse = Warehouse.open(spark, location)
    return checks.find_unnamed_groups(
        warehouse["category_monthly_metrics"],
        warehouse["psc_group_names"],
        warehouse.settings.thresholds,
    )


def reconcile_marts_to_fact(spark: SparkSession, location: str) -> DataFrame:
    """Check that monthly mart totals match the transaction fact table to within one cent."""
    warehouse = Warehouse.open(spark, location)
    warehouse.staging_once("supplier_monthly_metrics", "fact_transactions")
    return reconciliation.reconcile_marts_with_fact(
        warehouse["supplier_monthly_metrics"],
        warehouse["category_monthly_metrics"],
        warehouse["fact_transactions"],
    )


def reconcile_award_totals(spark: SparkSession, location: str) -> DataFrame:
    """Check that each award's loaded actions sum to the publisher's running total."""
    staged = Warehouse.open(spark, location)["stage_transactions"]
    return reconciliation.reconcile_awards_with_running_totals(staged)


def reconcile_search_totals(
    spark: SparkSession, location: str, set_aside: str | None = None
) -> DataFrame:
    """Reconcile loaded counts and amounts with the publisher's search results, per code and month.

    Invalid pages are exported as ``unusable_pages`` to the ``set_aside`` folder, which defaults to
    ``exports/search`` in the store. Input folders are never written to, so if ``location`` is one,
    a scratch store is created in the shared folder.
    """
    warehouse = Warehouse.open(spark, location)
    requests = warehouse["search_pages"]
    parsed = materialize(search_pages.parse_pages(requests))
    if set_aside is None:
        store = Store(spark, location) or Store.scratch(spark, "search")
        set_aside = store.files.absolute(search_pages.REJECTED_PAGES_FOLDER)
    export_csv(
        spark, {"unusable_pages": search_pages.unusable_pages(parsed)}, set_aside
    )
    return reconciliation.reconcile_staging_with_search(
        warehouse["stage_transactions"],
        requests,
        search_pages.extract_search_results(parsed),
    )


def latest_load_totals(spark: SparkSession, location: str) -> DataFrame:
    """Return the logged row count and net obligation of each fiscal year's latest yearly files."""
    warehouse = Warehouse.open(spark, location)
    scope = warehouse.settings.scope
    return loads.compute_yearly_load_totals(
        warehouse["load_log"], scope.first_fiscal_year, scope.last_fiscal_year
    )


def load_health_daily(spark: SparkSession, location: str) -> DataFrame:
    """Return daily load log metrics, with counts of stored and quarantined rows."""
    warehouse = Warehouse.open(spark, location)
    return loads.compute_daily_load_health(
        warehouse["load_log"],
        warehouse["contract_transactions"],
        warehouse["current_copies"],
    )


def month_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return every agency month in scope, flagged if it has no data and should be refetched."""
    warehouse = Warehouse.open(spark, location)
    scope = warehouse.settings.scope
    return loads.compute_month_coverage(
        warehouse["stage_transactions"], scope.first_day, scope.last_day
    )
