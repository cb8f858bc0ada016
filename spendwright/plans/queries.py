"""Trial runs of the batch jobs over a folder of input tables.

Each function runs its job end to end against a scratch store in the cluster's shared folder,
leaves the inputs unmodified, and returns the job's output, read back from storage.
"""

from collections.abc import Collection
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwright.models import dimensions
from spendwright.models.category_marts import CATEGORY_MONTH_KEYS
from spendwright.models.staging import KEY
from spendwright.operators.changes import get_last_known_rows, row_changes
from spendwright.operators.joins import union_all
from spendwright.plans import build, exports, incremental, ingest, refresh
from spendwright.plans.build import ACTIVITY, BEHAVIOR, FACT, METRICS, SCORES, STAGED
from spendwright.plans.ingest import PRICES, RAW_TABLE, RULES
from spendwright.quality import checks, data_tests
from spendwright.session import scratch_table
from spendwright.sources.folder import InputFolder
from spendwright.sources.store import Store, Table
from spendwright.warehouse import Warehouse


def _create_scratch_store(
    spark: SparkSession, folder: str, *adopted: str
) -> tuple[Store, Warehouse]:
    """Return a scratch store with ``adopted`` registered as external tables, and the inputs."""
    store = Store.scratch(spark, "trial")
    input_folder = InputFolder(spark, folder)
    ingest.register_external_tables(
        store, {name: input_folder.location(name) for name in adopted}
    )
    return store, Warehouse.open(spark, folder)


def _inputs_as_of(inputs: Warehouse, cutoff: datetime) -> Warehouse:
    """Return the inputs with the raw table filtered to rows loaded before ``cutoff``."""
    return inputs.over(
        {RAW_TABLE: inputs[RAW_TABLE].filter(F.col("_loaded_at") < cutoff)}
    )


def load_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Load all delivered archives into an empty raw table, and report on each delivery."""
    store, inputs = _create_scratch_store(spark, folder)
    return ingest.load_deliveries(
        store, inputs["source_archives"], inputs.settings.scope
    )


def reload_source_files(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all deliveries to the raw table, and return the updated table's main columns."""
    store, inputs = _create_scratch_store(spark, folder, RAW_TABLE)
    ingest.load_deliveries(store, inputs["source_archives"], inputs.settings.scope)
    return store[RAW_TABLE].select(
        "contract_transaction_unique_key",
        "_source_file",
        "_loaded_at",
        "action_date",
        "federal_action_obligation",
        "recipient_name",
        "transaction_description",
        "last_modified_date",
    )


def backfill_fiscal_years(
    spark: SparkSession,
    folder: str,
    first_year: int = 2018,
    last_year: int = 2026,
    agencies: Collection[str] | None = None,
) -> DataFrame:
    """Backfill a range of fiscal years from each agency's latest yearly archives."""
    store, inputs = _create_scratch_store(spark, folder)
    volumes = inputs["source_archives"]
    scope = inputs.settings.scope
    return ingest.backfill(store, volumes, first_year, last_year, agencies, scope)


def reload_fiscal_year(
    spark: SparkSession, folder: str, fiscal_year: int = 2026
) -> DataFrame:
    """Reload a fiscal year from its latest yearly files, and return totals per stored file."""
    store, inputs = _create_scratch_store(spark, folder, RAW_TABLE)
    ingest.reload_fiscal_year(
        store, inputs["source_archives"], fiscal_year, inputs.settings.scope
    )
    return ingest.compute_file_totals(store[RAW_TABLE])


def load_price_index(spark: SparkSession, folder: str) -> DataFrame:
    """Overwrite the price history with the latest valid download, and return the price table."""
    store, inputs = _create_scratch_store(spark, folder, PRICES)
    ingest.load_prices(store, inputs["price_downloads"])
    return store[PRICES]


def stage_transactions(spark: SparkSession, folder: str) -> DataFrame:
    """Write one cleaned row per transaction, and return the columns that the marts depend on."""
    return build.build_staging(*_create_scratch_store(spark, folder))[STAGED].select(
        KEY,
        "award_key",
        "action_date",
        "fiscal_year",
        "obligation_amount",
        "psc_code",
        "psc_group",
        "end_date",
        "parent_uei",
        "reported_name",
        "supplier_name",
        "is_modification",
        "is_not_competed",
        "_source_file",
    )


def build_warehouse(
    spark: SparkSession, folder: str, lookups: str | None = None
) -> DataFrame:
    """Build all tables and return their statistics.

    ``lookups`` is a folder of the three manually maintained CSV files, which override the input's
    lookup tables.
    """
    store, inputs = _create_scratch_store(spark, folder)
    if lookups is not None:
        ingest.load_lookups(store, lookups)
    build.build_warehouse(store, inputs)
    published_tables = [
        name for name, layer in build.LAYERS.items() if layer != "summaries"
    ]
    return build.compute_stored_table_stats(store, published_tables)


def run_data_tests(spark: SparkSession, folder: str) -> DataFrame:
    """Build and test all tables, and count the failures of each headline test."""
    results = build.build_warehouse(*_create_scratch_store(spark, folder))[
        "test_results"
    ]
    return results.filter(F.col("test_name").isin(*data_tests.HEADLINE_TESTS))


def export_report_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Export the dashboard's seven CSV tables, and verify them by reading them back."""
    store, inputs = _create_scratch_store(spark, folder)
    warehouse = build.build_tables(
        store, inputs, [STAGED, "dim_product_service", SCORES]
    )
    return exports.compute_report_export_stats(exports.export_report(store, warehouse))


def export_marts_and_qa(spark: SparkSession, folder: str) -> DataFrame:
    """Export the analysts' CSV tables, and verify them by reading them back."""
    store, inputs = _create_scratch_store(spark, folder)
    warehouse = build.build_tables(
        store, inputs, [STAGED, ACTIVITY, *exports.ANALYST_TABLES]
    )
    return exports.compute_analyst_export_stats(
        exports.export_for_analysts(store, warehouse)
    )


def full_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Reload prices, rebuild all tables, and return the exported monthly group table."""
    store, inputs = _create_scratch_store(spark, folder, PRICES)
    export = refresh.full_refresh(store, inputs, inputs["price_downloads"]).export
    return export["category_group_monthly"].select(
        "psc_group",
        "month_start",
        "month_obligation",
        "t12m_obligation",
        "hhi",
        "concentration_band",
        "price_yoy_change",
        "cost_escalation_exposure",
        "risk_score",
        "priority_tier",
        "priority_rank",
    )


def monthly_refresh(
    spark: SparkSession, folder: str, run_date: date = date(2026, 11, 8)
) -> DataFrame:
    """Run the monthly refresh for ``run_date``, and return the exported monthly PSC table."""
    store, inputs = _create_scratch_store(spark, folder, RAW_TABLE, PRICES)
    export = refresh.monthly_refresh(
        store, inputs, inputs["source_archives"], inputs["price_downloads"], run_date
    ).export
    return export["category_detail_monthly"].select(
        "psc_code",
        "month_start",
        "psc_description",
        "psc_group",
        "month_obligation",
        "t12m_obligation",
        "hhi",
        "price_yoy_change",
        "risk_score",
        "priority_rank",
    )


def publish_scheduled_runs(
    spark: SparkSession,
    folder: str,
    run_dates: Collection[date] = (
        date(2026, 9, 8),
        date(2026, 10, 8),
        date(2026, 11, 8),
    ),
    report_folder: str | None = None,
) -> DataFrame:
    """Execute a monthly schedule, and return each run's load status and published report stats."""
    store, inputs = _create_scratch_store(spark, folder, RAW_TABLE, PRICES)
    sources = inputs["source_archives"], inputs["price_downloads"]
    return refresh.execute_scheduled_runs(
        store, inputs, *sources, run_dates, report_folder
    )


def fact_orphan_keys(
    spark: SparkSession,
    folder: str,
    published_at: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Return the current fact's foreign keys missing from the dimensions as of ``published_at``."""
    inputs = Warehouse.open(spark, folder)
    # Except for the date dimension, each dimension has only the keys of the fact it was built with.
    previous_fact = _inputs_as_of(inputs, published_at)[FACT]
    previous_keys = scratch_table(
        previous_fact.select(*dimensions.DIMENSION_KEYS.values()), "keys"
    )
    published_dims = {
        key: previous_keys.select(key).distinct() for key in previous_keys.columns
    }
    action_dates = previous_keys.selectExpr("date_key AS action_date")
    published_dims["date_key"] = dimensions.build_dim_date(
        action_dates, inputs.settings.scope
    )
    return checks.find_orphan_keys(inputs[FACT], published_dims)


def _fact_changes(store: Store, before: Table) -> DataFrame:
    columns = [
        "contract_key",
        "supplier_key",
        "psc_key",
        "date_key",
        "is_not_competed",
        "obligation_amount",
        "end_date",
        "end_date_moved_days",
    ]
    removed, added, unchanged = (
        df.select(KEY, *columns) for df in store.since(FACT, before)
    )
    changes = get_last_known_rows(row_changes(removed, added, [KEY]))
    return union_all([changes, unchanged.withColumn("change", F.lit("same"))]).select(
        KEY, "change", *columns
    )


def merge_fact_increment(
    spark: SparkSession,
    folder: str,
    built_at: datetime = datetime(2025, 10, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the fact as of ``built_at``, merge later loads, and return each row's change type."""
    store, inputs = _create_scratch_store(spark, folder)
    build.build_tables(store, _inputs_as_of(inputs, built_at), [STAGED, FACT])
    before = store.entries[FACT]
    incremental.merge_new_loads(store, inputs)
    return _fact_changes(store, before)


def merge_reloaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Load all deliveries, merge them into the built fact table, and return the changed rows."""
    store, inputs = _create_scratch_store(spark, folder, RAW_TABLE)
    build.build_tables(store, inputs, [STAGED, FACT])
    before = store.entries[FACT]
    ingest.load_deliveries(store, inputs["source_archives"], inputs.settings.scope)
    incremental.merge_new_loads(store, inputs)
    return _fact_changes(store, before).filter("change != 'same'")


def refresh_category_metrics_increment(
    spark: SparkSession,
    folder: str,
    built_at: datetime = datetime(2026, 9, 1, tzinfo=UTC),
) -> DataFrame:
    """Build the category marts as of ``built_at``, merge later loads, and flag changed rows."""
    store, inputs = _create_scratch_store(spark, folder)

    def read_marts() -> DataFrame:
        joined = store[METRICS].join(store[BEHAVIOR], list(CATEGORY_MONTH_KEYS))
        return joined.select(
            *CATEGORY_MONTH_KEYS,
            "month_obligation",
            "t12m_obligation",
            "t12m_supplier_count",
            "hhi",
            "t12m_new_awards",
            "t12m_modifications",
            "t12m_extensions",
        )

    build.build_tables(
        store,
        _inputs_as_of(inputs, built_at),
        [STAGED, FACT, ACTIVITY, METRICS, BEHAVIOR],
    )
    before = read_marts()
    incremental.merge_new_loads(store, inputs)
    changes = row_changes(before, read_marts(), CATEGORY_MONTH_KEYS).filter(
        "change != 'delete'"
    )
    return changes.selectExpr("after.*", "change != 'same' AS changed")


def restate_ownership_change(
    spark: SparkSession, folder: str, new_rules_from: date = date(2022, 1, 1)
) -> DataFrame:
    """Restate staging with rules starting on or after ``new_rules_from``, and report changes."""
    store, inputs = _create_scratch_store(spark, folder)
    rules = inputs[RULES]
    previous_rules = rules.filter(F.col("valid_from") < new_rules_from)
    build.build_tables(store, inputs.over({RULES: previous_rules}), [STAGED])
    return incremental.restate_ownership(store, inputs, rules)
