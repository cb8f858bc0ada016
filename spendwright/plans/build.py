"""Build and store staging, the star schema and the marts."""

import logging
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money
from spendwright.models import staging
from spendwright.models.dimensions import DIMENSION_KEYS
from spendwright.models.members import SMALL_DIMENSIONS, build_small_dimension
from spendwright.operators.joins import union_all
from spendwright.operators.positions import POSITION_COLUMNS, located
from spendwright.plans.ingest import PRICES, RAW_TABLE
from spendwright.quality import checks, data_tests
from spendwright.session import concurrently
from spendwright.sources.csv_tables import CsvExport
from spendwright.sources.schemas import LOOKUP_SCHEMAS
from spendwright.sources.store import Transaction, Store, Table, to_schema_ddl
from spendwright.warehouse import BUILD_SETTINGS_KEY, Warehouse

STAGED = "stage_transactions"
QUARANTINE = "quarantine"
FACT = "fact_transactions"
ACTIVITY = "monthly_activity"
METRICS = "category_monthly_metrics"
BEHAVIOR = "category_monthly_behavior"
SCORES = "category_risk_scores"
SUPPLIER_METRICS = "supplier_monthly_metrics"
SKETCHES = "monthly_sketches"
MEMBERS = "monthly_members"
AWARD_MART = "contract_risk_summary"

LAYERS = {
    STAGED: "staging",
    **dict.fromkeys([*DIMENSION_KEYS, FACT, "fact_price_index"], "warehouse"),
    **dict.fromkeys([ACTIVITY, SKETCHES, MEMBERS], "summaries"),
    **dict.fromkeys([METRICS, BEHAVIOR, SCORES], "marts"),
    **dict.fromkeys([SUPPLIER_METRICS, AWARD_MART], "marts"),
}
# Partition expressions for tables that grow with transaction volume and are merged per partition.
_PARTITIONED_BY = {
    STAGED: "action_month",
    FACT: "action_month",
    "dim_contract": "year(first_action_date)",
    AWARD_MART: "year(first_action_date)",
    ACTIVITY: "year(month_start)",
}
# There are few enough years for each task to write one file per year, which avoids a shuffle.
_YEAR_PARTITIONED_TABLES = ("dim_contract", AWARD_MART, ACTIVITY)
# Source files are reloaded and superseded whole, so each staged month is bucketed by source file.
_STAGED_LOT = "pmod(hash(_source_file), 16)"

# Staging and prices are built first, followed by two independent chains of steps that use them.
_BASE_TABLES = (STAGED, "fact_price_index")
_CATEGORY_STEPS = ((FACT,), (ACTIVITY,), (METRICS, BEHAVIOR), (SCORES,))
_SUPPLIER_STEPS = (
    (MEMBERS, "dim_contract", SUPPLIER_METRICS, SKETCHES),
    SMALL_DIMENSIONS,
    (AWARD_MART,),
)

# Metadata key for the load progress checkpoint saved when staging last read the raw table.
STAGED_FROM = "staged_from"

# Amount expressions whose sums reconcile with the staged total, for the tables that have one.
_CODE_LEVEL_SPEND = "if(category_level = 'psc', month_obligation, NULL)"
CONTROL_AMOUNTS = {
    STAGED: "obligation_amount",
    FACT: "obligation_amount",
    "dim_contract": "net_obligation",
    SUPPLIER_METRICS: "net_obligation",
    AWARD_MART: "net_obligation",
    METRICS: _CODE_LEVEL_SPEND,
    SCORES: _CODE_LEVEL_SPEND,
}

logger = logging.getLogger(__name__)


def get_load_progress(txn: Transaction, raw_df: DataFrame) -> dict:
    """Return the raw table's latest load time in microseconds and the folders of all loaded inputs."""
    inputs = [name for name in (PRICES, *LOOKUP_SCHEMAS) if name in txn]
    return {
        "loaded_through": raw_df.selectExpr("unix_micros(max(_loaded_at))").first()[0],
        "source_files": txn.entries[RAW_TABLE].source_files if RAW_TABLE in txn else {},
        **{name: txn.entries[name].folders for name in inputs},
    }


def read_raw_with_positions(txn: Transaction, warehouse: Warehouse) -> DataFrame:
    """Read the raw table with its row position columns, from the store if it exists there."""
    return txn.located(RAW_TABLE) if RAW_TABLE in txn else located(warehouse[RAW_TABLE])


def write_latest_records(
    txn: Transaction,
    warehouse: Warehouse,
    raw_df: DataFrame,
    current_df: DataFrame,
    lot_by: str | None,
) -> tuple[Table, DataFrame]:
    """Write the latest raw records and return the staged table definition and quarantined rows."""
    records_df = staging.to_staging_schema(
        current_df, warehouse["ownership_spans"], warehouse.settings.scope
    )
    staged_schema = to_schema_ddl(
        records_df.drop(*staging.QUARANTINE_ONLY_COLUMNS, *POSITION_COLUMNS)
    )
    table = Table(
        "staging", staged_schema, split_by=_PARTITIONED_BY[STAGED], lot_by=lot_by
    )
    is_valid = F.expr(staging.IS_VALID)
    partition_exprs = {
        name: F.when(is_valid, value) for name, value in table.partitioning.items()
    }
    partition_cols = ["usable", *partition_exprs]
    position_exprs = {name: F.when(~is_valid, F.col(name)) for name in POSITION_COLUMNS}
    flagged_df = records_df.withColumns(
        {"usable": is_valid, **partition_exprs, **position_exprs}
    )
    run_path = txn.write(
        "staging", STAGED, flagged_df.hint("rebalance", *partition_cols), partition_cols
    )

    staged_table = replace(
        table, folders=txn.partitions_in(f"{run_path}/usable=true", partition_exprs)
    )
    invalid_df = txn.read(
        txn.partitions_in(f"{run_path}/usable=false", partition_exprs),
        to_schema_ddl(records_df),
    )
    return staged_table, staging.build_quarantine_rows_by_position(raw_df, invalid_df)


def _write_staging(txn: Transaction, warehouse: Warehouse) -> None:
    """Deduplicate raw records using only keys and versions, then stage or quarantine them."""
    raw_df = read_raw_with_positions(txn, warehouse)
    latest_df = staging.get_latest_records(staging.validate_raw_records(raw_df))
    current_df = staging.get_selected_and_keyless_records(raw_df, latest_df, raw_df)
    staged_table, quarantine_df = write_latest_records(
        txn, warehouse, raw_df, current_df, _STAGED_LOT
    )
    txn.define(STAGED, staged_table)
    txn.replace("staging", QUARANTINE, quarantine_df)
    txn.note(STAGED_FROM, get_load_progress(txn, warehouse[RAW_TABLE]))
    txn.note(BUILD_SETTINGS_KEY, asdict(warehouse.settings))


def write_tables(txn: Transaction, inputs: Warehouse, names: Collection[str]) -> None:
    """Rebuild the named tables from their stored upstream tables, concurrently where possible."""
    warehouse = inputs.over(txn).reusing("supplier_sites", "supplier_months")
    if STAGED in names and MEMBERS in txn:
        # Dimensions are built from this summary when it is stored, so keep it in sync with staging.
        names = {*names, MEMBERS}

    def write_table(name: str) -> None:
        if name == STAGED:
            _write_staging(txn, warehouse)
        elif name in SMALL_DIMENSIONS and MEMBERS in txn:
            group_names_df = warehouse["psc_group_names"]
            scope = warehouse.settings.scope
            df = build_small_dimension(name, txn[MEMBERS], group_names_df, scope)
            txn.replace(LAYERS[name], name, df)
        else:
            df = warehouse.derive(name)
            partition_by = _PARTITIONED_BY.get(name)
            txn.replace(
                LAYERS[name],
                name,
                df,
                partition_by,
                regroup=name not in _YEAR_PARTITIONED_TABLES,
            )

    def write_steps(steps: Sequence[Sequence[str]]) -> None:
        for step in steps:
            concurrently(
                txn.spark, write_table, [name for name in step if name in names]
            )

    write_steps([_BASE_TABLES])
    concurrently(txn.spark, write_steps, [_CATEGORY_STEPS, _SUPPLIER_STEPS])


def build_tables(store: Store, inputs: Warehouse, names: Collection[str]) -> Warehouse:
    """Build and commit only the named tables, deriving any missing dependencies on the fly."""
    with store.change() as txn:
        write_tables(txn, inputs, names)
    return inputs.over(store)


def build_staging(store: Store, inputs: Warehouse) -> Warehouse:
    """Write the staging table, the quarantine table and the overlapping ownership rules.

    Nothing is committed if staging contains a duplicate transaction key.
    """
    with store.change() as txn:
        write_tables(txn, inputs, [STAGED])
        duplicate_count = (
            txn[STAGED].groupBy(staging.KEY).count().filter("count > 1").count()
        )
        if duplicate_count:
            raise ValueError(
                f"{duplicate_count} transactions were staged more than once"
            )
        overlaps_df = checks.find_overlapping_rules(
            inputs.over(txn)["supplier_ownership"]
        )
        txn.replace("quality", "ownership_overlaps", overlaps_df)
    return inputs.over(store)


def write_test_results(txn: Transaction, inputs: Warehouse) -> None:
    """Run all data tests and store their failing rows and counts. Failures only log a warning."""
    txn.replace(
        "quality", "test_failures", data_tests.find_failing_rows(inputs.over(txn))
    )
    txn.replace(
        "quality",
        "test_results",
        data_tests.summarize_test_results(txn["test_failures"]),
    )
    for test in txn["test_results"].filter("NOT passed").collect():
        logger.warning("Data test %s has %d failures", test.test_name, test.failures)


def build_warehouse(store: Store, inputs: Warehouse) -> Warehouse:
    """Rebuild and test every table, then atomically replace the previous build.

    Raw tables and lookups are read from the store, falling back to ``inputs``.
    """
    with store.change() as txn:
        write_tables(txn, inputs, LAYERS)
        write_test_results(txn, inputs)
    return inputs.over(store)


def compute_table_stats(
    tables: Store | CsvExport, amount_exprs: Mapping[str, str | None]
) -> DataFrame:
    """Read tables back from storage and return each one's row count, amount total and byte size."""
    table_dfs = [
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "1L AS row_count",
            f"CAST({amount_expr or 'NULL'} AS {money.TOTAL_DECIMAL_TYPE}) AS amount",
            "0L AS bytes",
        )
        for name, amount_expr in amount_exprs.items()
    ]
    # An extra row per table supplies its size and ensures that empty tables appear in the result.
    sizes_sql = ", ".join(
        f"('{name}', 0L, {0 if amount_expr else 'NULL'}, {tables.stored_bytes(name)}L)"
        for name, amount_expr in amount_exprs.items()
    )
    sizes_df = tables.spark.sql(
        f"VALUES {sizes_sql} AS sizes(table_name, row_count, amount, bytes)"
    )
    by_table = union_all([*table_dfs, sizes_df]).groupBy("table_name")
    return by_table.agg(
        F.expr("sum(row_count) AS row_count"),
        money.total("amount").alias("net_obligation"),
        F.expr("sum(bytes) AS stored_bytes"),
    )


def compute_stored_table_stats(store: Store, names: Collection[str]) -> DataFrame:
    """Return the layer, row count, control total and byte size of the named stored tables."""
    layers_sql = ", ".join(f"'{name}', '{store.entries[name].layer}'" for name in names)
    stats_df = compute_table_stats(
        store, {name: CONTROL_AMOUNTS.get(name) for name in names}
    )
    return stats_df.selectExpr(f"map({layers_sql})[table_name] AS layer", "*")
