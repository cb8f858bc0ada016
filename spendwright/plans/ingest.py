"""Load archives, prices and lookups into a store.

Each source file's records are written to a separate folder, so reloading a file replaces that
folder without reading or rewriting any other rows of the raw table.
"""

import logging
from collections.abc import Collection, Mapping
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from spendwright.functions import money, parsing
from spendwright.operators.joins import build_placeholder_rows, semi_join, union_all
from spendwright.operators.ranking import first_per_key
from spendwright.session import concurrently, materialize
from spendwright.settings import Scope
from spendwright.sources import archives, prices
from spendwright.sources.csv_tables import read_lookups
from spendwright.sources.filesystem import FileSystem
from spendwright.sources.schemas import INPUT_SCHEMAS, RAW_SCHEMA
from spendwright.sources.store import Transaction, Store, Table, to_schema_ddl

RAW_TABLE = "contract_transactions"
LOAD_LOG = "load_log"
PRICES = "price_index"
RULES = "supplier_ownership"

DELIVERY_KEYS = ("file_name", "fetched_at")
LOAD_METRICS = ("rows_read", "rows_loaded", "net_obligation_loaded")
LOG_KEYS = ("source_file", "loaded_at")

logger = logging.getLogger(__name__)


def register_external_tables(store: Store, paths: Mapping[str, str]) -> None:
    """Register existing Parquet inputs as external tables. They are never copied or modified."""
    with store.change() as txn:
        for name, path in paths.items():
            schema = INPUT_SCHEMAS[name].replace(
                "decimal(18,2)", money.TOTAL_DECIMAL_TYPE
            )
            txn.define(name, Table("raw", schema, [FileSystem(store.spark, path).uri]))


def load_lookups(store: Store, folder: str) -> None:
    """Overwrite the ownership rules, group names and price series map from a folder's CSV files."""
    lookups = read_lookups(store.spark, folder)
    with store.change() as txn:
        concurrently(
            store.spark, lambda item: txn.replace("lookups", *item), lookups.items()
        )


def _delivery_id(
    file_name_col: str = "file_name", fetched_at_col: str = "fetched_at"
) -> Column:
    return F.expr(f"md5(concat(unix_micros({fetched_at_col}), '/', {file_name_col}))")


def land_volumes(txn: Transaction, volumes_df: DataFrame, scope: Scope) -> DataFrame:
    """Unzip, validate, filter and write volumes in one pass, without adding them to any table.

    Return each delivery's ``LOAD_METRICS``, its ``error`` and the ``folders`` with its records.
    """
    records_df = archives.unpack(volumes_df, scope=scope)
    is_receipt = F.expr(archives.IS_RECEIPT)
    partition_expr = F.when(is_receipt, "receipts").otherwise(
        _delivery_id("_source_file", "_loaded_at")
    )
    run_path = txn.write(
        "raw",
        RAW_TABLE,
        records_df.withColumn("delivery", partition_expr),
        ["delivery"],
    )
    partition_path = F.concat(F.lit(f"{run_path}/delivery="), _delivery_id())
    return (
        txn.read([run_path], to_schema_ddl(records_df))
        .withColumn("amount", parsing.amount("federal_action_obligation"))
        .groupBy(
            F.expr("_source_file AS file_name"), F.expr("_loaded_at AS fetched_at")
        )
        .agg(
            F.expr("sum(_rows_read) AS rows_read"),
            F.count_if(~is_receipt).alias("rows_loaded"),
            money.sum_or_zero("amount").alias("net_obligation_loaded"),
            F.expr("min(_error) AS error"),
        )
        .withColumn(
            "folders",
            F.array_compact(F.array(F.when(F.expr("rows_loaded > 0"), partition_path))),
        )
    )


def get_accepted_folders(deliveries_df: DataFrame) -> dict[str, list[str]]:
    """Map each file name to the folders of its latest accepted delivery, for the manifest."""
    return dict(
        archives.get_latest_accepted_deliveries(deliveries_df)
        .select("file_name", "folders")
        .collect()
    )


def to_log_entries(deliveries_df: DataFrame) -> DataFrame:
    """Project deliveries to the load log schema, followed by the ``error`` column."""
    columns = (
        "file_name AS source_file",
        *LOAD_METRICS,
        "fetched_at AS loaded_at",
        "error",
    )
    return deliveries_df.selectExpr(*columns)


def _find_stored_editions(raw_df: DataFrame, deliveries_df: DataFrame) -> list[str]:
    """Return the names of stored yearly files that match an accepted delivery's year and agency."""
    file_names_df = (
        raw_df.selectExpr("_source_file AS file_name")
        .filter("file_name LIKE 'FY%'")
        .distinct()
    )
    accepted_df = archives.filter_yearly_files(
        deliveries_df.filter("error IS NULL"), "file_name"
    )
    stored_df = semi_join(
        archives.filter_yearly_files(file_names_df, "file_name"),
        accepted_df.select(*archives.YEARLY_FILE_KEYS),
    )
    return [row.file_name for row in stored_df.collect()]


def _load(
    txn: Transaction, volumes_df: DataFrame, scope: Scope, drop_other_editions: bool
) -> DataFrame:
    deliveries_df = materialize(land_volumes(txn, volumes_df, scope))
    folders_by_file = get_accepted_folders(deliveries_df)
    if drop_other_editions and RAW_TABLE in txn:
        folders_by_file = {
            name: [] for name in _find_stored_editions(txn[RAW_TABLE], deliveries_df)
        } | folders_by_file
    txn.replace_source_files(
        RAW_TABLE, Table("raw", RAW_SCHEMA, source_files=folders_by_file)
    )

    log_df = to_log_entries(deliveries_df).filter("error IS NULL").drop("error")
    if LOAD_LOG in txn:
        log_df = log_df.join(txn[LOAD_LOG], log_df.columns, "left_anti")
    txn.append("raw", LOAD_LOG, log_df)
    return deliveries_df


def load_deliveries(
    store: Store,
    volumes_df: DataFrame,
    scope: Scope = Scope(),
    drop_other_editions: bool = False,
) -> DataFrame:
    """Replace each delivered file's rows in the raw table and return every delivery's load status.

    A rejected delivery changes nothing. An accepted one is logged only once, even if reloaded,
    and removes its file's previous rows even if it has no records in scope.
    """
    with store.change() as txn:
        deliveries_df = _load(txn, volumes_df, scope, drop_other_editions)
    return deliveries_df.selectExpr(
        *DELIVERY_KEYS,
        "if(error IS NULL, 'loaded', 'rejected') AS status",
        *[f"if(error IS NULL, {name}, NULL) AS {name}" for name in LOAD_METRICS],
        "error",
    )


def _select_latest_yearly_deliveries(
    volumes_df: DataFrame,
    first_year: int,
    last_year: int,
    agencies: Collection[str] | None = None,
) -> DataFrame:
    """Select the latest delivery per year and agency without reading file contents."""
    latest_df = archives.get_latest_editions(
        volumes_df.select(*DELIVERY_KEYS), *DELIVERY_KEYS, first_year, last_year
    )
    if agencies is not None:
        latest_df = latest_df.filter(F.col("agency_code").isin(list(agencies)))
    return latest_df.select(
        "fiscal_year", *DELIVERY_KEYS, _delivery_id().alias("delivery")
    )


def _filter_volumes_by_delivery(
    volumes_df: DataFrame, deliveries: Collection[Row]
) -> DataFrame:
    # Only the file name predicate is pushed down to the scan, where it skips other files' contents.
    filtered_df = volumes_df.filter(
        F.col("file_name").isin([row.file_name for row in deliveries])
    )
    return filtered_df.filter(_delivery_id().isin([row.delivery for row in deliveries]))


def reload_fiscal_year(
    store: Store, volumes_df: DataFrame, fiscal_year: int, scope: Scope = Scope()
) -> DataFrame:
    """Replace all editions of a fiscal year's files with each agency's latest, if it is accepted."""
    deliveries = _select_latest_yearly_deliveries(
        volumes_df, fiscal_year, fiscal_year
    ).collect()
    return load_deliveries(
        store,
        _filter_volumes_by_delivery(volumes_df, deliveries),
        scope,
        drop_other_editions=True,
    )


def backfill(
    store: Store,
    volumes_df: DataFrame,
    first_year: int,
    last_year: int,
    agencies: Collection[str] | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Load each year from its latest yearly files and return a per-year summary from the load log.

    Years load concurrently but commit separately, each with a checkpoint of its delivery IDs.
    After an interruption, only the years without a matching checkpoint are loaded again.
    """
    latest_df = materialize(
        _select_latest_yearly_deliveries(volumes_df, first_year, last_year, agencies)
    )
    sorted_deliveries = sorted(latest_df.collect())
    deliveries_by_year = {
        year: list(rows)
        for year, rows in groupby(sorted_deliveries, lambda row: row.fiscal_year)
    }

    def load_year(year: int) -> None:
        checkpoint_key = f"backfilled/{year}"
        delivery_ids = [row.delivery for row in deliveries_by_year[year]]
        if store.notes.get(checkpoint_key) != delivery_ids:
            with store.change() as txn:
                _load(
                    txn,
                    _filter_volumes_by_delivery(volumes_df, deliveries_by_year[year]),
                    scope,
                    drop_other_editions=True,
                )
                txn.note(checkpoint_key, delivery_ids)

    concurrently(store.spark, load_year, deliveries_by_year)
    if LOAD_LOG not in store:
        load_deliveries(store, volumes_df.limit(0), scope)

    log_df = first_per_key(store[LOAD_LOG], LOG_KEYS, [F.desc("rows_read")])
    join_condition = F.expr("file_name = source_file AND fetched_at = loaded_at")
    placeholder_df = build_placeholder_rows(
        store.spark, "fiscal_year", range(first_year, last_year + 1)
    )
    yearly_loads_df = union_all(
        [latest_df.join(log_df, join_condition, "left"), placeholder_df]
    )
    return yearly_loads_df.groupBy("fiscal_year").agg(
        F.expr("count(source_file) AS files_loaded"),
        F.expr("count(file_name) - count(source_file) AS files_rejected"),
        F.expr("coalesce(sum(rows_loaded), 0) AS rows_loaded"),
        money.sum_or_zero("net_obligation_loaded").alias("net_obligation"),
    )


def compute_file_totals(raw_df: DataFrame) -> DataFrame:
    """Return row and transaction counts, net obligation and latest load time per source file."""
    parsed_df = raw_df.withColumn("amount", parsing.amount("federal_action_obligation"))
    return parsed_df.groupBy(F.expr("_source_file AS source_file")).agg(
        F.expr("count(*) AS row_count"),
        F.expr("count(DISTINCT contract_transaction_unique_key) AS transaction_count"),
        money.sum_or_zero("amount").alias("net_obligation"),
        F.expr("max(_loaded_at) AS loaded_at"),
    )


def load_prices(store: Store, downloads_df: DataFrame) -> bool:
    """Overwrite the price table with the latest valid run, if there is one.

    Return whether the prices are up to date: False if there is no run or the latest was rejected.
    """
    runs_df = prices.validate_runs(downloads_df).selectExpr(
        "unix_micros(fetched_at) AS run", "error"
    )
    latest_valid_run, latest_error = runs_df.selectExpr(
        "max(run) FILTER (WHERE error IS NULL)", "max_by(error, run)"
    ).first()
    if latest_error:
        logger.warning("The newest price run was refused: %s", latest_error)
    if latest_valid_run is None:
        return False
    valid_run_df = downloads_df.filter(
        f"fetched_at = timestamp_micros({latest_valid_run:d})"
    )
    with store.change() as txn:
        txn.replace("raw", PRICES, prices.parse_observations(valid_run_df))
    return latest_error is None
