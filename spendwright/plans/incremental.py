"""Incrementally refresh a built warehouse, producing the same result as a full build.

Changes propagate downstream, and each step narrows the work for the next: changed transactions
identify the awards whose fact rows are recomputed, changed fact rows adjust the monthly activity,
and changed activity identifies the trailing windows to recompute. Only partitions with changed rows
are rewritten, and only those months are re-aggregated for the supplier mart, the sketches and
the small dimensions. Those dimensions and the scores are then rebuilt from the summaries.
"""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.estimates.distributions import monthly_sketches
from spendwright.functions import money, periods
from spendwright.models import (
    category_marts,
    dimensions,
    facts,
    ownership,
    staging,
    supplier_marts,
)
from spendwright.models.category_marts import (
    ACTIVITY_KEYS,
    CATEGORY_MONTH_KEYS,
    explode_category_levels,
)
from spendwright.models.members import monthly_members
from spendwright.models.staging import KEY, VERSION_COLUMNS
from spendwright.operators.changes import (
    REMOVED,
    compute_total_adjustments,
    to_merge_edits,
    row_changes,
    select_change_side,
)
from spendwright.operators.joins import union_all
from spendwright.operators.key_sets import KeySet
from spendwright.operators.positions import POSITION_COLUMNS
from spendwright.operators.trailing import (
    MONTH,
    filter_to_report_months,
    explode_to_trailing_windows,
    explode_window_months,
)
from spendwright.plans import build
from spendwright.plans.build import (
    ACTIVITY,
    AWARD_MART,
    FACT,
    LAYERS,
    MEMBERS,
    QUARANTINE,
    SKETCHES,
    STAGED,
    STAGED_FROM,
    SUPPLIER_METRICS,
)
from spendwright.plans.ingest import RAW_TABLE, RULES
from spendwright.session import concurrently, materialize, scratch_table
from spendwright.settings import Thresholds
from spendwright.sources.store import Transaction, Store
from spendwright.warehouse import (
    MissingTableError,
    Warehouse,
    find_stale_tables,
    required_staged_columns,
)

_PRODUCTS = "dim_product_service"
_WINDOWED_MARTS = {
    build.METRICS: category_marts.metrics,
    build.BEHAVIOR: category_marts.behavior,
}


def _require_built(store: Store) -> None:
    if STAGED_FROM not in store.notes:
        raise MissingTableError(
            f"{store.root} has not been built, so there is nothing to update"
        )


def merge_new_loads(store: Store, inputs: Warehouse) -> bool:
    """Merge the files, prices and lookups loaded since staging last ran. Return False if none were.

    Rows added to the raw table outside of a load are detected by their load timestamp.
    Tables built with different settings cannot be merged into and are rebuilt instead.
    """
    _require_built(store)
    if find_stale_tables(store, inputs.settings):
        with store.change() as txn:
            build.write_tables(txn, inputs, set(txn))
            _rerun_data_tests(txn, inputs)
        return True
    with store.change() as txn:
        warehouse = inputs.over(txn)
        checkpoint = txn.notes[STAGED_FROM]
        load_progress = build.get_load_progress(txn, warehouse[RAW_TABLE])
        if load_progress == checkpoint:
            return False
        reloaded_files = [
            name
            for name, folders in load_progress["source_files"].items()
            if folders != checkpoint["source_files"].get(name)
        ]
        affected_award_dfs = [
            _merge_staging(txn, warehouse, checkpoint["loaded_through"], reloaded_files)
        ]
        if load_progress.get(RULES) != checkpoint.get(RULES):
            affected_award_dfs.append(_restate_staging(txn).select("award_key"))
        _refresh_downstream_tables(txn, inputs, union_all(affected_award_dfs))
        txn.note(STAGED_FROM, load_progress)
    return True


def restate_ownership(store: Store, inputs: Warehouse, rules: DataFrame) -> DataFrame:
    """Apply new ownership rules and return the spend reassigned between suppliers."""
    _require_built(store)
    if find_stale_tables(store, inputs.settings):
        raise MissingTableError(
            f"{store.root} was built under other settings; build it again"
        )
    with store.change() as txn:
        txn.replace("lookups", RULES, rules)
        reassigned_df = _restate_staging(txn)
        _refresh_downstream_tables(txn, inputs, reassigned_df)
        txn.note(
            STAGED_FROM, txn.notes[STAGED_FROM] | {RULES: txn.entries[RULES].folders}
        )
    return reassigned_df.groupBy(
        "old_supplier",
        F.expr("supplier_name AS new_supplier"),
        periods.fiscal_year("action_date").alias("fiscal_year"),
    ).agg(
        F.expr("count(*) AS transactions"),
        F.expr("count(DISTINCT award_key) AS awards"),
        money.net_obligation(),
    )


def _restate_staging(txn: Transaction) -> DataFrame:
    """Update and return the staged rows whose supplier changes under the stored ownership rules."""
    staged_df = txn[STAGED].withColumnRenamed("supplier_name", "old_supplier")
    restated_df = ownership.with_supplier(
        staged_df, ownership.ownership_spans(txn[RULES])
    )
    reassigned_df = materialize(restated_df.filter("supplier_name != old_supplier"))
    updates_df = reassigned_df.drop("old_supplier").withColumn(REMOVED, F.lit(False))
    txn.merge("staging", STAGED, updates_df, [KEY])
    return reassigned_df


def _merge_staging(
    txn: Transaction,
    warehouse: Warehouse,
    watermark: int | None,
    reloaded_files: Collection[str],
) -> DataFrame:
    """Upsert newer record versions into staging or quarantine and return the affected award keys.

    Newer records are identified by key and version. Only those are read in full, and written once.
    """
    raw_df = build.read_raw_with_positions(txn, warehouse)
    quarantine_df = txn[QUARANTINE]
    comparison_cols = KEY, *VERSION_COLUMNS, "award_key"
    existing_df = union_all(
        [
            txn[STAGED].select(*comparison_cols),
            quarantine_df.select(KEY, *VERSION_COLUMNS),
        ]
    )
    is_reloaded = F.col("_source_file").isin(list(reloaded_files))
    is_after_watermark = F.expr(
        "true" if watermark is None else f"_loaded_at > timestamp_micros({watermark:d})"
    )
    candidates_df = incoming_df = raw_df.filter(is_reloaded | is_after_watermark)
    stale_df = existing_df.filter(is_reloaded)
    if reloaded_files:
        # If a reload removed a transaction's current version, fall back to its other versions.
        stale_keys = KeySet.of(stale_df, F.col(KEY).alias(staging.RAW_KEY))
        candidates_df = union_all(
            [
                incoming_df,
                stale_keys.pick(raw_df.filter(~is_reloaded & ~is_after_watermark)),
            ]
        )

    latest_df = staging.get_latest_records(
        staging.validate_raw_records(candidates_df).select(
            *comparison_cols, *POSITION_COLUMNS
        )
    )
    changes_df = staging.find_newer_records(
        latest_df, lambda keys: keys.pick(existing_df.filter(~is_reloaded))
    )
    added_df = select_change_side(changes_df, "after")
    removed_df = union_all([select_change_side(changes_df, "before"), stale_df])
    source_df = raw_df if reloaded_files else incoming_df
    bucket_by = txn.entries[STAGED].lot_by
    current_df = staging.get_selected_and_keyless_records(
        source_df, added_df, incoming_df
    )
    staged_table, invalid_df = build.write_latest_records(
        txn, warehouse, source_df, current_df, bucket_by
    )
    txn.remove(STAGED, KeySet.of(removed_df, KEY))
    txn.extend(STAGED, staged_table)
    retained_quarantine_df = quarantine_df.filter(~is_reloaded).join(
        added_df, KEY, "left_anti"
    )
    txn.replace("staging", QUARANTINE, union_all([retained_quarantine_df, invalid_df]))
    return union_all([added_df, removed_df]).select("award_key")


def _refresh_downstream_tables(
    txn: Transaction, inputs: Warehouse, affected_awards_df: DataFrame
) -> None:
    """Refresh every stored table downstream of staging, given the affected awards."""
    refreshed_tables = {STAGED, SUPPLIER_METRICS, SKETCHES, MEMBERS}
    _refresh_summaries(txn)
    if FACT in txn:
        award_keys = KeySet.of(affected_awards_df, "award_key")
        contracts = award_keys.named("contract_key")
        required_cols = required_staged_columns(
            *{FACT, "dim_contract"}.intersection(txn)
        )
        actions_df = scratch_table(
            txn.lookup(STAGED)(award_keys).select(required_cols), "touched-awards"
        )
        fact_changes_df = _replace_rows(
            txn, FACT, contracts, facts.transactions(actions_df), [KEY]
        )
        refreshed_tables.add(FACT)
        if "dim_contract" in txn:
            dim_contract_df = dimensions.build_dim_contract(actions_df)
            _replace_rows(
                txn, "dim_contract", contracts, dim_contract_df, ["contract_key"]
            )
            refreshed_tables.add("dim_contract")
            if AWARD_MART in txn and _PRODUCTS in txn:
                _refresh_award_mart(txn, inputs, contracts)
                refreshed_tables.update([AWARD_MART, _PRODUCTS])
        if ACTIVITY in txn:
            _refresh_windows(txn, fact_changes_df, inputs.settings.thresholds)
            refreshed_tables.update([ACTIVITY, *_WINDOWED_MARTS])
    build.write_tables(txn, inputs, set(txn) - refreshed_tables)
    _rerun_data_tests(txn, inputs)


def _refresh_summaries(txn: Transaction) -> None:
    if SUPPLIER_METRICS in txn:
        monthly_df = materialize(
            _recompute_monthly_summary(
                txn, SUPPLIER_METRICS, supplier_marts.supplier_months
            )
        )
        txn.replace(
            "marts",
            SUPPLIER_METRICS,
            supplier_marts.compute_supplier_metrics(monthly_df),
        )
    if SKETCHES in txn:
        txn.replace(
            "summaries",
            SKETCHES,
            _recompute_monthly_summary(txn, SKETCHES, monthly_sketches),
        )
    if MEMBERS in txn:
        txn.replace(
            "summaries",
            MEMBERS,
            _recompute_monthly_summary(txn, MEMBERS, monthly_members),
        )


def _refresh_award_mart(txn: Transaction, inputs: Warehouse, contracts: KeySet) -> None:
    """Rebuild the PSC dimension, then refresh affected awards and those whose PSC labels changed."""
    label_cols = "psc_key", "psc_description", "category_name"
    previous_labels_df = txn[_PRODUCTS].select(*label_cols)
    build.write_tables(txn, inputs, [_PRODUCTS])
    relabelled_keys = KeySet.of(
        txn[_PRODUCTS].select(*label_cols).subtract(previous_labels_df), "psc_key"
    )
    if relabelled_keys.size:
        relabelled_contracts_df = relabelled_keys.pick(txn["dim_contract"]).select(
            "contract_key"
        )
        contracts = KeySet.of(
            union_all([contracts.rows, relabelled_contracts_df]), "contract_key"
        )
    awards_df = txn.lookup("dim_contract")(contracts)
    group_names_df = inputs.over(txn)["psc_group_names"]
    rows = supplier_marts.build_contract_summary(
        awards_df, txn[_PRODUCTS], group_names_df
    )
    _replace_rows(txn, AWARD_MART, contracts, rows, ["contract_key"])


def _recompute_monthly_summary(
    txn: Transaction, name: str, aggregate_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Return a stored monthly summary with the rewritten staging months re-aggregated."""
    rewritten_months = txn.rewritten_periods(STAGED)
    recomputed_df = aggregate_fn(
        txn[STAGED].filter(F.col("action_month").cast("string").isin(rewritten_months))
    )
    unchanged_df = txn[name].filter(~F.col(MONTH).cast("string").isin(rewritten_months))
    return recomputed_df.unionByName(unchanged_df.select(recomputed_df.columns))


def _rerun_data_tests(txn: Transaction, inputs: Warehouse) -> None:
    if "test_results" in txn:
        build.write_test_results(txn, inputs)


def _replace_rows(
    txn: Transaction, name: str, part: KeySet, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Replace the table rows matching the key set ``part`` with ``rows`` and return the changes."""
    changes_df = row_changes(txn.lookup(name)(part), rows, keys)
    changes_df = materialize(changes_df.filter("change != 'same'"))
    txn.merge(LAYERS[name], name, to_merge_edits(changes_df), keys)
    return changes_df


def _find_affected_windows(activity_df: DataFrame) -> DataFrame:
    category_months_df = (
        explode_category_levels(activity_df).select(*CATEGORY_MONTH_KEYS).distinct()
    )
    return explode_to_trailing_windows(category_months_df).select(*CATEGORY_MONTH_KEYS)


def _refresh_windows(
    txn: Transaction, fact_changes_df: DataFrame, thresholds: Thresholds
) -> None:
    """Apply fact changes to the monthly activity and recompute the affected trailing windows."""
    previous_activity_df = txn[ACTIVITY]
    added_df, removed_df = (
        category_marts.aggregate_monthly_activity(
            select_change_side(fact_changes_df, side), thresholds
        )
        for side in ("after", "before")
    )
    lookup_activity = txn.lookup(ACTIVITY)
    adjusted_df = materialize(
        compute_total_adjustments(lookup_activity, added_df, removed_df, ACTIVITY_KEYS)
    )
    txn.merge(LAYERS[ACTIVITY], ACTIVITY, adjusted_df, ACTIVITY_KEYS)
    activity_df = txn[ACTIVITY]

    # When a month becomes active or inactive, its rows are added or removed across all categories.
    tagged_months_df = union_all(
        [
            previous_activity_df.selectExpr(MONTH, "0 AS side"),
            activity_df.selectExpr(MONTH, "1 AS side"),
        ]
    )
    month_status_df = materialize(
        tagged_months_df.groupBy(MONTH).agg(
            F.expr("min(side) = 0 AS had"), F.expr("max(side) = 1 AS has")
        )
    )
    status_changed_df = filter_to_report_months(
        _find_affected_windows(activity_df), month_status_df.filter("had != has")
    )
    affected_keys = KeySet.of(
        union_all([_find_affected_windows(adjusted_df), status_changed_df]),
        *CATEGORY_MONTH_KEYS,
    )
    window_input_keys = KeySet.of(
        explode_window_months(affected_keys.rows), *CATEGORY_MONTH_KEYS
    )
    window_input_df = materialize(
        window_input_keys.pick(explode_category_levels(activity_df))
    )

    def refresh_mart(name: str) -> None:
        rows = _WINDOWED_MARTS[name](
            window_input_df,
            filter_to_report_months(affected_keys.rows, month_status_df.filter("has")),
        )
        _replace_rows(txn, name, affected_keys, rows, CATEGORY_MONTH_KEYS)

    concurrently(
        txn.spark, refresh_mart, [name for name in _WINDOWED_MARTS if name in txn]
    )
