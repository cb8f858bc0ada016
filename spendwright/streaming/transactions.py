"""Streaming jobs that maintain each transaction's latest version and derived totals and alerts."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, money
from spendwright.models import facts, ownership, staging
from spendwright.models.staging import IS_VALID, KEY, VERSION_COLUMNS
from spendwright.operators.changes import (
    REMOVED,
    compute_total_adjustments,
    to_merge_edits,
    row_changes,
    select_change_side,
)
from spendwright.operators.joins import union_all
from spendwright.operators.key_sets import KeySet
from spendwright.operators.sequences import with_running_totals
from spendwright.session import materialize
from spendwright.settings import Thresholds
from spendwright.sources.store import Transaction
from spendwright.streaming.runner import StreamingJob

LAYER = "live"
CURRENT_TABLE = "current_transactions"
TOTALS_TABLE = "category_month_totals"
ALERTS_TABLE = "extension_alerts"

_TOTALS_KEYS = ("psc_group", "supplier_name", "month_start")
_ACTION_MONTH = "trunc(action_date, 'month')"


def _select_versions(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Validate raw records and select the key, the given columns and the version columns."""
    version_columns = "last_modified_at", "_source_file", "_loaded_at"
    return staging.cast_remaining_columns(
        staging.validate_raw_records(raw).select(KEY, *columns, *version_columns)
    )


def _upsert_latest(
    change: Transaction, table_name: str, copies: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert a batch's latest records into a table. Return the upserted and superseded rows."""
    incoming = staging.get_latest_records(copies)
    if table_name not in change:
        change.replace(LAYER, table_name, incoming, _ACTION_MONTH)
        return change[table_name], change[table_name].limit(0)
    updates = staging.find_newer_records(incoming, change.lookup(table_name))
    change.merge(
        LAYER,
        table_name,
        select_change_side(updates, "after").withColumn(REMOVED, F.lit(False)),
        [KEY],
    )
    return select_change_side(updates, "after"), select_change_side(updates, "before")


def _update_current(change: Transaction, copies: DataFrame) -> None:
    _upsert_latest(change, CURRENT_TABLE, copies)


def current_job() -> StreamingJob:
    """Create a job that maintains the latest version of each transaction, even if it is invalid."""
    columns = "award_key", "action_date", "obligation_amount"
    return StreamingJob(
        CURRENT_TABLE, partial(_select_versions, columns=columns), _update_current
    )


def _aggregate_totals(copies: DataFrame, spans: DataFrame) -> DataFrame:
    staged = ownership.with_supplier(copies.filter(IS_VALID), spans).withColumns(
        {
            "psc_group": categories.psc_group("psc_code"),
            "month_start": F.trunc("action_date", "month"),
        }
    )
    not_competed = money.sum_or_zero("obligation_amount", "is_not_competed")
    return staged.groupBy(*_TOTALS_KEYS).agg(
        F.expr("count(*) AS transactions"),
        money.net_obligation(),
        not_competed.alias("not_competed_obligation"),
        F.expr("count_if(is_modification) AS modifications"),
    )


def _update_totals(change: Transaction, copies: DataFrame, spans: DataFrame) -> None:
    upserted, superseded = _upsert_latest(change, f"{TOTALS_TABLE}_copies", copies)
    added = _aggregate_totals(upserted, spans)
    if TOTALS_TABLE not in change:
        change.replace(LAYER, TOTALS_TABLE, added, "year(month_start)")
        return
    edits = compute_total_adjustments(
        change.lookup(TOTALS_TABLE),
        added,
        _aggregate_totals(superseded, spans),
        _TOTALS_KEYS,
    )
    change.merge(LAYER, TOTALS_TABLE, edits, _TOTALS_KEYS)


def totals_job(spans: DataFrame) -> StreamingJob:
    """Create a job that maintains monthly spend by group and supplier, retracting superseded rows.

    ``spans`` are the ownership spans, which must not change for the lifetime of the table.
    """
    dimension_columns = "psc_code", "reported_name", "action_date"
    columns = (
        "reasons",
        *dimension_columns,
        "obligation_amount",
        "is_not_competed",
        "is_modification",
    )
    return StreamingJob(
        TOTALS_TABLE,
        partial(_select_versions, columns=columns),
        partial(_update_totals, spans=spans),
    )


def extension_alerts(
    actions: DataFrame, thresholds: Thresholds = Thresholds()
) -> DataFrame:
    """Return one alert per extension, with a running count and total days extended per award."""
    end_date_changes = facts.with_end_date_changes(actions.drop(*VERSION_COLUMNS))
    extensions = materialize(end_date_changes.filter(facts.is_extension(thresholds)))
    totals = {"extension_number": "1", "total_moved_days": "end_date_moved_days"}
    return with_running_totals(
        extensions, ["award_key"], facts.ACTION_ORDER, totals
    ).selectExpr(
        KEY,
        "award_key",
        "action_date",
        "previous_end_date",
        "end_date AS new_end_date",
        "end_date_moved_days AS moved_days",
        "int(extension_number) AS extension_number",
        "total_moved_days",
    )


def _update_alerts(
    change: Transaction, copies: DataFrame, thresholds: Thresholds
) -> None:
    actions_table = f"{ALERTS_TABLE}_copies"
    upserted, superseded = _upsert_latest(change, actions_table, copies)
    if ALERTS_TABLE not in change:
        alerts = extension_alerts(change[actions_table].filter(IS_VALID), thresholds)
        change.replace(LAYER, ALERTS_TABLE, alerts, "year(action_date)")
        return
    award_keys = KeySet.of(union_all([upserted, superseded]), "award_key")
    alerts = extension_alerts(
        change.lookup(actions_table)(award_keys).filter(IS_VALID), thresholds
    )
    alert_changes = row_changes(change.lookup(ALERTS_TABLE)(award_keys), alerts, [KEY])
    change.merge(LAYER, ALERTS_TABLE, to_merge_edits(alert_changes), [KEY])


def alerts_job(thresholds: Thresholds = Thresholds()) -> StreamingJob:
    """Create a job that upserts and deletes extension alerts for awards that gain or lose rows."""
    window_columns = "award_key", "action_date", "modification_number"
    prepare = partial(
        _select_versions,
        columns=["reasons", *window_columns, "is_modification", "end_date"],
    )
    return StreamingJob(
        ALERTS_TABLE, prepare, partial(_update_alerts, thresholds=thresholds)
    )
