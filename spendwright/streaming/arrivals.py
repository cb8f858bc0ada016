"""Count the new, late, corrected and stale transactions in each load."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import periods
from spendwright.models import staging
from spendwright.models.staging import KEY
from spendwright.operators.changes import REMOVED, compute_total_adjustments
from spendwright.operators.key_sets import KeySet
from spendwright.operators.sequences import with_preceding_max
from spendwright.session import materialize
from spendwright.settings import Thresholds
from spendwright.sources.store import Transaction
from spendwright.streaming.runner import StreamingJob
from spendwright.streaming.transactions import LAYER

ARRIVALS = "load_arrivals"
SIGHTINGS = "load_sightings"

_LOAD_KEYS = ("_source_file", "_loaded_at")
_LOAD_MONTH = (
    "trunc(date_from_unix_date(int(unix_seconds(_loaded_at) DIV 86400)), 'month')"
)
_EARLIEST = -(2**63)


def _extract_sightings(raw: DataFrame, late_days: int) -> DataFrame:
    records = staging.cast_remaining_columns(staging.validate_raw_records(raw)).filter(
        f"{KEY} IS NOT NULL"
    )
    lag_days = F.datediff(periods.to_utc_date("first_reported_at"), "action_date")
    version = F.coalesce(F.unix_micros("last_modified_at"), F.lit(_EARLIEST))
    return records.select(
        KEY,
        *_LOAD_KEYS,
        version.alias("version"),
        (lag_days > late_days).alias("is_late"),
    )


def _deduplicate_per_load(sightings: DataFrame) -> DataFrame:
    return sightings.groupBy(KEY, *_LOAD_KEYS).agg(
        F.expr("max(version) AS version"), F.expr("max(is_late) AS is_late")
    )


def _compute_load_counts(sightings: DataFrame) -> DataFrame:
    """Classify sightings against earlier loads and count per load. Expects materialized input."""
    order_by = [f"struct(_loaded_at, _source_file, {KEY})"]
    with_known_version = with_preceding_max(
        sightings, [KEY], order_by, "version", "known"
    )
    return with_known_version.groupBy(*_LOAD_KEYS).agg(
        F.expr("count_if(known IS NULL) AS new_rows"),
        F.expr("count_if(version > known) AS corrected_rows"),
        F.expr("count_if(version = known) AS unchanged_rows"),
        F.expr("count_if(version < known) AS stale_rows"),
        F.expr("count_if(known IS NULL AND is_late) AS late_rows"),
    )


def _update_arrivals(change: Transaction, sightings: DataFrame) -> None:
    new_sightings = materialize(_deduplicate_per_load(sightings))
    if SIGHTINGS in change:
        existing = materialize(change.lookup(SIGHTINGS)(KeySet.of(new_sightings, KEY)))
        history = materialize(
            _deduplicate_per_load(existing.unionByName(new_sightings))
        )
        added = _compute_load_counts(history)
        retracted = _compute_load_counts(existing)
        edits = compute_total_adjustments(
            change.lookup(ARRIVALS), added, retracted, _LOAD_KEYS
        )
        change.merge(LAYER, ARRIVALS, edits, _LOAD_KEYS)
        new_sightings = history.subtract(existing)
    else:
        change.replace(LAYER, ARRIVALS, _compute_load_counts(new_sightings))
    edits = new_sightings.withColumn(REMOVED, F.lit(False))
    change.merge(LAYER, SIGHTINGS, edits, [KEY, *_LOAD_KEYS], _LOAD_MONTH)


def arrivals_job(thresholds: Thresholds = Thresholds()) -> StreamingJob:
    """Create a job that maintains the arrival counts for each load.

    Each batch's transactions are reclassified over their full history and their previous counts
    are retracted, so a load can span multiple batches or arrive out of order.
    """
    prepare = partial(_extract_sightings, late_days=thresholds.late_report_days)
    return StreamingJob(ARRIVALS, prepare, _update_arrivals)
