"""Profiles of the raw source data, before any cleaning in staging."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, money, parsing
from spendwright.models import staging
from spendwright.operators.joins import build_placeholder_rows, union_all
from spendwright.operators.key_sets import KeySet
from spendwright.session import materialize
from spendwright.settings import Scope
from spendwright.sources import archives
from spendwright.sources.schemas import SOURCE_COLUMNS

OUT_OF_SCOPE = "out of scope"
IN_SCOPE = "in scope"
EVERYTHING = "all"
SLICES = (*categories.SCOPE_BASES, OUT_OF_SCOPE, IN_SCOPE, EVERYTHING)

# Source columns that affect the marts when revised.
REVISABLE_COLUMNS = (
    "action_date",
    "extent_competed",
    "federal_action_obligation",
    "period_of_performance_current_end_date",
    "product_or_service_code",
)


def profile_scope(volumes: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Profile the records matched by each scope rule in every file's latest accepted delivery."""
    id_columns = ["contract_award_unique_key", "recipient_uei", "recipient_parent_uei"]
    scope_columns = ["product_or_service_code", "naics_code"]
    basis = F.when(
        archives.record_in_scope(scope), categories.scope_basis(*scope_columns, scope)
    )
    unpacked = materialize(
        archives.unpack(
            volumes, [*id_columns, *scope_columns, "federal_action_obligation"]
        ).select(
            *id_columns,
            basis.alias("basis"),
            parsing.amount("federal_action_obligation").alias("amount"),
            F.expr("_source_file AS file_name"),
            F.expr("_loaded_at AS fetched_at"),
            F.expr(f"{archives.IS_RECEIPT} AS is_receipt"),
            "_error",
        )
    )
    delivery_keys = ["file_name", "fetched_at"]
    statuses = (
        unpacked.filter("is_receipt")
        .groupBy(*delivery_keys)
        .agg(F.expr("min(_error) AS error"))
    )
    latest_accepted = KeySet.of(
        archives.get_latest_accepted_deliveries(statuses), *delivery_keys
    )
    slices_expr = f"""
        if(basis IS NULL, array('{OUT_OF_SCOPE}'), array(basis, '{IN_SCOPE}'))
        || array('{EVERYTHING}')"""
    records = latest_accepted.pick(unpacked.filter("NOT is_receipt"))
    records = records.withColumn("slice", F.explode(F.expr(slices_expr)))
    placeholders = build_placeholder_rows(volumes.sparkSession, "slice", SLICES)
    return (
        union_all([records, placeholders])
        .groupBy("slice")
        .agg(
            F.expr("count(file_name) AS records"),
            F.expr("count(DISTINCT contract_award_unique_key) AS awards"),
            F.expr("count(DISTINCT recipient_uei) AS recipient_ueis"),
            F.expr("count(DISTINCT recipient_parent_uei) AS parent_ueis"),
            money.sum_or_zero("amount").alias("net_obligation"),
            F.expr("count_if(amount < 0) AS negative_rows"),
            money.sum_or_zero("amount", "amount < 0").alias("negative_obligation"),
            F.expr("count_if(amount = 0) AS zero_rows"),
        )
    )


def _with_key_and_version(raw: DataFrame) -> DataFrame:
    return raw.withColumns(
        {
            staging.KEY: F.col(staging.RAW_KEY),
            "last_modified_at": parsing.instant("last_modified_date"),
        }
    )


def profile_fields(raw: DataFrame) -> DataFrame:
    """Return each source column's fill rate, cardinality and mode over the latest records.

    Columns are unpivoted and counted in a single aggregation, instead of one per column.
    """
    unpivoted = staging.get_latest_records(_with_key_and_version(raw)).selectExpr(
        f"posexplode(array({', '.join(SOURCE_COLUMNS)})) AS (place, text)"
    )
    value = F.expr("if(trim(text) != '', text, NULL) AS value")
    frequencies = unpivoted.groupBy("place", value).count()
    positions = build_placeholder_rows(
        raw.sparkSession, "place", range(len(SOURCE_COLUMNS))
    )
    placeholders = positions.selectExpr("place", "0L AS count")
    non_null_filter = "FILTER (WHERE value IS NOT NULL)"
    by_column = union_all([frequencies, placeholders]).groupBy("place")
    return by_column.agg(
        F.get(F.lit(list(SOURCE_COLUMNS)), "place").alias("column_name"),
        F.expr("sum(count) AS transactions"),
        F.expr(f"coalesce(sum(count) {non_null_filter}, 0) AS filled_count"),
        F.expr(
            f"try_divide(coalesce(sum(count) {non_null_filter}, 0), sum(count)) AS fill_rate"
        ),
        F.expr("count(value) AS distinct_count"),
        F.expr(f"min_by(value, struct(-count, value)) {non_null_filter} AS top_value"),
        F.expr(f"coalesce(max(count) {non_null_filter}, 0) AS top_count"),
    ).drop("place")


def find_revisions(raw: DataFrame) -> DataFrame:
    """Return transactions whose latest version differs from the first version loaded."""
    record_struct = f"struct(_source_file, {', '.join(REVISABLE_COLUMNS)})"
    transactions = (
        _with_key_and_version(raw)
        .filter(f"{staging.KEY} IS NOT NULL")
        .groupBy(staging.KEY)
        .agg(
            F.expr(
                f"min_by({record_struct}, struct(_loaded_at, _source_file)) AS first"
            ),
            F.expr(
                f"max_by({record_struct}, struct({', '.join(staging.VERSION_COLUMNS)})) AS current"
            ),
            F.expr("count(DISTINCT _source_file) AS files"),
        )
    )
    changed_field_exprs = ", ".join(
        f"if(first.{name} <=> current.{name}, NULL, '{name}')"
        for name in REVISABLE_COLUMNS
    )
    return (
        transactions.select(
            staging.KEY,
            F.expr(f"concat_ws(',', {changed_field_exprs}) AS changed_fields"),
            "files",
            F.expr("first._source_file AS first_file"),
            F.expr("current._source_file AS current_file"),
            parsing.amount("first.federal_action_obligation").alias("first_amount"),
            parsing.amount("current.federal_action_obligation").alias("current_amount"),
        )
        .filter("changed_fields != ''")
        .withColumn("amount_change", money.difference("current_amount", "first_amount"))
    )


def build_repair_list(quarantine: DataFrame, validated_records: DataFrame) -> DataFrame:
    """List quarantined transactions, flagging those with another version that passes validation."""
    valid_versions = KeySet.of(quarantine, staging.KEY).pick(
        validated_records.filter(staging.IS_VALID)
    )
    recoverable_keys = valid_versions.selectExpr(
        staging.KEY, "true AS usable"
    ).distinct()
    return quarantine.join(recoverable_keys, staging.KEY, "left").selectExpr(
        staging.KEY,
        "_source_file",
        "reasons",
        "action_date AS raw_action_date",
        "federal_action_obligation AS raw_obligation",
        "usable IS NOT NULL AS has_usable_copy",
    )
