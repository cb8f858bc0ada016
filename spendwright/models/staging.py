"""Validate and deduplicate raw records into one typed row per transaction.

Yearly and monthly files overlap and the publisher corrects past records, so a transaction can
have several versions. The latest is *staged* if it has all required fields and *quarantined*
otherwise; there is no fallback to an older version.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, parsing, periods
from spendwright.models import ownership
from spendwright.operators.joins import union_all
from spendwright.operators.key_sets import KeySet, Lookup
from spendwright.operators.positions import POSITION_COLUMNS, filter_by_positions
from spendwright.operators.ranking import first_per_key, prepend_key_hash
from spendwright.session import materialize
from spendwright.settings import Scope
from spendwright.sources.schemas import SOURCE_COLUMNS

KEY = "transaction_key"
RAW_KEY = "contract_transaction_unique_key"
VERSION_COLUMNS = ("last_modified_at", "_loaded_at", "_source_file")
REQUIRED_COLUMNS = (
    "award_key",
    "action_date",
    "obligation_amount",
    "psc_code",
    "parent_uei",
    "reported_name",
)
IS_VALID = "reasons = ''"
QUARANTINE_ONLY_COLUMNS = ("reasons", "_source_values")

# The publisher's labels for awards that were made without competition.
NOT_COMPETED = (
    "NOT COMPETED",
    "NOT COMPETED UNDER SAP",
    "NOT AVAILABLE FOR COMPETITION",
)
NOT_REPORTED = "NOT REPORTED"

_TEXT_COLUMN_EXPRS = (
    "contract_transaction_unique_key AS transaction_key",
    "contract_award_unique_key AS award_key",
    "award_id_piid AS award_piid",
    "parent_award_id_piid AS parent_award_piid",
    "modification_number",
    "awarding_agency_code AS agency_code",
    "awarding_agency_name AS agency_name",
    "awarding_sub_agency_name AS sub_agency_name",
    "awarding_office_code AS office_code",
    "awarding_office_name AS office_name",
    "recipient_uei",
    "recipient_name_raw",
    "recipient_parent_uei",
    "coalesce(recipient_parent_uei, recipient_uei) AS parent_uei",
    "recipient_country_code",
    "recipient_state_code",
    "primary_place_of_performance_country_code AS country_code",
    "primary_place_of_performance_state_code AS state_code",
    "product_or_service_code AS psc_code",
    "product_or_service_code_description AS psc_description",
    "naics_code",
    "naics_description",
    "award_type",
    "type_of_contract_pricing AS pricing_type",
    "action_type",
    "extent_competed",
    "transaction_description",
    "usaspending_permalink AS permalink",
)

# Source column and parser for each column not needed for deduplication or validation. Parsing is
# deferred until after deduplication, which also keeps the scan's generated code small enough for
# the JVM to compile.
_DEFERRED_PARSERS = {
    "fiscal_year": ("action_date_fiscal_year", parsing.year),
    "performance_start_date": ("period_of_performance_start_date", parsing.day),
    "end_date": ("period_of_performance_current_end_date", parsing.day),
    "performance_potential_end_date": (
        "period_of_performance_potential_end_date",
        parsing.day,
    ),
    "running_total": ("total_dollars_obligated", parsing.amount),
    "base_and_all_options_value": ("base_and_all_options_value", parsing.amount),
    "current_total_value_of_award": ("current_total_value_of_award", parsing.amount),
    "potential_total_value_of_award": (
        "potential_total_value_of_award",
        parsing.amount,
    ),
    "offers_received": ("number_of_offers_received", parsing.whole_number),
    "recipient_name": ("recipient_name", parsing.standard_name),
    "acquisition_program": (
        "dod_acquisition_program_description",
        parsing.program_name,
    ),
    "first_reported_at": ("initial_report_date", parsing.instant),
}


def validate_raw_records(raw: DataFrame) -> DataFrame:
    """Apply staging column names, parse version and required fields, and flag invalid records.

    ``reasons`` lists a record's missing required fields. Only invalid records keep their raw
    values, in ``_source_values``, so rows stay narrow during the deduplication shuffle.
    """
    typed_columns = {
        "action_date": parsing.day("action_date"),
        "obligation_amount": parsing.amount("federal_action_obligation"),
        "reported_name": parsing.standard_name(
            "coalesce(recipient_parent_name, recipient_name)"
        ),
        "is_modification": F.expr("modification_number != '0'"),
        "is_not_competed": F.expr("coalesce(extent_competed, '')").isin(*NOT_COMPETED),
        "last_modified_at": parsing.instant("last_modified_date"),
    }
    records = raw.select(
        *map(F.expr, _TEXT_COLUMN_EXPRS),
        *[
            F.expr(f"{source} AS {name}")
            for name, (source, _) in _DEFERRED_PARSERS.items()
        ],
        *[value.alias(name) for name, value in typed_columns.items()],
        "_source_file",
        "_loaded_at",
        *[name for name in POSITION_COLUMNS if name in raw.columns],
        F.expr(f"array({', '.join(SOURCE_COLUMNS)}) AS _values"),
    )
    missing = ", ".join(
        f"if({name} IS NULL, '{name}', NULL)" for name in (KEY, *REQUIRED_COLUMNS)
    )
    return records.selectExpr(
        "* EXCEPT (_values)",
        f"concat_ws(',', {missing}) AS reasons",
        f"if({IS_VALID}, NULL, _values) AS _source_values",
    )


def cast_remaining_columns(df: DataFrame) -> DataFrame:
    """Parse the deferred string columns of validated records. Unparseable values become null."""
    deferred = [name for name in df.columns if name in _DEFERRED_PARSERS]
    return df.withColumns({name: _DEFERRED_PARSERS[name][1](name) for name in deferred})


def _get_latest_per_key(df: DataFrame, *keys: str) -> DataFrame:
    # Break ties by row position so the result is deterministic across task retries.
    order_by = [
        *VERSION_COLUMNS,
        *(name for name in POSITION_COLUMNS if name in df.columns),
    ]
    return first_per_key(
        df, prepend_key_hash(*keys), [F.desc_nulls_last(name) for name in order_by]
    )


def get_latest_records(df: DataFrame) -> DataFrame:
    """Return the latest record per transaction, by modification time, load time, then file name."""
    return _get_latest_per_key(df.filter(f"{KEY} IS NOT NULL"), KEY)


def get_latest_and_keyless_records(df: DataFrame) -> DataFrame:
    """Return the latest records, plus each file's distinct keyless records for quarantine."""
    content = F.expr(
        f"if({KEY} IS NULL, _source_file || to_json(_source_values), NULL)"
    )
    return _get_latest_per_key(
        df.withColumn("_content", content), KEY, "_content"
    ).drop("_content")


def get_selected_and_keyless_records(
    raw: DataFrame, selected: DataFrame, incoming: DataFrame
) -> DataFrame:
    """Validate the ``raw`` rows at the ``selected`` positions and the keyless ``incoming`` rows.

    ``raw`` must have position columns. Only positions are read from ``selected``, so computing it
    shuffles only the columns it compares. ``_source_values`` is dropped because it would make the
    scan's generated code too large for the JVM to compile;
    :func:`build_quarantine_rows_by_position` fetches those values by position instead.
    """
    keyless = get_latest_and_keyless_records(
        validate_raw_records(incoming.filter(f"{RAW_KEY} IS NULL"))
    )
    return union_all(
        [validate_raw_records(filter_by_positions(raw, selected)), keyless]
    ).drop("_source_values")


def to_staging_schema(latest: DataFrame, spans: DataFrame, scope: Scope) -> DataFrame:
    """Convert validated records to the staging schema, adding supplier and derived columns."""
    derived = {
        "action_month": F.expr("trunc(action_date, 'month')"),
        "psc_group": categories.psc_group("psc_code"),
        "scope_basis": categories.scope_basis("psc_code", "naics_code", scope),
        "extent_competed": F.expr(
            f"coalesce(nullif(trim(extent_competed), ''), '{NOT_REPORTED}')"
        ),
    }
    # Parse after the join, or Spark would push the deferred parsers through a union into the scan.
    staged = cast_remaining_columns(ownership.with_supplier(latest, spans)).withColumns(
        derived
    )
    return staged.selectExpr("* EXCEPT (supplier_name)", "supplier_name")


def build_staged_rows(
    latest: DataFrame, spans: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Stage valid records under the supplier that owned the contractor on the action date."""
    return to_staging_schema(latest.filter(IS_VALID), spans, scope).drop(
        *QUARANTINE_ONLY_COLUMNS
    )


def with_action_fiscal_year(staged: DataFrame) -> DataFrame:
    """Replace the reported ``fiscal_year`` with the fiscal year of the action date."""
    return staged.withColumn("fiscal_year", periods.fiscal_year("action_date"))


def build_quarantine_rows(latest: DataFrame) -> DataFrame:
    """Return the invalid records with their failure reasons and original source columns."""
    source_exprs = [
        f"_source_values[{i}] AS {name}" for i, name in enumerate(SOURCE_COLUMNS)
    ]
    return latest.filter(f"NOT {IS_VALID}").selectExpr(
        KEY, "reasons", *VERSION_COLUMNS, *source_exprs
    )


def build_quarantine_rows_by_position(raw: DataFrame, invalid: DataFrame) -> DataFrame:
    """Build quarantine rows from the ``raw`` rows whose positions appear in ``invalid``."""
    return build_quarantine_rows(
        validate_raw_records(materialize(filter_by_positions(raw, invalid)))
    )


def find_newer_records(incoming: DataFrame, lookup_existing: Lookup) -> DataFrame:
    """Return the records to upsert from a deduplicated batch, as ``before`` and ``after`` structs.

    ``after`` is the incoming record and ``before`` is the row it replaces, or null for an insert.
    Records that are no newer than the stored version are skipped, so loads are idempotent and
    independent of arrival order. The result is materialized.
    """
    incoming = materialize(incoming)
    existing = lookup_existing(KeySet.of(incoming, KEY))
    version = f"struct({', '.join(VERSION_COLUMNS)})"
    joined = incoming.selectExpr(
        KEY, "struct(*) AS after", f"{version} AS arrived"
    ).join(
        existing.selectExpr(KEY, "struct(*) AS before", f"{version} AS held"),
        KEY,
        "left",
    )
    return materialize(
        joined.filter("held IS NULL OR arrived > held").select("before", "after")
    )
