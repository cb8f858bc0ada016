"""Table dependencies and the ``Warehouse`` class that resolves tables by name."""

from __future__ import annotations

import tomllib
from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendwright.estimates.distributions import monthly_sketches
from spendwright.models import (
    category_marts,
    dimensions,
    facts,
    members,
    ownership,
    risk,
    staging,
    supplier_marts,
)
from spendwright.session import materialize, scratch_table
from spendwright.settings import Settings
from spendwright.sources.filesystem import FileSystem
from spendwright.sources.folder import InputFolder
from spendwright.sources.store import Store, Tables

SETTINGS_FILE = "settings.toml"
# Store metadata key for the settings that the tables were built with.
BUILD_SETTINGS_KEY = "settings"


class MissingTableError(LookupError):
    """Raised when a required table has not been loaded or built."""


def read_settings(fs: FileSystem) -> Settings:
    """Read the settings file stored with the data, or return the defaults if it is missing."""
    if not fs.exists(SETTINGS_FILE):
        return Settings()
    return Settings.from_mapping(tomllib.loads(fs.read_text(SETTINGS_FILE)))


def find_stale_tables(store: Tables, settings: Settings) -> set[str]:
    """Return the tables invalidated by differences between ``settings`` and the build settings."""
    if BUILD_SETTINGS_KEY not in store.notes:
        return set()
    build_settings = Settings.from_mapping(store.notes[BUILD_SETTINGS_KEY])
    if build_settings.scope != settings.scope:
        return set(_DERIVATIONS)
    if build_settings.thresholds.extension_days != settings.thresholds.extension_days:
        return {"monthly_activity", "category_monthly_behavior", "category_risk_scores"}
    return set() if build_settings == settings else {"category_risk_scores"}


def required_staged_columns(*tables: str) -> list[str]:
    """Return the staged columns needed to derive the given tables."""
    return sorted(set().union(*(_STAGED_COLUMNS[table] for table in tables)))


class Warehouse:
    """A catalog that reads each table from the first source that has it, or derives it on demand.

    This lets the same report run on the stored marts of a built warehouse or directly on raw
    input tables as a single lazy plan.
    """

    def __init__(
        self, *sources: Mapping[str, DataFrame], settings: Settings = Settings()
    ) -> None:
        self.settings = settings
        self._sources = sources
        self._reused: set[str] = set()
        self._staged_columns: set[str] = set()
        self._tables: dict[str, DataFrame] = {}

    @classmethod
    def open(
        cls, spark: SparkSession, location: str, settings: Settings | None = None
    ) -> Warehouse:
        """Open the store or input folder at ``location``, using its settings by default.

        Stored tables invalidated by a settings change are ignored and recomputed.
        """
        store = Store(spark, location)
        settings = settings or read_settings(store.files)
        if not store:
            return cls(InputFolder(spark, location), settings=settings)
        stale_tables = find_stale_tables(store, settings)
        valid_entries = {
            name: table
            for name, table in store.entries.items()
            if name not in stale_tables
        }
        return cls(
            Tables(spark, store.files, valid_entries, store.notes), settings=settings
        )

    def over(self, *sources: Mapping[str, DataFrame]) -> Warehouse:
        """Return a new warehouse in which ``sources`` take precedence over the existing sources."""
        return Warehouse(*sources, *self._sources, settings=self.settings)

    def reusing(self, *names: str) -> Warehouse:
        """Mark tables for materialization so that repeated reads do not recompute them."""
        self._reused.update(names)
        return self

    def staging_once(self, *tables: str, also: Collection[str] = ()) -> Warehouse:
        """Mark the staged columns needed by ``tables``, plus those in ``also``, for materialization.

        Deduplicating to the latest records is the most expensive shuffle. Unless staging is already
        stored, it then runs once for just these columns instead of once per consumer.
        """
        self._staged_columns.update(also, required_staged_columns(*tables))
        return self

    def is_at_hand(self, name: str) -> bool:
        """Return whether a table is stored or marked for materialization."""
        return name in self._reused or any(name in source for source in self._sources)

    def derive(self, name: str) -> DataFrame:
        """Compute a table from its upstream tables, even if it is already stored."""
        if name not in _DERIVATIONS:
            raise MissingTableError(f"the table {name} has not been loaded")
        return _DERIVATIONS[name](self)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._read_or_derive(name)
        return self._tables[name]

    def _read_or_derive(self, name: str) -> DataFrame:
        for source in self._sources:
            if name in source:
                return source[name]
        df = self.derive(name)
        if name == "stage_transactions" and self._staged_columns:
            return scratch_table(df.select(*sorted(self._staged_columns)), "staged")
        return materialize(df) if name in self._reused else df


def _build_monthly_activity(w: Warehouse) -> DataFrame:
    if w.is_at_hand("fact_transactions"):
        actions = w["fact_transactions"]
    else:
        actions = facts.build_keyed_actions(w["stage_transactions"])
    return category_marts.aggregate_monthly_activity(actions, w.settings.thresholds)


def _build_category_metrics(w: Warehouse) -> DataFrame:
    summary_table = (
        "monthly_activity" if w.is_at_hand("monthly_activity") else "monthly_spend"
    )
    return category_marts.metrics(
        category_marts.explode_category_levels(w.reusing(summary_table)[summary_table])
    )


def _build_category_behavior(w: Warehouse) -> DataFrame:
    return category_marts.behavior(
        category_marts.explode_category_levels(w["monthly_activity"])
    )


def _build_risk_scores(w: Warehouse) -> DataFrame:
    w.reusing("monthly_activity")
    return risk.compute_risk_scores(
        w["priced_metrics"],
        w["category_monthly_behavior"],
        w["psc_group_names"],
        w.settings,
    )


_ACTION_COLUMNS = {
    *(
        "transaction_key",
        "award_key",
        "action_date",
        "action_month",
        "modification_number",
    ),
    *("supplier_name", "psc_code", "obligation_amount", "end_date"),
    *("is_modification", "is_not_competed"),
}
_CONTRACT_TERM_COLUMNS = {
    *(
        "award_piid",
        "parent_award_piid",
        "award_type",
        "performance_start_date",
        "permalink",
    ),
    *("pricing_type", "extent_competed", "offers_received", "acquisition_program"),
    *("current_total_value_of_award", "potential_total_value_of_award"),
}
_AGENCY_AND_LOCATION_COLUMNS = {
    "agency_name",
    "sub_agency_name",
    "office_code",
    "country_code",
    "state_code",
}

# Staged columns required to derive each table.
_STAGED_COLUMNS = {
    "fact_transactions": {
        *_ACTION_COLUMNS,
        *_AGENCY_AND_LOCATION_COLUMNS,
        "fiscal_year",
        "action_type",
        "scope_basis",
    },
    "dim_product_service": {
        "psc_code",
        "psc_description",
        "action_date",
        "transaction_key",
    },
    "dim_contract": _ACTION_COLUMNS | _CONTRACT_TERM_COLUMNS,
    "contract_risk_summary": {
        *_ACTION_COLUMNS,
        *_CONTRACT_TERM_COLUMNS,
        "psc_description",
    },
    "supplier_monthly_metrics": {*_ACTION_COLUMNS, "psc_group"},
    "category_monthly_behavior": _ACTION_COLUMNS,
    "category_risk_scores": _ACTION_COLUMNS,
}

_DERIVATIONS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "ownership_spans": lambda w: ownership.ownership_spans(w["supplier_ownership"]),
    "checked_copies": lambda w: staging.validate_raw_records(
        w["contract_transactions"]
    ),
    "current_copies": lambda w: staging.get_latest_records(w["checked_copies"]),
    "stage_transactions": lambda w: staging.build_staged_rows(
        w["current_copies"], w["ownership_spans"], w.settings.scope
    ),
    "quarantine": lambda w: staging.build_quarantine_rows(
        staging.get_latest_and_keyless_records(w["checked_copies"])
    ),
    "dim_date": lambda w: dimensions.build_dim_date(
        w["stage_transactions"], w.settings.scope
    ),
    "supplier_sites": lambda w: dimensions.aggregate_supplier_sites(
        w["stage_transactions"]
    ),
    "dim_supplier": lambda w: dimensions.suppliers(w["supplier_sites"]),
    "dim_product_service": lambda w: dimensions.build_dim_product_service(
        w["stage_transactions"], w["psc_group_names"], w.settings.scope
    ),
    "dim_agency": lambda w: dimensions.build_dim_agency(w["stage_transactions"]),
    "dim_location": lambda w: dimensions.build_dim_location(w["stage_transactions"]),
    "dim_contract": lambda w: dimensions.build_dim_contract(w["stage_transactions"]),
    "fact_transactions": lambda w: facts.transactions(w["stage_transactions"]),
    "fact_price_index": lambda w: facts.compute_yoy_price_changes(w["price_index"]),
    "monthly_activity": _build_monthly_activity,
    "monthly_members": lambda w: members.monthly_members(w["stage_transactions"]),
    "monthly_sketches": lambda w: monthly_sketches(w["stage_transactions"]),
    "monthly_spend": lambda w: category_marts.aggregate_monthly_spend(
        w["stage_transactions"]
    ),
    "category_monthly_metrics": _build_category_metrics,
    "category_monthly_behavior": _build_category_behavior,
    "supplier_months": lambda w: supplier_marts.supplier_months(
        w["stage_transactions"]
    ),
    "supplier_monthly_metrics": lambda w: supplier_marts.compute_supplier_metrics(
        w["supplier_months"]
    ),
    "contract_risk_summary": lambda w: supplier_marts.build_contract_summary(
        w["dim_contract"], w["dim_product_service"], w["psc_group_names"]
    ),
    "priced_metrics": lambda w: risk.with_price_exposure(
        w["category_monthly_metrics"], w["fact_price_index"], w["price_index_map"]
    ),
    "category_risk_scores": _build_risk_scores,
}
