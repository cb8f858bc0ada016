"""The six dimensions of the star schema, built from staged rows.

Each uses map-side partial aggregation; none needs a window function over its key.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import categories, keys, money, periods
from spendwright.models.facts import ACTION_ORDER
from spendwright.operators.ranking import first_per_key, prepend_key_hash
from spendwright.settings import Scope

DIMENSION_KEYS = {
    "dim_date": "date_key",
    "dim_supplier": "supplier_key",
    "dim_product_service": "psc_key",
    "dim_agency": "agency_key",
    "dim_location": "location_key",
    "dim_contract": "contract_key",
}


def build_dim_date(staged: DataFrame, scope: Scope = Scope()) -> DataFrame:
    """Build one row per day, from the start of the scope through the latest action's month end."""
    first_day = f"DATE '{scope.first_day}'"
    days = (
        staged.selectExpr("last_day(max(action_date)) AS last_day")
        .filter(f"last_day >= {first_day}")
        .selectExpr(f"explode(sequence({first_day}, last_day)) AS date_key")
    )
    return days.withColumns(
        {
            "month_start": F.trunc("date_key", "month"),
            "calendar_year": F.year("date_key"),
            "calendar_month": F.month("date_key"),
            "fiscal_year": periods.fiscal_year("date_key"),
            "fiscal_quarter": periods.fiscal_quarter("date_key"),
        }
    )


def aggregate_supplier_sites(staged: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Aggregate staged rows by supplier, UEIs, recipient name and address."""
    return staged.groupBy(
        *extra_group_cols,
        "supplier_name",
        "parent_uei",
        "recipient_uei",
        "recipient_name",
        F.expr("recipient_state_code AS primary_state_code"),
        F.expr("recipient_country_code AS primary_country_code"),
    ).agg(
        F.expr("sum(abs(obligation_amount)) AS dollars"),
        F.expr("min(action_date) AS first_action_date"),
        F.expr("max(action_date) AS last_action_date"),
    )


def suppliers(sites: DataFrame) -> DataFrame:
    """Build one row per supplier, using the address with the largest total absolute obligation."""
    address_cols = ["primary_state_code", "primary_country_code"]
    addresses = sites.groupBy("supplier_name", *address_cols).agg(
        F.expr("sum(dollars) AS dollars")
    )
    order_by = [F.desc("dollars"), *map(F.asc_nulls_last, address_cols)]
    primary_addresses = first_per_key(addresses, ["supplier_name"], order_by)
    identifier_cols = ["parent_uei", "recipient_uei", "recipient_name"]
    totals = sites.groupBy("supplier_name").agg(
        *[
            F.expr(f"count(DISTINCT {name}) AS {name}_count")
            for name in identifier_cols
        ],
        F.expr("min(first_action_date) AS first_action_date"),
        F.expr("max(last_action_date) AS last_action_date"),
    )
    return totals.join(primary_addresses, "supplier_name", "left").select(
        keys.supplier_key(),
        "supplier_name",
        *[f"{name}_count" for name in identifier_cols],
        *address_cols,
        "first_action_date",
        "last_action_date",
    )


def with_category_name(df: DataFrame, group_names: DataFrame) -> DataFrame:
    """Add the ``category_name`` of each row's ``psc_group``, with a fallback for unnamed groups."""
    joined = df.join(
        group_names.select("psc_group", "category_name"), "psc_group", "left"
    )
    category_name = F.coalesce("category_name", categories.fallback_name("psc_group"))
    return joined.withColumn("category_name", category_name)


def build_dim_product_service(
    staged: DataFrame, group_names: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Build one row per product or service code, using the description from its latest action."""
    latest_description = F.expr(
        "max_by(psc_description, struct(action_date, transaction_key))"
    )
    codes = staged.groupBy("psc_code").agg(latest_description.alias("psc_description"))
    codes_with_group = codes.withColumn("psc_group", categories.psc_group("psc_code"))
    return with_category_name(codes_with_group, group_names).select(
        F.expr("psc_code AS psc_key"),
        "psc_code",
        "psc_description",
        "psc_group",
        "category_name",
        categories.category_type("psc_code").alias("category_type"),
        categories.product_rule("psc_code", scope).alias("is_core_product"),
    )


def with_psc_description(df: DataFrame, dim_product_service: DataFrame) -> DataFrame:
    """Add the ``psc_description`` of each row's ``psc_code``."""
    # Grouping tells the optimizer that codes are unique, so it drops the join when it is unused.
    descriptions = dim_product_service.groupBy("psc_code").agg(
        F.expr("max(psc_description) AS psc_description")
    )
    return df.join(descriptions, "psc_code", "left")


def build_dim_agency(staged: DataFrame) -> DataFrame:
    """Build one row per awarding office."""
    offices = staged.groupBy("agency_name", "sub_agency_name", "office_code")
    return offices.agg(F.expr("max(office_name) AS office_name")).select(
        keys.agency_key(), "*"
    )


def build_dim_location(staged: DataFrame) -> DataFrame:
    """Build one row per place of performance."""
    locations = staged.select("country_code", "state_code").distinct()
    return locations.select(
        keys.location_key(), "*", F.expr("country_code <=> 'USA' AS is_domestic")
    )


def build_dim_contract(staged: DataFrame) -> DataFrame:
    """Build one row per award, with its initial terms, latest terms and totals.

    The latest supplier name is denormalized alongside its key, so the award mart avoids a join
    that would be skewed by the largest supplier.
    """
    order_cols = ", ".join(ACTION_ORDER)
    first_terms = """
        award_piid, parent_award_piid, award_type, performance_start_date, end_date,
        obligation_amount, permalink"""
    last_terms = """
        supplier_name, psc_code, pricing_type, extent_competed, is_not_competed, offers_received,
        end_date, current_total_value_of_award, potential_total_value_of_award"""
    awards = staged.groupBy(*prepend_key_hash("award_key")).agg(
        F.expr(f"min(struct({order_cols}, {first_terms})) AS first"),
        F.expr(f"max(struct({order_cols}, {last_terms})) AS last"),
        money.net_obligation(),
        F.expr("count(*) AS action_count"),
        F.expr("count_if(is_modification) AS modification_count"),
        F.expr("bool_or(NOT is_modification) AS has_base_action_in_window"),
        F.expr("max(acquisition_program) AS acquisition_program"),
    )
    keyed_awards = awards.selectExpr("*", "last.supplier_name").select(
        "*", keys.supplier_key()
    )
    return keyed_awards.selectExpr(
        "award_key AS contract_key",
        "first.award_piid",
        "first.parent_award_piid",
        "supplier_key",
        "last.psc_code AS psc_key",
        "first.award_type",
        "last.pricing_type",
        "last.extent_competed",
        "last.is_not_competed",
        "last.offers_received",
        "acquisition_program",
        "first.action_date AS first_action_date",
        "last.action_date AS last_action_date",
        "first.performance_start_date",
        "first.end_date AS first_recorded_end_date",
        "last.end_date AS latest_end_date",
        "datediff(last.end_date, first.end_date) AS end_date_movement_days",
        "first.obligation_amount AS first_action_obligation",
        "net_obligation",
        "last.current_total_value_of_award",
        "last.potential_total_value_of_award",
        "action_count",
        "modification_count",
        "has_base_action_in_window",
        "first.permalink",
        "supplier_name",
    )
