"""A monthly aggregate of staging from which the five small dimensions can be rebuilt exactly.

A merge aggregates only the months it rewrote. This avoids a full transaction scan to find each
supplier's primary address, each code's latest description, or offices with no remaining actions.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.models import dimensions
from spendwright.operators.joins import union_all
from spendwright.operators.trailing import MONTH
from spendwright.settings import Scope

SMALL_DIMENSIONS = (
    "dim_date",
    "dim_supplier",
    "dim_product_service",
    "dim_agency",
    "dim_location",
)


def monthly_members(staged: DataFrame) -> DataFrame:
    """Union each month's supplier sites, codes, offices and locations, tagged by ``kind``."""
    month = F.col("action_month").alias(MONTH)
    latest = F.expr(
        "max(struct(action_date, transaction_key, psc_description)) AS latest"
    )
    offices = staged.groupBy(month, "agency_name", "sub_agency_name", "office_code")
    members_by_kind = {
        "site": dimensions.aggregate_supplier_sites(staged, month),
        "code": staged.groupBy(month, "psc_code")
        .agg(latest)
        .select(MONTH, "psc_code", "latest.*"),
        "office": offices.agg(F.expr("max(office_name) AS office_name")),
        "place": staged.select(month, "country_code", "state_code").distinct(),
    }
    return union_all(
        df.select(F.lit(kind).alias("kind"), "*")
        for kind, df in members_by_kind.items()
    )


def build_small_dimension(
    name: str, members: DataFrame, group_names: DataFrame, scope: Scope = Scope()
) -> DataFrame:
    """Build one of the ``SMALL_DIMENSIONS`` from ``members``, matching a build from staged rows."""

    def filter_by_kind(kind: str) -> DataFrame:
        return members.filter(F.col("kind") == kind)

    builders = {
        "dim_date": lambda: dimensions.build_dim_date(filter_by_kind("code"), scope),
        "dim_supplier": lambda: dimensions.suppliers(filter_by_kind("site")),
        "dim_product_service": lambda: dimensions.build_dim_product_service(
            filter_by_kind("code"), group_names, scope
        ),
        "dim_agency": lambda: dimensions.build_dim_agency(filter_by_kind("office")),
        "dim_location": lambda: dimensions.build_dim_location(filter_by_kind("place")),
    }
    return builders[name]()
