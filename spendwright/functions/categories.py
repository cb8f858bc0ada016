"""Grouping, classification and scope rules for product and service codes (PSC)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spendwright.settings import Scope

BOTH_RULES = "product and industry"
PRODUCT_ONLY = "product only"
INDUSTRY_ONLY = "industry only"
SCOPE_BASES = (BOTH_RULES, PRODUCT_ONLY, INDUSTRY_ONLY)

OTHER_RESEARCH = "Other research and development"
UNCLASSIFIED = "Unclassified"


def _is_service(code: str) -> str:
    return f"left({code}, 1) BETWEEN 'B' AND 'Z'"


def psc_group(code: str) -> Column:
    """Return the PSC group: the first letter for services, else two characters. Idempotent."""
    return F.expr(f"left({code}, if({_is_service(code)}, 1, 2))")


def category_type(code: str) -> Column:
    """Research and development, services or products, by the code's first character."""
    return F.expr(f"""
        CASE WHEN startswith({code}, 'A') THEN 'Research and development'
             WHEN {_is_service(code)} THEN 'Services'
             ELSE 'Products' END""")


def fallback_name(code: str) -> Column:
    """Return the default name for a code or group that has no name in the lookup."""
    return F.expr(f"if(startswith({code}, 'A'), '{OTHER_RESEARCH}', '{UNCLASSIFIED}')")


def product_rule(code: str, scope: Scope) -> Column:
    """Check whether a code or group belongs to a core product group. Never null."""
    return F.expr(f"coalesce(left({code}, 2), '')").isin(*scope.product_groups)


def industry_rule(naics: str, scope: Scope) -> Column:
    """Check whether a NAICS code matches the in-scope industry prefix. Never null."""
    return F.expr(f"coalesce({naics}, '')").startswith(scope.industry_prefix)


def in_scope(code: str, naics: str, scope: Scope) -> Column:
    """Check whether the product rule or the industry rule matches."""
    return product_rule(code, scope) | industry_rule(naics, scope)


def scope_basis(code: str, naics: str, scope: Scope) -> Column:
    """Label a record with the scope rules it matches. Assumes the record is in scope."""
    product_basis = F.when(industry_rule(naics, scope), BOTH_RULES).otherwise(
        PRODUCT_ONLY
    )
    return F.when(product_rule(code, scope), product_basis).otherwise(INDUSTRY_ONLY)
