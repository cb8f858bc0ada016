"""Dimension surrogate keys, hashed from staged columns so fact tables need no lookup join."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def supplier_key() -> Column:
    """Hash the consolidated supplier name, since one company can report under several IDs."""
    return F.expr("md5(supplier_name) AS supplier_key")


def agency_key() -> Column:
    """Hash the agency, sub-agency and office. Null if the agency or sub-agency is null."""
    return F.expr("""
        md5(concat(agency_name, '|', sub_agency_name, '|', coalesce(office_code, '')))
        AS agency_key""")


def location_key() -> Column:
    """Hash the country and state codes. Never null, even for an unknown location."""
    return F.expr(
        """
        md5(concat(coalesce(country_code, ''), '|', coalesce(state_code, ''))) AS location_key"""
    )
