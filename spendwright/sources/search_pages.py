"""Parse paginated JSON responses from the publisher's search API."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.functions import money, parsing
from spendwright.operators.ranking import first_per_key

# Warehouse folder that rejected pages are exported to.
REJECTED_PAGES_FOLDER = "exports/search"

# Results are parsed as variants to distinguish numbers from numeric strings. The body is wrapped in
# an envelope with a trailing flag, which the parser reaches only if the body is exactly one value.
_ENVELOPE = """concat('{"page":', body, ',"complete":true}')"""
_ENVELOPE_SCHEMA = (
    "page struct<results: array<variant>>, complete boolean, damaged string"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damaged",
}


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Extract the ``results`` array from each well-formed JSON ``body``.

    ``body`` is set to null on success and preserved for invalid pages.
    """
    envelope = F.from_json(F.expr(_ENVELOPE), _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)
    results_sql = "if(envelope.complete AND envelope.damaged IS NULL, envelope.page.results, NULL)"
    parsed_df = pages_df.withColumn("envelope", envelope).withColumn(
        "results", F.expr(results_sql)
    )
    return parsed_df.withColumn("body", F.expr("if(results IS NULL, body, NULL)")).drop(
        "envelope"
    )


def unusable_pages(parsed_df: DataFrame) -> DataFrame:
    """Return truncated pages and error responses, whose requests should be retried."""
    return parsed_df.filter("results IS NULL").drop("results")


def _parse_number(field: str, json_types: str, data_type: str) -> Column:
    """Cast a field to a number if its JSON type matches the regex ``json_types``, else null."""
    is_number = F.schema_of_variant(field).rlike(f"^({json_types})")
    return F.when(is_number, F.col(field).try_cast(data_type))


def extract_search_results(parsed_df: DataFrame) -> DataFrame:
    """Return one row per transaction, taken from the latest page that contains it."""
    page_columns = "psc_code", "fetched_at", "page_id"
    fields_df = parsed_df.selectExpr(
        *page_columns, "posexplode(results) AS (position, result)"
    ).selectExpr(
        *page_columns,
        "position",
        "try_variant_get(result, '$.internal_id') AS id",
        """try_variant_get(result, '$["Action Date"]', 'string') AS day""",
        """try_variant_get(result, '$["Transaction Amount"]') AS amount""",
    )
    typed_df = fields_df.withColumns(
        {
            "internal_id": _parse_number(
                "id", r"BIGINT|DECIMAL\((19|[23]\d),0\)", "decimal(38,0)"
            ),
            "action_date": parsing.day("day"),
            "amount": _parse_number(
                "amount", "BIGINT|DECIMAL|DOUBLE", money.TOTAL_DECIMAL_TYPE
            ),
        }
    )
    valid_df = typed_df.filter("internal_id IS NOT NULL AND action_date IS NOT NULL")
    latest_first = [F.desc("fetched_at"), F.desc("page_id"), F.desc("position")]
    return first_per_key(valid_df, ["internal_id"], latest_first).select(
        "internal_id", "psc_code", "action_date", "amount"
    )
