"""Downloaded producer price series: one two-column CSV of dates and values per series.

A *run* is the set of downloads with the same ``fetched_at``. Each run contains the full history,
because past values get revised.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwright.functions import parsing
from spendwright.operators.ranking import first_per_key
from spendwright.sources.filesystem import list_files

# A record ends at the next unquoted line break.
_RECORDS = r"""filter(
    regexp_extract_all(content, r'(?:"[^"]*+"|[^\r\n])++', 0), line -> trim(line) != '')"""
_FIELD_COUNT = """regexp_count(regexp_replace(line, '"[^"]*+"', ''), ',') + 1"""
_FIELDS = """from_csv(line, 'day string, value string', map('escape', '"'))"""


def read_price_files(
    spark: SparkSession, folder: str, series_names: Mapping[str, str]
) -> DataFrame:
    """Read ``<series id>.csv`` files as one run. A series name defaults to its ID.

    ``fetched_at`` is the latest file modification time. Spark's reader skips empty files, so they
    are included here with null content to make the run fail validation.
    """
    names_df = spark.createDataFrame(
        list(series_names.items()), "series_id string, name string"
    )
    listing_df = list_files(spark, [folder], ".csv")
    contents_df = spark.read.load(
        str(folder), "binaryFile", pathGlobFilter="*.[cC][sS][vV]"
    )
    files_df = listing_df.join(contents_df, "path", "left")
    files_df = files_df.withColumn(
        "series_id", F.regexp_extract("path", r"([^/]*)\.\w+$", 1)
    )
    return files_df.join(names_df, "series_id", "left").select(
        F.xxhash64("path").alias("download_id"),
        "series_id",
        F.coalesce("name", "series_id").alias("series_name"),
        listing_df.agg(F.max("modified")).scalar().alias("fetched_at"),
        F.col("content").cast("string"),
    )


def _explode_lines(downloads_df: DataFrame) -> DataFrame:
    """Parse one row per line. The header is ``line_number`` 0; an empty file yields a null line."""
    lines_df = downloads_df.selectExpr(
        "*", f"posexplode_outer({_RECORDS}) AS (line_number, line)"
    )
    fields_df = lines_df.drop("content").selectExpr("*", f"{_FIELDS} AS fields")
    return fields_df.withColumns(
        {
            "observation_date": parsing.day("fields.day"),
            "index_value": parsing.parse_number("fields.value", "decimal(18,6)"),
        }
    )


def validate_runs(downloads_df: DataFrame) -> DataFrame:
    """Return one row per run, with ``error`` set if the run is invalid.

    A run is invalid if it has an empty file, an unparseable date or a header without exactly two
    columns.
    """
    line_error_sql = f"""
        CASE WHEN line IS NULL THEN 'the file is empty'
             WHEN line_number = 0 AND {_FIELD_COUNT} != 2 THEN 'expected two columns: ' || line
             WHEN line_number > 0 AND observation_date IS NULL THEN 'unreadable date: ' || line
        END"""
    error = F.expr(f"min(series_id || ': ' || {line_error_sql}) AS error")
    return _explode_lines(downloads_df).groupBy("fetched_at").agg(error)


def parse_observations(run_df: DataFrame) -> DataFrame:
    """Parse a run's prices, dropping null values and keeping the last line per series and date."""
    observations_df = _explode_lines(run_df).filter(
        "line_number > 0 AND index_value IS NOT NULL"
    )
    last_line_first = [F.desc("download_id"), F.desc("line_number")]
    return first_per_key(
        observations_df, ["series_id", "observation_date"], last_line_first
    ).selectExpr(
        "series_id",
        "observation_date",
        "index_value",
        "series_name",
        "fetched_at AS _loaded_at",
    )
