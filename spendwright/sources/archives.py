"""Readers for the publisher's zip archives.

A *volume* is one zip: ``file_name``, ``fetched_at``, and either its ``path`` or, in a table of
archives, its ``content``. A *delivery* is all volumes with the same name and fetch time, and it is
accepted or rejected as a whole.
"""

from collections.abc import Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendwright.functions import categories
from spendwright.operators.joins import repartition_by_keys
from spendwright.operators.ranking import first_per_key
from spendwright.settings import Scope
from spendwright.sources import zipped_csv
from spendwright.sources.filesystem import list_files
from spendwright.sources.schemas import SOURCE_COLUMNS

cloudpickle.register_pickle_by_value(zipped_csv)

# A yearly file's name contains its fiscal year, agency code and edition.
YEARLY_FILE_PATTERN = r"^FY([0-9]{4})_([0-9]+)_Contracts_Full_[0-9]+\.zip\z"
YEARLY_FILE_KEYS = ("fiscal_year", "agency_code")

MAX_WHOLE_VOLUME_BYTES = 8 * 2**20

IS_RECEIPT = "_rows_read IS NOT NULL"

_METADATA_SCHEMA = (
    "_source_file string, _loaded_at timestamp, _rows_read bigint, _error string"
)
_ZIP_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_zip_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """List volumes from zip files or folders, using modification time as the fetch time."""
    return _as_volumes(list_files(spark, paths, ".zip"))


def stream_zip_files(spark: SparkSession, folder: str, **options: object) -> DataFrame:
    """Stream volumes from the zip files that arrive in a folder, without reading their content."""
    reader = spark.readStream.options(pathGlobFilter="*.[zZ][iI][pP]", **options)
    files_df = reader.load(str(folder), "binaryFile", _ZIP_FILE_SCHEMA)
    return _as_volumes(
        files_df.selectExpr("path", "length AS size", "modificationTime AS modified")
    )


def _as_volumes(files_df: DataFrame) -> DataFrame:
    return files_df.selectExpr(
        "xxhash64(path) AS volume_id",
        "substring_index(path, '/', -1) AS file_name",
        "modified AS fetched_at",
        "path",
        "size",
    )


def _split_files_by_member(volumes: DataFrame) -> DataFrame:
    """Return one row per member of each zip file, reading only its central directory."""
    files_df = volumes.selectExpr(
        "file_name", "fetched_at", "path", "int(NULL) AS member"
    )
    members_df = repartition_by_keys(files_df, "path").mapInArrow(
        zipped_csv.list_members, files_df.schema
    )
    return repartition_by_keys(members_df, "path", "member")


def _split_large_volumes(volumes: DataFrame) -> DataFrame:
    """Split large volumes into one zip per member, leaving small volumes unchanged."""
    zips_df = volumes.select("volume_id", "file_name", "fetched_at", "content")
    is_large = F.length("content") > MAX_WHOLE_VOLUME_BYTES
    members_df = zips_df.where(is_large).mapInArrow(
        zipped_csv.split_volumes, zips_df.schema
    )
    splits_df = (
        zips_df.where(~is_large)
        .union(members_df)
        .selectExpr("*", "crc32(content) AS piece")
    )
    return repartition_by_keys(splits_df, "volume_id", "piece").select(
        "file_name", "fetched_at", "content"
    )


def unpack(
    volumes: DataFrame,
    columns: Sequence[str] = SOURCE_COLUMNS,
    scope: Scope | None = None,
) -> DataFrame:
    """Parse volumes into raw rows, optionally filtered by ``scope``, plus an audit row per volume.

    An audit row (``IS_RECEIPT``) holds ``_rows_read``, and ``_error`` if the volume is not a
    readable zip of UTF-8 CSV with all source columns. Volumes, and the members of large ones, are
    repartitioned while still compressed, so that the whole cluster can parse a single delivery.
    Members of files are streamed from storage, so neither a zip nor a member has a size limit.
    """
    schema = StructType.fromDDL(
        ", ".join([*(f"{name} string" for name in columns), _METADATA_SCHEMA])
    )
    # Spark cannot push predicates down into Python, so pass the reader prefixes to pre-filter on.
    prefixes = scope and {
        "product_or_service_code": tuple(scope.product_groups),
        "naics_code": (scope.industry_prefix,),
    }
    reader = zipped_csv.VolumeReader(
        SOURCE_COLUMNS, columns, prefixes or {}, to_arrow_schema(schema)
    )
    splits_df = (
        _split_files_by_member(volumes)
        if "path" in volumes.columns
        else _split_large_volumes(volumes)
    )
    records_df = splits_df.mapInArrow(reader, schema)
    return (
        records_df.where(F.expr(IS_RECEIPT) | record_in_scope(scope))
        if scope
        else records_df
    )


def record_in_scope(scope: Scope) -> Column:
    """Return a predicate matching the records that belong in the raw table."""
    return categories.in_scope("product_or_service_code", "naics_code", scope)


def get_latest_accepted_deliveries(deliveries_df: DataFrame) -> DataFrame:
    """Return the most recently fetched delivery without an ``error`` for each file name."""
    return first_per_key(
        deliveries_df.where("error IS NULL"), ["file_name"], [F.desc("fetched_at")]
    )


def filter_yearly_files(rows: DataFrame, file_name: str) -> DataFrame:
    """Filter to yearly files and extract ``fiscal_year`` and ``agency_code`` from the file name."""
    return rows.where(F.col(file_name).rlike(YEARLY_FILE_PATTERN)).withColumns(
        {
            "fiscal_year": F.regexp_extract(file_name, YEARLY_FILE_PATTERN, 1).try_cast(
                "int"
            ),
            "agency_code": F.regexp_extract(file_name, YEARLY_FILE_PATTERN, 2),
        }
    )


def get_latest_editions(
    rows: DataFrame, file_name: str, timestamp_col: str, first_year: int, last_year: int
) -> DataFrame:
    """Return the latest row per ``fiscal_year`` and ``agency_code`` by file name, then by time."""
    in_year_range = F.col("fiscal_year").between(first_year, last_year)
    yearly_df = filter_yearly_files(rows, file_name).where(in_year_range)
    return first_per_key(
        yearly_df, YEARLY_FILE_KEYS, [F.desc(file_name), F.desc(timestamp_col)]
    )
