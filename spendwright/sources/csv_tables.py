"""Read manually maintained CSV lookups and export CSV tables for dashboards and analysts.

The current export is always at ``<root>/current/<table>.csv/``, in part files numbered from
``part-00000.csv``, each with a header. It is written to a staging folder and renamed into place, so
readers never see a partial export. The previous export is archived in ``<root>/_replaced``.
"""

import json
from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendwright.session import concurrently
from spendwright.sources.filesystem import (
    FileSystem,
    RefusedInputError,
    new_folder_name,
)
from spendwright.sources.schemas import LOOKUP_SCHEMAS
from spendwright.sources.store import to_schema_ddl

_CURRENT = "current"
_MANIFEST_FILE = "_contents.json"
_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}
_KEEP_WHITESPACE_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Use a null marker that never occurs, so an empty field reads as null and "" as an empty string.
_KEEP_EMPTY_STRING_OPTIONS = {"nullValue": "\0", "emptyValue": ""}
_STRICT_READ_OPTIONS = {"mode": "FAILFAST", "enforceSchema": False, "multiLine": True}


def _read_csv(spark: SparkSession, path: str, schema: str, **options: str) -> DataFrame:
    return spark.read.csv(
        path,
        schema,
        **_CSV_OPTIONS,
        **_KEEP_EMPTY_STRING_OPTIONS,
        **_STRICT_READ_OPTIONS,
        **options,
    )


def _read_lookup(spark: SparkSession, fs: FileSystem, name: str) -> DataFrame:
    path = fs.absolute(f"{name}.csv")
    if not fs.exists(path):
        raise RefusedInputError(f"{path} does not exist")
    df = _read_csv(spark, path, LOOKUP_SCHEMAS[name])
    string_schema = ", ".join(f"{column} string" for column in df.columns)
    header = (
        spark.read.csv(path, string_schema, escape='"', multiLine=True).first() or ()
    )
    if [str(column).lower() for column in header] != df.columns:
        raise RefusedInputError(f"{path} must have the header {','.join(df.columns)}")
    return df


def read_lookups(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Read the three manually maintained lookup tables from ``<table>.csv`` files.

    A missing file, empty file or incorrect header is rejected, and an invalid date fails the
    read. A header-only file produces an empty lookup table.
    """
    return {
        name: _read_lookup(spark, FileSystem(spark, folder), name)
        for name in LOOKUP_SCHEMAS
    }


class CsvExport(Mapping[str, DataFrame]):
    """Read-only access to the tables and ``label`` of the current export under ``root``."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self._files = FileSystem(spark, root)
        self.folder = self._files.absolute(_CURRENT)
        if not self._files.exists(f"{_CURRENT}/{_MANIFEST_FILE}"):
            raise FileNotFoundError(f"nothing has been exported to {root}")
        manifest = json.loads(self._files.read_text(f"{_CURRENT}/{_MANIFEST_FILE}"))
        self.label: str | None = manifest["label"]
        self._schemas: dict[str, str] = manifest["tables"]

    def __getitem__(self, name: str) -> DataFrame:
        """Read an exported table using the schema it was written with."""
        return _read_csv(
            self.spark, f"{self.folder}/{name}.csv", self._schemas[name], lineSep="\n"
        )

    def __iter__(self) -> Iterator[str]:
        return iter(self._schemas)

    def __len__(self) -> int:
        return len(self._schemas)

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return self._files.size(f"{self.folder}/{name}.csv")


def export_csv(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    root: str,
    label: str | None = None,
) -> CsvExport:
    """Export tables as CSV with headers and nulls as empty fields. Publishing is all-or-nothing."""
    fs = FileSystem(spark, root)
    run_id = new_folder_name()

    def write_table(name: str) -> str:
        df = tables[name]
        folder = f"_drafts/{run_id}/{name}.csv"
        df.write.csv(
            fs.absolute(folder),
            lineSep="\n",
            **_CSV_OPTIONS,
            **_KEEP_WHITESPACE_OPTIONS,
        )
        for index, part_file in enumerate(fs.names(f"{folder}/part-*")):
            fs.move(f"{folder}/{part_file}", f"{folder}/part-{index:05d}.csv")
        return to_schema_ddl(df)

    manifest = {
        "label": label,
        "tables": dict(zip(tables, concurrently(spark, write_table, tables))),
    }
    fs.publish_text(
        f"_drafts/{run_id}/{_MANIFEST_FILE}", json.dumps(manifest, indent=1)
    )
    if fs.exists(f"{_CURRENT}/{_MANIFEST_FILE}"):
        fs.move(_CURRENT, f"_replaced/{run_id}")
    fs.move(f"_drafts/{run_id}", _CURRENT)
    return CsvExport(spark, root)


def list_unused_exports(spark: SparkSession, root: str) -> list[str]:
    """List replaced exports and the staging folders of interrupted exports under ``root``."""
    fs = FileSystem(spark, root)
    parents = "_drafts", "_replaced"
    return [
        fs.absolute(f"{parent}/{run_id}")
        for parent in parents
        for run_id in fs.names(f"{parent}/*")
    ]
