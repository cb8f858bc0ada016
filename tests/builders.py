"""Builders for small test inputs. All companies, IDs and amounts are synthetic."""

import csv
import io
import zipfile
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendwright.plans import build, ingest
from spendwright.settings import Settings
from spendwright.sources.schemas import INPUT_SCHEMAS, SOURCE_COLUMNS
from spendwright.sources.store import Store
from spendwright.warehouse import Warehouse

# Short names for the source columns that tests set most often.
_COLUMN_ALIASES = {
    "award": "contract_award_unique_key",
    "mod": "modification_number",
    "amount": "federal_action_obligation",
    "day": "action_date",
    "end": "period_of_performance_current_end_date",
    "code": "product_or_service_code",
    "uei": "recipient_uei",
    "parent_uei": "recipient_parent_uei",
    "parent": "recipient_parent_name",
    "offers": "number_of_offers_received",
    "program": "dod_acquisition_program_description",
    "modified": "last_modified_date",
    "file": "_source_file",
    "loaded": "_loaded_at",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "decimal(18,2)": pa.decimal128(18, 2),
    "decimal(18,6)": pa.decimal128(18, 6),
}


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_record(key: str | None, **overrides: object) -> dict:
    """Build a raw record from valid, in-scope defaults with ``overrides`` applied."""
    defaults = {
        "award": f"award {key}",
        "mod": "0",
        "amount": "100",
        "day": "2024-01-15",
        "code": "1510",
        "uei": "U1",
        "parent": "ALDER",
        "file": "first.zip",
        "loaded": utc_timestamp("2024-06-01"),
    }
    values = {
        _COLUMN_ALIASES.get(name, name): value
        for name, value in (defaults | overrides).items()
    }
    return {"contract_transaction_unique_key": key, **values}


def make_ownership_rule(
    reported_name: str | None, owner: str | None, start="1900-01-01", end="2999-12-31"
) -> dict:
    valid_from, valid_to = (day and date.fromisoformat(day) for day in (start, end))
    return dict(
        reported_parent_name=reported_name,
        valid_from=valid_from,
        valid_to=valid_to,
        supplier_name=owner,
    )


def csv_text(
    records: Iterable[Mapping], columns: Sequence[str] = SOURCE_COLUMNS
) -> str:
    buffer = io.StringIO()
    writer = csv.DictWriter(buffer, columns, extrasaction="ignore")
    writer.writeheader()
    writer.writerows(records)
    return buffer.getvalue()


def zip_members(members: Mapping[str, str | bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, data in members.items():
            archive.writestr(name, data)
    return buffer.getvalue()


def zip_records(*records: Mapping) -> bytes:
    return zip_members({"records.csv": csv_text(records)})


def make_archive_rows(*volumes: tuple[str, str, bytes]) -> list[dict]:
    """Build archive rows from (file name, fetch time, content) tuples."""
    return [
        dict(
            volume_id=volume_id,
            file_name=name,
            fetched_at=utc_timestamp(fetched_at),
            content=content,
        )
        for volume_id, (name, fetched_at, content) in enumerate(volumes)
    ]


def make_arrow_table(name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input schema, filling missing columns with nulls."""
    ddl_tokens = [token.rstrip(",") for token in INPUT_SCHEMAS[name].split()]
    fields = [
        (column, _ARROW_TYPES[type_name])
        for column, type_name in zip(ddl_tokens[::2], ddl_tokens[1::2])
    ]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_input_df(spark: SparkSession, name: str, rows: Iterable[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows))


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema))


def make_warehouse(
    spark: SparkSession,
    records: Iterable[Mapping],
    settings=Settings(),
    **tables: list[dict],
) -> Warehouse:
    """Build a warehouse from raw records. Omitted input tables are empty."""
    rows_by_table = {"contract_transactions": records, **tables}
    input_dfs = {
        name: make_input_df(spark, name, rows_by_table.get(name, []))
        for name in INPUT_SCHEMAS
    }
    return Warehouse(input_dfs, settings=settings)


def write_inputs(folder: Path, **tables: list[dict]) -> str:
    """Write the input tables to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in INPUT_SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input(folder: str, name: str) -> list[dict]:
    return pq.read_table(Path(folder) / f"{name}.parquet").to_pylist()


def build_store(spark: SparkSession, folder: str, root: Path) -> Store:
    store = Store(spark, str(root))
    ingest.register_external_tables(
        store, {name: f"{folder}/{name}.parquet" for name in INPUT_SCHEMAS}
    )
    build.build_warehouse(store, Warehouse())
    return store
