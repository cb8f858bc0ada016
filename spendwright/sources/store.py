"""Parquet table storage with atomic, manifest-based commits.

Overwriting in place is unsafe here: an interrupted job leaves a partial table, and dynamic
partition overwrite keeps stale rows for a source file that is now empty. Instead, Spark only writes
new folders, ``<layer>/<table>/<run>``, and a job commits by publishing a small JSON manifest that
lists every table's folders. A job that fails before committing has no visible effect and is safe to
rerun. Nothing is deleted; :meth:`Store.unused_folders` lists what a retention job can remove.

A store supports a single writer process and any number of readers.
"""

from __future__ import annotations

import json
import logging
import threading
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field, replace
from itertools import groupby
from pathlib import PurePosixPath

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendwright.operators.changes import get_upserts
from spendwright.operators.joins import union_all
from spendwright.operators.key_sets import KeySet, Lookup
from spendwright.operators.positions import located
from spendwright.session import materialize, new_scratch_path
from spendwright.sources.filesystem import FileSystem, new_folder_name

# Spark's partition name for rows with a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# The tables are mostly text, which zstd compresses far better than Snappy even at its fastest level.
_WRITER_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": 1}

logger = logging.getLogger(__name__)


def to_schema_ddl(rows: DataFrame) -> str:
    """Return the schema of ``rows`` as a DDL string with all columns nullable."""
    return ", ".join(f"{name} {data_type}" for name, data_type in rows.dtypes)


def _collect_partition_names(rows: DataFrame, columns: Collection[str]) -> set[str]:
    """Collect the distinct partition folder names. Safe because periods and lots are few."""
    partitions = (
        rows.selectExpr(*[f"string({column})" for column in columns])
        .distinct()
        .collect()
    )
    return {
        "/".join(
            f"{column}={value or _NULL_PARTITION}"
            for column, value in zip(columns, values)
        )
        for values in partitions
    }


@dataclass(frozen=True)
class Table:
    """Manifest entry describing a table's schema, partitioning and data folders.

    ``split_by`` is a column or expression that partitions rows by period. When it is set, each of
    the ``folders`` belongs to one partition. ``lot_by`` is a low-cardinality expression that
    subdivides each period to isolate rows that tend to be replaced together. ``source_files`` maps
    individually loaded files to their folders, which supersede those files' rows in ``folders``.
    """

    layer: str
    schema: str
    folders: list[str] = field(default_factory=list)
    split_by: str | None = None
    source_files: dict[str, list[str]] = field(default_factory=dict)
    lot_by: str | None = None

    @property
    def partitioning(self) -> dict[str, Column]:
        """Partition columns by name. Expressions become derived columns hidden from readers."""
        exprs = {"lot": self.lot_by, "period": self.split_by}
        return {
            expr if expr.isidentifier() else name: F.expr(expr)
            for name, expr in exprs.items()
            if expr
        }

    @property
    def source_file_folders(self) -> list[str]:
        return [folder for folders in self.source_files.values() for folder in folders]

    @property
    def all_folders(self) -> list[str]:
        return self.folders + self.source_file_folders

    def run_of(self, folder: str) -> str:
        """Return the base path of the write that produced a partition folder."""
        return folder.rsplit("/", 2 if self.lot_by else 1)[0]

    def only(self, partitions: Collection[str]) -> Table:
        """Return a copy of this partitioned table pruned to the given partition folder names."""
        selected = [
            path
            for path in self.folders
            if path.removeprefix(f"{self.run_of(path)}/") in partitions
        ]
        return replace(self, folders=selected)


class Tables(Mapping[str, DataFrame]):
    """Mapping of table names to DataFrames, with job progress metadata in ``notes``."""

    def __init__(
        self,
        spark: SparkSession,
        files: FileSystem,
        entries: dict[str, Table],
        notes: dict,
    ) -> None:
        self.spark = spark
        self.files = files
        self.entries = entries
        self.notes = notes

    def __getitem__(self, name: str) -> DataFrame:
        return self._rows(self.entries[name])

    def __contains__(self, name: object) -> bool:
        return name in self.entries

    def __iter__(self) -> Iterator[str]:
        return iter(self.entries)

    def __len__(self) -> int:
        return len(self.entries)

    def lookup(self, name: str) -> Lookup:
        """Return a function that looks up rows by key set in the table's current snapshot.

        Only the key columns are read from partitions with no matching keys.
        """
        table = self.entries[name]

        def read_matching_rows(keys: KeySet) -> DataFrame:
            pruned_table = (
                table.only(self._holding(table, keys)) if table.split_by else table
            )
            return keys.pick(self._rows(pruned_table))

        return read_matching_rows

    def since(
        self, name: str, snapshot: Table
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Return the rows in a table's removed, added and unchanged folders since ``snapshot``.

        Folders are immutable, so two snapshots can differ only in the removed and added folders.
        """
        table = self.entries[name]
        before = set(snapshot.folders)
        after = set(table.folders)
        folder_sets = before - after, after - before, before & after
        return tuple(
            self._rows(replace(table, folders=sorted(folders)))
            for folders in folder_sets
        )

    def located(self, name: str) -> DataFrame:
        """Read an unpartitioned table, adding each row's position within its file."""
        return union_all(map(located, self._scans(self.entries[name])))

    def read(self, folders: Iterable[str], schema: str, **options: str) -> DataFrame:
        """Read the given Parquet folders, whether or not they are committed."""
        paths = [self.files.absolute(folder) for folder in folders]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def stored_bytes(self, name: str) -> int:
        """Return the total size of a table's files in bytes."""
        return sum(map(self.files.size, self.entries[name].all_folders))

    def _rows(self, table: Table) -> DataFrame:
        if table.split_by:
            return self._partitioned(table).selectExpr(
                *StructType.fromDDL(table.schema).names
            )
        return union_all(self._scans(table))

    def _scans(self, table: Table) -> list[DataFrame]:
        base_df = self.read(table.folders, table.schema)
        if not table.source_files:
            return [base_df]
        retained_df = base_df.filter(
            ~F.col("_source_file").isin(list(table.source_files))
        )
        return [retained_df, self.read(table.source_file_folders, table.schema)]

    def _partitioned(self, table: Table) -> DataFrame:
        """Read a table with its partition columns, using Spark's partition discovery."""
        run_dfs = [
            self.read(folders, table.schema, basePath=self.files.absolute(run_folder))
            for run_folder, folders in groupby(sorted(table.folders), table.run_of)
        ]
        return union_all(
            run_dfs or [self.read([], table.schema).withColumns(table.partitioning)]
        )

    def _holding(self, table: Table, keys: KeySet) -> set[str]:
        return _collect_partition_names(
            keys.pick(self._partitioned(table)), table.partitioning
        )


class Transaction(Tables):
    """A running job's view of the tables. Its changes are invisible to others until commit."""

    def __init__(self, store: Store) -> None:
        super().__init__(
            store.spark, store.files, dict(store.entries), dict(store.notes)
        )
        self.updates: list[tuple[str, Callable[[Table | None], Table]]] = []
        self.new_notes: dict = {}
        self._published = dict(self.entries)

    def rewritten_periods(self, name: str) -> list[str]:
        """Return the periods, as strings, whose partitions this job added, rewrote or dropped."""
        changed_folders = set(self._published[name].folders) ^ set(
            self.entries[name].folders
        )
        return sorted({folder.rpartition("=")[2] for folder in changed_folders})

    def note(self, key: str, value: object) -> None:
        """Record progress metadata to be committed atomically with the data it describes."""
        self.notes[key] = self.new_notes[key] = value

    def write(
        self, layer: str, name: str, rows: DataFrame, columns: Sequence[str] = ()
    ) -> str:
        """Write rows, partitioned by ``columns``, to a new folder that no table references yet."""
        folder = f"{layer}/{name}/{new_folder_name()}"
        writer = rows.write.options(**_WRITER_OPTIONS)
        writer.parquet(self.files.absolute(folder), partitionBy=list(columns))
        return folder

    def define(self, name: str, table: Table) -> None:
        """Create or replace a table's manifest entry."""
        self._update(name, lambda _: table)

    def partitions_in(self, folder: str, columns: Iterable[str]) -> list[str]:
        """List the partition folders under ``folder``, which is partitioned by ``columns``."""
        folders = [folder]
        for column in columns:
            folders = [
                f"{parent}/{name}"
                for parent in folders
                for name in self.files.names(f"{parent}/{column}=*")
            ]
        return folders

    def _written(
        self, name: str, table: Table, rows: DataFrame, regroup: bool = True
    ) -> list[str]:
        columns = table.partitioning
        rows = rows.withColumns(columns)
        if columns and regroup:
            # Rebalance to write few files per period while splitting very large ones across tasks.
            rows = rows.hint("rebalance", *columns)
        return self.partitions_in(
            self.write(table.layer, name, rows, list(columns)), columns
        )

    def replace(
        self,
        layer: str,
        name: str,
        rows: DataFrame,
        split_by: str | None = None,
        regroup: bool = True,
    ) -> None:
        """Overwrite a table, partitioning it by the period column or expression ``split_by``.

        If ``regroup`` is false, the shuffle is skipped and each task writes one file per period.
        """
        table = Table(layer, to_schema_ddl(rows), split_by=split_by)
        self.define(
            name, replace(table, folders=self._written(name, table, rows, regroup))
        )

    def replace_source_files(self, name: str, new_entry: Table) -> None:
        """Replace the rows of each source file in ``new_entry``. An empty folder list clears them."""

        def apply_update(table: Table | None) -> Table:
            table = table or new_entry
            return replace(
                table, source_files=table.source_files | new_entry.source_files
            )

        self._update(name, apply_update)

    def append(self, layer: str, name: str, rows: DataFrame) -> None:
        """Append rows to a table, creating it if it does not exist."""
        self.extend(
            name, Table(layer, to_schema_ddl(rows), [self.write(layer, name, rows)])
        )

    def extend(self, name: str, new_entry: Table) -> None:
        """Append the folders in ``new_entry`` to a table with the same layout."""

        def apply_update(table: Table | None) -> Table:
            return (
                replace(table, folders=table.folders + new_entry.folders)
                if table
                else new_entry
            )

        self._update(name, apply_update)

    def remove(self, name: str, keys: KeySet) -> None:
        """Delete rows by key from a partitioned table, rewriting the affected partitions."""
        table = self.entries[name]
        affected = table.only(self._holding(table, keys))
        if affected.folders:
            self._swap(name, affected, keys.omit(self._rows(affected)))

    def merge(
        self,
        layer: str,
        name: str,
        changes_df: DataFrame,
        keys: Sequence[str],
        split_by: str | None = None,
    ) -> None:
        """Upsert one row per key, or delete it where the ``REMOVED`` column is true.

        Only partitions containing the old or new version of a changed row are rewritten; the rest
        keep their folders. ``split_by`` applies only when the table does not exist yet.
        """
        if name not in self:
            self.replace(layer, name, get_upserts(changes_df), split_by)
            return
        table = self.entries[name]
        changes_df = materialize(changes_df)
        changed_keys = KeySet(changes_df.select(*keys), changes_df.count())
        upserts_df = get_upserts(changes_df)
        if not changed_keys.size:
            return
        affected = table
        if columns := table.partitioning:
            target_partitions = _collect_partition_names(
                upserts_df.withColumns(columns), columns
            )
            affected = table.only(
                target_partitions | self._holding(table, changed_keys)
            )
        merged_df = changed_keys.omit(self._rows(affected)).unionByName(upserts_df)
        self._swap(
            name, affected, merged_df if columns else merged_df.hint("rebalance")
        )

    def _swap(self, name: str, affected: Table, rows: DataFrame) -> None:
        table = self.entries[name]
        unchanged = [
            folder for folder in table.folders if folder not in affected.folders
        ]
        self.define(
            name, replace(table, folders=unchanged + self._written(name, table, rows))
        )

    def _update(self, name: str, apply_update: Callable[[Table | None], Table]) -> None:
        self.entries[name] = apply_update(self.entries.get(name))
        self.updates.append((name, apply_update))


class Store(Tables):
    """Committed tables under ``root``, which can be on any file system Spark supports."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        super().__init__(spark, FileSystem(spark, root), {}, {})
        self.root = str(root)
        self._publishing = threading.Lock()
        latest_manifest = self.files.last_name("_manifests/*.json")
        self._version = (
            int(latest_manifest.removesuffix(".json")) if latest_manifest else 0
        )
        if latest_manifest:
            manifest = json.loads(self.files.read_text(f"_manifests/{latest_manifest}"))
            self.entries = {
                name: Table(**entry) for name, entry in manifest["tables"].items()
            }
            self.notes = manifest["notes"]

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Store:
        """Create an empty store in the cluster's shared scratch folder."""
        root = new_scratch_path(spark, label)
        logger.info("Writing to %s", root)
        return cls(spark, root)

    @contextmanager
    def change(self) -> Iterator[Transaction]:
        """Open a transaction that commits atomically on exit, unless the block raises."""
        transaction = Transaction(self)
        yield transaction
        if transaction.updates or transaction.new_notes:
            self._publish(transaction)

    def _publish(self, transaction: Transaction) -> None:
        # Replay updates on the latest manifest so that threads can load files concurrently.
        with self._publishing:
            entries = dict(self.entries)
            notes = self.notes | transaction.new_notes
            for name, apply_update in transaction.updates:
                entries[name] = apply_update(entries.get(name))
            manifest_json = json.dumps(
                {"tables": entries, "notes": notes}, default=asdict, indent=1
            )
            self.files.publish_text(
                f"_manifests/{self._version + 1:010d}.json", manifest_json
            )
            self.entries, self.notes, self._version = entries, notes, self._version + 1

    def unused_folders(self, protected_folders: Iterable[str] = ()) -> list[str]:
        """List folders that no committed table references. Call only while no job is writing.

        These come from earlier builds, interrupted jobs, and rejected or replaced deliveries.
        ``protected_folders``, which a table may still need as a fallback, are treated as in use.
        """
        used = {
            folder for table in self.entries.values() for folder in table.all_folders
        }
        used.update(protected_folders)
        ancestors = {
            str(parent) for folder in used for parent in PurePosixPath(folder).parents
        }

        def find_unused(parent: str) -> Iterator[str]:
            for folder in (
                f"{parent}/{name}" for name in self.files.names(f"{parent}/[^_.]*")
            ):
                if folder in ancestors:
                    yield from find_unused(folder)
                elif folder not in used:
                    yield self.files.absolute(folder)

        table_roots = [f"{table.layer}/{name}" for name, table in self.entries.items()]
        return [
            folder for table_root in table_roots for folder in find_unused(table_root)
        ]
