"""Read the CSV members of zip archives into Arrow batches, since Spark has no zip reader.

This module is shipped to executors and runs inside tasks, so it imports nothing from the package.
"""

import csv
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import attrgetter
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyarrow.csv import ConvertOptions, InvalidRow, ParseOptions, ReadOptions, read_csv

BLOCK_CHARACTERS = 2**22
BATCH_RECORDS = 2_000
_READ_AHEAD_BYTES = 2**22

# Sentinel line appended to each block. It parses as a separate record unless a quote is still open.
_END_OF_BLOCK = "\0end of block"

# Errors raised by corrupt, encrypted or incorrectly encoded files. Storage failures may be
# transient, so they raise ``StorageError`` instead, which fails the task and lets Spark retry it.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    csv.Error,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class StorageError(Exception):
    """A file could not be accessed. This does not imply that its contents are invalid."""


class _RandomAccessFile(io.RawIOBase):
    """Seekable reader for a file on local, HDFS or object storage, given its Hadoop path."""

    def __init__(self, path: str) -> None:
        scheme, _, location = path.partition(":")
        self._file, self._position = None, 0
        try:
            uri = f"{'s3' if scheme == 's3a' else scheme}:{quote(location, safe='/:@')}"
            filesystem, file_path = fs.FileSystem.from_uri(uri)
            self._file = filesystem.open_input_file(file_path)
            self._size = self._file.size()
        except (OSError, pa.ArrowException) as error:
            raise StorageError(f"{path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def seek(self, offset: int, whence: int = io.SEEK_SET) -> int:
        position = offset + (0, self._position, self._size)[whence]
        if position < 0:
            raise OSError("the file is too short")
        self._position = position
        return position

    def readinto(self, buffer: memoryview) -> int:
        try:
            data = self._file.read_at(len(buffer), min(self._position, self._size))
        except (OSError, pa.ArrowException) as error:
            raise StorageError(str(error)) from error
        buffer[: len(data)] = data
        self._position += len(data)
        return len(data)

    def close(self) -> None:
        if self._file is not None:
            self._file.close()
        super().close()


def _open_volume(volume: Mapping) -> io.BufferedIOBase:
    if "path" in volume:
        return io.BufferedReader(_RandomAccessFile(volume["path"]), _READ_AHEAD_BYTES)
    return io.BytesIO(volume["content"])


def list_members(volumes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Expand each zip ``path`` into one row per ``member`` index, for use with ``mapInArrow``.

    A corrupt or empty zip keeps its original row so that it still gets an audit row.
    """
    for batch in volumes:
        for volume in batch.to_pylist():
            try:
                with _open_volume(volume) as file:
                    member_count = len(zipfile.ZipFile(file).infolist())
            except READ_ERRORS:
                member_count = 0
            members = [volume | {"member": index} for index in range(member_count)]
            yield pa.RecordBatch.from_pylist(members or [volume], batch.schema)


def _split_zip_by_member(content: bytes) -> list[bytes]:
    """Build one zip per member by copying its compressed bytes. A corrupt zip is returned as is."""
    try:
        members = zipfile.ZipFile(io.BytesIO(content)).infolist()
    except READ_ERRORS:
        return [content]
    members.sort(key=attrgetter("header_offset"))
    offsets = [member.header_offset for member in members]
    member_zips = []
    for member, start, end in zip(members, offsets, [*offsets[1:], len(content)]):
        buffer, member.header_offset = io.BytesIO(), 0
        buffer.write(content[start:end])
        with zipfile.ZipFile(buffer, "w") as archive:
            archive.filelist.append(member)
        member_zips.append(buffer.getvalue())
    return member_zips or [content]


def split_volumes(volumes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each zip ``content`` into one volume per member, for use with ``mapInArrow``."""
    for batch in volumes:
        for volume in batch.to_pylist():
            for member_zip in _split_zip_by_member(volume["content"]):
                yield pa.RecordBatch.from_pylist(
                    [volume | {"content": member_zip}], batch.schema
                )


def _parse_records(lines: Iterable[str]) -> Iterator[list[str]]:
    return (
        fields
        for fields in csv.reader(lines)
        if len(fields) > 1 or "".join(fields).strip()
    )


def _coalesce_batches(tables: Iterable[pa.Table]) -> Iterator[pa.Table]:
    """Combine small tables into larger ones to reduce per-batch overhead."""
    buffered, row_count = [], 0
    for table in tables:
        buffered.append(table)
        row_count += table.num_rows
        if row_count >= BATCH_RECORDS:
            yield pa.concat_tables(buffered).combine_chunks()
            buffered, row_count = [], 0
    if buffered:
        yield pa.concat_tables(buffered).combine_chunks()


@dataclass(frozen=True)
class VolumeReader:
    """A ``mapInArrow`` callable that reads volumes or single members into records and audit rows.

    Every header must contain the ``required`` columns; only ``columns`` are output. If ``prefixes``
    is non-empty, a record is kept only if at least one listed column starts with one of its
    prefixes. Each volume also yields an audit row with null data columns, the record count before
    filtering, and the error, if any.
    """

    required: Sequence[str]
    columns: Sequence[str]
    prefixes: Mapping[str, tuple[str, ...]]
    schema: pa.Schema

    def __call__(self, volumes: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        rows = (
            batch.slice(index, 1) for batch in volumes for index in range(len(batch))
        )
        for records in _coalesce_batches(
            table for row in rows for table in self._read_volume(row)
        ):
            yield from self._wanted(records).to_batches()

    def _read_volume(self, row: pa.RecordBatch) -> Iterator[pa.Table]:
        (volume,) = row.drop_columns("fetched_at").to_pylist()
        delivery_key = (volume["file_name"], row["fetched_at"][0].value)
        rows_read = 0
        error_message = None
        try:
            for records in self._read_zip(volume):
                rows_read += records.num_rows
                yield self._labelled(records.columns, *delivery_key, None, None)
        except READ_ERRORS as error:
            error_message = str(error) or type(error).__name__
        null_arrays = [pa.nulls(1, pa.string())] * len(self.columns)
        yield self._labelled(null_arrays, *delivery_key, rows_read, error_message)

    def _wanted(self, records: pa.Table) -> pa.Table:
        prefix_masks = [
            pc.starts_with(records[name], prefix)
            for name, prefixes in self.prefixes.items()
            for prefix in prefixes
        ]
        is_audit_row = pc.is_valid(records["_rows_read"])
        return (
            records.filter(reduce(pc.or_kleene, prefix_masks, is_audit_row))
            if prefix_masks
            else records
        )

    def _labelled(self, arrays: list[pa.Array], *metadata: object) -> pa.Table:
        scalars = map(pa.scalar, metadata, self.schema.types[len(arrays) :])
        metadata_arrays = [pa.repeat(scalar, len(arrays[0])) for scalar in scalars]
        return pa.table(arrays + metadata_arrays, schema=self.schema)

    def _read_zip(self, volume: Mapping) -> Iterator[pa.Table]:
        with _open_volume(volume) as file, zipfile.ZipFile(file) as archive:
            members = archive.infolist()
            member_index = volume.get("member")
            for member in members if member_index is None else [members[member_index]]:
                if not member.filename.lower().endswith(".csv"):
                    continue
                try:
                    with io.TextIOWrapper(
                        archive.open(member), "utf-8-sig", newline=""
                    ) as text:
                        yield from self._read_member(text)
                except READ_ERRORS as error:
                    raise ValueError(f"{member.filename}: {error}") from error

    def _read_member(self, text: io.TextIOBase) -> Iterator[pa.Table]:
        """Stream a member's records in blocks of lines to avoid decompressing it all at once."""
        header = next(_parse_records(text), [])
        missing_columns = [name for name in self.required if name not in header]
        if missing_columns:
            raise ValueError(f"the header lacks {', '.join(missing_columns)}")
        block = ""
        while chunk := text.read(max(BLOCK_CHARACTERS, len(block))) + text.readline():
            block += chunk
            records = self._parse(block, header)
            if records is not None:
                block = ""
                yield records
        if block:
            raise ValueError("a quoted field is never closed")

    def _parse(self, block: str, header: Sequence[str]) -> pa.Table | None:
        """Parse a block of CSV lines, or return None if it ends inside a quoted field."""
        invalid_rows: list[str] = []

        def collect_invalid_row(row: InvalidRow) -> str:
            invalid_rows.append(row.text)
            return "skip"

        data = f"\n{block}\n{_END_OF_BLOCK}\n".encode()
        schema = pa.schema((name, pa.string()) for name in self.columns)
        records = read_csv(
            pa.BufferReader(data),
            ReadOptions(column_names=header, block_size=len(data), use_threads=False),
            ParseOptions(
                newlines_in_values=True, invalid_row_handler=collect_invalid_row
            ),
            ConvertOptions(
                include_columns=self.columns,
                column_types=schema,
                null_values=[""],
                strings_can_be_null=True,
                check_utf8=False,
            ),
        )
        if not invalid_rows or invalid_rows.pop() != _END_OF_BLOCK:
            return None
        # Arrow rejects rows with the wrong field count. Reparse them, with missing fields as null.
        recovered = [
            {name: value or None for name, value in zip(header, row)}
            for row in _parse_records(invalid_rows)
        ]
        return (
            pa.concat_tables([records, pa.Table.from_pylist(recovered, schema)])
            if recovered
            else records
        )
