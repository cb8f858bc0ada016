"""Compare the block-based CSV reader with the standard library's on synthetic edge-case input."""

import csv
import io
from random import Random

import pyarrow as pa
import pytest

from spendwright.sources import zipped_csv
from tests.builders import zip_members

METADATA_FIELDS = {
    "file": "string",
    "at": "timestamp[us]",
    "_rows_read": "int64",
    "error": "string",
}
SCHEMA = pa.schema({"c": "string", "a": "string", **METADATA_FIELDS})


def read(text: str) -> tuple[list[tuple], dict]:
    """Parse the text as a zipped CSV and return its sorted records and the volume's receipt (status row)."""
    volume = [["a.zip"], pa.array([0], "timestamp[us]"), [zip_members({"a.csv": text})]]
    reader = zipped_csv.VolumeReader(["a", "b", "c"], ["c", "a"], {}, SCHEMA)
    batches = reader(
        iter([pa.record_batch(volume, names=["file_name", "fetched_at", "content"])])
    )
    *records, receipt = pa.Table.from_batches(batches).to_pylist()
    return sorted(((row["a"], row["c"]) for row in records), key=repr), receipt


@pytest.mark.parametrize("block_characters", [1, 17, 10**6])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_are_independent_of_block_boundaries(
    monkeypatch, block_characters, line_end
):
    monkeypatch.setattr(zipped_csv, "BLOCK_CHARACTERS", block_characters)
    rng = Random(1)
    quoted_fields = [
        '""',
        '"a,b"',
        '"two\nlines"',
        '"\r\n\r\n"',
        '"say ""x"""',
        '"\n1,2,3\n"',
        '"\\"',
    ]
    fields = ["", "NA", " é ", '12" pipe', "\\", "\ufeffx", *quoted_fields]
    lines = [
        ",".join(rng.choices(fields, k=rng.choice([0, 2, 3, 3, 4]))) for _ in range(400)
    ]
    text = line_end.join(["", "a,b,c", *lines])

    expected_rows = [
        row + [""] for row in csv.reader(io.StringIO(text, newline="")) if row
    ][1:]
    records, receipt = read(text)
    assert records == sorted(
        ((row[0] or None, row[2] or None) for row in expected_rows), key=repr
    )
    assert (receipt["_rows_read"], receipt["error"]) == (len(expected_rows), None)


@pytest.mark.parametrize("last_line", ['"1,2,3', '1,2,"3', '1,2,3,"4\n'])
def test_unterminated_quote_reports_error(last_line):
    _, receipt = read(f"a,b,c\n1,2,3\n{last_line}")
    assert receipt["error"] == "a.csv: a quoted field is never closed"
