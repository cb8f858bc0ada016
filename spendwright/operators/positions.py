"""Late materialization: select wide rows by a few columns without shuffling the rest.

A row's *position* is its Parquet file and its row index in that file. Positions pass through the
joins and windows that select rows, then a second scan fetches the full rows at those positions.
"""

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendwright.operators.joins import broadcast_if_small
from spendwright.session import materialize, scratch_table

POSITION_COLUMNS = ("_file", "_row")

# Selected positions are stored as a bitmap, in blocks of this many 64-bit words.
_BLOCK_WORDS = 8
_BLOCK = f"_row DIV {64 * _BLOCK_WORDS}"
_WORD = f"int(_row DIV 64 % {_BLOCK_WORDS})"
_BIT = "shiftleft(1L, int(_row % 64))"


def _with_position(rows: DataFrame) -> DataFrame:
    metadata = rows.metadataColumn("_metadata")
    return rows.withColumns(
        {"_file": F.xxhash64(metadata.file_path), "_row": metadata.row_index}
    )


def located(rows: DataFrame) -> DataFrame:
    """Add ``POSITION_COLUMNS`` to a table or a filtered subset of it.

    Rows that are not read directly from Parquet files are first written to shared storage.
    """
    try:
        return _with_position(rows)
    except AnalysisException:
        return _with_position(scratch_table(rows, "located"))


def filter_by_positions(rows: DataFrame, positions: DataFrame) -> DataFrame:
    """Return the ``rows`` whose position columns match a row in ``positions``.

    Up to a million bitmap blocks of 512 positions are broadcast. Larger bitmaps use a shuffle join.
    """
    words = ", ".join(
        f"bit_or(if({_WORD} = {word}, {_BIT}, 0))" for word in range(_BLOCK_WORDS)
    )
    by_block = positions.groupBy(
        F.expr("_file AS _block_file"), F.expr(f"{_BLOCK} AS _block")
    )
    bitmaps = broadcast_if_small(
        materialize(by_block.agg(F.expr(f"array({words}) AS _words")))
    )
    is_selected = (
        f"_file = _block_file AND {_BLOCK} = _block AND (_words[{_WORD}] & {_BIT}) != 0"
    )
    return rows.join(bitmaps, F.expr(is_selected), "left_semi")
