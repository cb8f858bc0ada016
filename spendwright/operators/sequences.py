"""Skew-tolerant lag and running aggregates over ordered sequences of any length.

A plain window sends all rows of a key to one task. These operators first split long sequences into
segments at *boundaries*: rows sampled by hash, much as range partitioning samples its bounds. A key
gets boundaries in proportion to its row count, so most keys get none and a hot key gets thousands.
Windows then run per segment, and the small amount of cross-segment state is broadcast. Every row is
preserved, and the result does not depend on which boundaries are sampled.

``order_by`` lists SQL expressions, all ascending. The last one must be unique within a key.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SEGMENT_ROWS = 4_000
_SEARCH_DEPTH = 14
MAX_BOUNDARIES = 2**_SEARCH_DEPTH - 1

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


def _sample_segment_boundaries(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    carry_expr: str,
    segment_rows: int,
) -> DataFrame:
    """Sample a sorted array of boundaries per key, capped at ``MAX_BOUNDARIES`` across all keys.

    Candidates are first compacted into full partitions, so each partition emits only its top rows.
    """
    boundary = f"struct(struct({', '.join(order_by)}) AS place, {carry_expr} AS carried) AS marker"
    return (
        df.selectExpr(*keys, boundary, f"xxhash64({order_by[-1]}) AS draw")
        .filter(f"pmod(draw, {segment_rows:d}) = 0")
        .repartition("draw")
        .orderBy("draw", *keys)
        .limit(MAX_BOUNDARIES)
        .groupBy(*keys)
        .agg(F.expr("sort_array(collect_list(marker)) AS _markers"))
    )


def _assign_segments(
    df: DataFrame, boundaries: DataFrame, order_by: Sequence[str]
) -> DataFrame:
    """Add ``_markers`` (the key's boundaries) and ``_segment`` (how many precede the row)."""
    # The binary search is unrolled so it stays in generated code and avoids copying boundaries.
    # Never filter on its result: Spark would inline the steps, doubling the filter with each one.
    search_exprs = [f"struct({', '.join(order_by)}) AS _place"]
    offset = "0"
    for power in reversed(range(_SEARCH_DEPTH)):
        is_before = f"get(_markers, {offset} + {2**power - 1}).place < _place"
        search_exprs.append(
            f"{offset} + if({is_before}, {2**power}, 0) AS _passed_{power}"
        )
        offset = f"_passed_{power}"
    joined = df.join(F.broadcast(boundaries), boundaries.columns[:-1], "left")
    with_offsets = joined.selectExpr("*", *search_exprs)
    return with_offsets.selectExpr(*df.columns, "_markers", f"{offset} AS _segment")


def _segment_window_spec(keys: Sequence[str], order_by: Sequence[str]) -> str:
    # Using a struct forces a shuffle by segment even if the rows are already partitioned by key.
    segment_key = f"struct({', '.join(keys)}, _segment)"
    return f"PARTITION BY hash({segment_key}), {segment_key} ORDER BY {', '.join(order_by)}"


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    alias: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add the value of ``column`` from the key's previous row as ``alias``, or null if none.

    A boundary is the last row of its segment, so it provides the next segment's first lag value.
    """
    segmented = _assign_segments(
        df,
        _sample_segment_boundaries(df, keys, order_by, column, segment_rows),
        order_by,
    )
    lag_expr = f"lag({column}, 1, _carried) OVER ({_segment_window_spec(keys, order_by)}) AS {alias}"
    with_carry = segmented.selectExpr(
        "*", "get(_markers, _segment - 1).carried AS _carried"
    )
    return with_carry.selectExpr(*df.columns, lag_expr)


def _with_prior_segment_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: str,
    exprs: Mapping[str, str],
    segment_rows: int,
) -> DataFrame:
    """Assign segments and add each expression, aggregated over prior segments, as ``_<name>``."""
    segmented = _assign_segments(
        df, _sample_segment_boundaries(df, keys, order_by, "0", segment_rows), order_by
    )
    prior_window = (
        f"PARTITION BY {', '.join(keys)} ORDER BY _segment {_PRECEDING_ROWS_FRAME}"
    )
    prior_aggs = [
        f"{agg_func}(_{name}) OVER ({prior_window}) AS _{name}" for name in exprs
    ]
    # At most two rows per boundary, which limits the broadcast size.
    segments = (
        segmented.filter("_markers IS NOT NULL")
        .groupBy(*keys, "_segment")
        .agg(
            *[F.expr(f"{agg_func}({expr}) AS _{name}") for name, expr in exprs.items()]
        )
        .selectExpr(*keys, "_segment", *prior_aggs)
    )
    return segmented.join(F.broadcast(segments), [*keys, "_segment"], "left")


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    totals: Mapping[str, str],
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """For each ``name: expression``, add a running sum per key that includes the current row.

    The expressions must not be null. The running total of ``1`` is a row number. The input is
    read three times, so it should be stored or materialized.
    """
    running_window = f"{_segment_window_spec(keys, order_by)} ROWS UNBOUNDED PRECEDING"
    running_sums = [
        f"sum({expr}) OVER ({running_window}) + coalesce(_{name}, 0) AS {name}"
        for name, expr in totals.items()
    ]
    segmented = _with_prior_segment_aggregates(
        df, keys, order_by, "sum", totals, segment_rows
    )
    return segmented.selectExpr(*df.columns, *running_sums)


def with_preceding_max(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    alias: str,
    segment_rows: int = SEGMENT_ROWS,
) -> DataFrame:
    """Add the maximum of ``column`` over the key's preceding rows as ``alias``, or null if none.

    The input is read three times, so it should be stored or materialized.
    """
    segment_max = f"max({column}) OVER ({_segment_window_spec(keys, order_by)} {_PRECEDING_ROWS_FRAME})"
    segmented = _with_prior_segment_aggregates(
        df, keys, order_by, "max", {alias: column}, segment_rows
    )
    return segmented.selectExpr(
        *df.columns, f"greatest({segment_max}, _{alias}) AS {alias}"
    )
