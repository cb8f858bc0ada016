"""Join and union helpers that scale regardless of the size of either input."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendwright.session import get_partition_count

ALL = "(all)"
MAX_BROADCAST_ROWS = 1_000_000


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def repartition_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` to the full partition count before a compute-heavy step.

    Adaptive query execution sizes tasks by input bytes and would give such a step too few tasks.
    """
    return df.repartition(get_partition_count(df.sparkSession), *keys)


def expand_with_all_level(df: DataFrame, *columns: str) -> DataFrame:
    """Explode each given string column into its original value and an ``(all)`` rollup level."""
    for name in columns:
        df = df.withColumn(name, F.expr(f"explode(array({name}, '{ALL}'))"))
    return df


def build_placeholder_rows(
    spark: SparkSession, column: str, values: Iterable
) -> DataFrame:
    """Build one row per value. Union these in before aggregating to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a narrow, materialized DataFrame if its row count is small enough.

    Broadcasting avoids shuffling the other side of a join. Larger inputs use a shuffle join.
    """
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Left semi join ``df`` on all columns of ``keys``, preserving column order."""
    return df.join(keys, keys.columns, "left_semi").selectExpr(*df.columns)


def with_group_totals(
    df: DataFrame, keys: Sequence[str], *aggs: Column, over: DataFrame | None = None
) -> DataFrame:
    """Add group aggregates to each row, computed from ``over`` if given, otherwise from ``df``.

    A window would send a whole group to one task, so groups are aggregated map-side and joined
    back instead. The input is read twice, so it should be stored or materialized.
    """
    source = df if over is None else over
    if not keys:
        totals = source.agg(*aggs)
        return df.withColumns(
            {name: totals.select(name).scalar() for name in totals.columns}
        )
    aliases = {key: f"_group_{key}" for key in keys}
    aliased = source.withColumns({alias: F.col(key) for key, alias in aliases.items()})
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    joined = df.join(
        aliased.groupBy(*aliases.values()).agg(*aggs), join_condition, "left"
    )
    return joined.drop(*aliases.values())
