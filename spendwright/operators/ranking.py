"""Top-N row selection per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Columns = Sequence[Column | str]


def prepend_key_hash(*keys: str) -> list[Column | str]:
    """Prepend a hash of the keys to speed up sorting in a large aggregation or window.

    Spark's sort resolves most comparisons on the first eight bytes of the first key. Transaction
    and award keys share a common prefix, so without the hash it would compare whole rows instead.
    """
    return [F.expr(f"hash({', '.join(keys)})"), *keys]


def top_per_key(
    df: DataFrame, keys: Columns, order_by: Columns, n: int, rank_column: str
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_column``.

    Spark runs a rank filter as a partial ``WindowGroupLimit`` before the shuffle: each map task
    emits at most ``n`` rows per key, so no single task receives all rows of a hot key.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return df.withColumn(rank_column, F.row_number().over(window)).filter(
        f"{rank_column} <= {n:d}"
    )


def first_per_key(df: DataFrame, keys: Columns, order_by: Columns) -> DataFrame:
    """Return the first row per key by ``order_by``. Unlike ``max_by``, allows column pruning."""
    return top_per_key(df, keys, order_by, 1, "_rank").drop("_rank")
