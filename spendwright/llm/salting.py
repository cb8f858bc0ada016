"""Salted joins for skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.llm.frames import materialize

SHARES_PER_TASK = 8
LEAST_SHARE_ROWS = 1000


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run an inner or left join, salting hot keys to avoid skew. The result matches a plain join.

    A key, including null, is hot if its row count exceeds a fraction of the average shuffle
    partition size. Its ``rows`` are salted by a hash of the ``salt_by`` column, and its ``lookup``
    rows are replicated once per salt. Keys are counted by hash with map-side aggregation. ``rows``
    is scanned three times, so materialize it first.
    """
    n_buckets = SHARES_PER_TASK * int(
        rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    rows_per_salt = max(LEAST_SHARE_ROWS, rows.count() / n_buckets)
    key_hash = F.xxhash64(*keys).alias("key_hash")
    salt_counts = rows.groupBy(key_hash).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    hot_keys = materialize(salt_counts.filter("salts > 1"), "hot-keys")
    if hot_keys.isEmpty():
        return rows.join(lookup, list(keys), how)
    # There are fewer than n_buckets hot keys, which bounds the broadcast size.
    hot_keys, n_salts = F.broadcast(hot_keys), F.coalesce("salts", F.lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        with_salt_counts = df.select("*", key_hash).join(hot_keys, "key_hash", "left")
        return with_salt_counts.withColumn("salt", salt).drop("key_hash", "salts")

    salted = add_salt(rows, F.pmod(F.xxhash64(salt_by), n_salts))
    replicated = add_salt(lookup, F.explode(F.sequence(F.lit(0), n_salts - 1)))
    return salted.join(replicated, [*keys, "salt"], how).drop("salt")
