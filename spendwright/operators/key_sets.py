"""Filter a large table by a set of keys using semi and anti joins."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendwright.operators.joins import MAX_BROADCAST_ROWS
from spendwright.session import materialize


@dataclass(frozen=True)
class KeySet:
    """A stored or materialized DataFrame of join keys, with its row count.

    Small key sets are broadcast to avoid shuffling the table. Larger ones use a shuffle join.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, *keys: str | Column) -> KeySet:
        """Materialize and count the distinct ``keys`` of ``df``."""
        distinct_keys = materialize(df.select(*keys).distinct())
        return cls(distinct_keys, distinct_keys.count())

    def named(self, *columns: str) -> KeySet:
        """Return the same keys with their columns renamed to match another table."""
        return KeySet(self.rows.toDF(*columns), self.size)

    def pick(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is in this set."""
        return self._join(table, "left_semi")

    def omit(self, table: DataFrame) -> DataFrame:
        """Return the rows of ``table`` whose key is not in this set."""
        return self._join(table, "left_anti")

    def _join(self, table: DataFrame, how: str) -> DataFrame:
        keys = F.broadcast(self.rows) if self.size <= MAX_BROADCAST_ROWS else self.rows
        return table.join(keys, self.rows.columns, how).selectExpr(*table.columns)


# A function that takes a key set and returns a table's matching rows.
Lookup = Callable[[KeySet], DataFrame]
