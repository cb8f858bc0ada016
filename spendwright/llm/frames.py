"""DataFrame utilities shared by the corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendwright.llm.text import MEGABYTE, split_text_batches
from spendwright.operators.joins import broadcast_if_small, repartition_by_keys
from spendwright.session import new_scratch_path

Columns = Mapping[str, object]
Batches = Iterator[pa.RecordBatch]

_SLICE_CELLS = 1 << 13
_LOW_RESOURCE_SETTINGS = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "11m",
}


@contextmanager
def frugally(spark: SparkSession) -> Iterator[None]:
    """Temporarily use small Arrow batches and clean up shuffle files after each action."""
    original_conf = {name: spark.conf.get(name) for name in _LOW_RESOURCE_SETTINGS}
    try:
        for setting in _LOW_RESOURCE_SETTINGS.items():
            spark.conf.set(*setting)
        yield
    finally:
        for setting in original_conf.items():
            spark.conf.set(*setting)


def materialize(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet in shared scratch storage and read it back, computing it once."""
    spark = df.sparkSession
    path = new_scratch_path(spark, label)
    with frugally(spark):
        df.write.parquet(path, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", by: Sequence[str] = ("text",)
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``by`` values per key.

    Ties are broken on the whole row cast to a string, so task retries are deterministic. Duplicates
    are detected from the key column alone, so only duplicate rows are shuffled. Input that is all
    in one partition is repartitioned so that downstream work does not run in a single task.
    """
    df = df.where(F.col(key).isNotNull())
    key_stats = df.select(key, F.spark_partition_id().alias("part")).groupBy(key)
    key_stats = key_stats.agg(F.count("*").alias("copies"), F.min("part").alias("part"))
    has_duplicates, is_single_partition = key_stats.selectExpr(
        "max(copies) > 1", "min(part) = max(part)"
    ).first()
    if has_duplicates:
        duplicate_keys = broadcast_if_small(
            materialize(key_stats.where("copies > 1").select(key), "repeated-ids")
        )
        max_row = F.max_by(
            F.struct("*"), F.struct(*by, F.struct("*").cast("string"))
        ).alias("row")
        deduplicated = (
            df.join(duplicate_keys, key, "left_semi")
            .groupBy(key)
            .agg(max_row)
            .select("row.*")
        )
        df = restore_column_order(
            df, df.join(duplicate_keys, key, "left_anti").unionByName(deduplicated)
        )
    return repartition_by_keys(df, key) if is_single_partition else df


def restore_column_order(original: DataFrame, df: DataFrame) -> DataFrame:
    """Select the columns of ``original`` from ``df`` in order, as joins move keys to the front."""
    return df.select(
        *("`" + name.replace("`", "``") + "`" for name in original.columns)
    )


def prepare_corpus(docs: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per document with ``doc_id``, non-null binary ``text`` and ``extra_cols``."""
    text_expr = "cast(coalesce(string(text), '') AS binary) AS text"
    df = docs.selectExpr("bigint(doc_id) AS doc_id", text_expr, *extra_cols)
    return deduplicate_by_key(df, by=df.columns[1:])


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and drop those whose ``doc_id`` is in ``excluded``. Keep all columns."""
    excluded_ids = broadcast_if_small(
        materialize(excluded.select("doc_id"), "unwanted")
    )
    return restore_column_order(
        docs, deduplicate_by_key(docs).join(excluded_ids, "doc_id", "left_anti")
    )


def _to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in schema], schema
    )


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield columns keyed by name."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches):
        yield from (
            _to_record_batch(columns, arrow_schema) for columns in func(batches)
        )
        # Workers are reused, so release this task's peak memory before the next task adds to it.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to batches of whole texts. Memory scales with the batch or longest text."""
    return map_batches(
        docs,
        lambda batches: map(func, split_text_batches(batches, batch_bytes)),
        schema,
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must ensure that group sizes are bounded."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group):
        return pa.Table.from_batches([_to_record_batch(func(group), arrow_schema)])

    return (
        repartition_by_keys(df, *keys)
        .groupBy(*keys)
        .applyInArrow(process_group, schema)
    )


def sum_partition_tables(
    df: DataFrame,
    fill_table: Callable[[np.ndarray, Batches], None],
    table_size: int,
    dtype: type,
) -> np.ndarray:
    """Call ``fill_table`` on a zeroed fixed-size array per partition and sum them element-wise.

    The arrays are summed slice by slice on the executors, so the driver collects only the total.
    """

    def emit_slices(batches: Batches) -> Iterator[Columns]:
        fill_table(table := np.zeros(table_size, dtype), batches)
        for start in range(0, table_size, _SLICE_CELLS):
            if (chunk := table[start : start + _SLICE_CELLS]).any():
                yield {"start": [start], "cells": [chunk.tobytes()]}

    def sum_slices(batches: Batches) -> Iterator[Columns]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for start, chunk in zip(batch["start"].to_pylist(), batch["cells"]):
                sums[start] = sums.get(start, 0) + np.frombuffer(
                    chunk.as_buffer(), dtype
                )
        yield {
            "start": list(sums),
            "cells": [chunk.tobytes() for chunk in sums.values()],
        }

    schema = "start long, cells binary"
    slices = repartition_by_keys(map_batches(df, emit_slices, schema), "start")
    with frugally(df.sparkSession):
        summed_slices = map_batches(slices, sum_slices, schema).collect()
    total = np.zeros(table_size, dtype)
    while summed_slices:
        start, chunk = summed_slices.pop()
        total[start : start + _SLICE_CELLS] = np.frombuffer(chunk, dtype)
    return total
