"""Read Parquet input tables from a plain folder."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from spendwright.sources.schemas import INPUT_SCHEMAS

# Streams process a backlog in micro-batches of this size, so a failure reprocesses only one batch.
BATCH_BYTES = 64 * 2**30


class InputFolder(Mapping[str, DataFrame]):
    """Input tables by name, each stored in a file or subfolder named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = str(path).rstrip("/")

    def location(self, name: str) -> str:
        return f"{self._path}/{name}.parquet"

    def stream(self, name: str) -> DataFrame:
        """Read the table's files as a streaming DataFrame."""
        # Using a glob lets the path be either a single file or a folder.
        glob = f"{self._path}/{{{name}.parquet}}"
        reader = self._spark.readStream.option("maxBytesPerTrigger", BATCH_BYTES)
        return reader.schema(INPUT_SCHEMAS[name]).parquet(glob)

    def __getitem__(self, name: str) -> DataFrame:
        return self._spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.location(name))

    def __contains__(self, name: object) -> bool:
        return name in INPUT_SCHEMAS

    def __iter__(self) -> Iterator[str]:
        return iter(INPUT_SCHEMAS)

    def __len__(self) -> int:
        return len(INPUT_SCHEMAS)
