"""Path-based table readers that always apply the declared schema for the table's kind."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cardwatch.schemas import SCHEMAS_BY_KIND, TABLE_SCHEMAS
from cardwatch.sources.store import TransactionStore
from cardwatch.sources.versioned import VersionedTable


def load(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from the data directory."""
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )


def read_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """A table that one of the jobs wrote, or plain Parquet."""
    table = VersionedTable(spark, path, SCHEMAS_BY_KIND[kind])
    return (
        table.read()
        if table.exists()
        else spark.read.schema(SCHEMAS_BY_KIND[kind]).parquet(path)
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """The rows of a document store, or of a plain Parquet export of one."""
    if VersionedTable(spark, path).exists():
        return TransactionStore(spark, path).read()
    return read_table(spark, path, "stored_transactions")


def stream_table(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Stream the Parquet files that arrive under `path`.

    Each trigger reads all new files, since files from the same write are unordered. Publish them atomically by
    renaming a subfolder into place. `Run.each_batch` limits the batch size and orders the rows.
    """
    return spark.readStream.schema(SCHEMAS_BY_KIND[kind]).parquet(
        path, recursiveFileLookup=True
    )
