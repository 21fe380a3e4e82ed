"""Versioned Parquet tables with atomic writes, without a table format's transaction log.

Each write atomically commits one numbered folder, called a layer. `N-more` appends to the table and `N-full`
overwrites it. Readers therefore never see a partial write, and an interrupted write leaves the table unchanged.
Concurrent writers are not supported.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cardwatch.sources import folders

_VERSION_FOLDER_PATTERN = re.compile(r"(?P<version>\d{10})-(?P<kind>more|full)")


class VersionedTable:
    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | str | None = None
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self._written: list[folders.ManagedFolder] = []

    def exists(self) -> bool:
        return bool(self.layers())

    def layers(self, before: int | None = None) -> dict[int, str]:
        """Return layer paths by version, oldest first, for the current snapshot or the one just `before` a version."""
        layers: dict[int, str] = {}
        for match in filter(
            None,
            map(
                _VERSION_FOLDER_PATTERN.fullmatch,
                folders.list_names(self.spark, self.path),
            ),
        ):
            version = int(match["version"])
            if before is not None and version >= before:
                break
            if match["kind"] == "full":
                layers = {}
            layers[version] = f"{self.path}/{match[0]}"
        return layers

    def read(self, before: int | None = None) -> DataFrame:
        return self.read_layers(*self.layers(before).values())

    def read_added(self, version: int) -> DataFrame:
        """Read only the rows appended in the given version."""
        return self.read_layers(self._folder(version, "more"))

    def read_layers(self, *paths: str) -> DataFrame:
        if paths:
            return (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            ).parquet(*paths)
        if not self.schema:
            raise FileNotFoundError(f"no table has been written at {self.path}")
        # The filter lets the optimizer detect an empty relation and eliminate joins and unions with it.
        return self.spark.read.schema(self.schema).parquet().filter("false")

    def replace(
        self,
        df: DataFrame,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Overwrite the table with `df`. No-op if `version` already exists."""
        self._write(df, "full", version, partition_by)

    def append(self, df: DataFrame, version: int | None = None) -> None:
        """Append `df` to the table. Pass the batch id as `version` to make replays idempotent."""
        self._write(df, "more", version)

    def _write(
        self,
        df: DataFrame,
        kind: str,
        version: int | None = None,
        partition_by: Sequence[str] = (),
    ) -> None:
        if version is None:
            version = max(self.layers(), default=-1) + 1
        elif any(
            folders.exists(self.spark, self._folder(version, layer_kind))
            for layer_kind in ("more", "full")
        ):
            return
        layer = folders.write_atomically(df, self._folder(version, kind), partition_by)
        if kind == "full":
            self._tidy_up(spared=set(self.layers(before=version).values()))
        self._written.append(layer)

    def _tidy_up(self, spared: set[str]) -> None:
        """Delete superseded layers this instance wrote, except `spared`, which readers or a replay may still need."""
        for layer in [layer for layer in self._written if layer.path not in spared]:
            layer.remove()
            self._written.remove(layer)

    def _folder(self, version: int, kind: str) -> str:
        return f"{self.path}/{version:010d}-{kind}"


def publish(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the table at `path` with `df` and read back the result."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def append_missing_rows(df: DataFrame, path: str, key_cols: Sequence[str]) -> None:
    """Append only rows whose key is not yet in the table, so streaming consumers never receive a row twice."""
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.append(df.join(table.read(), list(key_cols), "left_anti").select(*df.columns))
