"""Relational store with one flattened row per transaction id, backed by PostgreSQL 15+ or embedded Derby."""

from __future__ import annotations

import contextlib
import itertools
import math
import re
import uuid
from collections.abc import Iterator, Mapping
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.numbers import finite_or_null
from cardwatch.functions.payments import flatten_column_names
from cardwatch.operators import upserts
from cardwatch.schemas import LOG_ORDER, UPDATABLE_COLUMNS
from cardwatch.sources import folders

URL_SETTING = "spark.cardwatch.jdbc.url"
CONNECTIONS_SETTING = "spark.cardwatch.jdbc.connections"
FETCH_ROWS = 10_000
ROWS_PER_READ = 1_000_000

_COLUMNS = {
    "transaction_id": "text",
    "producer_ts_ms": "bigint",
    "proc_ts_ms": "bigint",
    "card_id": "text",
    "user_id": "text",
    "latitude": "double precision",
    "longitude": "double precision",
    "transaction_value": "double precision",
    "spending_limit": "double precision",
    "ground_truth_anomaly": "text",
    "anomaly": "boolean",
    "ingest_ts": "timestamp with time zone",
}
# Log positions of the first version, which sets the ingest time, and the last, which sets the other columns.
_VERSIONS = {
    f"{prefix}_{name}": f"{prefix}_version.{name}"
    for prefix in ("first", "last")
    for name in LOG_ORDER
}
_DERBY_TYPES = {"text": "clob", "timestamp with time zone": "timestamp"}

# Databases limit key length and may ignore case or trailing spaces, so the primary key is the id's SHA-256.
_KEY = "id_digest"
_KEY_PREFIXES = 16**6
_TABLE_NAME = re.compile(r"[A-Za-z][A-Za-z0-9_]{0,44}")


class RelationalStore:
    """A JDBC store that loads each batch into a staging table in parallel, then merges it in one transaction.

    `connections` is the number of concurrent load tasks. It defaults to `spark.cardwatch.jdbc.connections` or, if
    that is unset, to the cluster's default parallelism capped at 64.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "processed_transactions",
        properties: Mapping[str, str] | None = None,
        connections: int | None = None,
        fetch_rows: int = FETCH_ROWS,
    ) -> None:
        if not _TABLE_NAME.fullmatch(table):
            raise ValueError(
                f"a table name must be at most 45 letters, digits and underscores: {table!r}"
            )
        default_connections = min(spark.sparkContext.defaultParallelism, 64)
        self._connections = connections or int(
            spark.conf.get(CONNECTIONS_SETTING, str(default_connections))
        )
        self._spark = spark
        self._url = url
        self._properties = dict(properties or {})
        self._fetch_rows = fetch_rows
        self._table = table
        self._staging = f"cardwatch_staging_{table}"

    @classmethod
    def temporary(cls, spark: SparkSession, folder: str) -> RelationalStore:
        """Create an empty store at `spark.cardwatch.jdbc.url` or, if unset, in an embedded database in `folder`."""
        url = spark.conf.get(URL_SETTING, None) or build_embedded_url(spark, folder)
        store = cls(spark, url, f"transactions_{uuid.uuid4().hex}")
        store.create_if_missing()
        return store

    def create_if_missing(self) -> None:
        type_overrides = _DERBY_TYPES if self._url.startswith("jdbc:derby:") else {}
        column_types = _COLUMNS | dict.fromkeys(_VERSIONS, "bigint")
        columns_ddl = ", ".join(
            f"{name} {type_overrides.get(sql_type, sql_type)}"
            for name, sql_type in column_types.items()
        )
        with self._transaction() as connection:
            for table, constraint in (
                (self._table, "primary key"),
                (self._staging, "not null"),
            ):
                if not _has_table(connection, table):
                    _execute(
                        connection,
                        f"create table {table} ({_KEY} char(64) {constraint}, {columns_ddl})",
                    )

    def upsert(self, log: DataFrame) -> None:
        """Atomically upsert a log, keeping the last version's values and the first's ingest time in any load order."""
        with self._transaction() as connection:
            _execute(connection, f"truncate table {self._staging}")
        options = {
            "numPartitions": str(self._connections),
            "batchsize": "5000",
            **self._properties,
        }
        _flatten_rows(log).write.jdbc(self._url, self._staging, "append", options)
        with self._transaction() as connection:
            _execute(connection, self._merge_statement())

    def read(self) -> DataFrame:
        """Read the table in parallel, partitioned into equal key ranges to limit the rows per partition."""
        with self._transaction() as connection, contextlib.closing(
            connection.createStatement()
        ) as statement:
            result_set = statement.executeQuery(f"select count(*) from {self._table}")
            result_set.next()
            num_partitions = max(
                math.ceil(result_set.getLong(1) / ROWS_PER_READ), self._connections
            )
        bounds = [
            f"{_KEY_PREFIXES * index // num_partitions:06x}"
            for index in range(num_partitions)
        ] + ["g"]
        predicates = [
            f"{_KEY} >= '{lower}' and {_KEY} < '{upper}'"
            for lower, upper in itertools.pairwise(bounds)
        ]
        options = {"fetchsize": str(self._fetch_rows), **self._properties}
        df = self._spark.read.jdbc(
            self._url, self._table, predicates=predicates, properties=options
        )
        return df.select(*(F.col(name).alias(name) for name in _COLUMNS))

    def _merge_statement(self) -> str:
        """Build the MERGE statement. It skips rows within the stored first-to-last version range, such as replays."""

        def precedes(left: str, right: str, prefix: str) -> str:
            batch_col, seq_col = (f"{prefix}_{name}" for name in LOG_ORDER)
            earlier_in_batch = f"{left}.{batch_col} = {right}.{batch_col} and {left}.{seq_col} < {right}.{seq_col}"
            return f"({left}.{batch_col} < {right}.{batch_col} or {earlier_in_batch})"

        def build_update_clause(condition: str, columns: list[str]) -> str:
            return f" when matched and {condition} then update set {', '.join(f'{c} = staged.{c}' for c in columns)}"

        all_cols = [_KEY, *_COLUMNS, *_VERSIONS]
        first_version_cols = ["ingest_ts", *(f"first_{name}" for name in LOG_ORDER)]
        last_version_cols = [
            name
            for name in all_cols
            if name not in (_KEY, upserts.ID, *first_version_cols)
        ]
        is_newer = precedes("held", "staged", "last")
        is_earlier = precedes("staged", "held", "first")
        return (
            f"merge into {self._table} held using {self._staging} staged on held.{_KEY} = staged.{_KEY}"
            + build_update_clause(
                f"{is_newer} and {is_earlier}", last_version_cols + first_version_cols
            )
            + build_update_clause(is_newer, last_version_cols)
            + build_update_clause(is_earlier, first_version_cols)
            + f" when not matched then insert ({', '.join(all_cols)})"
            + f" values ({', '.join(f'staged.{name}' for name in all_cols)})"
        )

    @contextlib.contextmanager
    def _transaction(self) -> Iterator:
        """Open a transaction via Spark's JDBC connection factory, which also finds `--jars`/`--packages` drivers."""
        jvm = self._spark._jvm
        scala_properties = self._spark._jvm.PythonUtils.toScalaMap(self._properties)
        options = jvm.org.apache.spark.sql.execution.datasources.jdbc.JDBCOptions(
            self._url, self._table, scala_properties
        )
        connection_factory = jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            self._url
        ).createConnectionFactory(options)
        with contextlib.closing(connection_factory.apply(-1)) as connection:
            connection.setAutoCommit(False)
            try:
                yield connection
            except BaseException:
                connection.rollback()
                raise
            connection.commit()


def build_embedded_url(spark: SparkSession, folder: str) -> str:
    """Return the JDBC URL of an embedded Derby database in `folder`. It runs in-process, so it requires local mode."""
    if not folders.is_local(spark):
        raise RuntimeError(
            f"executors cannot reach an embedded database; set {URL_SETTING}"
        )
    location = urlparse(folder)
    if location.scheme not in ("", "file"):
        # Derby cannot write to a remote file system.
        return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true"
    folders.make_folder(spark, folder)
    system_properties = spark._jvm.java.lang.System.getProperties()
    system_properties.putIfAbsent(
        "derby.stream.error.file", f"{location.path}/derby.log"
    )
    system_properties.putIfAbsent("derby.storage.pageCacheSize", "10000")
    return f"jdbc:derby:{location.path}/database;create=true"


def _flatten_rows(log: DataFrame) -> DataFrame:
    version_cols = (F.col(field).alias(name) for name, field in _VERSIONS.items())
    flattened_df = upserts.compact_log(log).select(
        upserts.ID, *flatten_column_names(UPDATABLE_COLUMNS), "ingest_ts", *version_cols
    )
    finite_cols = {
        name: finite_or_null(F.col(name))
        for name, sql_type in _COLUMNS.items()
        if sql_type == "double precision"
    }
    return flattened_df.withColumns({_KEY: F.sha2(upserts.ID, 256), **finite_cols})


def _has_table(connection, table: str) -> bool:
    metadata = connection.getMetaData()
    name = table.upper() if metadata.storesUpperCaseIdentifiers() else table.lower()
    with contextlib.closing(
        metadata.getTables(None, connection.getSchema(), name, None)
    ) as result_set:
        while result_set.next():
            if result_set.getString("TABLE_NAME") == name:
                return True
    return False


def _execute(connection, sql: str) -> None:
    with contextlib.closing(connection.createStatement()) as statement:
        statement.execute(sql)
