"""Version history (SCD Type 2) of stored transactions, for point-in-time queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.operators import timeline, upserts
from cardwatch.operators.joins import join_salted, prefilter_by_batch_keys
from cardwatch.operators.slices import Slices
from cardwatch.operators.upserts import ID, keep_latest_by_key
from cardwatch.schemas import LOG_ORDER, UPDATABLE_COLUMNS, STORED_VERSION_SCHEMA
from cardwatch.sources.folders import materialize
from cardwatch.sources.versioned import VersionedTable


class StoreHistory:
    """An append-only history table. `valid_to` is derived from the next version, so rows never need updating."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = VersionedTable(spark, path, STORED_VERSION_SCHEMA)

    def start(self, snapshot_df: DataFrame) -> None:
        """Initialize the history with a store snapshot as version 1. No-op if the history already exists."""
        if not self._table.exists():
            initial_df = snapshot_df.withColumnRenamed(
                "ingest_ts", "valid_from"
            ).withColumn("version", F.lit(1))
            self._table.replace(initial_df.to(self._table.read().schema))

    def extend(self, log: DataFrame) -> None:
        """Append a version for each log row that inserts or changes a transaction.

        Rows at or before the log position of an id's latest version are skipped, so replaying a batch is idempotent.
        """
        log = upserts.filter_valid_ids(log).withColumnRenamed("batch_ts", "valid_from")
        history_df = self._table.read()
        latest_df = materialize(
            keep_latest_by_key([ID], ["version"])(
                prefilter_by_batch_keys(history_df, log, [ID], log.count())
            )
        )
        positions_df = latest_df.filter("seq is not null").select(
            ID, F.struct(*LOG_ORDER).alias("seen")
        )
        new_df = join_salted(log, positions_df, [ID], "left").filter(
            F.isnull("seen") | (F.struct(*LOG_ORDER) > F.col("seen"))
        )
        combined_df = (
            latest_df.fillna(0, list(LOG_ORDER))
            .unionByName(new_df, allowMissingColumns=True)
            .select(*history_df.columns)
        )

        order_by = ["is_new", *LOG_ORDER]
        fields = upserts.comparable_fields()
        flagged_df = materialize(combined_df.withColumn("is_new", F.isnull("version")))
        slices = Slices(flagged_df, [ID], order_by)
        version_number = timeline.running_sum(F.coalesce("version", F.lit(1)))
        lagged_df = timeline.scan(
            flagged_df, [ID], order_by, slices, before=timeline.previous(fields)
        )
        changes_df = materialize(
            lagged_df.filter(~fields.eqNullSafe(F.col("before"))).drop("before")
        )
        versioned_df = timeline.scan(
            changes_df, [ID], order_by, slices, version=version_number
        )
        self._table.append(versioned_df.filter("is_new").select(*history_df.columns))

    def read(self) -> DataFrame:
        """Return all versions with `seq` (null for snapshot rows), `valid_from` and `valid_to` (null if current)."""
        versions_df = self._table.read()
        end_times_df = versions_df.select(
            ID,
            (F.col("version") - 1).alias("version"),
            F.col("valid_from").alias("valid_to"),
        )
        intervals_df = versions_df.join(end_times_df, [ID, "version"], "left")
        return intervals_df.select(
            ID, "version", "seq", "valid_from", "valid_to", *UPDATABLE_COLUMNS
        )

    def as_of(self, time_ms: int) -> DataFrame:
        """Return each id's latest version as of the end of millisecond `time_ms`, with its original ingest time."""
        versions_by_id = (
            self._table.read()
            .filter(F.col("valid_from") < F.timestamp_millis(F.lit(time_ms + 1)))
            .groupBy(ID)
        )
        latest_values = F.max_by(F.struct(*UPDATABLE_COLUMNS), "version").alias("last")
        return versions_by_id.agg(
            latest_values, F.min_by("valid_from", "version").alias("ingest_ts")
        ).select(ID, "last.*", "ingest_ts")
