"""Upsert a log of scored rows into a store keyed by transaction id.

A log contains the scored columns, the ordering columns (`batch_id`, then `seq`) and each row's write time, `batch_ts`.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import RuleConfig
from cardwatch.functions.payments import (
    flatten_column_names,
    ingest_ms,
    is_non_empty,
    matching_condition_names,
)
from cardwatch.operators import rules, timeline
from cardwatch.schemas import LOG_ORDER, UPDATABLE_COLUMNS
from cardwatch.sources.folders import materialize

ID = "transaction_id"


def filter_valid_ids(log: DataFrame) -> DataFrame:
    """Keep rows with a non-empty transaction id. Rows without one are still scored, but cannot be stored."""
    return log.filter(is_non_empty(ID))


def keep_latest_by_key(
    key: Sequence[str], order: Sequence[str]
) -> Callable[[DataFrame], DataFrame]:
    """Return a transform that deduplicates by `key`, keeping the latest row according to `order`."""

    def deduplicate(df: DataFrame) -> DataFrame:
        payload = F.struct(*(name for name in df.columns if name not in key))
        latest = df.groupBy(*key).agg(F.max_by(payload, F.struct(*order)).alias("last"))
        return latest.select(*key, "last.*").select(*df.columns)

    return deduplicate


def compact_log(
    log: DataFrame, last: Sequence[str] = UPDATABLE_COLUMNS, first: Sequence[str] = ()
) -> DataFrame:
    """Return one row per id: `last` columns from its latest row, and `first` columns and write time from its earliest.

    `last_version` and `first_version` are the log positions of those two rows.
    Partial aggregation reduces even a heavily duplicated id before the shuffle.
    """
    log_position = F.struct(*LOG_ORDER)
    ingest_ts = F.col("batch_ts").alias("ingest_ts")
    return (
        filter_valid_ids(log)
        .groupBy(ID)
        .agg(
            F.max_by(
                F.struct(*last, log_position.alias("last_version")), log_position
            ).alias("last"),
            F.min_by(
                F.struct(ingest_ts, *first, log_position.alias("first_version")),
                log_position,
            ).alias("first"),
            F.count("*").alias("deliveries"),
        )
        .select(ID, "last.*", "first.*", "deliveries")
    )


def merge_log(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Return `stored` with the log upserted. The latest version overwrites the updatable columns, even with nulls.

    All other columns of `stored`, including `ingest_ts`, are set on insert and never updated.
    """
    insert_only_columns = [
        name for name in stored.columns if name not in (ID, *UPDATABLE_COLUMNS)
    ]
    compacted_log = compact_log(
        log, first=[name for name in insert_only_columns if name != "ingest_ts"]
    )

    def pack_columns(df: DataFrame, side: str) -> DataFrame:
        return df.select(
            ID,
            F.struct(*UPDATABLE_COLUMNS).alias(side),
            F.struct(*insert_only_columns).alias(f"{side}_fixed"),
        )

    return (
        pack_columns(stored, "old")
        .join(pack_columns(compacted_log, "new"), ID, "full")
        .select(
            ID,
            F.coalesce("new", "old").alias("revisable"),
            F.coalesce("old_fixed", "new_fixed").alias("fixed"),
        )
        .select(ID, "revisable.*", "fixed.*")
    )


def comparable_fields() -> Column:
    """Flatten the updatable columns into a struct, so a null location equals one with two null coordinates."""
    return F.struct(*flatten_column_names(UPDATABLE_COLUMNS))


def compute_row_digests(log: DataFrame) -> DataFrame:
    """Return each row's id, log position and a `digest` of its updatable columns for change detection."""
    fields = flatten_column_names(UPDATABLE_COLUMNS)
    return log.select(
        ID, *LOG_ORDER, F.xxhash64(*fields, *map(F.isnull, fields)).alias("digest")
    )


def count_writes(stored: DataFrame, log: DataFrame, *group_columns: str) -> DataFrame:
    """Count the inserts, updates and no-op writes that result from applying the log's rows in order."""
    fields = comparable_fields().alias("fields")
    initial_versions = stored.select(
        ID,
        F.lit(False).alias("logged"),
        *(F.lit(0).alias(name) for name in LOG_ORDER),
        fields,
    )
    versions = initial_versions.union(
        filter_valid_ids(log).select(ID, F.lit(True), *LOG_ORDER, fields)
    )
    before, after = F.col("before"), F.col("fields")
    return (
        timeline.scan(
            versions, [ID], ["logged", *LOG_ORDER], before=timeline.previous(after)
        )
        .filter("logged")
        .groupBy(*group_columns)
        .agg(
            F.count("*").alias("docs"),
            F.count_if(before.isNull()).alias("inserts"),
            F.count_if(before != after).alias("updates"),
            F.count_if(before == after).alias("unchanged"),
        )
    )


def write_stats(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Compute `count_writes` for each batch of the log, with a running total of inserts and updates."""
    batch_counts = materialize(count_writes(stored, log, "batch_id"))
    total_written = timeline.running_sum(F.col("inserts") + F.col("updates"))
    return timeline.scan(batch_counts, [], ["batch_id"], total_written=total_written)


def reconcile(stored: DataFrame, log: DataFrame) -> DataFrame:
    """Compare the store with the latest logged version of each id, reporting its status and any changed fields."""
    field_names = [
        name.rpartition(".")[2] for name in flatten_column_names(UPDATABLE_COLUMNS)
    ]
    stored_fields = F.col("held")
    logged_fields = F.col("logged")
    is_matched = stored_fields.isNotNull() & logged_fields.isNotNull()
    changed_fields = matching_condition_names(
        {
            name: is_matched & ~stored_fields[name].eqNullSafe(logged_fields[name])
            for name in field_names
        }
    )
    status = (
        F.when(stored_fields.isNull(), "missing")
        .when(logged_fields.isNull(), "store_only")
        .when(F.size("changed_fields") > 0, "stale")
        .otherwise("current")
    )
    return (
        stored.select(ID, comparable_fields().alias("held"))
        .join(
            compact_log(log).select(
                ID, comparable_fields().alias("logged"), "deliveries"
            ),
            ID,
            "full",
        )
        .withColumn("changed_fields", changed_fields)
        .select(
            ID,
            status.alias("status"),
            "changed_fields",
            F.coalesce("deliveries", F.lit(0)).alias("deliveries"),
        )
    )


def rescore(stored: DataFrame, config: RuleConfig = RuleConfig()) -> DataFrame:
    """Rescore stored rows and return those whose `anomaly` flag changed, with `old_anomaly` and the `fired` rules.

    Rules are evaluated on each row's scoring time, falling back to its write time.
    """
    keyed_df = rules.with_key_and_clock(
        stored, F.coalesce("proc_ts_ms", ingest_ms())
    ).withColumnRenamed("detected_types", "_kept")
    return (
        rules.detect(keyed_df, config, order=["clock_ms", ID])
        .withColumns({"old_anomaly": F.col("anomaly"), "anomaly": rules.any_fired()})
        .filter(~F.col("anomaly").eqNullSafe(F.col("old_anomaly")))
        .withColumnsRenamed({"detected_types": "fired", "_kept": "detected_types"})
        .select(*stored.columns, "old_anomaly", "fired")
    )
