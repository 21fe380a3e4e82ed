"""Deduplicate, validate and quarantine streaming payments before rule evaluation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardwatch.config import HOUR_MS
from cardwatch.functions.payments import is_non_empty
from cardwatch.operators import messages, registry, timeline
from cardwatch.operators.upserts import ID, keep_latest_by_key, filter_valid_ids
from cardwatch.schemas import ARRIVAL_ORDER
from cardwatch.sources.versioned import VersionedTable
from cardwatch.streaming.memory import IS_NEW, KeyedStateStore
from cardwatch.streaming.queries import Run


def start_deduplication(
    payments: DataFrame, output: str, run: Run, remember_ms: int = HOUR_MS
) -> StreamingQuery:
    """Write payments whose ID was not seen in the last `remember_ms`. Payments without an ID are always kept.

    Every occurrence resets the ID's TTL, even if it is dropped as a duplicate. `dropDuplicatesWithinWatermark`
    does not do this, and which duplicate it keeps depends on the batch boundaries.
    """
    spark = payments.sparkSession
    arrival_ms = F.col("arrival_ts_ms")
    output_table = VersionedTable(spark, output)
    seen_ids_store = KeyedStateStore(
        spark,
        run,
        "ids",
        f"{ID} string, arrival_ts_ms bigint, seq bigint",
        [ID],
        condense=keep_latest_by_key([ID], ARRIVAL_ORDER),
        horizon_ms=remember_ms,
        clock="arrival_ts_ms",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with seen_ids_store.extended(
            filter_valid_ids(batch_df), batch_id
        ) as combined_df:
            lagged_df = timeline.scan(
                combined_df,
                [ID],
                ARRIVAL_ORDER,
                last_seen_ms=timeline.previous(arrival_ms),
            )
            is_duplicate = (
                F.try_subtract(arrival_ms, "last_seen_ms") <= remember_ms
            ).eqNullSafe(True)
            deduplicated_df = lagged_df.filter(F.col(IS_NEW) & ~is_duplicate).select(
                *batch_df.columns
            )
            output_table.append(
                deduplicated_df.union(batch_df.filter(~is_non_empty(ID))), batch_id
            )

    return run.each_batch(payments, ARRIVAL_ORDER, process_batch, [output])


def start_registry_checks(
    payments: DataFrame, cards: DataFrame, output: str, run: Run
) -> StreamingQuery:
    """Write, as plain Parquet and exactly once, each way in which a payment contradicts the card registry."""
    return run.to_parquet(registry.find_registry_mismatches(payments, cards), output)


def start_quarantine(
    raw_df: DataFrame, output: str, run: Run, scored: bool = False
) -> StreamingQuery:
    """Keep, as plain Parquet, the messages that the detector drops or, on a `scored` topic, the writers drop."""
    return run.to_parquet(
        (
            messages.get_rejected_scored(raw_df)
            if scored
            else messages.get_rejected_payments(raw_df)
        ),
        output,
    )
