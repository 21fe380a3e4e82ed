"""Jobs that load, cluster and audit the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.functions.payments import flatten_location
from cardwatch.operators import timeline, upserts
from cardwatch.plans import inputs
from cardwatch.sources.folders import new_work_path
from cardwatch.sources.history import StoreHistory
from cardwatch.sources.store import TransactionStore


def require_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the scored log to rows with a transaction id, which the store requires."""
    return flatten_location(
        upserts.filter_valid_ids(inputs.scored_log(spark, data_dir))
    )


def scan_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all stored transactions, reading only the columns needed for evaluation."""
    return inputs.stored_transactions(spark, data_dir).drop(
        "producer_ts_ms", "proc_ts_ms", "location", "ingest_ts"
    )


def upsert_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the full scored log into the store, keeping each id's latest version and original ingest time."""
    store = TransactionStore(spark, new_work_path(spark, "store"))
    store.load(
        upserts.merge_log(
            inputs.stored_transactions(spark, data_dir),
            inputs.scored_log(spark, data_dir),
        )
    )
    return flatten_location(store.read())


def upsert_keep_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the scored log into an empty store, keeping the rule details from each transaction's first insert."""
    store = TransactionStore(
        spark, new_work_path(spark, "store"), keep_rule_details=True
    )
    store.upsert(inputs.scored_log(spark, data_dir))
    return flatten_location(store.read())


def write_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserted, updated and unchanged rows per write batch, with a running total of rows written."""
    return upserts.write_stats(
        inputs.stored_transactions(spark, data_dir), inputs.scored_log(spark, data_dir)
    )


def cluster_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the store by day and card, and read it back with rows numbered within each day and card."""
    store = TransactionStore(spark, new_work_path(spark, "store"))
    store.load(inputs.stored_transactions(spark, data_dir), clustered=True)
    stored = store.read_by_day().withColumn("ingest_us", F.unix_micros("ingest_ts"))
    order_by = ["ingest_us", upserts.ID]
    numbered = timeline.scan(
        stored, ["day", "card_id"], order_by, history_position=timeline.row_number()
    )
    return numbered.select(
        upserts.ID,
        "day",
        "card_id",
        "history_position",
        "producer_ts_ms",
        "ingest_ts",
        "transaction_value",
        "anomaly",
    )


def reconcile_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the store with the scored log, reporting missing, stale and current ids and any differing fields."""
    return upserts.reconcile(
        inputs.stored_transactions(spark, data_dir), inputs.scored_log(spark, data_dir)
    )


def rescore_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore a working copy of the store with the current rules and return the rows whose verdict changed."""
    store = TransactionStore(spark, new_work_path(spark, "store"))
    store.load(inputs.stored_transactions(spark, data_dir))
    changed = store.rescore().withColumnsRenamed(
        {"anomaly": "new_anomaly", "fired": "detected_types"}
    )
    return changed.select(
        upserts.ID, "card_id", "old_anomaly", "new_anomaly", "detected_types"
    )


def store_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history: every version of every stored transaction, with its validity period."""
    history = StoreHistory(spark, new_work_path(spark, "history"))
    history.start(inputs.stored_transactions(spark, data_dir))
    history.extend(inputs.scored_log(spark, data_dir))
    return flatten_location(history.read())
