"""Compute the monitoring dashboard's panel data from scraped metric samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardwatch.config import MINUTE_MS, SECOND_MS
from cardwatch.functions.times import floor_to
from cardwatch.operators import series, timeline
from cardwatch.sources.folders import materialize

# Store names, the database and collection for scored transactions, and exporter metric names.
DOCUMENT_STORE = "mongodb"
SQL_STORE = "postgres"
DATABASE = "fraud_detection"
COLLECTION = "processed_transactions"
DOCUMENT_WRITES = "mongodb_collstats_latencyStats_writes_ops"
DOCUMENT_WRITE_MICROS = "mongodb_collstats_latencyStats_writes_latency"
SQL_COMMITS = "pg_stat_database_xact_commit"
SQL_STATEMENT_SECONDS = "pg_stat_statements_mean_time_seconds"
CPU_SECONDS = "process_cpu_seconds_total"
MEMORY_BYTES = "process_resident_memory_bytes"
TOPIC_OFFSET = "kafka_topic_partition_current_offset"
CONSUMER_OFFSET = "kafka_consumergroup_current_offset"

WRITE_COUNTERS = (DOCUMENT_WRITES, SQL_COMMITS)
RED_OPS_PER_SEC = 80

# Relative differences between rates below this tolerance are treated as floating-point error.
_RELATIVE_TOLERANCE = 1e-12


def select_write_counters(samples: DataFrame, **traits: Column) -> DataFrame:
    """Select the data points of each `store`'s write counter."""
    is_document_write = series.matches_series(
        DOCUMENT_WRITES, job=DOCUMENT_STORE, database=DATABASE, collection=COLLECTION
    )
    is_sql_commit = series.matches_series(SQL_COMMITS, job=SQL_STORE, datname=DATABASE)
    store = F.when(F.col("metric") == DOCUMENT_WRITES, DOCUMENT_STORE).otherwise(
        SQL_STORE
    )
    # The metric name filter is redundant, but unlike the OR condition it can be pushed down to the scan.
    predicate = series.matches_series(*WRITE_COUNTERS) & (
        is_document_write | is_sql_commit
    )
    return series.points(samples, predicate, store=store, **traits)


def compute_throughput(counters: DataFrame, *traits: str) -> DataFrame:
    rates = series.counter_rates(counters)
    return rates.select(
        "store", "series", *traits, "step_ms", F.col("rate").alias("ops_per_sec")
    )


def throughput_panel(samples: DataFrame, **traits: Column) -> DataFrame:
    """Return document store writes per second and SQL store commits per second at each step."""
    return compute_throughput(select_write_counters(samples, **traits), *traits)


def is_above_red_threshold() -> Column:
    return F.round("ops_per_sec", 6) >= RED_OPS_PER_SEC


def document_write_latency(samples: DataFrame, **traits: Column) -> DataFrame:
    """Return the document store's mean write latency over the minute ending at each step, or null when idle."""
    predicate = series.matches_series(
        DOCUMENT_WRITES, DOCUMENT_WRITE_MICROS, database=DATABASE, collection=COLLECTION
    )

    def get_rate(metric: str) -> Column:
        return F.max(F.when(F.col("metric") == metric, F.col("rate")))

    latency = (
        F.try_divide(get_rate(DOCUMENT_WRITE_MICROS), get_rate(DOCUMENT_WRITES)) / 1000
    )
    return (
        series.counter_rates(series.points(samples, predicate, **traits))
        .groupBy("series", *traits, "step_ms")
        .agg(latency.alias("latency_ms"), F.count("*").alias("rates"))
        .filter(F.col("rates") == 2)
        .drop("rates")
    )


def sql_statement_latency(samples: DataFrame, **traits: Column) -> DataFrame:
    """Return the SQL store's latest mean statement latency at each step."""
    gauges = series.points(
        samples,
        series.matches_series(SQL_STATEMENT_SECONDS, datname=DATABASE),
        **traits,
    )
    latency = (F.col("value") * SECOND_MS).alias("latency_ms")
    return series.gauge_values(gauges).select("series", *traits, "step_ms", latency)


def latency_panel(samples: DataFrame, **traits: Column) -> DataFrame:
    """Return the write latency of both stores at each step, in milliseconds."""
    document_latency = document_write_latency(samples, **traits).select(
        F.lit(DOCUMENT_STORE).alias("store"), "*"
    )
    return document_latency.union(
        sql_statement_latency(samples, **traits).select(F.lit(SQL_STORE), "*")
    )


def _union_panel_metrics(samples: DataFrame, **traits: Column) -> DataFrame:
    """Union the non-null throughput and latency values in long format, labelled by `measure`."""
    throughput, latency = (
        panel(samples, **traits)
        .withColumn("measure", F.lit(measure))
        .withColumnRenamed(measure, "value")
        for panel, measure in (
            (throughput_panel, "ops_per_sec"),
            (latency_panel, "latency_ms"),
        )
    )
    return throughput.unionByName(latency).filter(F.col("value").isNotNull())


def compare_stores(samples: DataFrame) -> DataFrame:
    """Aggregate each store's throughput and latency per minute, with the other store's mean for comparison."""
    store_window = Window.partitionBy("minute_ms", "measure").orderBy("store")
    return (
        _union_panel_metrics(samples)
        .groupBy(
            floor_to(F.col("step_ms"), MINUTE_MS).alias("minute_ms"), "measure", "store"
        )
        .agg(
            F.count_distinct("series").alias("series_count"),
            F.count("*").alias("points"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("max_value"),
        )
        .withColumn(
            "other_mean",
            F.coalesce(
                F.lag("mean_value").over(store_window),
                F.lead("mean_value").over(store_window),
            ),
        )
    )


def latency_load_fit(samples: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of latency on throughput for each store.

    The observations are all (throughput, latency) pairs with the same instance and step. No cross join is
    needed: each group's contribution to the fit follows from the count, mean and variance of its two measures.
    """

    def summarize_measure(measure: str) -> Column:
        value = F.when(F.col("measure") == measure, F.col("value"))
        agg_funcs = {
            "n": F.count,
            "mean": F.avg,
            "variance": F.var_pop,
            "low": F.min,
            "high": F.max,
        }
        return F.struct(
            *(agg_func(value).alias(name) for name, agg_func in agg_funcs.items())
        )

    def weighted_mean(value: Column) -> Column:
        return F.sum(F.col("pairs") * value) / F.sum("pairs")

    def has_variance(axis: str) -> Column:
        min_value = F.min(f"{axis}.low")
        max_value = F.max(f"{axis}.high")
        return max_value - min_value > _RELATIVE_TOLERANCE * F.abs(max_value)

    instance = series.label("instance")
    group_stats = materialize(
        _union_panel_metrics(samples.filter(instance.isNotNull()), instance=instance)
        .groupBy("store", "instance", "step_ms")
        .agg(
            summarize_measure("ops_per_sec").alias("x"),
            summarize_measure("latency_ms").alias("y"),
        )
        .withColumn("pairs", F.col("x.n") * F.col("y.n"))
        .filter(F.col("pairs") > 0)
    )
    store_means = group_stats.groupBy("store").agg(
        *(weighted_mean(F.col(f"{axis}.mean")).alias(f"{axis}0") for axis in "xy")
    )
    dx = F.col("x.mean") - F.col("x0")
    dy = F.col("y.mean") - F.col("y0")
    covariance = weighted_mean(dx * dy)
    slope = F.when(
        has_variance("x"),
        F.try_divide(covariance, weighted_mean(F.col("x.variance") + dx * dx)),
    )
    r2 = F.when(
        has_variance("y"),
        F.try_divide(slope * covariance, weighted_mean(F.col("y.variance") + dy * dy)),
    )
    return (
        group_stats.join(
            F.broadcast(store_means), "store"
        )  # Safe to broadcast: there are only two stores.
        .groupBy("store", "x0", "y0")
        .agg(F.sum("pairs").alias("points"), slope.alias("slope"), r2.alias("r2"))
        .select(
            "store",
            "points",
            "slope",
            (F.col("y0") - F.col("slope") * F.col("x0")).alias("intercept_ms"),
            "r2",
        )
    )


def resource_usage(samples: DataFrame) -> DataFrame:
    """Return the mean and peak memory and CPU usage of each monitored job per minute."""
    job = F.coalesce(series.label("job"), F.lit(""))
    memory = series.points(samples, series.matches_series(MEMORY_BYTES), job=job)
    cpu = series.counter_rates(
        series.points(samples, series.matches_series(CPU_SECONDS), job=job)
    )
    return (
        memory.select("job", F.lit("memory_bytes").alias("resource"), "ts_ms", "value")
        .union(cpu.select("job", F.lit("cpu_cores"), "step_ms", "rate"))
        .groupBy(
            "job", "resource", floor_to(F.col("ts_ms"), MINUTE_MS).alias("minute_ms")
        )
        .agg(
            F.count("*").alias("points"),
            F.avg("value").alias("mean_value"),
            F.max("value").alias("peak_value"),
        )
    )


def consumer_lag(samples: DataFrame) -> DataFrame:
    """Compute the lag of each scraped consumer offset behind its partition's latest known end offset."""
    offsets = series.points(
        samples,
        series.matches_series(TOPIC_OFFSET, CONSUMER_OFFSET),
        is_consumer=F.col("metric") == CONSUMER_OFFSET,
        consumer_group=series.label("consumergroup"),
        topic=series.label("topic"),
        followed=series.series_name(
            F.map_filter(
                "labels",
                lambda name, _: (name != "consumergroup")
                | (F.col("metric") == TOPIC_OFFSET),
            )
        ),
    )
    last_topic_sample = timeline.previous(
        F.when(~F.col("is_consumer"), F.struct("ts_ms", "value"))
    )
    end_offset = F.when(
        F.col("ts_ms") - F.col("last_head.ts_ms") < series.LOOKBACK_MS,
        F.col("last_head.value"),
    )
    return (
        timeline.scan(
            materialize(offsets),
            ["followed"],
            ["ts_ms", "is_consumer", "series"],
            last_head=last_topic_sample,
        )
        .filter("is_consumer")
        .select(
            "series",
            "ts_ms",
            "consumer_group",
            "topic",
            F.col("value").alias("committed"),
            end_offset.alias("head"),
        )
        .withColumn("lag_messages", F.col("head") - F.col("committed"))
    )


def scrape_outages(samples: DataFrame, max_gap_ms: int = 15 * SECOND_MS) -> DataFrame:
    """Find the intervals between a target's successful scrapes in which it was down or was not scraped."""
    is_up, scrape_ms = F.col("good"), F.col("ts_ms")
    scrapes = materialize(
        samples.filter(series.matches_series("up"))
        .groupBy(series.series_name(F.col("labels")).alias("series"), scrape_ms)
        .agg(F.bool_or(F.col("value") == 1).alias("good"))
    )
    scrape_history = timeline.scan(
        scrapes,
        ["series"],
        ["ts_ms"],
        was_good=timeline.previous(is_up),
        last_good_ms=timeline.previous(F.when(is_up, scrape_ms)),
    )
    return (
        scrape_history.filter(
            ~is_up
            | ~F.col("was_good")
            | (scrape_ms - F.col("last_good_ms") > max_gap_ms)
        )
        .groupBy("series", "last_good_ms")
        .agg(
            F.min(scrape_ms).alias("first_ms"),
            F.max(F.when(is_up, scrape_ms)).alias("end_ms"),
            F.count_if(~is_up).alias("failed_scrapes"),
        )
        .withColumn("start_ms", F.coalesce("last_good_ms", "first_ms"))
        .withColumn("duration_ms", F.col("end_ms") - F.col("start_ms"))
        .select("series", "start_ms", "end_ms", "duration_ms", "failed_scrapes")
    )
