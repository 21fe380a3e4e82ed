"""Inject labelled synthetic anomalies into real traffic, so that the rules can be tested where labels are scarce.

Each injected payment follows a real parent payment and shares its `seq`. `added_no` numbers a parent's follow-ups
from 1, and `reassign_seq` gives each row a unique `seq`. Every operator is a narrow transformation with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.config import FREQUENT, HIGH_VALUE, LOCATION_CHANGE, InjectionConfig
from cardwatch.functions import geo
from cardwatch.functions.draws import RandomSampler
from cardwatch.functions.numbers import finite_or_null, is_finite
from cardwatch.functions.times import saturating_add
from cardwatch.schemas import ARRIVAL_ORDER

# Parameters of the injected patterns; each pair is an inclusive range.
JITTER_SIGMA_DEG = 0.10
JUMP_DEG = (10.0, 25.0)
BURST_FOLLOW_UP_COUNT = (4, 7)
FOLLOW_UP_DELAY_MS = (20, 80)
ORDINARY_AMOUNT = (1.0, 1000.0)
HIGH_AMOUNT_IN_LIMITS = (1.0, 1.5)

JUMP, BURST, NO_PATTERN = "jump", "burst", "none"


def _create_random_draws(seed: int) -> RandomSampler:
    # Follow-ups arrive after their parent, so the arrival order columns uniquely identify them too.
    return RandomSampler(seed, ARRIVAL_ORDER)


def _is_unlabelled() -> Column:
    return F.col("anomaly").isNull()


def normalize_coordinates(payments: DataFrame) -> DataFrame:
    """Normalize coordinates to their valid range and null non-finite values. `changed` flags adjusted locations."""
    latitude, longitude = (
        finite_or_null(F.col("location")[name]) for name in ("latitude", "longitude")
    )
    normalized = geo.normalized(latitude, longitude)
    is_changed = (normalized["latitude"] != latitude) | (
        normalized["longitude"] != longitude
    )
    return payments.withColumns(
        {"location": normalized, "changed": F.coalesce(is_changed, F.lit(False))}
    )


def jitter_coordinates(
    payments: DataFrame, seed: int = 42, sigma_deg: float = JITTER_SIGMA_DEG
) -> DataFrame:
    """Add Gaussian `lat_noise` and `lon_noise` to each location. Rows that are not `located` get nulls."""
    sampler = _create_random_draws(seed)
    has_location = geo.has_finite_coordinates(F.col("location"))
    noise = {
        name: F.when(has_location, sampler.normal(name, sigma_deg))
        for name in ("lat_noise", "lon_noise")
    }
    jittered = geo.moved(F.col("location"), F.col("lat_noise"), F.col("lon_noise"))
    return payments.withColumns({"located": has_location, **noise}).withColumn(
        "location", jittered
    )


def inject_high_value(
    payments: DataFrame, config: InjectionConfig = InjectionConfig()
) -> DataFrame:
    """Set a sample of unlabelled amounts to at least their spending limit and label them. `raised` flags those rows."""
    sampler = _create_random_draws(config.seed)
    limit = F.col("spending_limit")
    is_raised = F.col("raised")
    is_sampled = (
        _is_unlabelled()
        & is_finite(limit)
        & (limit > 0)
        & (sampler.unit("raise") < config.high_value_rate)
    )
    high_amount = F.round(
        limit * sampler.uniform("high amount", *HIGH_AMOUNT_IN_LIMITS), 2
    )
    return payments.withColumn("raised", is_sampled).withColumns(
        {
            "transaction_value": F.when(is_raised, high_amount).otherwise(
                F.col("transaction_value")
            ),
            "anomaly": F.when(is_raised, HIGH_VALUE).otherwise(F.col("anomaly")),
        }
    )


def inject_location_jump(
    payments: DataFrame, config: InjectionConfig = InjectionConfig()
) -> DataFrame:
    """Sample payments with finite coordinates and add a labelled follow-up at a distant location after each."""
    sampler = _create_random_draws(config.seed)
    is_sampled = geo.has_finite_coordinates(F.col("location")) & (
        sampler.unit("pattern") < config.jump_rate
    )
    return _expand_with_injected_rows(payments, F.when(is_sampled, JUMP), sampler)


def inject_burst(
    payments: DataFrame, config: InjectionConfig = InjectionConfig()
) -> DataFrame:
    """Sample unlabelled payments, label each as the start of a burst and add rapid follow-ups nearby."""
    sampler = _create_random_draws(config.seed)
    is_sampled = _is_unlabelled() & (sampler.unit("pattern") > 1 - config.burst_rate)
    return _expand_with_injected_rows(payments, F.when(is_sampled, BURST), sampler)


def inject_anomalies(
    payments: DataFrame, config: InjectionConfig = InjectionConfig()
) -> DataFrame:
    """Inject jumps and bursts on unlabelled payments with a location, then high values on rows still unlabelled."""
    sampler = _create_random_draws(config.seed)
    random_value = sampler.unit("pattern")
    pattern = F.when(random_value < config.jump_rate, JUMP).when(
        random_value > 1 - config.burst_rate, BURST
    )
    is_eligible = _is_unlabelled() & geo.has_finite_coordinates(F.col("location"))
    return inject_high_value(
        _expand_with_injected_rows(payments, F.when(is_eligible, pattern), sampler),
        config,
    )


def reassign_seq(injected: DataFrame) -> DataFrame:
    """Assign each row a unique `seq`, as all other jobs expect, preserving order. `parent_seq` keeps the original."""
    stride = 1 + BURST_FOLLOW_UP_COUNT[1]
    return injected.withColumns(
        {"seq": stride * F.col("seq") + F.col("added_no"), "parent_seq": F.col("seq")}
    )


def _expand_with_injected_rows(
    payments: DataFrame, pattern: Column, sampler: RandomSampler
) -> DataFrame:
    """Explode each payment into the original row plus any follow-up rows required by its `pattern`."""
    is_jump = F.col("pattern") == JUMP
    is_burst = F.col("pattern") == BURST
    added_no = F.col("added_no")
    num_added = (
        F.when(is_jump, 1)
        .when(is_burst, sampler.integer("followers", *BURST_FOLLOW_UP_COUNT))
        .otherwise(0)
    )

    def add_delay(acc: Column, index: Column) -> Column:
        return acc + RandomSampler(sampler.seed, [*sampler.identity, index]).integer(
            "delay", *FOLLOW_UP_DELAY_MS
        )

    delay = F.when(added_no == 0, 0).otherwise(
        F.aggregate(F.sequence(F.lit(1), added_no), F.lit(0), add_delay)
    )
    expanded = (
        payments.withColumn("pattern", F.coalesce(pattern, F.lit(NO_PATTERN)))
        .withColumn("added_no", F.explode(F.sequence(F.lit(0), num_added)))
        .withColumn("_delay", delay)
        .withColumns(
            {
                name: saturating_add(F.col(name), F.col("_delay"))
                for name in ("arrival_ts_ms", "producer_ts_ms")
            }
        )
        .drop("_delay")
    )

    def sample_offset(axis: str) -> Column:
        jump_offset = sampler.sign(f"{axis} way") * sampler.uniform(
            f"{axis} leap", *JUMP_DEG
        )
        return F.when(is_jump, jump_offset).otherwise(
            sampler.normal(f"{axis} blur", JITTER_SIGMA_DEG)
        )

    follow_up = {
        "transaction_id": F.concat(
            "transaction_id", F.lit("#"), added_no.cast("string")
        ),
        "location": geo.moved(F.col("location"), F.col("_north"), F.col("_east")),
        "transaction_value": F.round(sampler.uniform("amount", *ORDINARY_AMOUNT), 2),
        "anomaly": F.when(is_jump, LOCATION_CHANGE),
    }
    parent = {name: F.col(name) for name in follow_up}
    parent["anomaly"] = F.when(is_burst, FREQUENT).otherwise(F.col("anomaly"))
    return (
        expanded.withColumns(
            {
                axis: F.when(added_no > 0, sample_offset(axis))
                for axis in ("_north", "_east")
            }
        )
        .withColumns(
            {
                name: F.when(added_no > 0, follow_up[name]).otherwise(parent[name])
                for name in follow_up
            }
        )
        .drop("_north", "_east")
    )
