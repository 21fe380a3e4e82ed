"""Constants, defaults and configuration shared by all jobs."""

from __future__ import annotations

from dataclasses import dataclass

# Rule names, in the order in which verdicts list them. Ground-truth labels use the same names.
HIGH_VALUE = "high_value"
FREQUENT = "frequent_transaction"
LOCATION_CHANGE = "location_change"
RULES = (HIGH_VALUE, FREQUENT, LOCATION_CHANGE)

# Defaults for a missing card ID, amount or spending limit.
UNKNOWN_CARD = "UNKNOWN"
DEFAULT_VALUE = 0.0
DEFAULT_LIMIT = 1e12

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


@dataclass(frozen=True)
class RuleConfig:
    """Detector settings. A window, threshold or distance of zero or less disables its rule.

    `freq_min_total`, when set, is the minimum total amount of the payments in a burst. The cooldowns never
    change a verdict; they apply only in the jobs that suppress repeated alerts.
    """

    freq_window_sec: int = 60
    freq_threshold: int = 6
    loc_window_min: int = 15
    loc_distance_km: float = 1500.0
    freq_min_total: float | None = None
    freq_cooldown_sec: int = 90
    loc_cooldown_sec: int = 120

    @property
    def freq_window_ms(self) -> int:
        return max(self.freq_window_sec, 0) * SECOND_MS

    @property
    def loc_window_ms(self) -> int:
        return max(self.loc_window_min, 0) * MINUTE_MS

    @property
    def horizon_ms(self) -> int:
        """The maximum lookback; older payments cannot affect a verdict."""
        return max(self.freq_window_ms, self.loc_window_ms)

    @property
    def frequency_on(self) -> bool:
        return self.freq_window_sec > 0 and self.freq_threshold > 0

    @property
    def location_on(self) -> bool:
        return self.loc_window_min > 0 and self.loc_distance_km > 0


STRICT_RULES = RuleConfig(freq_min_total=300.0)


@dataclass(frozen=True)
class InjectionConfig:
    """The random seed, and the probability of injecting each anomaly pattern into an eligible payment."""

    seed: int = 42
    high_value_rate: float = 0.05
    jump_rate: float = 1 / 60
    burst_rate: float = 1 / 60

    def __post_init__(self) -> None:
        rates = (
            self.high_value_rate,
            self.jump_rate,
            self.burst_rate,
            self.jump_rate + self.burst_rate,
        )
        if not all(0 <= rate <= 1 for rate in rates):
            raise ValueError(
                "each rate, and the jump and burst rates together, must lie between 0 and 1"
            )
