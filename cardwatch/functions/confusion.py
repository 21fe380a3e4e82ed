"""Confusion matrix counts and the metrics derived from them."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardwatch.functions.numbers import safe_divide

OUTCOMES = ("tp", "fp", "tn", "fn")
SCORES = ("precision", "recall", "f1")
ERROR_RATES = ("fpr", "fnr")
RATIOS = SCORES + ERROR_RATES


def is_labelled() -> Column:
    """Return whether a scored row has a ground-truth label, even an empty or unknown one."""
    return F.col("ground_truth_anomaly").isNotNull()


def is_flagged() -> Column:
    """Return whether a scored row is flagged as an anomaly. A null verdict counts as not flagged."""
    return F.col("anomaly").eqNullSafe(True)


def outcome(actual: Column, predicted: Column) -> Column:
    """Classify a prediction as 'tp', 'fp', 'tn' or 'fn'."""
    return (
        F.when(predicted, F.when(actual, "tp").otherwise("fp"))
        .when(actual, "fn")
        .otherwise("tn")
    )


def recorded_outcome() -> Column:
    return outcome(is_labelled(), is_flagged())


def outcome_counts(outcomes: Column, weight: Column | int = 1) -> list[Column]:
    """Return the `tp`, `fp`, `tn` and `fn` aggregates, each 0 when no rows match."""
    return [
        F.coalesce(F.sum(F.when(outcomes == name, weight)), F.lit(0)).alias(name)
        for name in OUTCOMES
    ]


def ratios(
    names: Iterable[str] = RATIOS, within: str | None = None
) -> dict[str, Column]:
    """Compute the named metrics from the four counts, read from top-level columns or the struct `within`."""
    tp, fp, tn, fn = (
        F.col(f"{within}.{name}" if within else name) for name in OUTCOMES
    )
    fractions = {
        "precision": (tp, tp + fp),
        "recall": (tp, tp + fn),
        "f1": (2 * tp, 2 * tp + fp + fn),
        "fpr": (fp, fp + tn),
        "fnr": (fn, tp + fn),
    }
    return {name: safe_divide(*fractions[name]) for name in names}
