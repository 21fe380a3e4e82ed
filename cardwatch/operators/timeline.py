"""Window functions that stay parallel under key skew.

A standard window sends all rows of a key to one task. Here hot keys are split into slices. Each slice is
windowed independently, then combined with its carry: a one-row aggregate of the preceding slices. The results
match the standard window, and the rows are still shuffled only once. For example, a running sum:

    values            3  1 | 4  1 | 5  9
    within the slice  3  4 | 4  5 | 5 14
    carry                  |   4  |   9
    result            3  4 | 8  9 | 14 23
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardwatch.functions.times import saturating_add
from cardwatch.operators.slices import Slices

# Shuffle key column: one value per slice of a hot key, and one for each other key.
_LANE = "_lane"
_MAX_BROADCAST_VALUES = 2_000_000


@dataclass(frozen=True)
class Fold:
    """An aggregate of `value` over a key's preceding rows (following rows if `backward`), ignoring nulls.

    `aggregate` runs over a window frame, and `summarize(value, place)` reduces an unordered slice with `place` as
    the sort key. `combine(near, far)` merges the slice-local result (`near`) with the carry from other slices
    (`far`). `on_leave` is the value a row contributes when it exits a sliding window.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    summarize: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]
    inclusive: bool = False
    backward: bool = False
    on_leave: Column | None = None

    def reversed(self) -> Fold:
        """Return the same sum or maximum over following rows."""
        return replace(self, backward=True)


@dataclass(frozen=True)
class Lag:
    """The `value` from `offset` rows earlier within a key; null if there is no such row.

    A scan with lags aggregates only the last rows of each slice, so all its folds must be `previous` measures.
    """

    value: Column
    offset: int


@dataclass(frozen=True)
class KeyStats:
    """Statistics from an earlier scan of the same rows: the `total` row count and a per-row hot-key flag, `is_hot`."""

    total: int
    is_hot: Column


def _last(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def _last_by(value: Column, place: Column) -> Column:
    return F.max_by(value, F.when(value.isNotNull(), place))


def _first_by(value: Column, place: Column) -> Column:
    return F.min_by(value, F.when(value.isNotNull(), place))


def _null_safe_add(near: Column, far: Column) -> Column:
    return F.coalesce(near + far, near, far)


def previous(value: Column) -> Fold:
    """Return a measure for the last non-null value before the current row."""
    return Fold(value, _last, _last_by, F.coalesce)


def upcoming(value: Column, inclusive: bool = False) -> Fold:
    """Return a measure for the next non-null value, starting at the current row if `inclusive`."""
    return Fold(value, _last, _first_by, F.coalesce, inclusive, backward=True)


def running_sum(value: Column, inclusive: bool = True) -> Fold:
    return Fold(value, F.sum, lambda v, _: F.sum(v), _null_safe_add, inclusive)


def running_max(value: Column, inclusive: bool = True) -> Fold:
    return Fold(value, F.max, lambda v, _: F.max(v), F.greatest, inclusive)


def row_number() -> Fold:
    return running_sum(F.lit(1))


def window_sum(value: Column, on_leave: Column | None = None) -> Fold:
    """Return a `scan_sliding_window` sum that adds `value` on entry and subtracts `on_leave` (or `value`) on exit."""
    return replace(
        running_sum(value), on_leave=-(value if on_leave is None else on_leave)
    )


def window_count() -> Fold:
    """Return a `scan_sliding_window` measure for the number of rows in the window."""
    return window_sum(F.lit(1))


def window_first(value: Column) -> Fold:
    """Return a `scan_sliding_window` measure for the value of the window's oldest row, which is the next to exit."""
    return replace(upcoming(F.lit(None)), on_leave=value)


def remaining_max(value: Column) -> Fold:
    """Return a `scan_sliding_window` measure for the maximum value over rows in or after the window."""
    return replace(running_max(F.lit(None)).reversed(), on_leave=value)


def scan(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    slices: Slices | None = None,
    /,
    **measures: Fold | Lag,
) -> DataFrame:
    """Add a column for each measure, computed over rows partitioned by `key` and sorted by `order`.

    The order columns must be non-null numbers, booleans or strings, and unique within a key. Null keys form their
    own group, and an empty `key` treats the whole table as one group. Passing precomputed `slices` for this key and
    order avoids counting and sampling the input.
    """
    values = {name: measure.value for name, measure in measures.items()}
    folds = {
        name: measure for name, measure in measures.items() if isinstance(measure, Fold)
    }
    lags = {
        name: measure
        for name, measure in measures.items()
        if isinstance(measure, Lag) and measure.offset
    }
    if lags and any(fold.summarize is not _last_by for fold in folds.values()):
        raise ValueError("lags can share a scan only with `previous` measures")

    slices = Slices(rows, key, order) if slices is None else slices
    sliced = slices.label(rows, _LANE)
    slice_window = Window.partitionBy(_LANE, *key)
    local_exprs = {
        name: _aggregate_over_window(fold, name, slice_window, order, fold.inclusive)
        for name, fold in folds.items()
    }
    local_exprs |= {
        name: F.lag(name, lag.offset).over(slice_window.orderBy(*order))
        for name, lag in lags.items()
    }
    local_exprs["_place"] = F.row_number().over(slice_window.orderBy(*order))
    result = sliced.repartition(_LANE).withColumns(values).withColumns(local_exprs)

    if slices and (folds or lags):
        max_offset = max((lag.offset for lag in lags.values()), default=0)
        carries = _compute_slice_carries(
            sliced.filter(slices.is_hot).withColumns(values),
            key,
            order,
            folds,
            list(lags),
            max_offset,
        )
        # There is one carry per slice, so the broadcast size is known in advance.
        if len(slices) * (len(folds) + len(lags) * max_offset) <= _MAX_BROADCAST_VALUES:
            carries = F.broadcast(carries)
        join_condition = [
            F.col(name).eqNullSafe(F.col("_slice")[name]) for name in (_LANE, *key)
        ]
        combined_exprs = {
            name: fold.combine(F.col(name), F.col("_carry")[name])
            for name, fold in folds.items()
        }
        combined_exprs |= {
            name: _lag_across_slices(name, lag) for name, lag in lags.items()
        }
        result = result.join(carries, join_condition, "left").withColumns(
            combined_exprs
        )
    return result.drop(_LANE, "_place", "_slice", "_carry")


def scan_sliding_window(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    window_duration: int,
    key_stats: KeyStats | None = None,
    /,
    **measures: Fold,
) -> DataFrame:
    """Like `scan`, but also supports sliding-window measures. The first order column is the timestamp.

    A row's window contains that row and the key's preceding rows that are at most `window_duration` older. Spark's
    sliding frames recompute every window, which is quadratic on a hot key. Here each row instead emits one entry
    event and one exit event, and the window result is a running aggregate over those events.
    Passing `key_stats` skips the row count and restricts sampling and slice summaries to hot keys.
    """
    time_column, *tiebreakers = order
    is_exit = F.col("_leaving")
    payload_columns = [
        name for name in rows.columns if name not in (*key, *tiebreakers)
    ]
    events = _explode_window_events(rows).select(
        *key,
        *tiebreakers,
        is_exit,
        *([key_stats.is_hot.alias("_is_hot")] if key_stats else []),
        F.when(is_exit, saturating_add(F.col(time_column), window_duration))
        .otherwise(F.col(time_column))
        .alias("_time"),
        *(F.when(~is_exit, F.col(name)).alias(name) for name in payload_columns),
        *(
            F.when(is_exit, fold.on_leave).otherwise(fold.value).alias(name)
            for name, fold in measures.items()
        ),
    )
    event_measures = {
        name: replace(fold, value=F.col(name)) for name, fold in measures.items()
    }
    event_order = ["_time", "_leaving", *tiebreakers]
    slices = (
        Slices.among(events, F.col("_is_hot"), key, event_order, 2 * key_stats.total)
        if key_stats
        else None
    )
    aggregated_events = scan(events, key, event_order, slices, **event_measures)
    return aggregated_events.filter(~is_exit).select(*rows.columns, *measures)


def slices_for_sliding_window(
    rows: DataFrame, key: Sequence[str], order: Sequence[str], total: int
) -> Slices:
    """Build slices for a scan that feeds `scan_sliding_window`. Both count each row twice, so the same keys are hot."""
    return Slices(_explode_window_events(rows), key, order, 2 * total)


def _explode_window_events(rows: DataFrame) -> DataFrame:
    return rows.withColumn("_leaving", F.explode(F.lit([False, True])))


def _aggregate_over_window(
    fold: Fold, name: str, window: WindowSpec, order: Sequence[str], inclusive: bool
) -> Column:
    ordered_window = window.orderBy(
        *(F.desc(column) if fold.backward else F.asc(column) for column in order)
    )
    return fold.aggregate(F.col(name)).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    )


def _compute_slice_carries(
    hot_rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    folds: Mapping[str, Fold],
    lag_columns: Sequence[str],
    max_offset: int,
) -> DataFrame:
    """Compute each slice's `_carry`: folds over prior slices in scan direction, and the preceding `max_offset` rows."""
    key_window = Window.partitionBy(F.lit(0), *key)
    summary_exprs = {
        name: fold.summarize(F.col(name), F.struct(*order))
        for name, fold in folds.items()
    }
    carry_exprs = {
        name: _aggregate_over_window(fold, name, key_window, [_LANE], inclusive=False)
        for name, fold in folds.items()
    }
    if lag_columns:

        def take_latest(rows: Column) -> Column:
            return F.slice(F.sort_array(rows, asc=False), 1, max_offset)

        hot_rows = _get_slice_tails(hot_rows, key, order, list(folds), max_offset)
        lookback_window = key_window.orderBy(_LANE).rowsBetween(-max_offset, -1)
        summary_exprs["_tail"] = take_latest(
            F.collect_list(F.struct(*order, *lag_columns))
        )
        carry_exprs["_tail"] = take_latest(
            F.flatten(F.collect_list("_tail").over(lookback_window))
        )
    return (
        hot_rows.groupBy(_LANE, *key)
        .agg(*_alias_columns(summary_exprs))
        .select(
            F.struct(_LANE, *key).alias("_slice"),
            F.struct(*_alias_columns(carry_exprs)).alias("_carry"),
        )
    )


def _get_slice_tails(
    rows: DataFrame,
    key: Sequence[str],
    order: Sequence[str],
    kept: Sequence[str],
    num_rows: int,
) -> DataFrame:
    """Keep each slice's last `num_rows` rows and last non-null value per `kept` column. Filters before the shuffle."""
    latest_first_window = Window.partitionBy(_LANE, *key, *map(F.isnull, kept)).orderBy(
        *map(F.desc, order)
    )
    return rows.withColumn("_age", F.row_number().over(latest_first_window)).filter(
        F.col("_age") <= num_rows
    )


def _lag_across_slices(name: str, lag: Lag) -> Column:
    tail_index = lag.offset - F.col("_place")
    return F.when(tail_index < 0, F.col(name)).otherwise(
        F.get("_carry._tail", tail_index)[name]
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
