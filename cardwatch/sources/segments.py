"""Split a static table into consecutive segments with a bounded row count, for incremental processing.

To avoid a global sort, rows are counted in narrow range buckets (bands) of the first sort column. Most bands fall
within a single segment, so only those that span a segment boundary need row numbering.
"""

from __future__ import annotations

import itertools
import json
from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence

from pyspark.ml.feature import QuantileDiscretizer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from cardwatch.operators import timeline
from cardwatch.operators.slices import Slices
from cardwatch.sources import folders

ROWS_SETTING = "spark.cardwatch.segment.rows"

_DEFAULT_ROWS = 5_000_000
_BANDS_PER_SEGMENT = 64
_MAX_BANDS = 16_384
_WRITERS_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_FILES_PER_TASK = 8
# Sentinel segment ids for a band that precedes the first segment and a band that spans a segment boundary.
_PASSED, _CUT = -1, -2


def get_default_segment_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(ROWS_SETTING, str(_DEFAULT_ROWS)))


def in_segments(
    table: DataFrame,
    order: Sequence[Column | str],
    size: int,
    first: range | None = None,
) -> Iterator[tuple[range, DataFrame]]:
    """Yield each segment's zero-based row range and DataFrame. An empty table yields one empty segment.

    Segments depend only on the data, not the file layout, so a caller can resume from any range passed as `first`.
    A table that fits in one segment is yielded without being sorted or written.
    """
    total_rows = table.count()
    first = range(min(size, total_rows)) if first is None else first
    if len(first) == total_rows:
        yield first, table
        return

    order = [
        F.col(sort_col) if isinstance(sort_col, str) else sort_col for sort_col in order
    ]
    bounds = [first.start, *range(first.stop, total_rows, size), total_rows]
    path = f"{folders.make_scratch_folder(table.sparkSession, 'segments')}/rows"

    def read_segment(segment_id: int) -> DataFrame:
        return table.sparkSession.read.schema(table.schema).parquet(
            f"{path}/_segment={segment_id}"
        )

    bands = min(_BANDS_PER_SEGMENT * (len(bounds) - 1), _MAX_BANDS)
    with_band = _build_range_bucketizer(table, order[0], bands)
    counts_by_band = dict(with_band(table).groupBy("_band").count().collect())
    band_sizes = [counts_by_band.get(band, 0) for band in range(bands)]
    band_segments = [
        _find_segment(start, stop, bounds)
        for start, stop in itertools.pairwise([0, *itertools.accumulate(band_sizes)])
    ]
    assigned_df = with_band(table).select(
        *table.columns, _lookup_by_band(band_segments).alias("_segment")
    )
    _append_segments(
        _repartition_if_fragmented(
            assigned_df.filter(F.col("_segment") != _PASSED), len(bounds)
        ),
        path,
    )

    band_offsets = list(
        itertools.accumulate(
            0 if segment_id == _CUT else count
            for segment_id, count in zip(band_segments, band_sizes)
        )
    )
    if boundary_row_count := total_rows - band_offsets[-1]:
        # Break ties in the sort order with a hash of the row's content.
        hash_cols = (
            F.to_json(name) if dtype.startswith("map") else name
            for name, dtype in table.dtypes
        )
        sort_keys = {
            f"_order{index}": sort_col
            for index, sort_col in enumerate([*order, F.xxhash64(*hash_cols)])
        }
        boundary_df = with_band(read_segment(_CUT)).withColumns(sort_keys)
        row_index = _lookup_by_band(band_offsets) + F.col("_row") - 1
        segment_col = (
            F.when(row_index < first.stop, 0)
            .otherwise(F.floor((row_index - first.stop) / size) + 1)
            .alias("_segment")
        )
        slices = Slices(boundary_df, [], list(sort_keys), boundary_row_count)
        numbered_df = timeline.scan(
            boundary_df, [], list(sort_keys), slices, _row=timeline.row_number()
        ).filter(row_index >= first.start)
        _append_segments(numbered_df.select(*table.columns, segment_col), path)

    for segment_id, (start, stop) in enumerate(itertools.pairwise(bounds)):
        yield range(start, stop), read_segment(segment_id)


def _build_range_bucketizer(
    table: DataFrame, sort_col: Column, bands: int
) -> Callable[[DataFrame], DataFrame]:
    """Build a transform adding `_band`, the quantile bucket of `sort_col` (nulls first; one band if not an integer)."""
    is_integer = isinstance(table.select(sort_col).schema[0].dataType, IntegralType)
    input_col = (
        F.coalesce(sort_col if is_integer else F.lit(0), F.lit(-(2**63)))
        .cast("double")
        .alias("_level")
    )
    discretizer = QuantileDiscretizer(
        numBuckets=bands,
        relativeError=0.5 / bands,
        inputCol="_level",
        outputCol="_band",
    )
    bucketizer = discretizer.fit(table.select(input_col))
    return lambda df: bucketizer.transform(df.select("*", input_col)).withColumn(
        "_band", F.col("_band").cast("int")
    )


def _find_segment(start: int, stop: int, bounds: Sequence[int]) -> int:
    """Return the id of the segment that contains the entire row range, otherwise `_PASSED` or `_CUT`."""
    next_bound_index = bisect_right(bounds, start)
    if bisect_right(bounds, stop - 1) > next_bound_index:
        return _CUT
    return next_bound_index - 1 if next_bound_index else _PASSED


def _lookup_by_band(values: list[int]) -> Column:
    return F.from_json(F.lit(json.dumps(values)), "array<bigint>")[F.col("_band")]


def _repartition_if_fragmented(df: DataFrame, segments: int) -> DataFrame:
    """Rebalance by `_segment` only if an input partition spans enough segments to produce many small files."""
    file_counts_df = df.groupBy(F.spark_partition_id()).agg(
        F.count_distinct("_segment").alias("files")
    )
    if (
        segments <= _MAX_FILES_PER_TASK
        or file_counts_df.filter(F.col("files") > _MAX_FILES_PER_TASK).isEmpty()
    ):
        return df
    return df.hint("rebalance", "_segment")


def _append_segments(df: DataFrame, path: str) -> None:
    """Append rows partitioned by `_segment`, using concurrent file writers to avoid a sort in each task."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_WRITERS_SETTING)
    conf.set(_WRITERS_SETTING, _MAX_FILES_PER_TASK + 1)
    try:
        df.write.parquet(path, mode="append", partitionBy="_segment")
    finally:
        conf.set(_WRITERS_SETTING, previous_value)
