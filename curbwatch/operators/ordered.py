"""Ordered window functions that stay parallel under data skew.

A plain window sorts each group in a single task, so one very long trip or one hot topic partition would
dominate the runtime. This module splits such groups into contiguous chunks of similar size, using sampled
split points. Windows run within each chunk, and a small summary table with one row per chunk supplies the
contribution of the preceding and following chunks. Sampling only affects load balancing; results are always exact.

    track = order_groups(points, ["trip_id"], ["event_time", "lat", "lon"])
    legs = track.scan(point_no=position(), before=lag_struct("event_time", "lat", "lon")).rows
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from curbwatch.operators.skew import get_hot_group_threshold
from curbwatch.session import get_shuffle_parallelism
from curbwatch.storage import cached

_CHUNK_COL = "_piece"
# Filter on this flag. A chunk ID predicate would be pushed through the binary search, doubling in size at each step.
_IS_SPLIT_COL = "_is_cut"
_SAMPLES_PER_CHUNK = 32
# Bounds the split points and chunk summaries, the only data this module collects or broadcasts.
_MAX_SPLIT_POINTS = 20_000


@dataclass(frozen=True)
class ChunkedWindowFunction:
    """A window function decomposed into four steps so that it can be evaluated per chunk."""

    inside: Callable[[WindowSpec], Column]
    """Compute the partial result from rows in the same chunk."""
    summarize: Callable[[Column], Column]
    """Aggregate a chunk into the summary that other chunks need, given the rows' sort key."""
    outside: Callable[[Column, WindowSpec], Column]
    """Compute the contribution of the group's other chunks from their summaries."""
    combine: Callable[[Column, Column], Column]
    """Merge the `inside` and `outside` results. The latter is null if no other chunk contributes."""


def position() -> ChunkedWindowFunction:
    """Return the 1-based row number within the group."""
    return ChunkedWindowFunction(
        inside=lambda window: F.row_number().over(window).cast("long"),
        summarize=lambda _: F.count("*"),
        outside=lambda count, chunk_window: F.sum(count).over(
            _preceding_frame(chunk_window)
        ),
        combine=_null_safe_add,
    )


def lag_struct(*columns: str) -> ChunkedWindowFunction:
    """Return a struct of `columns` from the previous row, or null on a group's first row."""
    return ChunkedWindowFunction(
        inside=lambda window: F.lag(F.struct(*columns)).over(window),
        summarize=lambda sort_key: F.max_by(F.struct(*columns), sort_key),
        outside=lambda last_row, chunk_window: F.lag(last_row).over(chunk_window),
        combine=F.coalesce,
    )


def lead_struct(*columns: str) -> ChunkedWindowFunction:
    """Return a struct of `columns` from the next row, or null on a group's last row."""
    return ChunkedWindowFunction(
        inside=lambda window: F.lead(F.struct(*columns)).over(window),
        summarize=lambda sort_key: F.min_by(F.struct(*columns), sort_key),
        outside=lambda first_row, chunk_window: F.lead(first_row).over(chunk_window),
        combine=F.coalesce,
    )


def running_sum(value: Column) -> ChunkedWindowFunction:
    """Return the sum of `value` up to and including the current row, treating nulls as 0."""
    return ChunkedWindowFunction(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summarize=lambda _: F.sum(value),
        outside=lambda chunk_sum, chunk_window: F.sum(chunk_sum).over(
            _preceding_frame(chunk_window)
        ),
        combine=_null_safe_add,
    )


def running_max(value: Column) -> ChunkedWindowFunction:
    """Return the maximum non-null `value` up to and including the current row."""
    return ChunkedWindowFunction(
        inside=lambda window: F.max(value).over(_cumulative_frame(window)),
        summarize=lambda _: F.max(value),
        outside=lambda chunk_max, chunk_window: F.max(chunk_max).over(
            _preceding_frame(chunk_window)
        ),
        combine=F.greatest,
    )


def last_non_null(value: Column) -> ChunkedWindowFunction:
    """Return the last non-null `value` up to and including the current row (forward fill)."""
    return ChunkedWindowFunction(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summarize=lambda sort_key: F.max_by(value, F.when(value.isNotNull(), sort_key)),
        outside=lambda latest, chunk_window: F.last(latest, ignorenulls=True).over(
            _preceding_frame(chunk_window)
        ),
        combine=F.coalesce,
    )


def group_sum(value: Column) -> ChunkedWindowFunction:
    """Return the sum of `value` over the whole group, treating nulls as 0."""
    return ChunkedWindowFunction(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summarize=lambda _: F.zeroifnull(F.sum(value)),
        outside=lambda chunk_sum, chunk_window: F.sum(chunk_sum).over(
            _unbounded_frame(chunk_window)
        )
        - chunk_sum,
        combine=_null_safe_add,
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Grouped, ordered rows prepared for chunked window functions. Successive `scan` calls share one shuffle."""

    _rows: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_large: str

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(_CHUNK_COL, _IS_SPLIT_COL)

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> OrderedGroups:
        """Add columns or filter rows between scans. `func` must leave the existing columns unchanged."""
        return replace(self, _rows=func(self._rows))

    def scan(self, **window_funcs: ChunkedWindowFunction) -> OrderedGroups:
        """Add one column per window function."""
        is_chunked = _CHUNK_COL in self._rows.columns
        window = Window.partitionBy(
            *self._keys, *([_CHUNK_COL] if is_chunked else [])
        ).orderBy(*self._order)
        windowed = self._rows.withColumns(
            {name: func.inside(window) for name, func in window_funcs.items()}
        )
        if not is_chunked:
            return replace(self, _rows=windowed)

        joined = _broadcast_left_join(
            windowed, self._beyond_each_piece(window_funcs), (*self._keys, _CHUNK_COL)
        )
        combined_cols = {
            name: func.combine(F.col(name), F.col(f"_outside.{name}"))
            for name, func in window_funcs.items()
        }
        return replace(self, _rows=joined.withColumns(combined_cols).drop("_outside"))

    def _beyond_each_piece(
        self, window_funcs: dict[str, ChunkedWindowFunction]
    ) -> DataFrame:
        """Compute the other chunks' contribution to each chunk of a split group.

        Returns one row per chunk, so at most twice as many rows as there are split points.
        """
        sort_key = F.struct(*self._order)
        summaries = (
            self._rows.filter(self._is_large)
            .filter(_IS_SPLIT_COL)
            .groupBy(*self._keys, _CHUNK_COL)
            .agg(
                *(
                    func.summarize(sort_key).alias(name)
                    for name, func in window_funcs.items()
                )
            )
        )
        chunk_window = Window.partitionBy(*self._keys).orderBy(_CHUNK_COL)
        outside_cols = [
            func.outside(F.col(name), chunk_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return summaries.select(
            *self._keys, _CHUNK_COL, F.struct(*outside_cols).alias("_outside")
        )


def order_groups(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], is_large: str = "true"
) -> OrderedGroups:
    """Group `df` by `keys`, sorted ascending by `order_by`. Reads the input once to detect large groups.

    Rows that tie on `order_by` stay in one chunk in arbitrary order, so the sort key should be nearly unique.
    `is_large` is an optional SQL predicate on the keys that selects the groups that may be large. Other groups
    are excluded from the sample and the chunk summaries, so their rows are computed only once.
    """
    keys, order_by = tuple(keys), tuple(order_by)
    splits = _sample_split_points(df.filter(is_large), keys, order_by)
    return OrderedGroups(
        _with_chunk_id(df, splits, keys, order_by) if splits else df,
        keys,
        order_by,
        is_large,
    )


def _sample_split_points(
    df: DataFrame, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> pa.Table | None:
    """Return each large group's keys and `_cuts`, a sorted array of the sort keys that start a new chunk."""
    spark = df.sparkSession
    sample_rate = min(1.0, _SAMPLES_PER_CHUNK / get_hot_group_threshold(spark))
    # Unlike a random filter, a hash-based one is pushed below a DISTINCT, so sampling skips that shuffle.
    sample_hash = F.shiftrightunsigned(F.xxhash64(*keys, *order_by), 11) / float(2**53)
    with cached(
        df.select(*keys, *order_by).filter(sample_hash < sample_rate)
    ) as sample_df:
        sample_size, max_group_size = (
            sample_df.groupBy(*keys).count().agg(F.sum("count"), F.max("count")).first()
        )
        if not sample_size:
            return None
        target_chunks = min(4 * get_shuffle_parallelism(spark), _MAX_SPLIT_POINTS // 2)
        subsample_rate = min(1.0, target_chunks * _SAMPLES_PER_CHUNK / sample_size)
        if max_group_size * subsample_rate < _SAMPLES_PER_CHUNK:
            return None
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        return (
            sample_df.filter(sample_hash < sample_rate * subsample_rate)
            .withColumn(
                "_starts_piece", F.pmod(row_number, F.lit(_SAMPLES_PER_CHUNK)) == 0
            )
            .filter("_starts_piece")
            .limit(_MAX_SPLIT_POINTS)
            .groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct(*order_by))).alias("_cuts"))
            .toArrow()
        )


def _with_chunk_id(
    df: DataFrame, splits: pa.Table, keys: tuple[str, ...], order_by: tuple[str, ...]
) -> DataFrame:
    """Assign each row a chunk ID by binary search over its group's split points. An unsplit group is one chunk."""
    max_splits = pc.max(pc.list_value_length(splits["_cuts"])).as_py()
    chunked = _broadcast_left_join(df, df.sparkSession.createDataFrame(splits), keys)
    chunked = chunked.withColumns(
        {_IS_SPLIT_COL: F.isnotnull("_cuts"), _CHUNK_COL: F.lit(0)}
    )
    for bit in reversed(range(max_splits.bit_length())):
        at_or_after_split = f"try_element_at(_cuts, {_CHUNK_COL} + {1 << bit}) <= struct({', '.join(order_by)})"
        chunked = chunked.withColumn(
            _CHUNK_COL, F.expr(f"{_CHUNK_COL} + if({at_or_after_split}, {1 << bit}, 0)")
        )
    return chunked.drop("_cuts")


def _broadcast_left_join(
    df: DataFrame, lookup_df: DataFrame, keys: tuple[str, ...]
) -> DataFrame:
    """Broadcast `lookup_df`, whose size is bounded by `_MAX_SPLIT_POINTS`, and left-join with null-safe equality."""
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in aliases.items())
    )
    return df.join(
        F.broadcast(lookup_df.withColumnsRenamed(aliases)), condition, "left"
    ).drop(*aliases.values())


def _null_safe_add(inside: Column, outside: Column) -> Column:
    return F.zeroifnull(inside) + F.zeroifnull(outside)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
