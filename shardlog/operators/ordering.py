"""Skew-resistant running aggregates over ordered groups of any size.

A window partitioned by a key sends each group to one task, and a single shard, tag or host may account
for a third of all rows. This module range-partitions large groups into *slices* of similar size. Windows
are evaluated per slice, and each result is then adjusted using one-row summaries of the preceding slices.
The results are identical to those of a plain window, regardless of the slice boundaries.

Boundaries are chosen by sampling and capped at ``MAX_SLICES``, which bounds the size of every
broadcast. Groups that are not split, normally the vast majority, avoid this overhead.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    expr,
    first,
    greatest,
    isnotnull,
    lag,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from shardlog.operators.skew import MAX_SLICES, sample_slices

SLICE_COLUMN = "_slice"
_IS_BOUNDARY_COLUMN = "_is_cut"


class RunningAggregate(NamedTuple):
    """A running aggregate, decomposed into per-slice and cross-slice steps."""

    within: Callable[[WindowSpec], Column]
    """Computes the local value from rows in the same slice."""
    summary: Column
    """The partial aggregate of one slice, used by the other slices."""
    across: Callable[[Column, WindowSpec], Column]
    """Computes a slice's carryover from the summaries of the other slices."""
    combine: Callable[[Column, Column], Column]
    """Merges the results of ``within`` and ``across``; the latter is null if there are no other slices."""


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> RunningAggregate:
    """Return the cumulative sum of ``value``, including the current row. ``value`` must not be null."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_cumulative_frame(window)),
        F.sum(value),
        lambda sums, slice_window: F.sum(sums).over(_preceding_frame(slice_window)),
        lambda local_sum, carryover: local_sum + coalesce(carryover, lit(0)),
    )


def running_max(value: Column) -> RunningAggregate:
    """Return the cumulative maximum of ``value``, including the current row and ignoring nulls."""
    return RunningAggregate(
        lambda window: F.max(value).over(_cumulative_frame(window)),
        F.max(value),
        lambda maxima, slice_window: F.max(maxima).over(_preceding_frame(slice_window)),
        greatest,
    )


def row_number() -> RunningAggregate:
    """Return the 1-based row number within each group, as a bigint."""
    return running_sum(lit(1))


def group_sum(value: Column) -> RunningAggregate:
    """Return the sum of ``value`` over each row's entire group."""
    return RunningAggregate(
        lambda window: F.sum(value).over(_unbounded_frame(window)),
        F.sum(value),
        lambda sums, slice_window: F.sum(sums).over(_unbounded_frame(slice_window)),
        lambda local_sum, group_total: coalesce(group_total, local_sum),
    )


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by ``keys``, ordered by ``order`` and split into slices. See :meth:`of`."""

    sliced: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_cuts: bool
    has_copies: bool
    """Whether ``sliced`` may still contain duplicates, which :attr:`rows` removes."""

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        like: DataFrame | None = None,
        drop_copies: bool = False,
    ) -> OrderedGroups:
        """Choose slice boundaries and assign each row to a slice. Eagerly runs a count and a sample.

        If given, ``like`` is sampled instead of ``df``. It should be a cheaper DataFrame with similar keys and order.

        With ``drop_copies``, rows are deduplicated on ``keys`` and ``order_by``. Duplicates land in the same
        slice, so this normally needs no extra shuffle. Rows are deduplicated up front only if the sample
        shows a row with enough duplicates to fill a slice.
        """
        keys, order_by = tuple(keys), tuple(order_by)
        boundaries = _choose_slice_boundaries(
            df if like is None else like, keys, order_by
        )
        deduplicate_first = (
            drop_copies and boundaries is not None and boundaries.has_repeats
        )
        if deduplicate_first:
            df = _deduplicate_by(df, (*keys, *order_by))
        sliced_df = _assign_slices(df, boundaries, keys, order_by)
        return cls(
            sliced_df,
            keys,
            order_by,
            has_cuts=boundaries is not None,
            has_copies=drop_copies and not deduplicate_first,
        )

    @cached_property
    def rows(self) -> DataFrame:
        """The rows, deduplicated if requested, including the internal slice columns."""
        if not self.has_copies:
            return self.sliced
        return _deduplicate_by(
            self.sliced.repartition(*self.slice_keys),
            (*self.keys, SLICE_COLUMN, *self.order, _IS_BOUNDARY_COLUMN),
        )

    def _with_rows(self, df: DataFrame) -> OrderedGroups:
        return replace(self, sliced=df, has_copies=False)

    @property
    def slice_keys(self) -> tuple[str, ...]:
        """The partition columns used for the shuffle."""
        return (*self.keys, SLICE_COLUMN) if self.has_cuts else self.keys

    def previous(self, *columns: str) -> RunningAggregate:
        """Return a struct of ``columns`` from the previous row, or null for a group's first row."""
        values = struct(*columns)
        return RunningAggregate(
            lambda window: lag(values).over(window),
            max_by(values, struct(*self.order)),
            lambda last_values, slice_window: lag(last_values).over(slice_window),
            coalesce,
        )

    def scan(self, **aggregates: RunningAggregate) -> OrderedGroups:
        """Add a column for each running aggregate. Successive scans share one shuffle and sort."""
        window = Window.partitionBy(*self.slice_keys).orderBy(*self.order)
        windowed_df = self.rows.withColumns(
            {name: agg.within(window) for name, agg in aggregates.items()}
        )
        if not self.has_cuts:
            return self._with_rows(windowed_df)
        carryover_aggs = {f"_carried_{name}": agg for name, agg in aggregates.items()}
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COLUMN)
        carryover_df = (
            self.cut_rows()
            .groupBy(*self.keys, SLICE_COLUMN)
            .agg(*(agg.summary.alias(name) for name, agg in carryover_aggs.items()))
            .withColumns(
                {
                    name: agg.across(col(name), slice_window)
                    for name, agg in carryover_aggs.items()
                }
            )
        )
        combined_df = self.attach(windowed_df, carryover_df).withColumns(
            {
                name: agg.combine(col(name), col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        return self._with_rows(combined_df.drop(*carryover_aggs))

    def runs(
        self, starts_new_run: Callable[[Column], Column], lag_columns: Sequence[str]
    ) -> OrderedGroups:
        """Split each group into runs of consecutive rows, adding ``run_no`` (1-based) and ``idx_in_run`` (0-based).

        A run starts at a group's first row and at each row for which ``starts_new_run`` is true. That
        predicate receives a struct of the previous row's ``lag_columns``.
        """
        lagged = self.scan(_row_no=row_number(), _previous=self.previous(*lag_columns))
        is_run_start = col("_previous").isNull() | starts_new_run(col("_previous"))
        numbered = lagged.scan(
            run_no=running_sum(is_run_start.cast("int")),
            _opened_at=running_max(when(is_run_start, col("_row_no"))),
        )
        runs_df = numbered.rows.withColumn(
            "idx_in_run", col("_row_no") - col("_opened_at")
        )
        return self._with_rows(runs_df.drop("_row_no", "_previous", "_opened_at"))

    def cut_rows(self) -> DataFrame:
        """Return the rows of groups that are split into multiple slices."""
        return self.rows.where(col(_IS_BOUNDARY_COLUMN))

    def attach(self, df: DataFrame, per_slice_df: DataFrame) -> DataFrame:
        """Broadcast left join ``per_slice_df``, which has one row per slice of :meth:`cut_rows` (at most ``2 * MAX_SLICES``)."""
        return _broadcast_left_join(df, per_slice_df, (*self.keys, SLICE_COLUMN))

    def result(self, df: DataFrame | None = None) -> DataFrame:
        """Return :attr:`rows`, or the derived DataFrame ``df``, without the internal slice columns."""
        return (self.rows if df is None else df).drop(SLICE_COLUMN, _IS_BOUNDARY_COLUMN)


def _broadcast_left_join(
    df: DataFrame, small_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    key_aliases = {key: f"_joined_{key}" for key in keys}
    join_condition = reduce(
        and_, (col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items())
    )
    return df.join(
        broadcast(small_df.withColumnsRenamed(key_aliases)), join_condition, "left"
    ).drop(*key_aliases.values())


def _deduplicate_by(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Deduplicate like ``dropDuplicates``, but group in the given column order so that a window can reuse the sort."""
    first_values = (
        first(name).alias(name) for name in df.columns if name not in key_columns
    )
    return (
        df.groupBy(*key_columns).agg(count("*"), *first_values).selectExpr(*df.columns)
    )


class _SliceBoundaries(NamedTuple):
    per_group: DataFrame
    """One row per split group, with its sorted boundaries in the array ``_cuts``."""
    longest: int
    has_repeats: bool


def _choose_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> _SliceBoundaries | None:
    # Cast to make every field nullable; otherwise Arrow rejects a null struct.
    sort_key = struct(*order_by).cast(df.select(*order_by).schema.simpleString())
    sample = sample_slices(df.select(*keys, sort_key.alias("_cut")))
    if sample is None:
        return None
    boundaries_df = (
        sample.rows.withColumn(
            "_rank", F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .where(col("_rank") % sample.per_slice == 0)
        .limit(MAX_SLICES)
        .groupBy(*keys)
        .agg(
            sort_array(collect_set("_cut")).alias("_cuts"),
            count("*").alias("_n_picked"),
        )
    )
    # A retried task may sample different rows, so materialize the boundaries before any plan uses them.
    boundaries_table = boundaries_df.toArrow()
    if not boundaries_table.num_rows:
        return None
    boundary_counts = [
        len(group_boundaries) for group_boundaries in boundaries_table["_cuts"]
    ]
    per_group_df = df.sparkSession.createDataFrame(
        boundaries_table, boundaries_df.schema
    ).drop("_n_picked")
    return _SliceBoundaries(
        per_group_df,
        max(boundary_counts),
        has_repeats=boundary_counts != boundaries_table["_n_picked"].to_pylist(),
    )


def _assign_slices(
    df: DataFrame,
    boundaries: _SliceBoundaries | None,
    keys: Sequence[str],
    order_by: Sequence[str],
) -> DataFrame:
    """Assign each row a slice index: the number of its group's boundaries at or before its sort key."""
    if boundaries is None:
        return df.withColumns({SLICE_COLUMN: lit(0), _IS_BOUNDARY_COLUMN: lit(False)})
    df = _broadcast_left_join(df, boundaries.per_group, keys).withColumns(
        {SLICE_COLUMN: lit(0), _IS_BOUNDARY_COLUMN: isnotnull("_cuts")}
    )
    # Binary search over the boundaries, with one projection per step.
    for step in (
        1 << power for power in reversed(range(boundaries.longest.bit_length()))
    ):
        reaches_boundary = (
            f"get(_cuts, {SLICE_COLUMN} + {step - 1}) <= struct({', '.join(order_by)})"
        )
        df = df.withColumn(
            SLICE_COLUMN, expr(f"{SLICE_COLUMN} + if({reaches_boundary}, {step}, 0)")
        )
    return df.drop("_cuts")


def with_run_successors(runs_df: DataFrame) -> DataFrame:
    """Duplicate each run's first row under the previous ``run_no``, flagged with ``is_successor``.

    This lets a single aggregation per run also determine what ended the run.
    """
    successor_flags = expr(
        "if(idx_in_run = 0 and run_no > 1, array(false, true), array(false))"
    )
    return runs_df.withColumn("is_successor", explode(successor_flags)).withColumn(
        "run_no", expr("run_no - int(is_successor)")
    )


def compute_exact_quantiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **percentiles: int
) -> DataFrame:
    """Return ``n_values`` and one column per named percentile for each group with a non-null ``value_col``.

    Percentile ``p`` is the value at rank ``ceil(p * n / 100)`` (the nearest-rank method). Values are
    aggregated into a histogram before sorting, so each distinct value in a group takes only one row.
    """
    non_null_df = df.where(col(value_col).isNotNull())
    histogram_df = non_null_df.groupBy(*keys, value_col).agg(
        count("*").alias("_weight")
    )
    ranked = OrderedGroups.of(histogram_df, keys, [value_col], like=non_null_df).scan(
        _rank=running_sum(col("_weight")), _n=group_sum(col("_weight"))
    )
    return ranked.rows.groupBy(*keys).agg(
        F.max("_n").alias("n_values"),
        *(
            F.min(
                when(col("_rank") * 100 >= col("_n") * percentile, col(value_col))
            ).alias(name)
            for name, percentile in percentiles.items()
        ),
    )
