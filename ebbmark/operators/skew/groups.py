"""Skew-aware grouping for tables where a single key may hold most of the rows.

Hot keys are detected by sampling. Non-hot groups are shuffled once by key, and every later step
reuses that shuffle. Hot groups are partially aggregated before any shuffle. For running aggregates
they are range-partitioned by sort order, each range is windowed independently, and one summary row
per range carries state across range boundaries. Sampling only affects how the work is distributed;
results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from operator import or_
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    last,
    lead,
    max_by,
    spark_partition_id,
    struct,
    when,
)

from ebbmark.session import (
    checkpointed,
    get_shuffle_partitions,
    repartition_by_row_count,
    staged,
    estimate_weighted_row_count,
)

MAX_GROUP_ROWS_SETTING = "spark.ebbmark.maxGroupRows"
_DEFAULT_MAX_GROUP_ROWS = 20_000
_SAMPLED_ROWS_OF_A_HOT_GROUP = 50
# A series is processed in a single task up to this multiple of the maximum group row count.
_GROUPS_PER_SERIES = 10

_PIECE = "_piece"
_BEFORE = (Window.unboundedPreceding, -1)
_THROUGH = (Window.unboundedPreceding, Window.currentRow)
_WHOLE = (Window.unboundedPreceding, Window.unboundedFollowing)


def _last_non_null(value: Column) -> Column:
    return last(value, ignorenulls=True)


def _null_safe_add(left: Column, right: Column) -> Column:
    return coalesce(left + right, left, right)


@dataclass(frozen=True)
class RunningAggregate:
    """An associative aggregate over a window frame. ``combine`` merges a range's result with the preceding state."""

    value: Column | str
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]
    frame: tuple[int, int]

    @property
    def column(self) -> Column:
        return col(self.value) if isinstance(self.value, str) else self.value


def previous(value: Column | str) -> RunningAggregate:
    """Return a running aggregate for the last non-null value before the current row."""
    return RunningAggregate(value, _last_non_null, coalesce, _BEFORE)


def last_known(value: Column | str) -> RunningAggregate:
    """Return a running aggregate for the last non-null value up to and including the current row (forward fill)."""
    return RunningAggregate(value, _last_non_null, coalesce, _THROUGH)


def max_before(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, _BEFORE)


def max_so_far(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, _THROUGH)


def sum_so_far(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, _THROUGH)


def group_max(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.max, greatest, _WHOLE)


def group_sum(value: Column | str) -> RunningAggregate:
    return RunningAggregate(value, F.sum, _null_safe_add, _WHOLE)


@dataclass(frozen=True)
class Groups:
    """Rows grouped by ``keys``, with any hot-key rows held in a separate DataFrame."""

    keys: tuple[str, ...]
    usual: DataFrame
    hot: DataFrame | None

    @property
    def rows(self) -> DataFrame:
        return (
            self.usual
            if self.hot is None
            else self.usual.unionByName(self.hot.drop(_PIECE))
        )

    def each(self, step: Callable[[DataFrame], DataFrame]) -> Self:
        """Apply ``step`` to both the non-hot and hot rows. It must not change any row's grouping keys."""
        return replace(
            self,
            usual=step(self.usual),
            hot=None if self.hot is None else step(self.hot),
        )

    def where(self, condition: Column | str) -> Self:
        return self.each(lambda rows: rows.where(condition))

    def best_per(self, by: Sequence[str], *value_cols: str, rank: Column | str) -> Self:
        """Deduplicate to one row per group and (non-null) ``by``, keeping the ``value_cols`` with the highest ``rank``.

        Non-hot groups are deduplicated with a sorted window, so later steps can reuse the shuffle and the sort.
        """
        window = Window.partitionBy(*self.keys).orderBy(*by, rank)
        is_last = reduce(
            or_, (~lead(name).over(window).eqNullSafe(col(name)) for name in by)
        )
        non_hot_df = self.usual.select(
            *self.keys, *by, *value_cols, is_last.alias("_is_last")
        ).where("_is_last")
        agg_exprs = [max_by(value, rank).alias(value) for value in value_cols]
        hot_df = (
            None
            if self.hot is None
            else self.hot.groupBy(*self.keys, *by).agg(*agg_exprs)
        )
        return replace(self, usual=non_hot_df.drop("_is_last"), hot=hot_df)

    def without_singletons(self) -> Self:
        """Drop single-row groups. Hot groups always have multiple rows, so they need no filtering."""
        group_size = count("*").over(Window.partitionBy(*self.keys))
        return replace(
            self,
            usual=self.usual.withColumn("_size", group_size)
            .where("_size > 1")
            .drop("_size"),
        )

    def aggregate(self, *aggregates: Column, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate to a final DataFrame with one row per group, or per value of ``by`` within each group."""
        return self.each(
            lambda rows: rows.groupBy(*self.keys, *by).agg(*aggregates)
        ).rows

    def ordered_by(self, *order_cols: str) -> OrderedGroups:
        """Order each group by ``order_cols``, ascending with nulls first."""
        if self.hot is None:
            return OrderedGroups(self.keys, self.usual, None, order_cols)
        num_partitions = get_shuffle_partitions(self.hot.sparkSession)
        partitioned_df = self.hot.repartitionByRange(
            num_partitions, *self.keys, *order_cols
        ).withColumn(_PIECE, spark_partition_id())
        # Range boundaries are non-deterministic across evaluations, so checkpoint before the data is read twice.
        return OrderedGroups(
            self.keys, self.usual, checkpointed(partitioned_df), order_cols
        )


@dataclass(frozen=True)
class OrderedGroups(Groups):
    order: tuple[str, ...]

    def scan(self, **aggregates: RunningAggregate) -> Self:
        """Add a new column for each running aggregate."""
        hot_df = None if self.hot is None else self._scan_ranges(self.hot, aggregates)
        return replace(
            self, usual=self._windowed(self.usual, self.keys, aggregates), hot=hot_df
        )

    def _windowed(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        aggregates: dict[str, RunningAggregate],
    ) -> DataFrame:
        window = Window.partitionBy(*keys).orderBy(*self.order)
        return rows.withColumns(
            {
                name: spec.aggregate(spec.column).over(window.rowsBetween(*spec.frame))
                for name, spec in aggregates.items()
            }
        )

    def _scan_ranges(
        self, partitioned_df: DataFrame, aggregates: dict[str, RunningAggregate]
    ) -> DataFrame:
        range_keys = [*self.keys, _PIECE]
        cross_range_window = Window.partitionBy(*self.keys).orderBy(_PIECE)
        summary_exprs = []
        carry_exprs = {}
        combined_exprs = {}
        for name, spec in aggregates.items():
            carry_col = f"_carried_{name}"
            if spec.aggregate is _last_non_null:
                summary = max_by(
                    spec.column, when(spec.column.isNotNull(), struct(*self.order))
                )
            else:
                summary = spec.aggregate(spec.column)
            summary_exprs.append(summary.alias(carry_col))
            frame = _WHOLE if spec.frame == _WHOLE else _BEFORE
            carry_exprs[carry_col] = spec.aggregate(col(carry_col)).over(
                cross_range_window.rowsBetween(*frame)
            )
            combined_exprs[name] = (
                col(carry_col)
                if spec.frame == _WHOLE
                else spec.combine(col(name), col(carry_col))
            )
        carry_df = (
            partitioned_df.groupBy(*range_keys)
            .agg(*summary_exprs)
            .withColumns(carry_exprs)
        )
        # Every range has a summary row. The left join only prevents Spark from broadcasting the hot rows.
        joined_df = self._windowed(partitioned_df, range_keys, aggregates).join(
            carry_df, range_keys, "left"
        )
        return joined_df.withColumns(combined_exprs).drop(*carry_exprs)


@dataclass(frozen=True)
class HotKeys:
    """The keys of all groups too large for a single task, or None if there are none.

    The keys are staged, so Spark knows their size and only broadcasts them when they are small enough.
    """

    keys: DataFrame | None


def _max_group_rows(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(MAX_GROUP_ROWS_SETTING, str(_DEFAULT_MAX_GROUP_ROWS))
    )


def _sample_hot_keys(
    rows: DataFrame, keys: Sequence[str], max_rows: int
) -> tuple[HotKeys, int]:
    """Estimate which keys have more than ``max_rows`` rows, and the total row count, from a single sample."""
    fraction = min(1.0, _SAMPLED_ROWS_OF_A_HOT_GROUP / max_rows)
    key_counts_df = (
        rows.select(*keys).sample(fraction=fraction, seed=1).groupBy(*keys).count()
    )
    hot_key = when(col("count") > max_rows * fraction, struct(*keys)).alias("hot_key")
    totals_df = staged(
        key_counts_df.groupBy(hot_key).agg(F.sum("count").alias("count"))
    )
    hot_key_count, sample_size = totals_df.agg(count("hot_key"), F.sum("count")).first()
    hot_keys_df = (
        totals_df.where("hot_key IS NOT NULL").select("hot_key.*")
        if hot_key_count
        else None
    )
    return HotKeys(hot_keys_df), round((sample_size or 0) / fraction)


def find_hot_keys(rows: DataFrame, *keys: str) -> HotKeys:
    """Detect hot keys. This triggers a Spark job over the key columns, so ``rows`` should be cheap to read."""
    return _sample_hot_keys(rows, keys, _max_group_rows(rows))[0]


def _split_by_hot_keys(
    rows: DataFrame, hot: HotKeys
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``rows`` into non-hot and hot rows. The latter is None if there are no hot keys."""
    if hot.keys is None:
        return rows, None
    return rows.join(hot.keys, hot.keys.columns, "left_anti"), rows.join(
        hot.keys, hot.keys.columns, "left_semi"
    )


def grouped(
    rows: DataFrame, *keys: str, hot: HotKeys | None = None, texts: Sequence[str] = ()
) -> Groups:
    """Group ``rows`` by ``keys``, keeping task sizes bounded.

    Pass precomputed ``hot`` keys, which may use a subset of ``keys``, to skip detection and only count the rows.
    ``texts`` names potentially long string columns whose bytes count towards the task size.
    """
    if hot or texts:
        hot = hot or find_hot_keys(rows, *keys)
        row_count = estimate_weighted_row_count(rows, *texts)
    else:
        hot, row_count = _sample_hot_keys(rows, keys, _max_group_rows(rows))
    non_hot_df, hot_df = _split_by_hot_keys(rows, hot)
    return Groups(keys, repartition_by_row_count(non_hot_df, row_count, *keys), hot_df)


# Takes the arguments of :func:`grouped`.
Grouping = Callable[..., Groups]


def run_partitioned_by_series(
    rows: DataFrame, job: Callable[[DataFrame, Grouping], DataFrame]
) -> DataFrame:
    """Run ``job(rows, group)`` on rows partitioned by series.

    ``job`` must build its groups with ``group``, and no group may span multiple series.

    All steps reuse one shuffle by series, which compresses well because adjacent rows stay together.
    Series too large for a single task are reshuffled for each grouping. ``rows`` should be cheap to read.
    """

    def group_without_shuffle(
        df: DataFrame, *keys: str, hot: HotKeys | None = None
    ) -> Groups:
        return Groups(keys, df, None)

    def group_with_shuffle(
        df: DataFrame, *keys: str, hot: HotKeys | None = None
    ) -> Groups:
        return grouped(df if df is hot_df else checkpointed(df), *keys, hot=hot)

    hot_series, row_count = _sample_hot_keys(
        rows, ["series_id"], _GROUPS_PER_SERIES * _max_group_rows(rows)
    )
    non_hot_df, hot_df = _split_by_hot_keys(rows, hot_series)
    result_df = job(
        repartition_by_row_count(non_hot_df, row_count, "series_id"),
        group_without_shuffle,
    )
    return (
        result_df
        if hot_df is None
        else result_df.unionByName(job(hot_df, group_with_shuffle))
    )
