"""Skew-resistant window functions that stay parallel with a hot key or with no partition key.

Range boundaries for each hot key are estimated from a sample. Rows are partitioned by key and slice (one range
of the sort order), the window runs within each slice, and one summary row per slice carries values across the
boundaries. Other keys are not split, and with no boundaries the plan is a plain window. The result does not
depend on the choice of boundaries.

    by_version = OrderedGroups(Sample.of(feed), key="core_feature_id", order=["_commit_version"])
    events = by_version.last_of_ties(feed, "_change_type")
    by_version.scan(events, ends_at=Lead("_commit_timestamp"), number=RowNumber())
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

from pyspark.sql import Column, DataFrame, GroupedData, Window, WindowSpec
from pyspark.sql import functions as F

from newsledger.operators.skew import Sample, materialize_summary

_slice_names = map("_slice_{}".format, count())


class WindowMeasure(ABC):
    """A window function that can be computed per slice and then merged with summaries of the other slices."""

    @abstractmethod
    def inside(self, window: WindowSpec) -> Column:
        """Return the partial result computed within the row's own slice."""

    @abstractmethod
    def summary(self, sort_key: Column) -> Column:
        """Return the per-slice aggregate that other slices need to complete their results."""

    @abstractmethod
    def carried(self, summary: Column, slice_window: WindowSpec) -> Column:
        """Return a slice's carry-over value, computed from the slice summaries."""

    def complete(self, partial: Column, carry: Column) -> Column:
        """Merge the partial result and the carry-over value into the final result."""
        return F.coalesce(partial, carry)


@dataclass(frozen=True)
class Lag(WindowMeasure):
    """``value`` from the previous row, or null for the first row. Wrap nullable values in a struct."""

    value: Column | str

    def inside(self, window):
        return F.lag(self.value).over(window)

    def summary(self, sort_key):
        return F.max_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return F.lag(summary).over(slice_window)


@dataclass(frozen=True)
class Lead(WindowMeasure):
    """``value`` from the next row, or null for the last row. Wrap nullable values in a struct."""

    value: Column | str

    def inside(self, window):
        return F.lead(self.value).over(window)

    def summary(self, sort_key):
        return F.min_by(self.value, sort_key)

    def carried(self, summary, slice_window):
        return F.lead(summary).over(slice_window)


@dataclass(frozen=True)
class PrecedingMax(WindowMeasure):
    """The maximum non-null ``value`` over all preceding rows."""

    value: Column | str

    def inside(self, window):
        return F.max(self.value).over(_preceding_frame(window))

    def summary(self, sort_key):
        return F.max(self.value)

    def carried(self, summary, slice_window):
        return F.max(summary).over(_preceding_frame(slice_window))

    def complete(self, partial, carry):
        return F.greatest(partial, carry)


class _CumulativeMeasure(WindowMeasure):
    def carried(self, summary, slice_window):
        return F.sum(summary).over(_preceding_frame(slice_window))

    def complete(self, partial, carry):
        return partial + F.coalesce(carry, F.lit(0))


@dataclass(frozen=True)
class RunningSum(_CumulativeMeasure):
    """The sum of a non-null ``value`` up to and including the current row."""

    value: Column | str

    def inside(self, window):
        return F.sum(self.value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )

    def summary(self, sort_key):
        return F.sum(self.value)


class RowNumber(_CumulativeMeasure):
    """A consecutive, 1-based row number, as a bigint."""

    def inside(self, window):
        return F.row_number().over(window).cast("bigint")

    def summary(self, sort_key):
        return F.count("*")


@dataclass(frozen=True)
class GroupTotal(WindowMeasure):
    """The sum of a non-null ``value`` over the whole group."""

    value: Column | str

    def inside(self, window):
        return F.sum(self.value).over(_unbounded_frame(window))

    def summary(self, sort_key):
        return F.sum(self.value)

    def carried(self, summary, slice_window):
        return F.sum(summary).over(_unbounded_frame(slice_window))

    def complete(self, partial, carry):
        return F.coalesce(carry, partial)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class _Cuts:
    """Range boundaries that split hot keys into slices.

    ``points`` has one row per hot key with a sorted ``_cuts`` array; ``longest`` is the maximum array length.
    ``crowded`` is true if rows with the same sort key, such as duplicates, fill an entire slice.
    """

    points: DataFrame
    hot_keys: list
    longest: int
    crowded: bool

    @classmethod
    def choose(
        cls, sample: Sample, keys: Sequence[str], sort_key: Column
    ) -> "_Cuts | None":
        """Choose one boundary per full slice of each key. Return None if no key fills a slice."""
        if sample.rows is None:
            return None
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        ranked = sample.rows.select(*keys, sort_key.alias("_cut")).withColumn(
            "_place", row_number
        )
        per_key = ranked.where(F.col("_place") % sample.rows_per_slice == 0).groupBy(
            *keys
        )
        candidates = per_key.agg(
            F.sort_array(F.collect_set("_cut")).alias("_cuts"),
            F.count("*").alias("_filled"),
        )
        boundaries = materialize_summary(candidates.where("_filled > 0"))
        if boundaries is None:
            return None
        hot_key_stats = boundaries.select(
            *keys, F.size("_cuts").alias("_distinct"), "_filled"
        ).collect()
        return cls(
            boundaries.drop("_filled"),
            hot_keys=[row[key] for row in hot_key_stats for key in keys],
            longest=max(row["_distinct"] for row in hot_key_stats),
            crowded=any(row["_distinct"] < row["_filled"] for row in hot_key_stats),
        )


class OrderedGroups:
    """Rows grouped by a non-null ``key`` and sorted ascending by ``order_by``. With no key, all rows form one group.

    The sample need not come from the rows being scanned. Any input with the same columns and a similar
    distribution works, so use the cheapest one: usually the table before deduplication.

    ``ties``, ``distinct`` and ``last_of_ties`` leave the rows partitioned by slice, with the slice id in a helper
    column. Subsequent ``scan`` calls can reuse that partitioning without another shuffle.
    """

    def __init__(
        self, sample: Sample, order_by: Sequence[Column | str], key: str | None = None
    ):
        self._keys = [key] if key else []
        self._order = [
            F.col(column) if isinstance(column, str) else column for column in order_by
        ]
        self._position = F.struct(
            *(column.alias(f"_{n}") for n, column in enumerate(self._order))
        )
        self._cuts = _Cuts.choose(sample, self._keys, self._position)
        self._slice = next(_slice_names)
        self._partition = [*self._keys, self._slice] if self._cuts else self._keys

    def ties(self, rows: DataFrame) -> GroupedData:
        """Group rows by key and sort columns for aggregation."""
        return self._arranged(rows).groupBy(*self._partition, *self._order)

    def distinct(self, rows: DataFrame) -> DataFrame:
        """Remove exact duplicates."""
        return self._arranged(rows).distinct()

    def last_of_ties(self, rows: DataFrame, tiebreaker: str) -> DataFrame:
        """Deduplicate by key and sort columns, keeping one row with the highest ``tiebreaker``."""
        rank = F.row_number().over(
            Window.partitionBy(*self._partition, *self._order).orderBy(
                F.desc(tiebreaker)
            )
        )
        return (
            self._arranged(rows)
            .withColumn("_rank", rank)
            .where("_rank = 1")
            .drop("_rank")
        )

    def scan(
        self, rows: DataFrame, within: Sequence[str] = (), **measures: WindowMeasure
    ) -> DataFrame:
        """Add one column per measure. ``within`` lists additional non-null partition columns.

        The sort key must be unique within each group.
        """
        partition_cols = [*self._partition, *within]
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        sliced = self._with_slice(rows)
        partials = sliced.withColumns(
            {name: measure.inside(window) for name, measure in measures.items()}
        )
        if self._cuts is None:
            return partials

        # Filtering on literal hot keys enables predicate pushdown, so the scan for the summaries skips other rows.
        hot_rows = (
            sliced.where(F.col(self._keys[0]).isin(self._cuts.hot_keys))
            if self._keys
            else sliced
        )
        summaries = hot_rows.groupBy(*partition_cols).agg(
            *(
                measure.summary(self._position).alias(name)
                for name, measure in measures.items()
            )
        )
        by_slice = Window.partitionBy(*self._keys, *within).orderBy(self._slice)
        carry_values = summaries.select(
            *partition_cols,
            *(
                measure.carried(F.col(name), by_slice).alias(f"_carried_{name}")
                for name, measure in measures.items()
            ),
        )
        return partials.join(carry_values, partition_cols, "left").select(
            *rows.columns,
            *(
                m.complete(F.col(name), F.col(f"_carried_{name}")).alias(name)
                for name, m in measures.items()
            ),
        )

    def _arranged(self, rows: DataFrame) -> DataFrame:
        """Repartition by key and slice up front, unless tied rows would overload a slice.

        In that case each task first reduces its own ties map-side, at the cost of an extra shuffle.
        """
        sliced = self._with_slice(rows)
        if not self._partition or (self._cuts and self._cuts.crowded):
            return sliced
        return sliced.repartition(*self._partition)

    def _with_slice(self, rows: DataFrame) -> DataFrame:
        """Assign each row a slice id based on its key's range boundaries."""
        if self._cuts is None or self._slice in rows.columns:
            return rows
        if self._keys:
            rows = rows.join(F.broadcast(self._cuts.points), self._keys, "left")
            boundaries = F.col("_cuts")
        else:
            boundaries = self._cuts.points.scalar()
        return with_bisect_index(
            rows, self._slice, self._position, boundaries, self._cuts.longest
        ).drop("_cuts")


def with_bisect_index(
    rows: DataFrame, name: str, value: Column, sorted_array: Column, max_length: int
) -> DataFrame:
    """Add a column counting the elements of ``sorted_array`` that are less than ``value``.

    The binary search is unrolled into projections and supports arrays of up to ``max_length`` elements.
    """
    rows = rows.withColumn(name, F.lit(0))
    index = F.col(name)
    for step in (1 << bit for bit in reversed(range(max_length.bit_length()))):
        should_advance = F.get(sorted_array, index + (step - 1)) < value
        rows = rows.withColumn(
            name, F.when(should_advance, index + step).otherwise(index)
        )
    return rows


def with_row_number(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    name: str,
    sample: Sample | None = None,
    after: int = 0,
) -> DataFrame:
    """Add consecutive global row numbers, sorted ascending by ``order_by`` and starting at ``after + 1``."""
    ranked = OrderedGroups(sample or Sample.of(rows), order_by).scan(
        rows, **{name: RowNumber()}
    )
    return ranked.withColumn(name, F.col(name) + after)
