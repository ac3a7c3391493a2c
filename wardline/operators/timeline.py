"""Window functions that stay parallel on skewed partition keys.

``Window.partitionBy("patient_id")`` sorts all of a patient's rows in one task, and the placeholder
ID for unidentified patients, or one flapping bed sensor, can account for a third of a table. A
:class:`Timeline` splits these hot keys into slices of consecutive rows:

1. Sampling finds the hot keys and their slice boundaries; see :mod:`wardline.operators.slicing`.
2. The window is partitioned by key *and slice*, which spreads a hot key across tasks.
3. Each slice is also aggregated to one summary row, such as its last value or its sum. A window
   over these few rows computes each slice's carry-over from the others, which is broadcast back.

The result is identical to a standard window. Slice boundaries only affect how work is distributed,
and without hot keys the query plan is just the standard window.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wardline.operators.slicing import IS_HOT, SLICE, find_slice_boundaries

Order = Sequence[Column | str]

_RUNNING_FRAME = (Window.unboundedPreceding, Window.currentRow)
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_UNBOUNDED_FRAME = (Window.unboundedPreceding, Window.unboundedFollowing)


@dataclass(frozen=True)
class Measure:
    """A window function decomposed so that it can be computed per slice and then merged.

    Attributes:
        within: Computes the partial result within a slice, given the slice's window.
        summary: Aggregates a whole slice, given each row's sort key.
        inherited: Computes the carry-over from other slices, given the summaries and their window.
        combine: Merges ``within`` and ``inherited``; the latter is null for an unsliced key.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    inherited: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def previous_value(col_name: str) -> Measure:
    """Return the column's value in the previous row, like ``lag``."""
    return _offset_measure(col_name, F.lag, F.max_by)


def next_value(col_name: str) -> Measure:
    """Return the column's value in the next row, like ``lead``."""
    return _offset_measure(col_name, F.lead, F.min_by)


def running_count(condition: Column | None = None) -> Measure:
    """Count rows matching ``condition`` through the current row; defaults to the row number."""
    return running_sum(F.lit(1) if condition is None else condition.cast("int"))


def running_sum(value: Column | str) -> Measure:
    """Return the cumulative sum through the current row, or 0 before the first non-null value."""
    return _running_measure(
        value, F.sum, _RUNNING_FRAME, lambda a, b: F.zeroifnull(a) + F.zeroifnull(b)
    )


def running_max(value: Column | str) -> Measure:
    """Return the cumulative maximum through the current row."""
    return _running_measure(value, F.max, _RUNNING_FRAME, F.greatest)


def running_min(value: Column | str) -> Measure:
    """Return the cumulative minimum through the current row."""
    return _running_measure(value, F.min, _RUNNING_FRAME, F.least)


def max_before(value: Column | str) -> Measure:
    """Return the maximum over all preceding rows, excluding the current row."""
    return _running_measure(value, F.max, _PRECEDING_FRAME, F.greatest)


def total_count(condition: Column | None = None) -> Measure:
    """Count the rows matching ``condition`` for each key; defaults to all of the key's rows."""
    count_expr = F.count("*") if condition is None else F.count_if(condition)
    return Measure(
        within=lambda window: count_expr.over(window.rowsBetween(*_UNBOUNDED_FRAME)),
        summary=lambda sort_key: count_expr,
        inherited=lambda counts, window: F.sum(counts).over(
            window.rowsBetween(*_UNBOUNDED_FRAME)
        ),
        combine=lambda within, inherited: F.coalesce(inherited, within),
    )


def _offset_measure(
    col_name: str, offset_fn: Callable, boundary_fn: Callable
) -> Measure:
    # The struct distinguishes an adjacent row with a null value from no adjacent row in the slice.
    wrapped = F.struct(F.col(col_name).alias("value"))
    return Measure(
        within=lambda window: offset_fn(wrapped).over(window),
        summary=lambda sort_key: boundary_fn(wrapped, sort_key),
        inherited=lambda boundary_values, window: offset_fn(boundary_values).over(
            window
        ),
        combine=lambda within, inherited: F.coalesce(within, inherited)["value"],
    )


def _running_measure(
    value: Column | str, agg_fn: Callable, frame: tuple[int, int], combine_fn: Callable
) -> Measure:
    return Measure(
        within=lambda window: agg_fn(value).over(window.rowsBetween(*frame)),
        summary=lambda sort_key: agg_fn(value),
        inherited=lambda partials, window: agg_fn(partials).over(
            window.rowsBetween(*_PRECEDING_FRAME)
        ),
        combine=combine_fn,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each partition key. Chained steps share one shuffle and one sort."""

    _rows: DataFrame
    _keys: Sequence[str]
    _order: Sequence[str]
    _is_cut: bool

    @classmethod
    def of(cls, rows: DataFrame, keys: Sequence[str], order: Order) -> "Timeline":
        """Build a timeline of ``rows`` partitioned by ``keys``. Null keys form one group.

        ``rows`` is scanned more than once, so pass a stored or staged table, or a cheap view of it.

        Args:
            order: Column names or plain expressions, sorted ascending with nulls first. Rows that
                tie on all of them always share a slice, so end with a unique tiebreaker.
        """
        # Spark only reuses a sort order in later steps if the sort expressions are named columns.
        sort_cols = [
            expr if isinstance(expr, str) else f"_order_{i}"
            for i, expr in enumerate(order)
        ]
        sort_exprs = {
            name: expr
            for name, expr in zip(sort_cols, order)
            if not isinstance(expr, str)
        }
        rows = rows.withColumns(sort_exprs)
        bounds = find_slice_boundaries(rows, keys, sort_cols)
        return cls(
            bounds.apply(rows) if bounds else rows, keys, sort_cols, bounds is not None
        )

    @property
    def rows(self) -> DataFrame:
        return self._rows.drop(
            SLICE, IS_HOT, *(f"_order_{i}" for i in range(len(self._order)))
        )

    def where(self, condition: Column) -> "Timeline":
        """Filter the rows. Later measures see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def derive(self, **columns: Column) -> "Timeline":
        """Add non-window columns for later measures to use."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def annotate(self, **measures: Measure) -> "Timeline":
        """Add one column per measure."""
        # Partitioning by IS_HOT lets later summaries push their hot-key filter down to the scan.
        partition_cols = [*self._keys, SLICE, IS_HOT] if self._is_cut else self._keys
        window = Window.partitionBy(*partition_cols).orderBy(*self._order)
        df = self._rows.withColumns(
            {name: m.within(window) for name, m in measures.items()}
        )
        inherited = {name: F.lit(None) for name in measures}
        if self._is_cut:
            join_condition = F.struct(*self._keys, SLICE) == F.col("_heir")
            df = df.join(
                F.broadcast(self._inheritances(measures)), join_condition, "left"
            )
            inherited = {name: F.col(f"_inherited_{name}") for name in measures}
        combined = {
            name: m.combine(F.col(name), inherited[name])
            for name, m in measures.items()
        }
        temp_cols = ["_heir", *(f"_inherited_{name}" for name in measures)]
        return replace(self, _rows=df.withColumns(combined).drop(*temp_cols))

    def _inheritances(self, measures: dict[str, Measure]) -> DataFrame:
        """Compute the carry-over values, with one row per slice of a hot key.

        The result has at most ``2 * MAX_SLICE_BOUNDARIES`` rows, so it is safe to broadcast.
        """
        sort_key = F.struct(*self._order)
        summaries = (
            self._rows.where(IS_HOT)
            .groupBy(SLICE, *self._keys)
            .agg(*(m.summary(sort_key).alias(name) for name, m in measures.items()))
        )
        window = Window.partitionBy(*self._keys).orderBy(SLICE)
        inherited = (
            measure.inherited(F.col(name), window).alias(f"_inherited_{name}")
            for name, measure in measures.items()
        )
        return summaries.select(F.struct(*self._keys, SLICE).alias("_heir"), *inherited)


def annotate(
    rows: DataFrame, keys: Sequence[str], order: Order, /, **measures: Measure
) -> DataFrame:
    """Add window measures to ``rows`` in one step. See :meth:`Timeline.of`."""
    return Timeline.of(rows, keys, order).annotate(**measures).rows
