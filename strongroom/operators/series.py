"""Skew-tolerant window functions over each key's rows in time order.

A regular window sorts all rows for a key in one task. A `Series` does the same when there are no hot keys,
using one shuffle for a whole chain of steps. Otherwise it splits the hot keys into time slices, evaluates
the window within each slice, and combines that with values carried over from the other slices, which needs
one summary row per slice. Both strategies give the same result.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from strongroom.functions.columns import differs_from
from strongroom.operators.picking import KEY_HASH, deduplicate_by_order, with_key_hash
from strongroom.operators.slicing import HOT_KEY, SLICE, Skew, measure_skew, with_slices


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into steps that can be evaluated per slice."""

    within_slice: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def lag_scan(*columns: str) -> Scan:
    """Build a scan that returns `columns` from the previous row as a struct, or null on a key's first row."""
    row = F.struct(*columns)
    return Scan(
        within_slice=lambda window: F.lag(row).over(window),
        summary=lambda order: F.max_by(row, order),
        carry=lambda last_row, carry_window: F.lag(last_row).over(carry_window),
        combine=F.coalesce,
    )


def lead_scan(*columns: str) -> Scan:
    """Build a scan that returns `columns` from the next row as a struct, or null on a key's last row."""
    row = F.struct(*columns)
    return Scan(
        within_slice=lambda window: F.lead(row).over(window),
        summary=lambda order: F.min_by(row, order),
        carry=lambda first_row, carry_window: F.lead(first_row).over(carry_window),
        combine=F.coalesce,
    )


def row_number_scan() -> Scan:
    """Build a scan that numbers the rows within each key, starting at 1."""
    return Scan(
        within_slice=lambda window: F.row_number().over(window).cast("bigint"),
        summary=lambda order: F.count("*"),
        carry=lambda count, carry_window: F.sum(count).over(
            _cumulative_window(carry_window, -1)
        ),
        combine=_add_carry,
    )


def running_sum(value: Column) -> Scan:
    """Build a scan for the running integer sum per key, including the current row. Nulls count as 0."""
    amount = F.coalesce(value.cast("bigint"), F.lit(0))
    return Scan(
        within_slice=lambda window: F.sum(amount).over(_cumulative_window(window, 0)),
        summary=lambda order: F.sum(amount),
        carry=lambda total, carry_window: F.sum(total).over(
            _cumulative_window(carry_window, -1)
        ),
        combine=_add_carry,
    )


def running_max(value: Column, include_current: bool = True) -> Scan:
    """Build a scan for the running maximum per key. Apply it to `struct(time, ...)` to forward-fill a value."""
    return Scan(
        within_slice=lambda window: F.max(value).over(
            _cumulative_window(window, 0 if include_current else -1)
        ),
        summary=lambda order: F.max(value),
        carry=lambda slice_max, carry_window: F.max(slice_max).over(
            _cumulative_window(carry_window, -1)
        ),
        combine=F.greatest,
    )


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


def _add_carry(within_slice: Column, carried: Column) -> Column:
    return within_slice + F.coalesce(carried, F.lit(0))


@dataclass(frozen=True)
class Series:
    """Ordered rows partitioned by key. Create one with `Series.of` and read the result from `rows`."""

    _rows: DataFrame
    _key: tuple[str, ...]
    _order: tuple[str, ...]
    _skew: Skew | None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        key: Sequence[str],
        order: Sequence[str],
        *,
        first_by: Sequence[str] | None = None,
        last_by: Sequence[str] | None = None,
    ) -> "Series":
        """Create a series partitioned by `key` and sorted by ascending `order`.

        Rows that tie on key and order are deduplicated to the first by `first_by` or the last by `last_by`;
        `first_by=()` just drops duplicates. If neither is given, the input must have no ties.
        """
        skew = measure_skew(df, key)
        has_ties = first_by is not None or last_by is not None
        if has_ties and skew is None and key:
            # Without hot keys, deduplication, the windows and any later step on this key can share one shuffle.
            df = df.repartition(*key)
        # The hash does not compress, so add it after that shuffle.
        partition_by, df = (
            ((KEY_HASH, *key), with_key_hash(df, key)) if key else ((), df)
        )
        if has_ties:
            tie_order, agg_func = (
                (last_by, F.max) if first_by is None else (first_by, F.min)
            )
            df = deduplicate_by_order(df, [*partition_by, *order], tie_order, agg_func)
        return cls(df, partition_by, (), skew).along(order)

    @property
    def rows(self) -> DataFrame:
        """The resulting DataFrame, with derived columns included and internal columns dropped."""
        return self._rows.drop(KEY_HASH, HOT_KEY, SLICE)

    def along(self, order: Sequence[str]) -> "Series":
        """Reorder the series by `order`. Without hot keys, this needs a sort but no shuffle."""
        df = self._rows
        if self._skew is not None:
            df = with_slices(df.drop(HOT_KEY, SLICE), self._key, order, self._skew)
        return replace(self, _rows=df, _order=tuple(order))

    def where(self, condition: Column) -> "Series":
        """Filter rows by `condition`. Later scans see only the matching rows."""
        return replace(self, _rows=self._rows.where(condition))

    def derive(self, **columns: Column) -> "Series":
        """Add or replace columns other than the key and order columns."""
        return replace(self, _rows=self._rows.withColumns(columns))

    def drop(self, *columns: str) -> "Series":
        """Drop columns other than the key and order columns."""
        return replace(self, _rows=self._rows.drop(*columns))

    def changes(self, *columns: str) -> "Series":
        """Drop consecutive duplicates on `columns` within each key: A A B A becomes A B A."""
        return (
            self.annotate(_compared=lag_scan(*columns))
            .where(is_change("_compared", columns))
            .drop("_compared")
        )

    def annotate(self, **scans: Scan) -> "Series":
        """Add one column per scan."""
        if SLICE in self._rows.columns:
            return replace(self, _rows=self._annotate_by_slice(scans))
        window = Window.partitionBy(*self._key).orderBy(*self._order)
        return self.derive(
            **{name: scan.within_slice(window) for name, scan in scans.items()}
        )

    def _annotate_by_slice(self, scans: dict[str, Scan]) -> DataFrame:
        carry_columns = {name: f"_carried_{name}" for name in scans}
        aggregates = (
            scan.summary(F.struct(*self._order)).alias(carry_columns[name])
            for name, scan in scans.items()
        )
        hot_rows = self._rows.where(F.col(HOT_KEY).isNotNull())
        summaries = hot_rows.groupBy(SLICE).agg(
            F.max(HOT_KEY).alias(HOT_KEY), *aggregates
        )
        carry_window = Window.partitionBy(HOT_KEY).orderBy(SLICE)
        carry_df = summaries.withColumns(
            {
                carry_columns[name]: scan.carry(
                    F.col(carry_columns[name]), carry_window
                )
                for name, scan in scans.items()
            }
        )
        window = Window.partitionBy(*self._key, SLICE).orderBy(*self._order)
        partial_results = self._rows.withColumns(
            {name: scan.within_slice(window) for name, scan in scans.items()}
        )
        final_columns = {
            name: scan.combine(F.col(name), F.col(carry_columns[name]))
            for name, scan in scans.items()
        }
        # Safe to broadcast: there is one row per slice, and `with_slices` caps the number of slices.
        joined = partial_results.join(
            F.broadcast(carry_df.drop(HOT_KEY)), SLICE, "left"
        )
        return joined.withColumns(final_columns).drop(*carry_columns.values())


def is_change(previous_row: str, columns: Sequence[str]) -> Column:
    """Return a condition that is true if there is no previous row or it differs in any of `columns`."""
    return F.col(previous_row).isNull() | differs_from(previous_row, columns)
