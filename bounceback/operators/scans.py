"""Window functions that can be computed slice by slice, for ``OrderedGroups.scan``."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing


@dataclass(frozen=True)
class Scan:
    """A window function decomposed into four steps so that slices can be processed in parallel.

    Attributes:
        within: Computes the local result, given the window over one slice's rows.
        summary: Computes a slice's partial aggregate for other slices, given the row sort key.
        carried: Computes the value carried into a slice, given the partial aggregates and the
            window over the slices.
        combine: Merges ``within`` and ``carried`` into the final result. The carried value is
            null in unsliced groups.
    """

    within: Callable[[WindowSpec], Column]
    summary: Callable[[Column], Column]
    carried: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: Column | str) -> Scan:
    """Return the cumulative sum through the current row, or 0 until the first non-null value."""
    return Scan(
        within=lambda window: F.coalesce(
            F.sum(value).over(window.rowsBetween(_FIRST, 0)), F.lit(0)
        ),
        summary=lambda sort_key: F.sum(value),
        carried=lambda partials, window: F.sum(partials).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=lambda within, carried: within + F.coalesce(carried, F.lit(0)),
    )


def row_number() -> Scan:
    """Return the 1-based row number within the group."""
    return running_sum(F.lit(1))


def preceding_max(value: Column | str) -> Scan:
    """Return the maximum over all rows before the current row."""
    return _preceding_extremum_scan(F.max, F.greatest, value)


def preceding_min(value: Column | str) -> Scan:
    """Return the minimum over all rows before the current row."""
    return _preceding_extremum_scan(F.min, F.least, value)


def group_sum(value: Column | str) -> Scan:
    """Return the sum over the whole group."""
    return _group_aggregate_scan(F.sum, value)


def group_max(value: Column | str) -> Scan:
    """Return the maximum over the whole group."""
    return _group_aggregate_scan(F.max, value)


def next_row(*columns: str) -> Scan:
    """Return the next row's ``columns`` as a struct, or null for a group's last row."""
    return _adjacent_row_scan(F.lead, F.min_by, columns)


def previous_row(*columns: str) -> Scan:
    """Return the previous row's ``columns`` as a struct, or null for a group's first row."""
    return _adjacent_row_scan(F.lag, F.max_by, columns)


def _preceding_extremum_scan(
    agg_fn: Callable[..., Column],
    combine_fn: Callable[..., Column],
    value: Column | str,
) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(window.rowsBetween(_FIRST, -1)),
        summary=lambda sort_key: agg_fn(value),
        carried=lambda partials, window: agg_fn(partials).over(
            window.rowsBetween(_FIRST, -1)
        ),
        combine=combine_fn,
    )


def _group_aggregate_scan(agg_fn: Callable[..., Column], value: Column | str) -> Scan:
    return Scan(
        within=lambda window: agg_fn(value).over(window.rowsBetween(_FIRST, _LAST)),
        summary=lambda sort_key: agg_fn(value),
        carried=lambda partials, window: agg_fn(partials).over(
            window.rowsBetween(_FIRST, _LAST)
        ),
        combine=lambda within, carried: F.coalesce(carried, within),
    )


def _adjacent_row_scan(
    offset_fn: Callable[..., Column],
    boundary_agg_fn: Callable[..., Column],
    columns: tuple[str, ...],
) -> Scan:
    def get_adjacent_row(window: WindowSpec) -> Column:
        fields = (offset_fn(name).over(window).alias(name) for name in columns)
        return F.when(offset_fn(F.lit(True)).over(window), F.struct(*fields))

    return Scan(
        within=get_adjacent_row,
        summary=lambda sort_key: boundary_agg_fn(F.struct(*columns), sort_key),
        carried=lambda boundary_rows, window: offset_fn(boundary_rows).over(window),
        combine=F.coalesce,
    )
