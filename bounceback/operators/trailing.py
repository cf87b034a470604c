"""Trailing window row counts, computed in linear time for groups of any size.

Spark recomputes a sliding window frame for every row. This module instead subtracts two running
counts: rows at least 1 position earlier, minus rows earlier by more than the window size.
"""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from bounceback.operators.ordered import OrderedGroups
from bounceback.operators.scans import Scan, running_sum
from bounceback.operators.skew import SLICE_COL, SliceBoundaries

_DELAY_COL = "_delay"


def with_trailing_counts(
    groups: OrderedGroups, window_sizes: Mapping[str, int]
) -> OrderedGroups:
    """Count the group's rows in ``[position - size, position)`` for each named window size.

    The position is the first sort column and must be a non-null integer. This step needs its own
    slice boundaries for hot groups, so call it first to plan them once and shuffle only once.
    """
    delays = sorted({1, *(size + 1 for size in window_sizes.values())})
    count_scans = {
        f"_back_{delay}": _delayed_count_scan(groups, delay) for delay in delays
    }
    trailing_counts = {
        name: F.col("_back_1") - F.col(f"_back_{size + 1}")
        for name, size in window_sizes.items()
    }
    return (
        with_delay_markers(groups, delays)
        .scan(**count_scans)
        .where(F.isnull(_DELAY_COL))
        .with_columns(**trailing_counts)
        .drop(_DELAY_COL, *count_scans)
    )


def with_delay_markers(groups: OrderedGroups, delays: Sequence[int]) -> OrderedGroups:
    """Add a marker row with a null payload for each delay and each row of a hot group.

    The marker goes in the slice containing ``position + delay``, where the original row enters the
    delayed count. That slice counts the marker for rows from that position onward, and all later
    slices receive it in their carried total. Slice boundaries are planned with the markers
    included, since markers may cluster in ranges with few or no original rows.
    """
    null_delay = F.lit(None).cast("long")
    if not (hot_groups := groups.hot):
        return groups.with_columns(**{_DELAY_COL: null_delay})

    delay_array = F.when(hot_groups.is_hot, F.array(null_delay, *map(F.lit, delays)))
    with_markers = groups.sliced_rows.drop(SLICE_COL).withColumn(
        _DELAY_COL, F.explode_outer(delay_array)
    )
    position, *tie_breakers = map(F.col, groups.order)
    is_original = F.isnull(_DELAY_COL)
    sort_key = [position + F.coalesce(_DELAY_COL, F.lit(0)), is_original, *tie_breakers]
    boundaries = SliceBoundaries.plan(hot_groups, with_markers, sort_key)

    payload_cols = set(groups.rows.columns) - {*groups.keys, groups.order[0]}
    masked_payload = {name: F.when(is_original, F.col(name)) for name in payload_cols}
    return replace(
        groups,
        sliced_rows=boundaries.assign(with_markers, sort_key).withColumns(
            masked_payload
        ),
        cuts=boundaries,
    )


def _delayed_count_scan(groups: OrderedGroups, delay: int) -> Scan:
    """Build a running count of the markers for ``delay``, or of the rows in an unsliced group."""
    increment = F.lit(1)
    if groups.hot:
        increment = F.when(~groups.hot.is_hot | (F.col(_DELAY_COL) == delay), 1)

    def count_within_slice(window: WindowSpec) -> Column:
        delayed_window = window.orderBy(groups.order[0]).rangeBetween(
            Window.unboundedPreceding, -delay
        )
        return F.count(increment).over(delayed_window)

    return replace(running_sum(increment), within=count_within_slice)
