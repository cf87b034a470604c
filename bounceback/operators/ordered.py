"""Exact, skew-aware window functions and lookup joins over groups of any size.

``Window.partitionBy(key)`` sends a whole group to one task, which fails when one patient or one
model holds a large share of the rows. This module range-partitions such hot groups into slices.
Windows run per slice, and a one-row summary of each slice propagates results across slice
boundaries. Other groups are not split, and rows are shuffled once however many steps are chained.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.operators.scans import Scan
from bounceback.operators.skew import IS_HOT_COL, SLICE_COL, SliceBoundaries, HotGroups

TieAggregations = Mapping[str, Callable[[str], Column]]


@dataclass(frozen=True)
class OrderedGroups:
    """Rows grouped by non-null ``keys`` and sorted by ``order``, ascending with nulls first."""

    sliced_rows: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    hot: HotGroups | None
    cuts: SliceBoundaries | None = None

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        merge_ties: TieAggregations | None = None,
    ) -> Self:
        """Detect and slice the hot groups in ``df``, which should be cheap to read repeatedly."""
        return cls(df, keys, order, HotGroups.find(df, keys)).cut(merge_ties)

    @classmethod
    def of_costly(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Self:
        """Group a DataFrame that is expensive to recompute.

        The keys are read once and the other columns once, whatever steps follow. If a group is
        hot, all columns are materialized, so select the needed ones first. Boundary planning and
        slice summaries then read only the hot rows. Boundaries are computed when first needed.
        """
        hot_groups = HotGroups.find(df, keys)
        if hot_groups:
            df, hot_groups = hot_groups.set_apart(df)
        return cls(df, keys, order, hot_groups)

    def cut(self, merge_ties: TieAggregations | None = None) -> Self:
        """Split the hot groups into slices, unless they are already split.

        Args:
            merge_ties: Aggregate functions by column name. Required when ``order`` is not unique
                within a group, because tied rows cannot be split across slices. If there are
                enough ties to fill a slice, rows that differ only in these columns are
                aggregated first.
        """
        if self.cuts or not self.hot:
            return self
        df = self.sliced_rows
        sort_cols = [F.col(name) for name in self.order]
        boundaries = SliceBoundaries.plan(self.hot, df, sort_cols)
        if merge_ties and boundaries.has_heavy_ties:
            df = _aggregate_ties(df, self.hot.is_hot, merge_ties)
        return replace(
            self, sliced_rows=boundaries.assign(df, sort_cols), cuts=boundaries
        )

    @property
    def rows(self) -> DataFrame:
        """The underlying DataFrame without the internal skew-handling columns."""
        return self.sliced_rows.drop(SLICE_COL, IS_HOT_COL)

    def where(self, condition: Column) -> Self:
        """Filter rows by ``condition``. Later scans see only the matching rows."""
        return self._holding(self.sliced_rows.where(condition))

    def with_columns(self, **columns: Column) -> Self:
        """Add columns from row-level expressions."""
        return self._holding(self.sliced_rows.withColumns(columns))

    def drop(self, *names: str) -> Self:
        """Drop the named columns, which must not be grouping or sort keys."""
        return self._holding(self.sliced_rows.drop(*names))

    def attach(self, lookup: DataFrame, how: str = "left") -> Self:
        """Join a lookup table with at most one row per group.

        The slice ID serves as the salt: a hot group's lookup row is replicated to each of its
        slices, so the join is balanced and reuses the window partitioning.
        """
        if self.hot and not self.cuts:
            return self.cut().attach(lookup, how)
        if self.cuts:
            lookup = self.cuts.copy_to_slices(lookup)
        return self._holding(self.sliced_rows.join(lookup, self._partition, how))

    def scan(self, **scans: Scan) -> Self:
        """Add one new column per named window function from ``bounceback.operators.scans``."""
        if self.hot and not self.cuts:
            return self.cut().scan(**scans)
        window = Window.partitionBy(*self._partition).orderBy(*self.order)
        df = self.sliced_rows.select(
            "*", *(scan.within(window).alias(name) for name, scan in scans.items())
        )
        if self.cuts:
            # Safe to broadcast: one row per hot slice, and boundary planning caps the slice count.
            carryover_df = F.broadcast(self._carried_across_cuts(scans))
            combined_cols = {
                name: scan.combine(F.col(name), F.col("_carried")[name])
                for name, scan in scans.items()
            }
            df = df.join(carryover_df, self._partition, "left").withColumns(
                combined_cols
            )
        return self._holding(df.drop("_carried"))

    @property
    def _partition(self) -> list[str]:
        return [*self.keys, SLICE_COL] if self.cuts else list(self.keys)

    def _holding(self, sliced_rows: DataFrame) -> Self:
        return replace(self, sliced_rows=sliced_rows)

    def _carried_across_cuts(self, scans: Mapping[str, Scan]) -> DataFrame:
        sort_key = F.struct(*self.order)
        slice_window = Window.partitionBy(*self.keys).orderBy(SLICE_COL)
        carryover_cols = (
            scan.carried(F.col(name), slice_window).alias(name)
            for name, scan in scans.items()
        )
        return (
            self.sliced_rows.where(self.hot.is_hot)
            .groupBy(*self._partition)
            .agg(*(scan.summary(sort_key).alias(name) for name, scan in scans.items()))
            .select(*self._partition, F.struct(*carryover_cols).alias("_carried"))
        )


def _aggregate_ties(
    df: DataFrame, is_hot: Column, aggregations: TieAggregations
) -> DataFrame:
    aggregated = (
        df.where(is_hot)
        .groupBy(*(name for name in df.columns if name not in aggregations))
        .agg(*(agg_fn(name).alias(name) for name, agg_fn in aggregations.items()))
    )
    return df.where(~is_hot).unionByName(aggregated)
