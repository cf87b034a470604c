"""Data skew handling: detect groups too large for one task and distribute them across tasks.

Hot groups and their slice boundaries are estimated from a random sample, as in range
partitioning. The estimates affect only how work is distributed: every row is processed, and the
results are the same for any sample.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import pairwise
from typing import Self

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from bounceback.functions.integers import flag
from bounceback.workspace import materialize_apart

SLICE_COL = "_slice"
IS_HOT_COL = "_hot"
MIN_SLICE_ROWS_SETTING = "spark.bounceback.minSliceRows"
DEFAULT_MIN_SLICE_ROWS = 10_000

_SLICES_PER_TASK = 4
_MAX_SLICES = 2**15
_MAX_BOUNDARIES = 2**18
_SAMPLES_PER_SLICE = 32
_SAMPLE_SEED = 7


@dataclass(frozen=True)
class HotGroups:
    """The groups whose estimated row count exceeds the target slice size.

    A slice is a fraction of an average shuffle partition, so there are at most a few hot groups
    per task, up to a fixed limit, regardless of data size.
    """

    keys: list[str]
    is_hot: Column
    slice_rows: int

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str]) -> Self | None:
        """Detect hot groups by sampling the key columns; return ``None`` if there are none."""
        spark = df.sparkSession
        min_slice_rows = int(
            spark.conf.get(MIN_SLICE_ROWS_SETTING, str(DEFAULT_MIN_SLICE_ROWS))
        )
        num_slices = min(
            _SLICES_PER_TASK * _get_shuffle_parallelism(spark), _MAX_SLICES
        )
        sample_fraction = min(1.0, _SAMPLES_PER_SLICE / min_slice_rows)
        size_estimates = (
            df.sample(sample_fraction, _SAMPLE_SEED)
            .groupingSets([list(keys), []], *keys)
            .agg(
                (F.count("*") / sample_fraction).alias("_size"),
                F.grouping_id().alias("_is_total"),
            )
            .where(F.col("_size") > min_slice_rows)
            .withColumn("_hash", F.xxhash64(*keys))
            .orderBy(F.desc("_is_total"), F.desc("_size"))
            .take(num_slices + 1)
        )
        if not size_estimates:
            return None
        total, *groups = size_estimates
        slice_rows = max(min_slice_rows, int(total["_size"] / num_slices))
        hot_groups = [group for group in groups if group["_size"] > slice_rows]
        return (
            cls(list(keys), _matches_group_keys(hot_groups, keys), slice_rows)
            if hot_groups
            else None
        )

    def set_apart(self, df: DataFrame) -> tuple[DataFrame, Self]:
        """Materialize ``df`` with hot rows in a separate partition directory.

        Also return a copy of this object whose ``is_hot`` predicate selects that partition.
        """
        materialized = materialize_apart(
            df.withColumn(IS_HOT_COL, flag(self.is_hot)), IS_HOT_COL
        )
        return materialized, replace(self, is_hot=F.col(IS_HOT_COL) == 1)


@dataclass(frozen=True)
class SliceBoundaries:
    """The sort key boundaries that range-partition hot groups into consecutive slices.

    Attributes:
        table: One row per hot group, with its sorted boundaries in ``_cuts``. The total number of
            boundaries is capped, so this table and any with a row per slice are safe to broadcast.
        longest: The maximum number of boundaries in any group.
        has_heavy_ties: Whether rows that share a single sort key fill an entire slice.
    """

    groups: HotGroups
    table: DataFrame
    longest: int
    has_heavy_ties: bool

    @classmethod
    def plan(
        cls, hot_groups: HotGroups, df: DataFrame, place: Sequence[Column]
    ) -> Self:
        """Estimate boundaries that split each hot group evenly by the sort key ``place``."""
        stride = min(_SAMPLES_PER_SLICE, hot_groups.slice_rows)
        group_window = Window.partitionBy(*hot_groups.keys).orderBy("_place")
        boundaries_df = (
            df.where(hot_groups.is_hot)
            .sample(stride / hot_groups.slice_rows, _SAMPLE_SEED)
            .withColumn("_place", _as_struct(place))
            .withColumn("_probe", F.row_number().over(group_window))
            .where(F.col("_probe") % stride == 0)
            .limit(_MAX_BOUNDARIES)
            .groupBy(*hot_groups.keys)
            .agg(F.sort_array(F.collect_list("_place")).alias("_cuts"))
        )
        # Collect to freeze the sample: all later steps and retries must see the same boundaries.
        arrow_table = boundaries_df.toArrow()
        group_boundaries = arrow_table["_cuts"].to_pylist()
        return cls(
            hot_groups,
            df.sparkSession.createDataFrame(arrow_table, boundaries_df.schema),
            longest=max(map(len, group_boundaries), default=0),
            has_heavy_ties=any(
                a == b
                for boundaries in group_boundaries
                for a, b in pairwise(boundaries)
            ),
        )

    def assign(self, df: DataFrame, place: Sequence[Column]) -> DataFrame:
        """Add the slice index: the number of group boundaries at or before the sort key ``place``.

        The binary search is unrolled into plain projections, which support code generation; a
        higher-order function would be interpreted and many times slower.
        """
        df = df.join(F.broadcast(self.table), self.groups.keys, "left")
        df = df.withColumns({"_place": _as_struct(place), SLICE_COL: F.lit(0)})
        for bit in reversed(range(self.longest.bit_length())):
            step = 1 << bit
            boundary_reached = F.get("_cuts", F.col(SLICE_COL) + (step - 1)) <= F.col(
                "_place"
            )
            df = df.withColumn(
                SLICE_COL,
                F.col(SLICE_COL) + F.when(boundary_reached, step).otherwise(0),
            )
        return df.drop("_cuts", "_place")

    def copy_to_slices(self, per_group_df: DataFrame) -> DataFrame:
        """Replicate each group's row to each of its slices."""
        boundary_counts = self.table.select(
            *self.groups.keys, F.size("_cuts").alias("_last")
        )
        return (
            per_group_df.join(F.broadcast(boundary_counts), self.groups.keys, "left")
            .withColumn(
                SLICE_COL,
                F.explode(F.sequence(F.lit(0), F.coalesce("_last", F.lit(0)))),
            )
            .drop("_last")
        )


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join to a lookup table with at most one row per ``key``.

    Lookup rows for hot keys are broadcast, so the matching rows of ``df`` are not shuffled.
    """
    hot_groups = HotGroups.find(df, [key])
    if not hot_groups:
        return df.join(lookup_df, key, how)
    hot_joined = df.where(hot_groups.is_hot).join(
        F.broadcast(lookup_df.where(hot_groups.is_hot)), key, how
    )
    return (
        df.where(~hot_groups.is_hot).join(lookup_df, key, how).unionByName(hot_joined)
    )


def _get_shuffle_parallelism(spark: SparkSession) -> int:
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    num_partitions = int(
        initial_partitions or spark.conf.get("spark.sql.shuffle.partitions")
    )
    return max(num_partitions, spark.sparkContext.defaultParallelism)


def _matches_group_keys(groups: Sequence[Row], keys: Sequence[str]) -> Column:
    """Build a never-null membership predicate whose per-column IN lists support pushdown."""
    predicate = F.lit(True)
    for key in keys:
        values = {group[key] for group in groups}
        matches_value = F.isnotnull(key) & F.col(key).isin(sorted(values - {None}))
        predicate &= matches_value | F.isnull(key) if None in values else matches_value
    if len(keys) > 1:
        predicate &= F.xxhash64(*keys).isin([group["_hash"] for group in groups])
    return predicate


def _as_struct(place: Sequence[Column]) -> Column:
    return F.struct(
        *(column.alias(f"place_{index}") for index, column in enumerate(place))
    )
