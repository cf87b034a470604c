"""DataFrame helpers that keep partitions balanced when keys are skewed."""

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bounceback.workspace import materialize


def row_identity() -> Column:
    """Build a null-safe join key from ``doc_id`` and a hash of ``text``."""
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def unique_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def materialize_with_row_keys(df: DataFrame) -> DataFrame:
    """Add a unique ``row`` key and materialize ``df`` so the keys are stable across retries."""
    return materialize(df.withColumn("row", F.monotonically_increasing_id()))


def salted_join(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Perform a salted inner or left join that distributes skewed keys across tasks.

    ``left_df`` is salted by hashing its ``salt_by`` column, and each ``right_df`` row is replicated
    only for the salts used by its key. ``left_df`` is read twice, so it should be materialized.
    """
    n_salts = int(left_df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salted_df = left_df.withColumn("salt", F.pmod(F.xxhash64(salt_by), F.lit(n_salts)))
    key_salts_df = salted_df.groupBy(join_key).agg(F.collect_set("salt").alias("salt"))
    replicated_df = key_salts_df.join(right_df, join_key).withColumn(
        "salt", F.explode("salt")
    )
    return salted_df.join(replicated_df, [join_key, "salt"], how).drop("salt")


def add_row_numbers(
    df: DataFrame,
    output_col: str,
    order_by: Sequence[Column | str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add zero-based row numbers per ``within`` group. ``order_by`` must have no ties.

    Rows are range-partitioned, so a group can span any number of tasks. Intended for a small number
    of groups, because one offset is broadcast per partition and per group boundary.
    """
    sort_keys = [*within, *order_by]
    sorted_df = materialize(
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("_run", F.struct(*within, F.spark_partition_id().alias("range")))
        .withColumn("_tick", F.monotonically_increasing_id())
    )
    window = Window.partitionBy(*(f"_run.{column}" for column in within)).orderBy(
        "_run.range"
    )
    offsets_df = materialize(
        sorted_df.groupBy("_run")
        .agg(F.count("*").alias("rows"), F.max("_tick").alias("last_tick"))
        .coalesce(1)
        .select(
            "_run",
            (F.sum("rows").over(window) - 1 - F.col("last_tick")).alias("_shift"),
        )
    )
    return sorted_df.join(F.broadcast(offsets_df), "_run").select(
        *df.columns, (F.col("_tick") + F.col("_shift")).alias(output_col)
    )
