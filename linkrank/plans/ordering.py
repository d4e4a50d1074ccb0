"""Top-k selection and row numbering that never sort a whole table or group in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linkrank.plans.checkpoints import checkpoint_lookup_table, materialize

# Groups above this size are too large for a window function, which sorts each group in one task.
MAX_WINDOW_ROWS = 100_000


def select_top_k(
    df: DataFrame, k: int, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per group, with a 1-based int ``position``.

    Each task emits only its local top ``k`` rows per group. (For groups, Spark applies this only
    up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which defaults to 1000.)
    """
    if not per:
        # Spark warns about the unpartitioned window, but after this limit it only sees k rows.
        df = df.orderBy(*order_by).limit(k)
    position = F.row_number().over(Window.partitionBy(*per).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= k)


def with_positions(
    df: DataFrame, order_by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number, overall or per group, as a long ``position`` column.

    ``order_by`` must leave no ties within a group. Rows are range-partitioned, so groups of any
    size are numbered in parallel.
    """
    sorted_df = df.repartitionByRange(*per, *order_by).sortWithinPartitions(
        *per, *order_by
    )
    sliced_df = sorted_df.withColumn("_range", F.spark_partition_id())
    return number_rows_by_slice(sliced_df, ["_range"], per).drop("_range")


def number_rows_by_slice(
    df: DataFrame, slice_cols: Sequence[str], per: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based long ``position`` to rows that are already sorted within each slice.

    A slice is a run of consecutive rows in one partition, and ``slice_cols`` orders the slices.
    A row's position is its row number within its slice plus the sizes of all preceding slices.
    """
    keys = [*per, *slice_cols]
    indexed_df = materialize(
        df.withColumn("_row", F.monotonically_increasing_id())
    ).rows
    sizes_df = indexed_df.groupBy(*keys).agg(
        F.count("*").alias("_size"), F.max("_row").alias("_last")
    )
    running_total = F.sum("_size").over(Window.partitionBy(*per).orderBy(*slice_cols))
    # A struct join key is null-safe; joining on the individual columns would drop null groups.
    join_key = F.struct(*keys)
    offsets_df = sizes_df.select(
        join_key.alias("_slice"), (running_total - F.col("_last")).alias("_shift")
    )
    joined_df = indexed_df.join(
        checkpoint_lookup_table(offsets_df), join_key == F.col("_slice")
    )
    return joined_df.select(
        *df.columns, (F.col("_row") + F.col("_shift")).alias("position")
    )
