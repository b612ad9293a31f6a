"""Ranking and running totals that stay parallel when group sizes are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from restockery.storage import materialize


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    n: int,
    rank_column: str,
) -> DataFrame:
    """Return the first ``n`` rows of each group, numbered from 1 in ``rank_column``.

    Spark limits each group to ``n`` rows per task before the shuffle, for ``n`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn(rank_column, row_number).filter(F.col(rank_column) <= n)


def with_running_totals(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column],
    **amounts: Column
) -> DataFrame:
    """Add an inclusive per-group running total for each non-null expression in ``amounts``, named after its keyword.

    A running total of ``lit(1)`` is a row number. ``order_by`` must be unique within each group, and
    ``group_by`` may be empty.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned into
    roughly equal partitions regardless of group boundaries. Each partition is summed independently,
    then offset by the group's total from the preceding partitions. The partitions are materialized
    so that a retried task sees the same boundaries.
    """
    partitioned = materialize(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    partition_keys = ["_slice", *group_by]

    preceding_partitions = (
        Window.partitionBy(*group_by)
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy(*partition_keys)
        .agg(*[F.sum(amount).alias(name) for name, amount in amounts.items()])
        .select(
            F.struct(*partition_keys).alias("_piece"),
            F.struct(
                *[
                    F.sum(name).over(preceding_partitions).alias(name)
                    for name in amounts
                ]
            ).alias("_carried"),
            F.count("*").over(preceding_partitions).alias("_earlier"),
        )
        .filter(F.col("_earlier") > 0)
    )

    # Only a partition's first group can continue from an earlier partition, so `offsets` has fewer rows than there are tasks.
    joined = partitioned.join(
        F.broadcast(offsets), F.struct(*partition_keys) == F.col("_piece"), "left"
    )
    running_window = (
        Window.partitionBy(*partition_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return joined.select(
        *df.columns,
        *[
            (
                F.sum(amount).over(running_window)
                + F.coalesce(F.col("_carried")[name], F.lit(0))
            ).alias(name)
            for name, amount in amounts.items()
        ],
    )
