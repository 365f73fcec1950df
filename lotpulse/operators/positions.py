"""Exact row positions within very large groups, without one task per group.

``row_number()`` over a group sorts the whole group in one task. Here rows are range
partitioned on (group, order keys) across the cluster and the result is checkpointed so
the partitioning stays fixed; each task numbers its slice, and a small table of slice
sizes gives every slice its offset within the group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.session import shared_dir


def positions(df: DataFrame, group_cols: list[str], order: list[Column], name: str = "position",
              partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1-based position of each row within its group in ``order``.

    ``order`` must make rows unique within a group (end it with a key column).
    """
    spark = df.sparkSession
    shared_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_keys = [F.col(c) for c in group_cols] + order
    sliced = (df.repartitionByRange(n, *sort_keys).withColumn("_slice", F.spark_partition_id())
              .checkpoint(eager=True))
    local = sliced.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_slice", *group_cols).orderBy(*order)))
    sizes = sliced.groupBy("_slice", *group_cols).agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_offset", F.coalesce(F.sum("_size").over(before), F.lit(0))).drop("_size")
    return (local.join(offsets, ["_slice", *group_cols])
            .withColumn(name, (F.col("_offset") + F.col("_local")).cast("int"))
            .drop("_slice", "_local", "_offset"))
