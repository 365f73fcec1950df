"""Intermediate tables in the cluster's shared folder, and fixed-size bitmaps of keys.

A written table cuts the lineage: if an executor is lost, later steps read the table again
instead of computing it anew.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.session import run_dir


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder and return it as read back."""
    path = run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def with_places(df: DataFrame, name: str = "place") -> DataFrame:
    """Add each row's place, from 0, in the order in which the table behind ``df`` was written.

    Spark reads the largest files first, so the rows of ``df`` come in another order. File names
    begin with the number of the task that wrote them, and a sorted table's tasks are in order.
    """
    rows = df.withColumns({"_file": F.col("_metadata.file_name"), "_row": F.col("_metadata.row_index")})
    task = F.regexp_extract("_file", r"^part-(\d+)", 1).try_cast("long")
    earlier = Window.orderBy(task, F.length("_file"), "_file").rowsBetween(Window.unboundedPreceding, -1)
    files = (rows.groupBy("_file").agg(F.count(F.lit(1)).alias("_rows"))
             .select(F.col("_file").alias("_name"), F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before")))
    return (rows.join(F.broadcast(files), F.col("_file") == F.col("_name"))
            .select(*df.columns, (F.col("_before") + F.col("_row")).alias(name)))


def key_bitmap(df: DataFrame, key: Column, bits: int) -> np.ndarray:
    """A bitmap of 2**bits cells with the cells of all keys set; at most 2**bits / 8 bytes."""
    cell = F.shiftrightunsigned(key, 64 - bits)
    found = (df.select(cell.alias("cell")).groupBy(F.shiftright("cell", 6).cast("int").alias("place"))
             .agg(F.bit_or(F.expr("shiftleft(1L, int(cell & 63))")).alias("bits")).toArrow())
    bitmap = np.zeros(1 << (bits - 6), np.uint64)
    bitmap[found["place"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return bitmap


def in_bitmap(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each key's cell is set: true for every key of the table, rarely for others."""
    cells = keys.view(np.uint64) >> np.uint64(64 - int(np.log2(len(bitmap))) - 6)
    return (bitmap[(cells >> np.uint64(6)).astype(np.int64)] >> (cells & np.uint64(63))) & np.uint64(1) > 0
