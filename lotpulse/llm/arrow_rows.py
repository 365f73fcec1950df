"""Add computed columns to rows of text with an Arrow function, in slices of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.llm.words import SLICE_BYTES

DOCUMENTS = T.StructType([
    T.StructField("doc_id", T.LongType()), T.StructField("text", T.StringType()),
    T.StructField("lang", T.StringType()), T.StructField("source", T.StringType()),
    T.StructField("n_chars", T.LongType()),
])


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def row_slices(batch: pa.RecordBatch, column: int, limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Runs of rows whose text column holds about ``limit`` bytes; at least one row each."""
    sizes = pyarrow.compute.fill_null(pyarrow.compute.binary_length(batch.column(column)), 0).to_pylist()
    first = total = 0
    for i, size in enumerate(sizes):
        if total + size > limit and i > first:
            yield batch.slice(first, i - first)
            first, total = i, 0
        total += size
    if first < len(sizes):
        yield batch.slice(first)


def add_columns(df: DataFrame, text: str, keep: list[str], new: T.StructType,
                start: Callable[[], Callable[[pa.Array], list[pa.Array]]]) -> DataFrame:
    """The ``keep`` columns of every row, followed by the ``new`` columns made from its text.

    ``start`` runs once per task and returns a function from an array of texts to one array
    per new column. A kept column with the name of a new one is left out.
    """
    keep = [c for c in keep if c not in new.fieldNames()]
    schema = T.StructType([df.schema[c] for c in keep] + new.fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        make = start()
        for batch in batches:
            for part in row_slices(batch, len(keep)):
                made = make(part.column(len(keep)))
                yield pa.RecordBatch.from_arrays([*part.columns[:len(keep)], *made], schema.fieldNames())

    return df.select(*keep, F.col(text).alias("_text")).mapInArrow(run, schema)
