"""CSV and JSON writers that round-trip exactly, and their matching readers.

CSV follows RFC 4180: UTF-8, a header row, fields with separators, quotes or line breaks
quoted, quotes doubled, white space kept. Reading back with the same options and a
declared schema returns the written values unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_CSV_OPTIONS = {
    "header": "true", "encoding": "UTF-8", "quote": '"', "escape": '"', "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_csv(df: DataFrame, path: str, columns: list[str] | None = None) -> None:
    """Write ``df`` (in ``columns`` order) as a CSV folder; the path must not exist."""
    out = df.select(*columns) if columns else df
    out.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a folder written by ``write_csv``. An unquoted empty field is null and a quoted
    one is the empty string, so the reader's null marker is a character text never holds."""
    return spark.read.schema(schema).options(**{**_CSV_OPTIONS, "nullValue": "\u0000"}).csv(path)


def write_json(df: DataFrame, path: str) -> None:
    """Write one JSON document per row (JSON lines), nested columns kept."""
    df.write.mode("errorifexists").option("encoding", "UTF-8").json(path)


def read_json(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    return spark.read.schema(schema).json(path)


def read_tag_documents(spark: SparkSession, path: str) -> DataFrame:
    """Per-response tags of written tag summary documents: (task, response_id, categories)."""
    from lotpulse.plans.comments import SUMMARY_SCHEMA
    from pyspark.sql import functions as F
    docs = read_json(spark, path, SUMMARY_SCHEMA)
    return docs.select("task", F.inline("classifications"))
