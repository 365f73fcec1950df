"""Current-lots table kept up to date from the lot feed read as a stream.

The table is cut into buckets by lot_id. Each micro-batch merges its rows into the buckets that
they fall in: it reads those buckets, keeps the version with the greatest loaded_at of every lot
and writes the buckets anew under the batch's number. What a batch wrote is listed last, in one
small file, so readers see a batch whole or not at all, and a batch that is run again after a
stop writes the same files. Reading takes the newest files of each bucket as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.operators.curation import latest_version
from lotpulse.session import run_dir
from lotpulse.sources.tables import SCHEMAS, table_path

CURRENT_COLUMNS = ["lot_id", "status", "contract_price", "buyer_id", "loaded_at"]
#: Fixed for the life of a table. A batch rewrites the buckets that its lots fall in.
BUCKETS = 16


def lot_feed(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The lot rows under ``source`` (a Parquet file, a glob or a folder) as a streaming
    DataFrame. A single file is read through a glob of its own name in its folder."""
    reader = spark.readStream.schema(SCHEMAS["lots"])
    if source.endswith(".parquet"):
        folder, name = source.rsplit("/", 1)
        reader = reader.option("basePath", folder)
        source = f"{folder}/{name[:-len('.parquet')]}[.]parquet"
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def newest_buckets(spark: SparkSession, table_dir: str, before: int | None = None) -> dict[int, int]:
    """The batch that last wrote each bucket, of all batches or of those ``before`` one."""
    log = spark.read.schema("bucket int, batch long").parquet(f"{table_dir}/written")
    if before is not None:
        log = log.where(F.col("batch") < before)
    return {r["bucket"]: r["last"] for r in log.groupBy("bucket").agg(F.max("batch").alias("last")).collect()}


def read_buckets(spark: SparkSession, table_dir: str, buckets: dict[int, int]) -> DataFrame:
    paths = [f"{table_dir}/lots/batch={batch}/bucket={bucket}" for bucket, batch in sorted(buckets.items())]
    if not paths:
        return spark.createDataFrame([], latest_schema())
    return spark.read.schema(latest_schema()).parquet(*paths)


def merge_lots(rows: DataFrame, batch_id: int, table_dir: str, buckets: int = BUCKETS) -> None:
    """Merge lot versions into the current table as batch ``batch_id``."""
    spark = rows.sparkSession
    bucket = F.pmod(F.xxhash64("lot_id"), F.lit(buckets)).cast("int")
    new = latest_version(rows.select(*CURRENT_COLUMNS), "lot_id", "loaded_at")
    touched = [r["bucket"] for r in new.select(bucket.alias("bucket")).distinct().collect()]
    held = newest_buckets(spark, table_dir, batch_id)
    old = read_buckets(spark, table_dir, {b: held[b] for b in touched if b in held})
    (latest_version(old.unionByName(new), "lot_id", "loaded_at").withColumn("bucket", bucket)
     .repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table_dir}/lots/batch={batch_id}"))
    (spark.createDataFrame([(b,) for b in touched], "bucket int").coalesce(1)
     .write.mode("overwrite").parquet(f"{table_dir}/written/batch={batch_id}"))


def run_lot_versions(spark: SparkSession, source: str, table_dir: str,
                     files_per_batch: int | None = None) -> None:
    """Process every lot row available under ``source`` and stop; call again after new
    files arrive. ``table_dir`` holds the current table and the query checkpoint."""
    spark.createDataFrame([], "bucket int").write.mode("ignore").parquet(f"{table_dir}/written/batch=-1")
    query = (lot_feed(spark, source, files_per_batch).writeStream
             .foreachBatch(lambda rows, batch_id: merge_lots(rows, batch_id, table_dir))
             .option("checkpointLocation", f"{table_dir}/checkpoint")
             .trigger(availableNow=True).start())
    query.awaitTermination()


def current_lots_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current table: one row per lot, its latest version."""
    return read_buckets(spark, table_dir, newest_buckets(spark, table_dir)).select(*CURRENT_COLUMNS)


def latest_schema():
    from pyspark.sql import types as T
    fields = {f.name: f for f in SCHEMAS["lots"].fields}
    return T.StructType([fields[c] for c in CURRENT_COLUMNS])


def stream_lot_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the lots table into a current-lots table and return that table."""
    table_dir = run_dir(spark, "current_lots_stream")
    run_lot_versions(spark, table_path(data_dir, "lots"), table_dir)
    return current_lots_table(spark, table_dir)


STREAM_LOT_VERSIONS_SQL = """WITH current_lots AS (
  SELECT DISTINCT ON (lot_id) * FROM lots ORDER BY lot_id, loaded_at DESC
)
SELECT lot_id, status, contract_price, buyer_id, loaded_at FROM current_lots"""

QUERIES = ("stream_lot_versions",)
