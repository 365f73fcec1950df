"""Re-run the weekly explanation report when new lot files arrive.

A file-source stream over the lot feed drives the refresh: Structured Streaming starts a
micro-batch only when new files are present, so a timer trigger with no new lots does no
work. Each batch re-runs the weekly report over the full tables and appends one line to a
run log; the checkpoint remembers which files were seen, across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lotpulse.plans.weekly import weekly_explanation_report
from lotpulse.session import run_dir
from lotpulse.sources.tables import table_path
from lotpulse.streaming.lot_versions import lot_feed

RUN_LOG_SCHEMA = "batch_id long, new_lot_rows long, weeks_reported long, refreshed_at timestamp"


def run_refresh(spark: SparkSession, data_dir: str, state_dir: str, every: str | None = None) -> StreamingQuery:
    """Refresh the report for lots that arrived since the last run.

    With ``every`` (such as '1 hour') the returned query keeps running on that timer until it is
    stopped; without it, it has processed what is available now and ended.
    """
    def refresh(batch: DataFrame, batch_id: int) -> None:
        new_rows = batch.count()
        weeks = weekly_explanation_report(spark, data_dir).count()
        log = spark.createDataFrame([(batch_id, new_rows, weeks)], "batch_id long, new_lot_rows long, "
                                    "weeks_reported long").withColumn("refreshed_at", F.current_timestamp())
        log.write.mode("overwrite").parquet(f"{state_dir}/runs/batch={batch_id}")

    writer = (lot_feed(spark, table_path(data_dir, "lots")).select("lot_id").writeStream
              .foreachBatch(refresh).option("checkpointLocation", f"{state_dir}/checkpoint"))
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    query = writer.start()
    if not every:
        query.awaitTermination()
    return query


def run_log(spark: SparkSession, state_dir: str) -> DataFrame:
    return spark.read.schema(RUN_LOG_SCHEMA).parquet(f"{state_dir}/runs").select(
        "batch_id", "new_lot_rows", "weeks_reported", "refreshed_at")


def report_refresh_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh twice over the same lots: the first run reports, the second finds no
    new lot files and does nothing. Returns the run log."""
    state_dir = run_dir(spark, "report_refresh")
    run_refresh(spark, data_dir, state_dir)
    run_refresh(spark, data_dir, state_dir)
    return run_log(spark, state_dir)


QUERIES = ("report_refresh_schedule",)
