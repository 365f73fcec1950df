"""Finished tagging results as files: one JSON file per batch, read back into topic flags.

A file holds {"classifications": [{"entity_id": ..., "categories": [...]}, ...]}. Files come
from taggers that may fail, so a file that cannot be read is set aside whole, with the reason,
and the others are loaded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lotpulse.functions.text import tidy
from lotpulse.operators.curation import distinct_by_key
from lotpulse.plans import comments as C
from lotpulse.session import run_dir, written
from lotpulse.sources.tables import Tables

NOT_AN_OBJECT = "not a JSON object with a list of classifications"
NOT_TEXTS = "categories that are not a list of texts"
#: A file takes as long to create as many rows do to compute, so tasks are sized by files.
FILES_PER_TASK = 100


def write_tag_files(replies: DataFrame, responses: DataFrame, path: str) -> None:
    """Write the latest reply of every batch and task as a file of its own under ``path``.

    The file lists the account and categories of each response. A reply that is not a JSON
    object as a whole is written as it is. The folders carry the task and the batch_id.
    """
    latest = C.latest_replies(replies.where(F.col("task").isin(C.COMPLAINT, C.PRAISE))).select(
        "task", "batch_id", "response_ids", "reply")
    owners = distinct_by_key(responses, "response_id").select("response_id", "entity_id")
    accounts = (latest.select("task", "batch_id", F.posexplode("response_ids").alias("i", "response_id"))
                .join(owners, "response_id", "left").groupBy("task", "batch_id")
                .agg(F.array_sort(F.collect_list(F.struct("i", "entity_id"))).alias("_accounts")))
    found = latest.join(accounts, ["task", "batch_id"], "left").withColumn("_tags", C.json_object(F.col("reply")))
    empty = F.parse_json(F.lit("[]"))

    def entry(account: Column) -> Column:
        key = (account["i"] + 1).cast("string")
        given = F.when(F.map_contains_key("_tags", key), F.element_at("_tags", key)).otherwise(empty)
        return F.struct(account["entity_id"].alias("entity_id"), given.alias("categories"))

    entries = F.transform(F.coalesce("_accounts", F.array().cast("array<struct<i:int,entity_id:bigint>>")), entry)
    document = F.to_json(F.struct(entries.alias("classifications")), {"ignoreNullFields": "false"})
    tasks = max(1, -(-replies.count() // FILES_PER_TASK))
    (found.select("task", "batch_id", F.when(F.col("_tags").isNull(), F.col("reply")).otherwise(document).alias("value"))
     .repartition(tasks, "task", "batch_id").write.partitionBy("task", "batch_id").text(path))


def read_tag_files(spark: SparkSession, path: str) -> DataFrame:
    """(task, file, content, reason, classifications) of every file; ``reason`` is null for a good one."""
    files = spark.read.schema("value string, task string, batch_id long").text(path, wholetext=True).select(
        "task", F.input_file_name().alias("file"), F.col("value").alias("content"))
    entries = F.try_variant_get(F.element_at(C.json_object(F.col("content")), "classifications"), "$",
                                "array<map<string,variant>>")
    whole = F.forall("_entries", lambda e: e.isNotNull())
    texts = F.forall("_entries", lambda e: C.is_text_list(F.element_at(e, "categories")))
    reason = F.when(~F.coalesce(whole, F.lit(False)), NOT_AN_OBJECT).when(~texts, NOT_TEXTS)
    classifications = F.transform("_entries", lambda e: F.struct(
        F.try_variant_get(F.element_at(e, "entity_id"), "$", "bigint").alias("entity_id"),
        F.try_variant_get(F.element_at(e, "categories"), "$", "array<string>").alias("categories")))
    return files.withColumn("_entries", entries).select(
        "task", "file", "content", reason.alias("reason"), F.when(reason.isNull(), classifications).alias("classifications"))


def account_flags(files: DataFrame) -> DataFrame:
    """One row per account in the good files, with the sixteen signed topic flags."""
    rows = files.where("reason is null").select("task", F.inline("classifications")).where("entity_id is not null").select(
        "entity_id", "task", F.transform("categories", tidy).alias("tags"))

    def flag(task: str, tag: str, sign: int) -> Column:
        return F.when(F.bool_or((F.col("task") == task) & F.array_contains("tags", tag)), sign).otherwise(0)

    return rows.groupBy("entity_id").agg(
        *[flag(C.COMPLAINT, tag, -1).alias(column) for tag, column in C.COMPLAINT_FLAGS.items()],
        *[flag(C.PRAISE, tag, 1).alias(column) for tag, column in C.PRAISE_FLAGS.items()])


def load_tag_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tagging results as files, load them into flags per account, and write the
    unreadable ones with their reason to a folder beside them."""
    t = Tables(spark, data_dir)
    path = run_dir(spark, "tag_files")
    write_tag_files(t.tag_replies, t.survey_responses, f"{path}/files")
    files = written(read_tag_files(spark, f"{path}/files"), "tag_file_contents")  # opens each file once
    files.where("reason is not null").drop("classifications").write.parquet(f"{path}/set_aside")
    return account_flags(files)


_FLAG_SQL = ", ".join(
    f"CASE WHEN coalesce(bool_or(task = '{task}' AND tag = '{tag}'), false) THEN {sign} ELSE 0 END AS {column}"
    for task, flags, sign in ((C.COMPLAINT, C.COMPLAINT_FLAGS, -1), (C.PRAISE, C.PRAISE_FLAGS, 1))
    for tag, column in flags.items())

LOAD_TAG_FILES_SQL = f"""WITH latest AS (
  SELECT * FROM tag_replies WHERE task IN ('{C.COMPLAINT}', '{C.PRAISE}')
  QUALIFY row_number() OVER (PARTITION BY batch_id, task ORDER BY replied_at DESC) = 1
),
good AS (SELECT * FROM latest WHERE {C.readable_sql("reply")}),
entries AS (
  SELECT task, reply, unnest(response_ids) AS response_id, unnest(range(1, len(response_ids) + 1)) AS i FROM good
),
owned AS (
  SELECT e.*, r.entity_id FROM entries e JOIN (SELECT DISTINCT response_id, entity_id FROM survey_responses) r USING (response_id)
  WHERE r.entity_id IS NOT NULL
),
tags AS (
  SELECT entity_id, task, NULL AS tag FROM owned
  UNION ALL
  SELECT entity_id, task, lower(regexp_replace(t, '^\\s+|\\s+$', '', 'g')) FROM (
    SELECT entity_id, task, unnest(CAST(json_extract(reply, '$."' || i || '"') AS VARCHAR[])) AS t FROM owned)
)
SELECT entity_id, {_FLAG_SQL} FROM tags GROUP BY 1"""

QUERIES = ("load_tag_files",)
