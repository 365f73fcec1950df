"""Comment tagging data flow: batches, reply parsing, topic flags, frequencies and topics.

Replies of a comment tagger arrive as raw text, one row per batch. They are parsed with
JVM-side string and JSON functions; a reply that cannot be read marks its whole batch
failed instead of stopping the job. Tags reach accounts through the response's entity, and
flags are rebuilt from scratch on every run, so re-running gives the same table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.functions.nps import LABELS
from lotpulse.functions.numeric import pct
from lotpulse.functions.text import strip, tidy
from lotpulse.operators.curation import distinct_by_key, latest_version, valid_responses
from lotpulse.operators.positions import positions
from lotpulse.plans import sqlparts as S
from lotpulse.plans.segments import account_value
from lotpulse.session import run_dir
from lotpulse.sources.export import read_json, write_json
from lotpulse.sources.tables import Tables

COMPLAINT, PRAISE, DISCOVERY = "complaint_tags", "praise_tags", "topic_discovery"
FAILED = "classification_failed"

# Complaint categories and the topic column each sets to -1.
COMPLAINT_FLAGS = {
    "fees": "topic_fees", "item_accuracy": "topic_item_accuracy",
    "item_condition": "topic_item_condition", "bidding_issues": "topic_auction_mechanics",
    "account_problems": "topic_account", "seller_honesty": "topic_seller_honesty",
    "payment_settlement": "topic_payment", "title_paperwork": "topic_title_paperwork",
}
# Praise categories and the topic column each sets to +1.
PRAISE_FLAGS = {
    "customer_service": "topic_customer_service", "inventory_selection": "topic_inventory",
    "website_ease": "topic_website", "pricing_deals": "topic_pricing_deals",
    "bidding_experience": "topic_bidding_ease", "selling_experience": "topic_selling",
    "trust_reliability": "topic_trust", "item_information": "topic_item_info",
}
FLAG_COLUMNS = [*COMPLAINT_FLAGS.values(), *PRAISE_FLAGS.values()]
ALLOWED = {COMPLAINT: list(COMPLAINT_FLAGS), PRAISE: list(PRAISE_FLAGS)}

# Batch size, characters kept and whether the label prefixes the text, per task.
BATCHING = {COMPLAINT: (15, 400, False), PRAISE: (15, 400, False), DISCOVERY: (25, 300, True)}
MIN_COMMENT_CHARS = 20
TASK_LABELS = {COMPLAINT: ["detractor"], PRAISE: ["promoter"], DISCOVERY: list(LABELS)}



# ---------------------------------------------------------------- batches

def batches_of(valid: DataFrame, whole: bool = False) -> DataFrame:
    """Usable comments (20+ characters, untrimmed) packed into numbered batches per task.

    Comments are cut to the length that a task's tagger reads, unless ``whole`` is set.
    """
    usable = valid.where(F.length("nps_comment") >= MIN_COMMENT_CHARS)
    parts = []
    for task, (size, chars, prefixed) in BATCHING.items():
        text = F.col("nps_comment") if whole else F.substring("nps_comment", 1, chars)
        if prefixed:
            text = F.concat(F.lit("["), F.col("nps_score_label"), F.lit("] "), text)
        parts.append(usable.where(F.col("nps_score_label").isin(*TASK_LABELS[task])).select(
            F.lit(task).alias("task"), "response_id", text.alias("text"), F.lit(size).alias("_size")))
    rows = parts[0].unionByName(parts[1]).unionByName(parts[2])
    numbered = positions(rows, ["task"], [F.col("response_id").asc()], "_pos")
    k = F.col("_pos") - 1
    return numbered.select("task", "response_id",
                           (F.floor(k / F.col("_size")) + 1).cast("int").alias("batch_no"),
                           (k % F.col("_size") + 1).cast("int").alias("position"), "text")


def comment_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable comments packed into numbered batches for tagging and topic discovery."""
    return batches_of(valid_responses(Tables(spark, data_dir).survey_responses))


# ---------------------------------------------------------------- replies

def reply_body(reply: Column) -> Column:
    """The JSON text of a reply: inside a ```json fence, else inside the first ``` fence,
    else the whole reply; surrounding white space removed."""
    after_json = F.split(reply, "```json", 2).getItem(1)
    fenced_json = F.split(after_json, "```", 2).getItem(0)
    fenced = F.split(reply, "```", 3).getItem(1)
    body = (F.when(F.instr(reply, "```json") > 0, fenced_json)
            .when(F.instr(reply, "```") > 0, fenced).otherwise(reply))
    return strip(F.coalesce(body, F.lit("")))


def json_object(text: Column) -> Column:
    """The fields of a text that is one whole JSON object, as a map to variants; else null."""
    # The parser ignores what follows the first JSON value; inside a list it has to read on.
    values = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.when(F.size(values) == 1, F.try_variant_get(F.get(values, F.lit(0)), "$", "map<string,variant>"))


def is_text_list(value: Column) -> Column:
    """Whether a JSON value is a list that holds texts only."""
    items = F.try_variant_get(value, "$", "array<variant>")
    return F.coalesce(F.forall(items, lambda x: F.coalesce(F.schema_of_variant(x) == "STRING", F.lit(False))), F.lit(False))


def parsed_reply(body: Column, n: Column) -> Column:
    """The reply as a map from positions 1 to ``n`` to tags, or null when it is not one whole JSON
    object or a position holds anything but a list of texts. Other keys do not matter."""
    positions = F.transform(F.sequence(F.lit(1), F.greatest(n, F.lit(1))), lambda i: i.cast("string"))
    own = F.map_filter(json_object(body), lambda key, _: F.array_contains(positions, key))
    return F.when(F.forall(F.map_values(own), is_text_list),
                  F.transform_values(own, lambda _, value: F.try_variant_get(value, "$", "array<string>")))


def parse_replies_of(replies: DataFrame) -> DataFrame:
    latest = latest_replies(replies)
    parsed = latest.select("task", "response_ids", parsed_reply(reply_body(F.col("reply")), F.size("response_ids")).alias("_m"))
    per_response = parsed.select(
        "task", "_m", F.posexplode("response_ids").alias("_i", "response_id"))
    tags = F.when(F.col("_m").isNull(), F.array(F.lit(FAILED))).otherwise(
        F.coalesce(F.element_at(F.col("_m"), (F.col("_i") + 1).cast("string")),
                   F.array().cast("array<string>")))
    rows = per_response.select("task", "response_id", F.explode(tags).alias("_raw"),
                               F.col("_m").isNull().alias("_failed"))
    tag = F.when(F.col("_failed"), F.col("_raw")).otherwise(tidy(F.col("_raw")))
    keep = (F.col("_failed")
            | ((F.col("task") == COMPLAINT) & tag.isin(*ALLOWED[COMPLAINT]))
            | ((F.col("task") == PRAISE) & tag.isin(*ALLOWED[PRAISE]))
            | ((F.col("task") == DISCOVERY) & (F.length(tag) > 0)))
    return (rows.where(keep & F.col("response_id").isNotNull()).select("task", "response_id", tag.alias("tag"))
            .distinct())


def latest_replies(replies: DataFrame) -> DataFrame:
    keyed = replies.withColumn("_key", F.struct("batch_id", "task"))
    return latest_version(keyed, "_key", "replied_at").drop("_key")


def parse_tag_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean (task, response_id, tag) rows from raw tagger replies; unreadable batches get
    the tag 'classification_failed'."""
    return parse_replies_of(Tables(spark, data_dir).tag_replies)


def counted_responses(replies: DataFrame) -> DataFrame:
    """Distinct (task, response_id) of the replies that count (latest per batch and task)."""
    return (latest_replies(replies).select("task", F.explode("response_ids").alias("response_id"))
            .where(F.col("response_id").isNotNull()).distinct())


# ---------------------------------------------------------------- follow-up calls

def followups_of(resp: DataFrame, tags: DataFrame) -> DataFrame:
    """Accounts whose latest answer is a detractor's, by account value."""
    bad = F.col("nps_score") <= 6
    latest = resp.withColumn("account_value", account_value()).groupBy("entity_id").agg(
        F.max(F.struct("nps_submitted_date", "response_id", "nps_score", "nps_comment", "account_value")).alias("_last"),
        F.count_if(bad).alias("detractor_responses")).select("entity_id", "_last.*", "detractor_responses").where(bad)
    complaints = (tags.where((F.col("task") == COMPLAINT) & (F.col("tag") != FAILED)).groupBy("response_id")
                  .agg(F.array_sort(F.collect_set("tag")).alias("complaints")))
    ranked = positions(latest.join(complaints, "response_id", "left"), [],
                       [F.col("account_value").desc(), F.col("entity_id").asc()], "priority")
    return ranked.select(
        "entity_id", "response_id", "nps_submitted_date", F.col("nps_score").cast("int").alias("nps_score"),
        F.when(F.col("nps_score") <= 3, "low").otherwise("mid").alias("score_band"), "nps_comment", "account_value",
        F.coalesce("complaints", F.array().cast("array<string>")).alias("complaints"), "detractor_responses",
        F.col("priority").cast("long").alias("priority"))


def detractor_followup_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Call list for customer care: accounts last heard of as detractors, most valuable first."""
    t = Tables(spark, data_dir)
    return followups_of(valid_responses(t.survey_responses).where("entity_id is not null"), parse_replies_of(t.tag_replies))


# ---------------------------------------------------------------- topic flags

def flags_of(responses: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per response with sixteen signed topic flags set account-wide."""
    owners = responses.select("response_id", "entity_id")
    mapping = F.create_map(*[x for tag, col in {**COMPLAINT_FLAGS, **PRAISE_FLAGS}.items()
                             for x in (F.lit(tag), F.lit(col))])
    signed = (tags.where(F.col("task").isin(COMPLAINT, PRAISE))
              .select("task", "response_id", F.element_at(mapping, F.col("tag")).alias("flag"))
              .where(F.col("flag").isNotNull())
              .join(owners, "response_id").where(F.col("entity_id").isNotNull()))
    per_entity = (signed.select("entity_id", "flag").distinct().groupBy("entity_id")
                  .agg(F.collect_set("flag").alias("_flags")))
    joined = owners.join(per_entity, "entity_id", "left")
    cols = {}
    for col in FLAG_COLUMNS:
        value = -1 if col in COMPLAINT_FLAGS.values() else 1
        cols[col] = F.when(F.coalesce(F.array_contains("_flags", col), F.lit(False)), value).otherwise(0)
    return joined.select("response_id", *[c.cast("int").alias(n) for n, c in cols.items()])


def flagged_snapshot(t: Tables) -> tuple[DataFrame, DataFrame]:
    responses = distinct_by_key(t.survey_responses, "response_id")
    old = [c for c in responses.columns if c.startswith("topic_")]
    base = responses.drop(*old)
    flags = flags_of(base, parse_replies_of(t.tag_replies))
    return base, flags


def apply_topic_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a response snapshot with sixteen topic flags, reset and set on every run."""
    t = Tables(spark, data_dir)
    base, flags = flagged_snapshot(t)
    path = f"{run_dir(spark, 'flagged_responses')}/responses"
    base.join(flags, "response_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("response_id", *FLAG_COLUMNS)


def audit_of(valid: DataFrame, flags: DataFrame) -> DataFrame:
    rows = valid.select("response_id", "nps_score_label").join(flags, "response_id")
    nonzero = {c: F.col(c) != 0 for c in FLAG_COLUMNS}
    anyf = F.lit(False)
    for cond in nonzero.values():
        anyf = anyf | cond
    topics = {**nonzero, "any": anyf, "none": ~anyf}
    counts = rows.groupBy("nps_score_label").agg(*[F.count_if(c).alias(n) for n, c in topics.items()])
    long_rows = counts.select("nps_score_label", F.explode(F.array(*[
        F.struct(F.lit(n).alias("topic"), F.col(n).alias("responses")) for n in topics])).alias("_t"))
    grid = valid.sparkSession.createDataFrame(
        [(n, lab) for n in topics for lab in LABELS], "topic string, nps_score_label string")
    got = long_rows.select("_t.topic", "nps_score_label", "_t.responses")
    return grid.join(got, ["topic", "nps_score_label"], "left").select(
        "topic", "nps_score_label", F.coalesce("responses", F.lit(0)).cast("long").alias("responses"))


def topic_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged responses per topic and label, plus responses with any flag and with none."""
    t = Tables(spark, data_dir)
    base, flags = flagged_snapshot(t)
    return audit_of(valid_responses(t.survey_responses), flags)


# ---------------------------------------------------------------- frequencies and examples

def frequencies_of(tags: DataFrame, counted: DataFrame) -> DataFrame:
    tasks = (COMPLAINT, PRAISE)
    tags = tags.where(F.col("task").isin(*tasks))
    counted = counted.where(F.col("task").isin(*tasks))
    totals = counted.groupBy("task").agg(F.count(F.lit(1)).alias("_total"))
    per_cat = tags.groupBy("task", F.col("tag").alias("category")).agg(F.count(F.lit(1)).alias("responses"))
    per_resp = tags.groupBy("task", "response_id").agg(
        F.count_if(F.col("tag") != FAILED).alias("_real"))
    shape = counted.join(per_resp, ["task", "response_id"], "left").groupBy("task").agg(
        F.count_if(F.col("_real").isNull()).alias("no_match"),
        F.count_if(F.col("_real") >= 2).alias("multi_match"))
    extra = shape.select("task", F.explode(F.array(
        F.struct(F.lit("no_match").alias("category"), F.col("no_match").alias("responses")),
        F.struct(F.lit("multi_match").alias("category"), F.col("multi_match").alias("responses"))
    )).alias("_e")).select("task", "_e.category", "_e.responses")
    return per_cat.unionByName(extra).join(totals, "task").select(
        "task", "category", F.col("responses").cast("long"), pct("responses", "_total").alias("pct"))


def tag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per task and category: tagged responses and share; plus no-tag and multi-tag counts."""
    t = Tables(spark, data_dir)
    return frequencies_of(parse_replies_of(t.tag_replies), counted_responses(t.tag_replies))


def examples_of(tags: DataFrame, responses: DataFrame, k: int = 3, chars: int = 150) -> DataFrame:
    from pyspark.sql import Window
    rows = (tags.where(F.col("task").isin(COMPLAINT, PRAISE) & (F.col("tag") != FAILED))
            .join(responses.select("response_id", "nps_comment"), "response_id"))
    w = Window.partitionBy("task", "tag").orderBy("response_id")
    return (rows.withColumn("example_no", F.row_number().over(w)).where(F.col("example_no") <= k)
            .select("task", "tag", "response_id", F.col("example_no").cast("int"),
                    F.substring("nps_comment", 1, chars).alias("comment")))


def tag_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """First three example comments per tag, cut to 150 characters."""
    t = Tables(spark, data_dir)
    return examples_of(parse_replies_of(t.tag_replies), distinct_by_key(t.survey_responses, "response_id"))


SUMMARY_SCHEMA = T.StructType([
    T.StructField("task", T.StringType()), T.StructField("total", T.LongType()),
    T.StructField("no_match", T.LongType()), T.StructField("multi_match", T.LongType()),
    T.StructField("category_counts", T.MapType(T.StringType(), T.LongType())),
    T.StructField("classifications", T.ArrayType(T.StructType([
        T.StructField("response_id", T.LongType()),
        T.StructField("categories", T.ArrayType(T.StringType()))]))),
])


def summary_of(tags: DataFrame, counted: DataFrame) -> DataFrame:
    """One document per tagging task. The per-response list is the document's content, so it
    is built per task; its size is that task's tagged comments."""
    freq = frequencies_of(tags, counted)
    cats = freq.where(~F.col("category").isin("no_match", "multi_match")).groupBy("task").agg(
        F.map_from_entries(F.collect_list(F.struct("category", "responses"))).alias("category_counts"))
    shape = freq.where(F.col("category").isin("no_match", "multi_match")).groupBy("task").agg(
        F.max(F.when(F.col("category") == "no_match", F.col("responses"))).alias("no_match"),
        F.max(F.when(F.col("category") == "multi_match", F.col("responses"))).alias("multi_match"))
    per_resp = tags.groupBy("task", "response_id").agg(F.array_sort(F.collect_set("tag")).alias("categories"))
    items = (counted.where(F.col("task").isin(COMPLAINT, PRAISE)).join(per_resp, ["task", "response_id"], "left")
             .select("task", F.struct("response_id", F.coalesce("categories", F.array().cast("array<string>"))
                                      .alias("categories")).alias("_c")))
    docs = items.groupBy("task").agg(F.count(F.lit(1)).alias("total"),
                                     F.array_sort(F.collect_list("_c")).alias("classifications"))
    return (docs.join(shape, "task", "left").join(cats, "task", "left")
            .select("task", "total", F.coalesce("no_match", F.lit(0)).cast("long").alias("no_match"),
                    F.coalesce("multi_match", F.lit(0)).cast("long").alias("multi_match"),
                    F.coalesce("category_counts", F.create_map().cast("map<string,bigint>")).alias("category_counts"),
                    "classifications"))


def export_tag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one nested JSON document per tagging task and return the documents read back."""
    t = Tables(spark, data_dir)
    docs = summary_of(parse_replies_of(t.tag_replies), counted_responses(t.tag_replies))
    path = f"{run_dir(spark, 'tag_summary')}/documents"
    write_json(docs, path)
    return read_json(spark, path, SUMMARY_SCHEMA)


# ---------------------------------------------------------------- discovered topics

def normalize_of(tags: DataFrame, synonyms: DataFrame) -> DataFrame:
    vocab = (synonyms.select(tidy(F.col("raw_topic")).alias("raw_topic"), "final_topic")
             .groupBy("raw_topic").agg(F.min("final_topic").alias("_final")))
    topics = tags.where((F.col("task") == DISCOVERY) & (F.col("tag") != FAILED)).select(
        "response_id", F.col("tag").alias("raw_topic"))
    return topics.join(vocab, "raw_topic", "left").select(
        "response_id", "raw_topic", F.coalesce("_final", "raw_topic").alias("final_topic"),
        F.col("_final").isNotNull().alias("mapped"))


def normalize_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discovered raw topics mapped to final names through the synonym table."""
    t = Tables(spark, data_dir)
    return normalize_of(parse_replies_of(t.tag_replies), t.topic_synonyms)


def topics_by_label_of(normalized: DataFrame, valid: DataFrame, k: int = 30) -> DataFrame:
    from pyspark.sql import Window
    rows = normalized.join(valid.select("response_id", "nps_score_label"), "response_id")
    agg = rows.groupBy("final_topic").agg(
        F.count(F.lit(1)).alias("mentions"),
        *[F.count_if(F.col("nps_score_label") == lab).alias(f"{lab}_mentions") for lab in LABELS])
    top = agg.orderBy(F.col("mentions").desc(), "final_topic").limit(k)
    w = Window.partitionBy(F.lit(1)).orderBy(F.col("mentions").desc(), "final_topic")
    return top.select("final_topic", "mentions", "detractor_mentions", "passive_mentions",
                      "promoter_mentions", F.row_number().over(w).cast("int").alias("rank"))


def topics_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mentions per final topic overall and per label; the top thirty topics."""
    t = Tables(spark, data_dir)
    normalized = normalize_of(parse_replies_of(t.tag_replies), t.topic_synonyms)
    return topics_by_label_of(normalized, valid_responses(t.survey_responses))


# ---------------------------------------------------------------- reference SQL

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _before_fence(x: str) -> str:
    return f"(CASE WHEN instr({x}, '```') > 0 THEN substr({x}, 1, instr({x}, '```') - 1) ELSE {x} END)"


_AFTER_JSON = "substr(reply, instr(reply, '```json') + 7)"
_AFTER_FENCE = "substr(reply, instr(reply, '```') + 3)"
_BODY = _STRIP.format(x=f"""(CASE WHEN instr(reply, '```json') > 0 THEN {_before_fence(_AFTER_JSON)}
  WHEN instr(reply, '```') > 0 THEN {_before_fence(_AFTER_FENCE)} ELSE reply END)""")

def readable_sql(body: str) -> str:
    """Whether a text is a JSON object whose keys 1 to n, where present, hold lists of texts."""
    at = "'$.\"' || i || '\"'"
    texts = (f"list_transform(range(0, CAST(json_array_length({body}, {at}) AS BIGINT)), "
             f"lambda j: json_type({body}, {at} || '[' || j || ']') = 'VARCHAR')")
    good = (f"CASE WHEN json_type({body}, {at}) IS NULL THEN true WHEN json_type({body}, {at}) <> 'ARRAY' THEN false "
            f"ELSE coalesce(list_bool_and({texts}), true) END")
    return (f"coalesce(CASE WHEN json_valid({body}) THEN CASE WHEN json_type({body}) = 'OBJECT' THEN "
            f"coalesce(list_bool_and(list_transform(range(1, len(response_ids) + 1), lambda i: {good})), true) END END, false)")


_TAGS = f"""latest AS (
  SELECT * FROM tag_replies QUALIFY row_number() OVER (PARTITION BY batch_id, task ORDER BY replied_at DESC) = 1
),
bodies AS (SELECT task, response_ids, {_BODY} AS body FROM latest),
checked AS (SELECT *, {readable_sql("body")} AS ok FROM bodies),
per_resp AS (
  SELECT task, ok, body, unnest(response_ids) AS response_id, unnest(range(1, len(response_ids) + 1)) AS i FROM checked
),
raw_tags AS (
  SELECT task, response_id, 'classification_failed' AS tag FROM per_resp WHERE NOT ok
  UNION ALL
  SELECT task, response_id, lower({_STRIP.format(x='t')}) AS tag FROM (
    SELECT task, response_id,
      unnest(CASE WHEN ok THEN CAST(json_extract(body, '$."' || i || '"') AS VARCHAR[]) END) AS t
    FROM per_resp WHERE ok)
),
tags AS (
  SELECT DISTINCT task, response_id, tag FROM raw_tags
  WHERE response_id IS NOT NULL AND (tag = 'classification_failed'
    OR (task = 'complaint_tags' AND tag IN {tuple(COMPLAINT_FLAGS)})
    OR (task = 'praise_tags' AND tag IN {tuple(PRAISE_FLAGS)})
    OR (task = 'topic_discovery' AND length(tag) > 0))
),
counted AS (SELECT DISTINCT task, unnest(response_ids) AS response_id FROM latest)"""

PARSE_TAG_REPLIES_SQL = f"WITH {_TAGS} SELECT * FROM tags"

DETRACTOR_FOLLOWUP_LIST_SQL = f"""WITH {S.VALID}, {_TAGS},
latest_answer AS (
  SELECT *, count(*) FILTER (WHERE nps_score <= 6) OVER (PARTITION BY entity_id) AS detractor_responses
  FROM valid WHERE entity_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY entity_id ORDER BY nps_submitted_date DESC, response_id DESC) = 1
)
SELECT entity_id, response_id, nps_submitted_date, nps_score, CASE WHEN nps_score <= 3 THEN 'low' ELSE 'mid' END AS score_band,
  nps_comment, CAST(account_value AS DECIMAL(20,2)) AS account_value,
  coalesce((SELECT list(tag ORDER BY tag) FROM tags t WHERE t.response_id = l.response_id
            AND task = 'complaint_tags' AND tag <> 'classification_failed'), []) AS complaints,
  detractor_responses, row_number() OVER (ORDER BY account_value DESC, entity_id) AS priority
FROM latest_answer l WHERE nps_score <= 6"""

_FLAG_CASES = ",\n  ".join(
    f"CASE WHEN list_contains(f.flags, '{col}') THEN {-1 if col in COMPLAINT_FLAGS.values() else 1} ELSE 0 END AS {col}"
    for col in FLAG_COLUMNS)
_MAP_ROWS = ", ".join(f"('{t}', '{c}')" for t, c in {**COMPLAINT_FLAGS, **PRAISE_FLAGS}.items())

_FLAGS = f"""{_TAGS},
resp AS (SELECT DISTINCT ON (response_id) response_id, entity_id FROM survey_responses ORDER BY response_id),
fmap AS (SELECT * FROM (VALUES {_MAP_ROWS}) AS m(tag, flag)),
ent AS (
  SELECT r.entity_id, list(DISTINCT m.flag) AS flags
  FROM tags t JOIN fmap m USING (tag) JOIN resp r USING (response_id)
  WHERE t.task IN ('complaint_tags', 'praise_tags') AND r.entity_id IS NOT NULL GROUP BY 1
),
flags AS (
  SELECT r.response_id, {_FLAG_CASES}
  FROM resp r LEFT JOIN ent f USING (entity_id)
)"""

APPLY_TOPIC_FLAGS_SQL = f"WITH {_FLAGS} SELECT * FROM flags"

_AUDIT_UNION = " UNION ALL ".join(
    [f"SELECT '{c}' AS topic, nps_score_label, {c} <> 0 AS hit FROM j" for c in FLAG_COLUMNS]
    + [f"SELECT 'any', nps_score_label, {' OR '.join(f'{c} <> 0' for c in FLAG_COLUMNS)} FROM j",
       f"SELECT 'none', nps_score_label, NOT ({' OR '.join(f'{c} <> 0' for c in FLAG_COLUMNS)}) FROM j"])

TOPIC_FLAG_AUDIT_SQL = f"""WITH {_FLAGS}, {S.VALID},
j AS (SELECT v.nps_score_label, f.* FROM valid v JOIN flags f USING (response_id)),
u AS ({_AUDIT_UNION}),
grid AS (SELECT t.topic, l.nps_score_label FROM (SELECT unnest({FLAG_COLUMNS + ['any', 'none']}) AS topic) t
         CROSS JOIN (SELECT unnest(['detractor', 'passive', 'promoter']) AS nps_score_label) l)
SELECT g.topic, g.nps_score_label, coalesce(c.responses, 0) AS responses
FROM grid g LEFT JOIN (SELECT topic, nps_score_label, count(*) FILTER (WHERE hit) AS responses FROM u GROUP BY 1, 2) c
  USING (topic, nps_score_label)"""

_FREQ = f"""ct AS (SELECT * FROM counted WHERE task IN ('complaint_tags', 'praise_tags') AND response_id IS NOT NULL),
tt AS (SELECT * FROM tags WHERE task IN ('complaint_tags', 'praise_tags')),
totals AS (SELECT task, count(*) AS total FROM ct GROUP BY 1),
pr AS (SELECT task, response_id, count(*) FILTER (WHERE tag <> 'classification_failed') AS real FROM tt GROUP BY 1, 2),
shape AS (SELECT c.task, count(*) FILTER (WHERE pr.real IS NULL) AS no_match, count(*) FILTER (WHERE pr.real >= 2) AS multi_match
          FROM ct c LEFT JOIN pr USING (task, response_id) GROUP BY 1),
freq AS (
  SELECT task, tag AS category, count(*) AS responses FROM tt GROUP BY 1, 2
  UNION ALL SELECT task, 'no_match', no_match FROM shape
  UNION ALL SELECT task, 'multi_match', multi_match FROM shape
)"""

TAG_FREQUENCIES_SQL = f"""WITH {_TAGS}, {_FREQ}
SELECT f.task, f.category, f.responses, {S.pct('f.responses', 't.total')} AS pct
FROM freq f JOIN totals t USING (task)"""

TAG_EXAMPLES_SQL = f"""WITH {_TAGS},
resp AS (SELECT DISTINCT ON (response_id) response_id, nps_comment FROM survey_responses ORDER BY response_id)
SELECT task, tag, response_id, CAST(example_no AS INTEGER) AS example_no, substr(nps_comment, 1, 150) AS comment
FROM (SELECT t.task, t.tag, t.response_id, r.nps_comment,
        row_number() OVER (PARTITION BY t.task, t.tag ORDER BY t.response_id) AS example_no
      FROM tags t JOIN resp r USING (response_id)
      WHERE t.task IN ('complaint_tags', 'praise_tags') AND t.tag <> 'classification_failed')
WHERE example_no <= 3"""

EXPORT_TAG_SUMMARY_SQL = f"""WITH {_TAGS}, {_FREQ},
cats AS (SELECT task, map_from_entries(list({{'k': category, 'v': responses}})) AS category_counts
         FROM freq WHERE category NOT IN ('no_match', 'multi_match') GROUP BY 1),
rt AS (SELECT task, response_id, list_sort(list(DISTINCT tag)) AS categories FROM tt GROUP BY 1, 2),
items AS (SELECT c.task, c.response_id, coalesce(rt.categories, []) AS categories FROM ct c LEFT JOIN rt USING (task, response_id)),
docs AS (SELECT task, count(*) AS total,
           list({{'response_id': response_id, 'categories': categories}} ORDER BY response_id) AS classifications
         FROM items GROUP BY 1)
SELECT d.task, d.total, s.no_match, s.multi_match, coalesce(c.category_counts, MAP {{}}) AS category_counts, d.classifications
FROM docs d LEFT JOIN shape s USING (task) LEFT JOIN cats c USING (task)"""

_NORMALIZED = f"""{_TAGS},
vocab AS (SELECT lower({_STRIP.format(x='raw_topic')}) AS raw_topic, min(final_topic) AS final FROM topic_synonyms GROUP BY 1),
normalized AS (
  SELECT t.response_id, t.tag AS raw_topic, coalesce(v.final, t.tag) AS final_topic, v.final IS NOT NULL AS mapped
  FROM tags t LEFT JOIN vocab v ON v.raw_topic = t.tag
  WHERE t.task = 'topic_discovery' AND t.tag <> 'classification_failed'
)"""

NORMALIZE_TOPICS_SQL = f"WITH {_NORMALIZED} SELECT * FROM normalized"

TOPICS_BY_LABEL_SQL = f"""WITH {_NORMALIZED}, {S.VALID},
agg AS (
  SELECT n.final_topic, count(*) AS mentions,
    count(*) FILTER (WHERE v.nps_score_label = 'detractor') AS detractor_mentions,
    count(*) FILTER (WHERE v.nps_score_label = 'passive') AS passive_mentions,
    count(*) FILTER (WHERE v.nps_score_label = 'promoter') AS promoter_mentions
  FROM normalized n JOIN valid v USING (response_id) GROUP BY 1
)
SELECT *, CAST(row_number() OVER (ORDER BY mentions DESC, final_topic) AS INTEGER) AS rank
FROM agg QUALIFY row_number() OVER (ORDER BY mentions DESC, final_topic) <= 30"""

_BATCH_PARTS = " UNION ALL ".join(
    f"SELECT '{task}' AS task, response_id, {size} AS size, "
    + (f"'[' || nps_score_label || '] ' || substr(nps_comment, 1, {chars})" if prefixed else f"substr(nps_comment, 1, {chars})")
    + f" AS text FROM valid WHERE length(nps_comment) >= 20 AND nps_score_label IN {tuple(TASK_LABELS[task]) if len(TASK_LABELS[task]) > 1 else '(' + repr(TASK_LABELS[task][0]) + ')'}"
    for task, (size, chars, prefixed) in BATCHING.items())

COMMENT_BATCHES_SQL = f"""WITH {S.VALID}, rows AS ({_BATCH_PARTS})
SELECT task, response_id, CAST((rn - 1) // size + 1 AS INTEGER) AS batch_no, CAST((rn - 1) % size + 1 AS INTEGER) AS position, text
FROM (SELECT *, row_number() OVER (PARTITION BY task ORDER BY response_id) AS rn FROM rows)"""

QUERIES = ("comment_batches", "parse_tag_replies", "apply_topic_flags", "topic_flag_audit",
           "tag_frequencies", "tag_examples", "export_tag_summary", "normalize_topics", "topics_by_label",
           "detractor_followup_list")
