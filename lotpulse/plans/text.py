"""Comment text analytics: keyword tagging backend, TF-IDF terms, discovered topics,
clusters and group themes.

Tagging follows the same path as a language-model tagger: comments are packed into
batches, a backend turns each batch into a JSON reply, and the reply parser turns replies
into tags. The default backend matches category keywords JVM-side; a caller can pass a
function over one batch (a small pandas frame) that is run with ``applyInPandas`` per
batch, so each call sees at most one batch of comments.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lotpulse.functions.nps import DETRACTOR, LABELS, has_text
from lotpulse.functions.numeric import pct
from lotpulse.operators.curation import valid_responses
from lotpulse.operators.density import OUTLIER, density_clusters
from lotpulse.plans import comments as C
from lotpulse.plans.segments import members_of
from lotpulse.session import written
from lotpulse.sources.tables import Tables

# Keywords that signal each category in the default tagging backend (regular expressions,
# matched case-insensitively on word starts).
COMPLAINT_KEYWORDS = {
    "fees": r"fees?\b|premium|commission|surcharge|overcharg",
    "item_accuracy": r"not as described|inaccurate|misrepresent|wrong (item|model|year)|missing part",
    "item_condition": r"condition|broken|damage|rust(?:y|ed|ing)?\b|leak|won.t start|mechanical",
    "bidding_issues": r"bid|outbid|auction clos|soft close|proxy",
    "account_problems": r"account|login|log in|password|verification|locked",
    "seller_honesty": r"seller|dishonest|lied\b|scam|shady|hid(?:den|ing)?\b",
    "payment_settlement": r"payment|paid|refund|settle|wired?\b|payout|invoice",
    "title_paperwork": r"title|paperwork|document|registration|liens?\b",
}
PRAISE_KEYWORDS = {
    "customer_service": r"service|staff|support|helpful|friendly|responsive",
    "inventory_selection": r"selection|variety|inventory|options|range of",
    "website_ease": r"website|sites?\b|apps?\b|easy to use|online|search",
    "pricing_deals": r"price|deals?\b|value|bargain|cheap|afford",
    "bidding_experience": r"bid|auction|proxy|exciting",
    "selling_experience": r"sold|selling|consign|listing my",
    "trust_reliability": r"trust|reliable|honest|dependable|legit",
    "item_information": r"photo|description|inspection report|details|information",
}
# Common English function words left out of terms (a short list of our own).
STOP_WORDS = (
    "a an and are as at be been but by can could did do does for from had has have he her his i if in into is it "
    "its just me my no not of on or our so than that the their them then there these they this to too us very was "
    "we were what when which who will with would you your yes all any also am been being both each few more most "
    "other some such only own same should now out up down off over under again further once here why how where "
    "about above after before between during through until while because get got one two much many really im ive "
    "dont didnt wasnt isnt cant wont thats"
).split()
MIN_DF, MAX_TERMS = 3, 5000
TOKEN_PATTERN = r"(?U)\b\w\w+\b"
CLUSTERS, MIN_CLUSTER = 12, 20
KEYWORDS_PER_CLUSTER, EXAMPLES_PER_CLUSTER = 8, 3
THEMES_MIN, THEMES_MAX = 3, 5
NO_COMMENTS = "No comments to summarise."
GENERAL = "general feedback"


# ---------------------------------------------------------------- tagging

def keyword_tags(text: Column, keywords: dict[str, str]) -> Column:
    return F.array_compact(F.array(*[F.when(F.lower(text).rlike(rf"\b(?:{p})"), F.lit(cat)) for cat, p in keywords.items()]))


def keyword_replies(batches: DataFrame) -> DataFrame:
    """Default backend: one JSON reply per (task, batch) from keyword matches."""
    tags = (F.when(F.col("task") == C.COMPLAINT, keyword_tags(F.col("text"), COMPLAINT_KEYWORDS))
            .when(F.col("task") == C.PRAISE, keyword_tags(F.col("text"), PRAISE_KEYWORDS)))
    keyed = batches.where(F.col("task").isin(C.COMPLAINT, C.PRAISE)).withColumn("_tags", tags)
    return keyed.groupBy("task", "batch_no").agg(
        F.array_sort(F.collect_list(F.struct("position", "response_id"))).alias("_ids"),
        F.to_json(F.map_from_entries(F.collect_list(F.struct(F.col("position").cast("string"), "_tags"))))
        .alias("reply")).select(
        (F.col("batch_no").cast("long") * 10 + F.when(F.col("task") == C.COMPLAINT, 1).otherwise(2)).alias("batch_id"),
        "task", F.transform("_ids", lambda s: s["response_id"]).alias("response_ids"), "reply",
        F.current_timestamp().alias("replied_at"))


def backend_replies(batches: DataFrame, backend: Callable[[pd.DataFrame], str]) -> DataFrame:
    """Replies from a caller's backend, called once per batch of comments on the executors."""
    def per_batch(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("position")
        reply = backend(pdf[["position", "response_id", "text"]])
        return pd.DataFrame({"batch_id": [int(pdf["batch_no"].iloc[0])], "task": [pdf["task"].iloc[0]],
                             "response_ids": [pdf["response_id"].tolist()], "reply": [reply]})
    out = batches.groupBy("task", "batch_no").applyInPandas(
        per_batch, "batch_id long, task string, response_ids array<long>, reply string")
    return out.withColumn("replied_at", F.current_timestamp())


def tag_comments_of(valid: DataFrame, backend: Callable[[pd.DataFrame], str] | None = None) -> DataFrame:
    """Tags of detractor and promoter comments. A caller's backend may be slow, paid or
    non-deterministic, so its replies are written once to the shared folder and parsed from
    there: a lost executor or a second action never calls the backend again."""
    batches = C.batches_of(valid, whole=backend is None).where(F.col("task").isin(C.COMPLAINT, C.PRAISE))
    if backend is None:
        return C.parse_replies_of(keyword_replies(batches))
    from lotpulse.session import run_dir
    spark = valid.sparkSession
    path = f"{run_dir(spark, 'tag_replies')}/replies"
    backend_replies(batches, backend).write.mode("errorifexists").parquet(path)
    return C.parse_replies_of(spark.read.parquet(path))


def tag_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Multi-label tags of detractor and promoter comments (eight categories each), via the
    keyword backend and the reply parser."""
    return tag_comments_of(valid_responses(Tables(spark, data_dir).survey_responses))


# ---------------------------------------------------------------- TF-IDF

def documents(valid: DataFrame) -> DataFrame:
    return valid.where(F.length("nps_comment") >= C.MIN_COMMENT_CHARS).select(
        "response_id", "nps_score_label", "nps_comment")


def tokens(text: Column) -> Column:
    """Lower-case words of two or more characters, without stop words."""
    stop = F.array(*[F.lit(w) for w in STOP_WORDS])
    return F.filter(F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0), lambda t: ~F.array_contains(stop, t))


def terms_of(docs: DataFrame, bigrams: bool = True) -> DataFrame:
    """Unigrams and bigrams per document; stop words are removed before bigrams are formed."""
    with_tokens = docs.withColumn("_tok", tokens(F.col("nps_comment")))
    if not bigrams:
        return with_tokens.select("response_id", F.explode("_tok").alias("term"))
    pairs = F.zip_with(F.slice("_tok", 1, F.greatest(F.size("_tok") - 1, F.lit(0))),
                       F.slice("_tok", 2, F.greatest(F.size("_tok") - 1, F.lit(0))),
                       lambda a, b: F.concat_ws(" ", a, b))
    return with_tokens.select("response_id", F.explode(F.concat("_tok", pairs)).alias("term"))


def tfidf_of(docs: DataFrame, min_df: int = MIN_DF, max_terms: int | None = MAX_TERMS,
             bigrams: bool = True) -> DataFrame:
    """(response_id, term, tf, df, idf, weight): smoothed idf ln((1+n)/(1+df)) + 1, weights
    L2-normalized per document; terms in under ``min_df`` documents dropped and the
    ``max_terms`` most frequent kept (all, if None)."""
    n = docs.count()
    tf = terms_of(docs, bigrams).groupBy("response_id", "term").agg(F.count(F.lit(1)).alias("tf"))
    vocab = (tf.groupBy("term").agg(F.count(F.lit(1)).alias("df"), F.sum("tf").alias("_total"))
             .where(F.col("df") >= min_df))
    if max_terms is not None:
        vocab = F.broadcast(vocab.orderBy(F.col("_total").desc(), "term").limit(max_terms))
    else:
        vocab = vocab.hint("merge")  # grows with the comments, which size estimates of split texts miss
    vocab = vocab.withColumn("idf", F.log((1.0 + n) / (1.0 + F.col("df"))) + 1).drop("_total")
    raw = tf.join(vocab, "term").withColumn("_w", F.col("tf") * F.col("idf"))
    norm = F.sqrt(F.sum(F.col("_w") * F.col("_w")).over(Window.partitionBy("response_id")))
    return raw.withColumn("weight", F.col("_w") / norm).select("response_id", "term", "tf", "df", "idf", "weight")


def tfidf_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unigram and bigram TF-IDF weights of usable comments."""
    return tfidf_of(documents(valid_responses(Tables(spark, data_dir).survey_responses)))


def discover_of(docs: DataFrame, weights: DataFrame, k: int = 3) -> DataFrame:
    """One to three topics per comment: its highest-weighted terms, or 'general feedback'."""
    w = Window.partitionBy("response_id").orderBy(F.col("weight").desc(), "term")
    top = weights.withColumn("topic_rank", F.row_number().over(w)).where(F.col("topic_rank") <= k)
    base = docs.select("response_id", "nps_score_label")
    topics = top.select("response_id", F.col("term").alias("topic"), "topic_rank").hint("merge")
    found = base.join(topics, "response_id", "left")
    return found.select("response_id", "nps_score_label", F.coalesce("topic", F.lit(GENERAL)).alias("topic"),
                        F.coalesce("topic_rank", F.lit(1)).cast("int").alias("topic_rank"))


def discover_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to three free topics per usable comment from its strongest TF-IDF terms."""
    docs = documents(valid_responses(Tables(spark, data_dir).survey_responses))
    return discover_of(docs, tfidf_of(docs, min_df=1, max_terms=None))


# ---------------------------------------------------------------- clusters

def cluster_of(docs: DataFrame, k: int = CLUSTERS, min_size: int = MIN_CLUSTER) -> DataFrame:
    """Comments with their ``cluster`` (at most ``k`` of at least ``min_size`` comments, -1 for comments
    that resemble no group) and their ``closeness`` to it, by the density of their TF-IDF vectors.

    Equal comments are compared once and share a cluster. Rare terms count, so that a comment
    about something else is not near a group for the few common words in it.
    """
    texts = written(docs.groupBy("nps_comment").agg(F.min("response_id").alias("text_id"), F.count(F.lit(1)).alias("n")),
                    "comment_texts")
    terms = tfidf_of(texts.select(F.col("text_id").alias("response_id"), "nps_comment"), min_df=1, max_terms=None,
                     bigrams=False)
    vectors = terms.groupBy(F.col("response_id").alias("text_id")).agg(
        F.collect_list(F.struct("term", "weight")).alias("_v")).select(
        "text_id", F.col("_v.term").alias("terms"), F.col("_v.weight").alias("weights"))
    vectors = written(texts.select("text_id", "n").join(vectors, "text_id", "left"), "comment_vectors")
    found = texts.select("text_id", "nps_comment", "n").join(density_clusters(vectors, min_size, k), "text_id")
    found = written(found, "comment_clusters")
    large = found.groupBy("cluster").agg(F.sum("n").alias("_size")).where(F.col("_size") >= min_size).select("cluster")
    kept = [r["cluster"] for r in large.collect()]  # at most k and the outliers
    return docs.join(found.select("nps_comment", F.when(F.col("cluster").isin(kept), F.col("cluster"))
                                  .otherwise(OUTLIER).alias("cluster"), "closeness"), "nps_comment")


def cluster_keywords(rows: DataFrame, k: int = KEYWORDS_PER_CLUSTER) -> DataFrame:
    """Top words per cluster by tf(t, c) x ln(1 + A / f(t)), A the mean words per cluster."""
    terms = rows.where(F.col("cluster") >= 0).select("cluster", F.explode(tokens(F.col("nps_comment"))).alias("term"))
    tfc = terms.groupBy("cluster", "term").agg(F.count(F.lit(1)).alias("tf"))
    ft = tfc.groupBy("term").agg(F.sum("tf").alias("f"))
    words = tfc.groupBy("cluster").agg(F.sum("tf").alias("w"))
    avg_words = words.agg(F.avg("w")).first()[0] or 1.0
    scored = tfc.join(ft, "term").withColumn("s", F.col("tf") * F.log(1 + F.lit(avg_words) / F.col("f")))
    w = Window.partitionBy("cluster").orderBy(F.col("s").desc(), "term")
    top = scored.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy("cluster").agg(F.array_sort(F.collect_list(F.struct("_r", "term"))).alias("_k")).select(
        "cluster", F.transform("_k", lambda s: s["term"]).alias("keywords"))


def cluster_examples(rows: DataFrame, k: int = EXAMPLES_PER_CLUSTER) -> DataFrame:
    """(cluster, response_id, nps_comment, place): ``k`` different comments of each cluster that are
    closest to it; for outliers, those with the smallest response_id."""
    texts = rows.groupBy("cluster", "nps_comment").agg(F.min("response_id").alias("response_id"),
                                                       F.max("closeness").alias("closeness"))
    w = Window.partitionBy("cluster").orderBy(F.desc_nulls_last("closeness"), "response_id")
    return (texts.withColumn("place", F.row_number().over(w)).where(F.col("place") <= k)
            .select("cluster", "response_id", "nps_comment", "place"))


def cluster_comments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Usable comments grouped into at most twelve topics, outliers -1, with cluster size,
    detractor share, keywords and example flags."""
    docs = documents(valid_responses(Tables(spark, data_dir).survey_responses))
    rows = written(cluster_of(docs), "clustered_comments")
    sizes = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("cluster_size"),
        (F.count_if(F.col("nps_score_label") == DETRACTOR) / F.count(F.lit(1))).alias("detractor_share"))
    examples = cluster_examples(rows).select("response_id", F.lit(True).alias("is_example"))
    return (rows.join(F.broadcast(sizes), "cluster").join(F.broadcast(cluster_keywords(rows)), "cluster", "left")
            .join(F.broadcast(examples), "response_id", "left")
            .select("response_id", "nps_score_label", "cluster", "cluster_size", "detractor_share", "keywords",
                    F.coalesce("is_example", F.lit(False)).alias("is_example")))


def cluster_profile_of(rows: DataFrame) -> DataFrame:
    """One row per cluster: label counts, detractor share and rank by it, and sample comments."""
    counts = rows.groupBy("cluster").agg(
        F.count(F.lit(1)).alias("comments"),
        *[F.count_if(F.col("nps_score_label") == label).alias(f"{label}s") for label in LABELS])
    examples = cluster_examples(rows).groupBy("cluster").agg(
        F.array_sort(F.collect_list(F.struct("place", "nps_comment"))).alias("_e"))
    by_share = Window.partitionBy(F.col("cluster") == OUTLIER).orderBy(
        pct("detractors", "comments").desc(), "cluster")  # at most k rows
    return counts.join(examples, "cluster").select(
        F.col("cluster").alias("cluster_id"), "comments", "detractors", "passives", "promoters",
        pct("detractors", "comments").alias("detractor_pct"),
        F.when(F.col("cluster") != OUTLIER, F.row_number().over(by_share)).alias("detractor_rank"),
        F.col("_e.nps_comment").alias("examples"))


def comment_cluster_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Comment clusters ranked by their share of detractors, with sample comments and the outliers."""
    docs = documents(valid_responses(Tables(spark, data_dir).survey_responses))
    return cluster_profile_of(written(cluster_of(docs), "clustered_comments"))


# ---------------------------------------------------------------- group themes

def themes_of(valid: DataFrame, weights: DataFrame) -> DataFrame:
    """Three to five themes per label and preset segment: the terms with the largest summed
    TF-IDF weight among the group's comments; groups without comments get a fixed text.

    Members and weights grow with the responses, so neither is sent whole to all tasks.
    """
    groups = valid.select("response_id", F.lit("label").alias("group_type"), F.col("nps_score_label").alias("group"))
    seg = members_of(valid).select("response_id", F.lit("segment").alias("group_type"), F.col("segment").alias("group"))
    members = groups.unionByName(seg)
    scored = members.join(weights.hint("merge"), "response_id").groupBy("group_type", "group", "term").agg(
        F.sum("weight").alias("score"), F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("group_type", "group").orderBy(F.col("score").desc(), "term")
    top = scored.withColumn("theme_rank", F.row_number().over(w)).where(F.col("theme_rank") <= THEMES_MAX)
    spark = valid.sparkSession
    from lotpulse.plans.segments import preset_segments
    names = spark.createDataFrame([("label", lab) for lab in LABELS] + [("segment", s) for s in preset_segments()],
                                  "group_type string, group string")
    out = names.join(top, ["group_type", "group"], "left")
    return out.select("group_type", "group", F.coalesce("theme_rank", F.lit(1)).cast("int").alias("theme_rank"),
                      F.coalesce("term", F.lit(NO_COMMENTS)).alias("theme"),
                      F.coalesce("mentions", F.lit(0)).cast("long").alias("mentions"))


def group_themes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Themes per label and preset segment from their comments, or a fixed text."""
    valid = valid_responses(Tables(spark, data_dir).survey_responses)
    return themes_of(valid, tfidf_of(valid.where(has_text(F.col("nps_comment"))), min_df=1, max_terms=None))


QUERIES = ("tag_comments", "tfidf_terms", "discover_topics", "cluster_comments", "comment_cluster_profile",
           "group_themes")
