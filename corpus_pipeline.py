"""Prepare the document corpus for training, stage by stage.

Every stage is a function (spark, docs, data_dir) -> DataFrame. ``run`` writes each stage's
result as Parquet in the cluster's shared folder and reads it back as the next one's input,
so a lost executor never costs more than the stage at work. All stages but the last return
the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from lotpulse.llm import bpe, curriculum, quality, secrets, similar_documents
from lotpulse.llm.arrow_rows import read_documents
from lotpulse.llm.staging import stage, with_places


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the text rules or read unlike trusted text."""
    return quality.keep_good(docs, quality.fit_ratio_model(docs, quality.read_labels(spark, data_dir)))


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of every group of near copies.

    Near copies have 80 % of their five-word shingles in common.
    """
    return similar_documents.keep_one_of_each(docs, k=5, percent=80)


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Put a mark in place of passwords, keys and tokens."""
    return secrets.mask_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights and all documents into training order."""
    return curriculum.mix_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document, with the text that they decode to.

    ``place`` numbers the rows in training order; sort by it to train.
    """
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return bpe.encode_and_decode(with_places(docs), path, keep=("place", "doc_id", "source"))


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", drop_near_copies),
    ("secret scans", mask_secrets),
    ("source mix", mix_sources),
    ("token ids", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages, from the ``documents`` table to token ids."""
    docs = read_documents(spark, data_dir)
    for name, step in STAGES:
        docs = stage(step(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
