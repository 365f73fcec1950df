"""Approximate nearest neighbours by cosine through a permutation index.

Every vector is described by the order in which it sees a fixed set of pivots. An inverted
file per pivot posts the rank that each vector gives it. A query adds up, file by file, how
far its own rank of the pivot is from the posted ones (footrule distance); the vectors with
the smallest sums are compared by their exact cosine.

The index is cut into shards of bounded size. A block of queries visits every shard, and the
best neighbours of all shards are merged.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

PIVOTS = 128
PIVOT_SAMPLE = 4096
#: Enough for whole groups of similar vectors that hold a third of all rows.
RERANK_PERCENT = 35
RERANK_LEAST = 500
SHARD_ROWS = 20_000
QUERY_ROWS = 2_000


def usable(vectors: DataFrame, key: str, vector: str, size: int | None = None) -> DataFrame:
    """(id, vector) of the rows with a non-zero vector of finite numbers (of ``size``, if given)."""
    found = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("vector"))
    good = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    found = found.where(F.col("id").isNotNull() & good & F.exists("vector", lambda x: x != 0))
    return found.where(F.size("vector") == size) if size else found


def choose_pivots(vectors: DataFrame, pivots: int = PIVOTS, sample: int = PIVOT_SAMPLE) -> np.ndarray:
    """Unit vectors of the commonest length among ``sample`` distinct vectors in hash order."""
    rows = (vectors.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(sample)
            .toPandas()["vector"])
    if not len(rows):
        return np.zeros((0, 0))
    size = rows.map(len).mode()[0]
    found = np.stack([v for v in rows if len(v) == size][:pivots])
    return _unit(found)


def _unit(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def pivot_ranks(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """For each vector, the rank of every pivot, nearest first; ties go to the earlier pivot."""
    order = np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")
    ranks = np.empty_like(order, dtype=np.int16)
    np.put_along_axis(ranks, order, np.arange(len(pivots), dtype=np.int16)[None, :], axis=1)
    return ranks


def search_shard(queries: pd.DataFrame, rows: pd.DataFrame, pivots: np.ndarray, k: int) -> Iterator[tuple]:
    """(query_id, vec_id, score) of the ``k`` best rows for each query among those reranked."""
    rows = rows.sort_values("id", kind="stable")
    ids, vectors = rows["id"].to_numpy(), _unit(np.stack(rows["vector"]))
    files = np.ascontiguousarray(pivot_ranks(vectors, pivots).T)  # one inverted file per pivot
    count = min(len(ids), max(RERANK_LEAST, len(ids) * RERANK_PERCENT // 100) + 1)
    asked = _unit(np.stack(queries["vector"]))
    for query, vector, ranks in zip(queries["id"], asked, pivot_ranks(asked, pivots)):
        distance = np.zeros(len(ids), np.int64)
        for file, rank in zip(files, ranks):
            distance += np.abs(file - rank)
        distance = distance * len(ids) + np.arange(len(ids))  # ties to the smaller id
        near = np.sort(np.argpartition(distance, count - 1)[:count])
        near = near[ids[near] != query]
        scores = np.clip((vectors[near] * vector).sum(axis=1), -1.0, 1.0)
        for i in np.argsort(-scores, kind="stable")[:k]:
            yield int(query), int(ids[near[i]]), float(scores[i])


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` nearest rows found for each query, by cosine.

    Ties go to the smaller id. Rows with the query's own id are left out. Vectors that are
    null, zero, of another length than most, or hold null or non-finite numbers take no part.
    Repeated rows are candidates each; of queries with the same id the smallest vector counts.
    """
    pivots = choose_pivots(usable(vectors, key, vector))
    result = "query_id long, vec_id long, score double"
    if not len(pivots):
        return vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    rows = usable(vectors, key, vector, pivots.shape[1])
    asked = usable(queries, key, vector, pivots.shape[1]).groupBy("id").agg(F.min("vector").alias("vector"))
    shards = max(1, -(-rows.count() // SHARD_ROWS))
    blocks = max(1, -(-asked.count() // QUERY_ROWS))

    def spread(df: DataFrame, own: str, parts: int, other: str, copies: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id", "vector"), F.lit(parts)).cast("int"))
                .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(copies - 1)))))

    def search(asked_rows: pd.DataFrame, shard_rows: pd.DataFrame) -> pd.DataFrame:
        found = search_shard(asked_rows, shard_rows, pivots, k) if len(asked_rows) and len(shard_rows) else []
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    cell = ["shard", "block"]
    found = (spread(asked, "block", blocks, "shard", shards).groupBy(*cell)
             .cogroup(spread(rows, "shard", shards, "block", blocks).groupBy(*cell)).applyInPandas(search, result))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = (spark.read.schema("vec_id long, embedding array<float>, label int")
               .parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"))
    return nearest_vectors(vectors, vectors.where("vec_id % 50 = 0"))
