"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Scores are inner products of integer vectors, so they are exact and ties are real ties. The
candidates of a label are dealt into cells around a few centers; each cell is searched through
a cover tree. An extra component gives all vectors the same norm, which turns an inner product
into an angle: when a node's rows lie within an angle of its center, the triangle inequality
bounds the score of all of them from both sides. An anchor skips cells and nodes whose bounds
lie outside every window of scores that it asks for, opens the others best first and compares
the rows of the leaves exactly.

A window asks for the highest scores between two limits. The positives of an anchor are the
answers to one window without limits among rows of its own label; each positive's score then
gives the limits of a window among the rows of other labels.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lotpulse.llm.staging import stage

POSITIVES = 5
NEGATIVES = 5
LOW_PERCENT = 80
HIGH_PERCENT = 100
#: Components are multiplied by this and rounded down.
SCALE = 256

#: The centers of the cells come from a sample of distinct vectors, as do first limits.
SAMPLE = 4096
MOST_CELLS = 256
SHARD_ROWS = 16_384
ANCHOR_ROWS = 16_384
LEAF_ROWS = 128
FANOUT = 16

_LEAST, _MOST = -(1 << 62), 1 << 62
_SLACK = 1e-9  # covers the rounding of angles
_FOUND = "anchor_id long, window int, row_id long, score long"


def integer_vectors(vectors: DataFrame, key: str, vector: str, label: str, scale: int = SCALE) -> DataFrame:
    """(id, label, vector) of the usable rows, with components ``floor(scale * x)``."""
    rows = vectors.select(F.col(key).cast("long").alias("id"), F.col(label).cast("long").alias("label"),
                          F.col(vector).cast("array<double>").alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (rows.where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("vector") > 0))
            .withColumn("vector", F.transform("vector", lambda x: F.floor(x * F.lit(float(scale))))))


def _matrix(vectors: pd.Series) -> np.ndarray:
    return np.stack(vectors.to_numpy()).astype(np.float64)


def _on_sphere(vectors: np.ndarray, norm: float) -> np.ndarray:
    """Unit vectors with one more component, which makes up for norms below ``norm``."""
    rest = np.sqrt(np.maximum(norm * norm - (vectors * vectors).sum(axis=1), 0.0))
    return np.hstack([vectors, rest[:, None]]) / (norm or 1.0)


def _angles(points: np.ndarray, center: np.ndarray) -> np.ndarray:
    """Angles by the length of the difference, which stays exact for near points."""
    return 2 * np.arcsin(np.clip(np.linalg.norm(points - center, axis=1) / 2, 0.0, 1.0))


def spread_centers(points: np.ndarray, most: int, until: float = 0.0) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Indexes of centers, each the point farthest from those before, until all points lie within
    the angle ``until`` of one; with the nearest center of every point and the angle to it."""
    centers, nearest = [0], np.zeros(len(points), np.int64)
    angles = _angles(points, points[0])
    while len(centers) < most and angles.max() > until:
        centers.append(int(angles.argmax()))
        new = _angles(points, points[centers[-1]])
        closer = new < angles
        nearest[closer] = len(centers) - 1
        angles[closer] = new[closer]
    return centers, nearest, angles


class CoverTree:
    """Nodes with a center and the angle within which all their rows lie.

    The children of a node are centers spread so that they lie farther from each other than any
    row lies from its own; their angle is at most half of the node's, or the node has FANOUT of
    them. Leaves hold up to LEAF_ROWS rows, or any number of equal ones.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self._norm = float(np.sqrt((vectors * vectors).sum(axis=1).max()))
        points = _on_sphere(vectors, self._norm)
        centers, reaches, self._children, self._rows = [points[0]], [_angles(points, points[0]).max()], [], []
        waiting = [np.arange(len(ids))]
        for rows in waiting:  # grows while nodes are split
            node = len(self._rows)
            self._children.append([])
            self._rows.append(rows)
            if len(rows) <= LEAF_ROWS or reaches[node] == 0:
                continue
            chosen, nearest, angles = spread_centers(points[rows], FANOUT, reaches[node] / 2)
            for i, center in enumerate(chosen):
                mine = nearest == i
                self._children[node].append(len(waiting))
                waiting.append(rows[mine])
                centers.append(points[rows[center]])
                reaches.append(angles[mine].max())
            self._rows[node] = None
        order = np.concatenate([r[np.argsort(ids[r], kind="stable")] for r in self._rows if r is not None])
        ends = np.cumsum([0 if r is None else len(r) for r in self._rows])
        self._spans = list(zip([0, *ends[:-1].tolist()], ends.tolist()))
        self._ids, self._vectors = ids[order], np.ascontiguousarray(vectors[order])
        self._centers, self._reaches = np.stack(centers), np.array(reaches)

    def bounds(self, asked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Lowest and highest score that each asked vector can have with the rows of each node."""
        return score_bounds(asked, self._centers, self._reaches, self._norm)

    def search(self, own: int, vector: np.ndarray, lows: list[int], highs: list[int], k: int,
               lowest: np.ndarray, highest: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """(window, id, score) of the ``k`` highest scores in each window, ties to smaller ids.

        ``lowest`` and ``highest`` are this vector's row of ``bounds``.
        """
        best: list[list[tuple[int, int]]] = [[] for _ in lows]
        needed = list(lows)  # below these scores a row cannot be among the answers

        def wanted(node: int) -> bool:
            return any(lowest[node] <= high and highest[node] >= low for low, high in zip(needed, highs))

        heap, top = [(-highest[0], 0)], max(highs)
        while heap:
            _, node = heapq.heappop(heap)
            if not wanted(node):
                continue
            for child in self._children[node]:
                if wanted(child):
                    heapq.heappush(heap, (-min(highest[child], top), child))
            first, end = self._spans[node]
            if first == end:
                continue
            scores, ids = self._vectors[first:end] @ vector, self._ids[first:end]
            for i, (low, high) in enumerate(zip(needed, highs)):
                at = np.flatnonzero((scores >= low) & (scores <= high) & (ids != own))
                if not len(at):
                    continue
                if len(at) > k:  # keep ties of the k-th score; ids settle them
                    at = at[scores[at] >= np.partition(scores[at], -k)[-k]]
                    at = at[np.lexsort((ids[at], -scores[at]))[:k]]
                best[i] = sorted(best[i] + [(-int(scores[j]), int(ids[j])) for j in at])[:k]
                if len(best[i]) == k:
                    needed[i] = max(lows[i], -best[i][-1][0])
        for i, found in enumerate(best):
            for score, row in found:
                yield i, row, -score


def score_bounds(asked: np.ndarray, centers: np.ndarray, reaches: np.ndarray,
                 norm: float) -> tuple[np.ndarray, np.ndarray]:
    """Bounds on inner products with vectors of at most ``norm`` within ``reaches`` of ``centers``."""
    sizes = np.linalg.norm(asked, axis=1, keepdims=True)
    cosines = (asked / np.where(sizes > 0, sizes, 1.0)) @ centers[:, :-1].T
    angles = np.arccos(np.clip(cosines, -1.0, 1.0))
    reaches = reaches + 1e-7  # an arc cosine near 0 or pi is good to half of the digits
    margin = _SLACK * sizes * norm + 1e-6
    return (sizes * norm * np.cos(np.minimum(angles + reaches, np.pi)) - margin,
            sizes * norm * np.cos(np.maximum(angles - reaches, 0.0)) + margin)


def cells_wanted(lows: np.ndarray, highs: np.ndarray, lowest: np.ndarray, highest: np.ndarray,
                 full: np.ndarray) -> np.ndarray:
    """Which cells can hold an answer to any of an anchor's windows.

    A ``full`` cell, one with more rows than are asked for, that lies within a window whole
    makes its lowest score the least that an answer can have.
    """
    wanted = np.zeros(len(lowest), bool)
    for low, high in zip(lows, highs):
        within = full & (lowest >= low) & (highest <= high)
        wanted |= (lowest <= high) & (highest >= (lowest[within].max() if within.any() else low))
    return wanted


class Cells:
    """The rows dealt into cells by label and nearest center, written in the shared folder."""

    def __init__(self, rows: DataFrame):
        first = rows.agg(F.count(F.lit(1)), F.max(F.sqrt(F.aggregate(
            "vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)))).first()
        self.norm = norm = float(first[1] or 0.0) * (1 + 1e-12)
        sample = (rows.select("vector").distinct().orderBy(F.xxhash64("vector"), "vector").limit(SAMPLE)
                  .toPandas()["vector"])
        self.centers: dict[int, np.ndarray] = {}
        for size in sorted(set(sample.map(len))):
            points = _on_sphere(_matrix(sample[sample.map(len) == size]), norm)
            chosen = spread_centers(points, min(MOST_CELLS, 1 + first[0] // SHARD_ROWS))[0]
            self.centers[size] = points[chosen]
        centers = self.centers

        def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                lists = batch.column(2)
                sizes = np.diff(lists.offsets.to_numpy())
                cells, reaches = np.zeros(len(sizes), np.int32), np.full(len(sizes), np.pi)
                values = lists.flatten().to_numpy()
                starts = np.concatenate([[0], np.cumsum(sizes)])
                for size in np.unique(sizes):
                    if int(size) in centers:
                        at = np.flatnonzero(sizes == size)
                        points = _on_sphere(values[starts[at][:, None] + np.arange(size)].astype(np.float64), norm)
                        found = np.stack([_angles(points, c) for c in centers[int(size)]])
                        cells[at], reaches[at] = found.argmin(axis=0), found.min(axis=0)
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns, pa.array(sizes.astype(np.int32)), pa.array(cells), pa.array(reaches)],
                    ["id", "label", "vector", "size", "cell", "reach"])

        dealt = rows.mapInArrow(deal, "id long, label long, vector array<long>, size int, cell int, reach double")
        self.rows = stage(dealt, "negative_cells")
        self.table = (self.rows.groupBy("label", "size", "cell")
                      .agg(F.max("reach").alias("reach"), F.count(F.lit(1)).alias("n")))

    def search(self, asked: DataFrame, k: int, same_label: bool) -> DataFrame:
        """(anchor_id, window, row_id, score) of the ``k`` highest scores in each window.

        ``asked`` has (id, label, vector, lows, highs). Only cells whose bounds reach into a
        window are visited. Cells of many rows are searched in shards, those that many anchors
        visit with a copy of the rows for every ANCHOR_ROWS of them.
        """
        centers, norm, place = self.centers, self.norm, ["label", "size", "cell"]
        groups = {size: part.reset_index(drop=True) for size, part in self.table.toPandas().groupby("size")}

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                anchors = batch.to_pandas()
                for size, mine in anchors.groupby(anchors["vector"].map(len)):
                    if size not in groups:
                        continue
                    near = groups[size]
                    if size in centers:
                        bounds = score_bounds(_matrix(mine["vector"]), centers[size][near["cell"]],
                                              near["reach"].to_numpy(), norm)
                    else:  # a length so rare that the sample lacks it
                        bounds = np.full((2, len(mine), len(near)), [[[-np.inf]], [[np.inf]]])
                    labels, full = near["label"].to_numpy(), near["n"].to_numpy() > k
                    visited = []
                    for label, lows, highs, *limits in zip(mine["label"], mine["lows"], mine["highs"], *bounds):
                        allowed = (labels == label) == same_label
                        visited.append(np.flatnonzero(allowed & cells_wanted(lows, highs, *limits, full & allowed)))
                    at = pa.array(np.repeat(mine.index.to_numpy(), [len(v) for v in visited]))
                    cells = near.iloc[np.concatenate(visited)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column(name).take(at) for name in ("id", "vector", "lows", "highs")]
                        + [pa.array(cells[name].to_numpy()) for name in place],
                        ["id", "vector", "lows", "highs", *place])

        routed = stage(asked.select("id", "label", "vector", "lows", "highs").mapInArrow(
            route, "id long, vector array<long>, lows array<long>, highs array<long>, "
                   "label long, size int, cell int"), "routed_anchors")
        visits = routed.groupBy(*place).agg(F.ceil(F.count(F.lit(1)) / ANCHOR_ROWS).cast("int").alias("blocks"))
        parts = F.broadcast(visits.join(self.table, place).select(
            *place, "blocks", F.ceil(F.col("n") / SHARD_ROWS).cast("int").alias("shards")))
        both = [*place, "shard", "block"]

        def copies(count: str) -> Column:
            return F.explode(F.sequence(F.lit(0), F.col(count) - 1))

        def dealt(count: str) -> Column:
            return F.pmod(F.xxhash64("id", "vector"), F.col(count)).cast("int")

        anchors = routed.join(parts, place).withColumn("block", dealt("blocks")).withColumn("shard", copies("shards"))
        rows = self.rows.join(parts, place).withColumn("shard", dealt("shards")).withColumn("block", copies("blocks"))

        def visit(asking: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
            found = []
            if len(asking) and len(held):
                tree = CoverTree(held["id"].to_numpy(), _matrix(held["vector"]))
                for first in range(0, len(asking), 256):
                    part = asking.iloc[first:first + 256]
                    vectors = _matrix(part["vector"])
                    bounds = tree.bounds(vectors)
                    for anchor, vector, lows, highs, lowest, highest in zip(
                            part["id"], vectors, part["lows"], part["highs"], *bounds):
                        found += [(anchor, *answer) for answer in tree.search(
                            anchor, vector, lows.tolist(), highs.tolist(), k, lowest, highest)]
            return pd.DataFrame(found, columns=["anchor_id", "window", "row_id", "score"])

        found = (anchors.select(*both, "id", "vector", "lows", "highs").groupBy(*both)
                 .cogroup(rows.select(*both, "id", "vector").groupBy(*both)).applyInPandas(visit, _FOUND))
        best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "row_id")
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, key: str = "vec_id", vector: str = "embedding",
                   label: str = "label", positives: int = POSITIVES, negatives: int = NEGATIVES,
                   low_percent: int = LOW_PERCENT, high_percent: int = HIGH_PERCENT, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the highest-scoring rows of other labels within reach.

    An anchor's positives are the ``positives`` highest scores among the other rows of its
    label. A negative scores between ``low_percent`` and ``high_percent`` of the positive.
    Returns anchor_id, positive_id, rank, negative_id, positive_score, negative_score, with up
    to ``negatives`` rows a positive; ties go to the smaller id. A positive without a negative in
    reach has no row, nor has one with a score below 0.

    Rows with a null id or label, or whose vector is null, empty or holds null or non-finite
    numbers, take no part. Vectors of different length do not meet. Repeated rows are candidates
    each, but never for their own id; of anchors with the same id the smallest counts. Scores are
    exact while they stay below 2**53.
    """
    cells = Cells(integer_vectors(vectors, key, vector, label, scale))
    asked = (integer_vectors(anchors, key, vector, label, scale).groupBy("id")
             .agg(F.min(F.struct("label", "vector")).alias("row")).select("id", "row.*"))
    asked = stage(asked, "anchors")
    no_limits = asked.withColumns({"lows": F.array(F.lit(_LEAST)), "highs": F.array(F.lit(_MOST))})
    found = stage(cells.search(no_limits, positives, True).select(
        F.col("anchor_id").alias("id"), F.col("row_id").alias("positive_id"), F.col("score").alias("positive_score"),
        (F.col("rank") - 1).alias("window")), "positives")

    score, low, high = F.col("positive_score"), F.lit(low_percent), F.lit(high_percent)
    least = F.call_function("div", score * low + F.pmod(-score * low, F.lit(100)), F.lit(100))
    most = F.call_function("div", score * high - F.pmod(score * high, F.lit(100)), F.lit(100))
    limits = F.struct("window", least.alias("low"), most.alias("high"))
    windows = (found.groupBy("id").agg(F.array_sort(F.collect_list(limits)).alias("windows"))
               .select("id", F.col("windows.low").alias("lows"), F.col("windows.high").alias("highs")))
    chosen = cells.search(asked.join(windows, "id"), negatives, False)
    return (chosen.withColumnRenamed("anchor_id", "id").join(found, ["id", "window"])
            .select(F.col("id").alias("anchor_id"), "positive_id", "rank", F.col("row_id").alias("negative_id"),
                    "positive_score", F.col("score").alias("negative_score")))
