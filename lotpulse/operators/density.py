"""Density clustering of sparse unit vectors, with outliers, over any number of rows.

The density is measured at representatives, a sample of the rows that follows their
distribution: every row adds to the count of rows near each representative. A
representative's core similarity is that of its MIN_NEIGHBOURS-th nearest row. Two of them are
as close as the least of their own similarity and both core similarities, so sparse regions do
not link dense ones. Lowering the similarity step by step joins representatives to groups; the
groups that last longest and hold the most rows are chosen (excess of mass, Campello, Moulavi
and Sander 2013). A row joins a group if it is near enough to one of its representatives to
have been linked before the group met another one. All others are outliers.

Only the representatives and one table of counts for them reach Spark's driver; their number
is fixed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OUTLIER = -1
REPRESENTATIVES = 1000
MIN_NEIGHBOURS = 5
#: Rows less similar than this are never linked.
LEAST_SIMILARITY = 0.5
LEVELS = 100
#: Copies would be infinitely dense; nearer than this counts as this near.
LEAST_DISTANCE = 0.05
#: Vectors more similar than this differ by rounding only; groups of them are one from the start.
EQUAL = 1 - 1e-9


class Postings:
    """The representatives' vectors, as weights by term."""

    def __init__(self, vectors: list[dict[str, float]]):
        self.size = len(vectors)
        lists: dict[str, list[tuple[int, float]]] = {}
        for i, vector in enumerate(vectors):
            for term, weight in vector.items():
                lists.setdefault(term, []).append((i, weight))
        self._lists = {term: (np.array([i for i, _ in found]), np.array([w for _, w in found]))
                       for term, found in lists.items()}

    def similarities(self, terms: list[str], weights: list[float]) -> np.ndarray:
        """Inner products of one vector with all representatives."""
        total = np.zeros(self.size)
        for term, weight in sorted(zip(terms, weights)):  # equal rows get equal sums
            if term in self._lists:
                at, held = self._lists[term]
                total[at] += weight * held
        return np.minimum(total, 1.0)


@dataclass
class Group:
    """A set of representatives that one level of similarity links, and the level that ended it."""

    members: list[int]
    joined: list[float]
    parts: list[Group]
    until: float = LEAST_SIMILARITY
    mass: float = 0.0
    chosen: list[Group] = field(default_factory=list)

    def end(self, level: float, weights: np.ndarray) -> None:
        """End at ``level`` and choose this group or those inside it, whichever have more excess
        of mass. The groups inside have ended before."""
        self.until = level
        density = 1 / np.maximum(1 - np.array(self.joined), LEAST_DISTANCE)
        own = float((weights[self.members] * (density - 1 / (1 - level))).sum())
        within = sum(part.mass for part in self.parts)
        self.mass, self.chosen = (
            (within, [g for part in self.parts for g in part.chosen]) if within > own else (own, [self]))


def link_groups(close: np.ndarray, weights: np.ndarray, min_size: int) -> list[Group]:
    """The chosen groups of at least ``min_size`` rows, from the closeness of every two
    representatives (on the diagonal, their core similarity) and the rows near each."""
    root, parts = np.arange(len(close)), {i: [i] for i in range(len(close))}
    groups: dict[int, Group] = {}

    def grown(node: int, level: float) -> None:
        if node not in groups and weights[parts[node]].sum() >= min_size:
            groups[node] = Group(list(parts[node]), [level] * len(parts[node]), [])

    for i in np.flatnonzero(np.diag(close) >= LEAST_SIMILARITY):
        grown(int(i), float(close[i, i]))
    a, b = np.nonzero(np.triu(close, 1) >= LEAST_SIMILARITY)
    for i in np.lexsort((b, a, -close[a, b])):
        left, right, level = int(root[a[i]]), int(root[b[i]]), float(close[a[i], b[i]])
        if left == right:
            continue
        mine, other = groups.pop(left, None), groups.pop(right, None)
        joining = parts.pop(right)
        if mine and other and level > EQUAL:
            mine.members += other.members
            mine.joined += other.joined
            groups[left] = mine
        elif mine and other:
            mine.end(level, weights)
            other.end(level, weights)
            held = parts[left] + joining
            groups[left] = Group(held, [level] * len(held), [mine, other])
        elif mine or other:
            group, new = (mine, joining) if mine else (other, parts[left])
            group.members += new
            group.joined += [level] * len(new)
            groups[left] = group
        parts[left] = parts[left] + joining
        root[joining] = left
        grown(left, level)
    for group in groups.values():
        group.end(LEAST_SIMILARITY, weights)
    # A group that holds all that is linked says nothing if there are groups inside it.
    return [g for group in groups.values() for part in group.parts or [group] for g in part.chosen]


def merge_groups(members: list[np.ndarray], similar: np.ndarray, most: int) -> np.ndarray:
    """A number below ``most`` for each group: the two groups most similar on average merge first."""
    number = np.arange(len(members))
    belongs = np.zeros((len(members), len(similar)))
    for i, held in enumerate(members):
        belongs[i, held] = 1 / len(held)
    close = belongs @ similar @ belongs.T
    sizes = np.array([len(held) for held in members], float)
    np.fill_diagonal(close, -np.inf)
    for _ in range(len(members) - most):
        a, b = sorted(np.unravel_index(close.argmax(), close.shape))
        mean = (close[a] * sizes[a] + close[b] * sizes[b]) / (sizes[a] + sizes[b])
        close[a], close[:, a] = mean, mean
        close[b], close[:, b], close[a, a] = -np.inf, -np.inf, -np.inf
        sizes[a] += sizes[b]
        number[number == b] = a
    return np.unique(number, return_inverse=True)[1]


def density_clusters(vectors: DataFrame, min_size: int, most: int, key: str = "text_id") -> DataFrame:
    """(key, cluster, closeness) for every row of (key, n, terms, weights).

    ``terms`` and ``weights`` are the parts of a unit vector, ``n`` counts the copies of the
    row. Clusters hold at least ``min_size`` rows with their copies and are numbered from 0;
    the most similar ones are merged until at most ``most`` are left. Outliers are in -1.
    ``closeness`` is the row's mean similarity to its cluster's representatives, null for an
    outlier. Rows without terms or with null terms are outliers.
    """
    spark = vectors.sparkSession
    # Drawn by a hash, more often the more copies a row has, so the same rows give the same sample.
    chance = (F.pmod(F.xxhash64(key), F.lit(1 << 40)) + 1) / F.lit(float((1 << 40) + 1))
    sample = (vectors.where(F.size("terms") > 0).orderBy(-F.log(chance) / F.col("n"), key).limit(REPRESENTATIVES)
              .select("terms", "weights").collect())
    vectors_of_sample = [dict(zip(r["terms"], r["weights"])) for r in sample]
    if not sample:
        return vectors.select(key, F.lit(OUTLIER).alias("cluster"), F.lit(None).cast("double").alias("closeness"))
    postings, shared = Postings(vectors_of_sample), spark.sparkContext.broadcast(vectors_of_sample)

    def near(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Rows near each representative by level of similarity; level -1 counts those nearest to it."""
        held, counts = Postings(shared.value), np.zeros((len(shared.value), LEVELS + 2), np.int64)
        for batch in batches:
            for n, terms, weights in zip(batch["n"], batch["terms"], batch["weights"]):
                found = held.similarities(terms, weights)
                at = np.flatnonzero(found >= LEAST_SIMILARITY)
                if len(at):
                    counts[at, np.floor(found[at] * LEVELS + 1e-9).astype(int)] += n
                    counts[found.argmax(), -1] += n
        at, level = np.nonzero(counts)
        yield pd.DataFrame({"at": at, "level": level, "n": counts[at, level]})

    usable = vectors.where(F.size("terms") > 0)
    rows = usable.select("n", "terms", "weights").mapInPandas(near, "at int, level int, n long")
    table = rows.groupBy("at", "level").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros((len(sample), LEVELS + 2), np.int64)
    counts[table["at"], table["level"]] = table["n"]
    above = counts[:, LEVELS::-1].cumsum(axis=1)
    core = np.where(above[:, -1] >= MIN_NEIGHBOURS, LEVELS - (above >= MIN_NEIGHBOURS).argmax(axis=1), 0) / LEVELS
    similar = np.stack([postings.similarities(list(v), list(v.values())) for v in vectors_of_sample])
    close = np.minimum(np.minimum(core[:, None], core[None, :]), similar)
    np.fill_diagonal(close, core)

    groups = link_groups(close, counts[:, -1], min_size)
    members = [np.array(g.members) for g in groups]
    numbers = merge_groups(members, similar, most) if groups else np.zeros(0, int)
    cluster, until = np.full(len(sample), OUTLIER), np.full(len(sample), np.inf)
    for group, held, number in zip(groups, members, numbers):
        cluster[held], until[held] = number, group.until
    shares = np.stack([(cluster == c) / max((cluster == c).sum(), 1) for c in range(len(set(numbers)))] or [np.zeros(len(sample))])

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = Postings(shared.value)
        for batch in batches:
            found, closeness = np.full(len(batch), OUTLIER), np.full(len(batch), np.nan)
            for i, (terms, weights) in enumerate(zip(batch["terms"], batch["weights"])):
                if terms is None or not len(terms):
                    continue
                near_by = held.similarities(terms, weights)
                reach = np.where(np.minimum(near_by, core) >= until, near_by, -1.0)
                if reach.max() >= 0:
                    found[i] = cluster[reach.argmax()]
                    closeness[i] = near_by @ shares[found[i]]
            yield pd.DataFrame({key: batch[key], "cluster": found, "closeness": closeness})

    assigned = (vectors.select(key, "n", "terms", "weights")
                .mapInPandas(assign, f"{key} long, cluster int, closeness double"))
    return assigned.withColumn("closeness", F.nanvl("closeness", F.lit(None).cast("double")))


# The batch functions run on executors; shipping this module's code with them means workers
# need NumPy and pandas but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
