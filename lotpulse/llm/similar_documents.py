"""Join documents whose word-shingle sets are similar (Jaccard), through a token-group matrix.

Similar documents are gathered into groups first. Each group stores the union of its
members' leading tokens: the matrix of tokens and groups. The tokens that a document shares
with a union bound what it can share with any member, so only groups that reach the needed
overlap are opened, and only their members are compared in full.

Leading tokens: all sets are sorted in one order, tokens of very many documents last. If two
sets are similar enough, their first ``MORE`` common tokens lie among the first
``size - needed overlap + MORE`` of both. No similar pair is lost, whatever the order.

Sets are compared by 64-bit token hashes. Texts with the same set are one node, named by a
64-bit digest, so exact copies are never compared with each other.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lotpulse.llm import words as W
from lotpulse.llm.arrow_rows import add_columns, read_documents
from lotpulse.llm.components import components
from lotpulse.llm.staging import in_bitmap, key_bitmap, stage

SHINGLE = 4
PERCENT = 85
MORE = 6
COMMON_PART = 1000
COMMON_LEAST = 20
BLOCK_TOKENS = 1 << 19
FLUSH = 1 << 22
NEEDED_BITS = 28


def shingle_sets(texts: pa.Array, k: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle hashes of each text; a shorter text is one shingle."""
    for _, _, data, bounds in W.text_slices(texts):
        words, firsts = W.part_hashes(data, bounds, W.LOWER_CODES)
        grams = W.gram_hashes(words, k)
        for first, after in zip(firsts[:-1].tolist(), firsts[1:].tolist()):
            if after - first >= k:
                yield np.unique(grams[first:after - k + 1])
            elif after > first:
                n = after - first
                yield W.mix(W.gram_hashes(words[first:after], n) + np.uint64(n))
            else:
                yield grams[:0]


def common_shingles(docs: DataFrame, text: str, k: int) -> np.ndarray:
    """Shingles in about a thousandth of all documents or more, sorted.

    Their number is at most COMMON_PART times the mean set size, whatever the corpus size.
    They only set the order of tokens, so tasks may leave out what is rare with them.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, docs_held, total = [], 0, 0

        def frequent() -> pa.RecordBatch:
            tokens, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= max(2, docs_held // (4 * COMMON_PART))
            return pa.RecordBatch.from_arrays([pa.array(tokens[often].view(np.int64)), pa.array(times[often])],
                                              ["token", "n"])

        for batch in batches:
            for found in shingle_sets(batch.column(0), k):
                held.append(found)
                docs_held += 1
                total += len(found)
                if total >= FLUSH:
                    yield frequent()
                    held, docs_held, total = [], 0, 0
        if held:
            yield frequent()

    least = max(COMMON_LEAST, docs.count() // COMMON_PART)
    counts = docs.select(text).mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n"))
    return np.sort(counts.where(F.col("n") >= least).select("token").toArrow()["token"].to_numpy().view(np.uint64))


def needed_overlap(size: Column | int | np.ndarray, percent: int):
    """The fewest common tokens that a set of this size can have with a similar set."""
    return (size * percent + 99) // 100 if not isinstance(size, Column) else F.ceil(size * percent / F.lit(100))


_PROFILE = T.StructType([
    T.StructField("n_shingles", T.LongType()), T.StructField("node", T.LongType()),
    T.StructField("rare", T.ArrayType(T.LongType())), T.StructField("common", T.ArrayType(T.LongType()))])


def profiles(docs: DataFrame, common: np.ndarray, text: str, keep: list[str], k: int, percent: int) -> DataFrame:
    """Set size, node and leading tokens of every document, rare and common ones apart."""

    def digest(found: np.ndarray) -> int | None:
        return int.from_bytes(hashlib.blake2b(found.tobytes(), digest_size=8).digest(), "little",
                              signed=True) if len(found) else None

    def start():
        def make(texts: pa.Array) -> list[pa.Array]:
            sizes, nodes, rare, often = [], [], [], []
            for found in shingle_sets(texts, k):
                sizes.append(len(found))
                nodes.append(digest(found))
                lead = len(found) - needed_overlap(len(found), percent) + MORE
                known = np.zeros(len(found), bool)
                if len(common):
                    known = common[np.minimum(np.searchsorted(common, found), len(common) - 1)] == found
                rare.append(found[~known][:lead].view(np.int64))
                often.append(found[known][:max(0, lead - len(rare[-1]))].view(np.int64))
            lists = [pa.ListArray.from_arrays(
                pa.array(np.concatenate([[0], np.cumsum([len(r) for r in rows])]), pa.int32()),
                pa.array(np.concatenate([*rows, np.zeros(0, np.int64)]))) for rows in (rare, often)]
            return [pa.array(sizes, pa.int64()), pa.array(nodes, pa.int64()), *lists]

        return make

    return add_columns(docs, text, keep, _PROFILE, start)


def _shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows sorted by token and node, those next to another node with the same token."""
    last, last_hit = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        if last is not None:
            batch = pa.Table.from_batches([last, batch]).combine_chunks().to_batches()[0]
        tokens, nodes = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        pair = (tokens[1:] == tokens[:-1]) & (nodes[1:] != nodes[:-1])
        hit = np.zeros(len(tokens), bool)
        hit[0] = last_hit
        hit[1:] |= pair
        hit[:-1] |= pair
        last, last_hit = batch.slice(len(tokens) - 1), bool(hit[-1])
        hit[-1] = False
        yield batch.filter(pa.array(hit))
    if last_hit:
        yield last


def spanning_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect all similar sets: at most one for each set and component before it."""
    sizes = np.array([len(s) for s in sets])
    tokens, ids = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(ids, kind="stable")
    holders = np.repeat(np.arange(len(sets)), sizes)[order]  # of token 0, of token 1, ...
    begins = np.concatenate([[0], np.cumsum(np.bincount(ids, minlength=len(tokens)))])
    ends, root, links = np.cumsum(sizes), np.arange(len(sets)), []
    for i in range(1, len(sets)):
        own = ids[ends[i] - sizes[i]:ends[i]]
        own = own[begins[own + 1] - begins[own] > 1]
        counts = begins[own + 1] - begins[own]
        at = np.repeat(begins[own] - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        both = np.bincount(holders[at], minlength=len(sets))[:i]
        near = np.flatnonzero(100 * both >= percent * (sizes[:i] + sizes[i] - both))
        roots, first = np.unique(root[near], return_index=True)
        links += [(i, int(j)) for j in near[first]]
        root[np.isin(root, roots)] = i
    return links


def _cell_links(percent: int):
    """From rows (group, one, other, node, tokens) sorted by cell, the links inside each cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def linked(rows: dict[int, np.ndarray]) -> pa.RecordBatch:
            nodes = list(rows)
            found = spanning_links(list(rows.values()), percent) if len(rows) > 1 else []
            return pa.RecordBatch.from_arrays([pa.array([nodes[i] for i, _ in found], pa.int64()),
                                               pa.array([nodes[j] for _, j in found], pa.int64())], ["a", "b"])

        cell, rows = None, {}
        for batch in batches:
            keys = zip(*(batch.column(i).to_pylist() for i in range(3)))
            for key, node, tokens in zip(keys, batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                if key != cell:
                    if len(rows) > 1:
                        yield linked(rows)
                    cell, rows = key, {}
                rows[node] = np.frombuffer(tokens, np.uint64)
        yield linked(rows)

    return run


def link_nodes(profile: DataFrame, docs: DataFrame, text: str, k: int, percent: int) -> DataFrame:
    """(node, component) of every node that is similar to another one."""
    need = needed_overlap(F.col("n_shingles"), percent)
    columns = ["node", "n_shingles"]
    rare = (profile.select(F.explode("rare").alias("token"), *columns)
            .repartition("token").sortWithinPartitions("token", "node")
            .mapInArrow(_shared, "token long, node long, n_shingles long"))
    common = profile.select(F.explode("common").alias("token"), *columns)
    band = F.floor(F.log(F.col("n_shingles").cast("double")) / np.log(100 / percent)).cast("int")
    posts = stage(rare.unionByName(common).distinct().withColumn("band", band), "postings")

    # Only documents with enough shared tokens can have a partner.
    wanted = posts.groupBy(*columns).count().where(F.col("count") >= F.least(F.lit(MORE), need)).select("node")

    # Groups: every document joins the leader with which it shares most tokens, itself included.
    leaders = posts.groupBy("token", "band").agg(F.min("node").alias("leader"))
    groups = (posts.join(leaders, ["token", "band"]).groupBy("node", "leader").count()
              .groupBy("node").agg(F.min_by("leader", F.struct(-F.col("count"), "leader")).alias("group")))
    grouped = stage(posts.drop("band").join(groups, "node").join(wanted, "node", "left_semi"), "grouped_postings")

    # The matrix: which groups hold a token, in sets of which sizes. A document visits every
    # earlier group whose union shares enough tokens of sets of fitting size with it. Leaders are
    # the smallest nodes, so the large groups come first and their members visit few others.
    unions = grouped.groupBy("token", F.col("group").alias("other")).agg(
        F.min("n_shingles").alias("least"), F.max("n_shingles").alias("most"))
    fits = (F.col("least") * percent <= 100 * F.col("n_shingles")) & (F.col("n_shingles") * percent <= 100 * F.col("most"))
    visits = (grouped.join(unions, "token").where((F.col("group") > F.col("other")) & fits)
              .groupBy(*columns, "other").count().where(F.col("count") >= F.least(F.lit(MORE), need))
              .select(*columns, F.col("other").alias("group")))
    present = stage(grouped.select(*columns, "group").distinct().unionByName(visits), "group_visits")

    # Large groups are cut into blocks; each pair of blocks is a cell that one task compares.
    blocks = (present.groupBy("group").agg(F.ceil(F.sum("n_shingles") / F.lit(BLOCK_TOKENS)).cast("int").alias("blocks"),
                                           F.count(F.lit(1)).alias("present")).where("present > 1").drop("present"))
    block = F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int")
    cells = (present.join(blocks, "group").withColumn("block", block)
             .select("node", "group", "block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("with"))
             .select("node", "group", F.least("block", "with").alias("one"), F.greatest("block", "with").alias("other")))

    # One row of each node in a cell gives its whole set, made again from the text.
    chosen = profile.groupBy("node").agg(F.min("row_key").alias("row_key"))
    cells = stage(cells.join(chosen, "node"), "cells")
    bitmap = profile.sparkSession.sparkContext.broadcast(key_bitmap(cells, F.col("row_key"), NEEDED_BITS))

    def make_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(bitmap.value, batch.column(1).to_numpy())))
            if batch.num_rows:
                found = [s.tobytes() for s in shingle_sets(batch.column(0), k)]
                yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(found, pa.binary())], ["row_key", "tokens"])

    links = (docs.select(text, "row_key").where(F.length(text) > 0).mapInArrow(make_sets, "row_key long, tokens binary")
             .join(cells, "row_key").select("group", "one", "other", "node", "tokens")
             .repartition("group", "one", "other").sortWithinPartitions("group", "one", "other")
             .mapInArrow(_cell_links(percent), "a long, b long"))
    return components(links)


def place_documents(docs: DataFrame, text: str, key: str, k: int, percent: int) -> DataFrame:
    """(_key, row_key, n_shingles, component) of every row; no component without words."""
    common = common_shingles(docs, text, k)
    keyed = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text_in"), F.xxhash64(key, text).alias("row_key"))
    profile = stage(profiles(keyed, common, "_text_in", ["_key", "row_key"], k, percent), "profiles")
    nodes = link_nodes(profile.where("node is not null"), keyed, "_text_in", k, percent)
    return (profile.select("_key", "row_key", "n_shingles", "node").join(nodes, "node", "left")
            .select("_key", "row_key", "n_shingles", F.coalesce("component", "node").alias("component")))


def similar_documents(docs: DataFrame, text: str = "text", key: str = "doc_id", k: int = SHINGLE,
                      percent: int = PERCENT) -> DataFrame:
    """Per document: ``key``, ``n_shingles`` and ``component_id``, the smallest key linked to it.

    Links lead from text to text whose sets of ``k``-word shingles (A-Z in lower case) have
    at least ``percent`` % of their union in common. A text without words, or null, has no
    links; neither has it with its copies. Repeated rows and repeated keys give one row each.
    A null key takes part, but names no component unless all keys in it are null.
    """
    placed = place_documents(docs, text, key, k, percent)
    names = placed.where("component is not null").groupBy("component").agg(F.min("_key").alias("_name"))
    return (placed.join(names, "component", "left")
            .select(F.col("_key").alias(key), "n_shingles",
                    F.when(F.col("component").isNull(), F.col("_key")).otherwise(F.col("_name")).alias("component_id")))


def keep_one_of_each(docs: DataFrame, text: str = "text", key: str = "doc_id", k: int = SHINGLE,
                     percent: int = PERCENT) -> DataFrame:
    """``docs`` with one row of every group of similar documents, the one with the smallest key.

    Null keys count as the largest. Texts without words are in no group and stay. Different
    texts under one key are told apart; rows equal in key and text come down to one.
    """
    placed = place_documents(docs, text, key, k, percent)
    first = F.min(F.struct(F.col("_key").isNull().alias("no_key"), "_key", "row_key"))
    kept = (placed.where("component is not null").groupBy("component").agg(first.alias("first")).select("first.row_key")
            .union(placed.where("component is null").select("row_key").distinct()))
    return (docs.withColumn("_row_key", F.xxhash64(key, text))
            .join(kept.select(F.col("row_key").alias("_kept")), F.col("_row_key") == F.col("_kept"), "left_semi")
            .dropDuplicates(["_row_key", key]).select(*docs.columns))


def document_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near copies among all documents."""
    return similar_documents(read_documents(spark, data_dir))
