"""Nearest vectors by largest inner product, through a tree of k-means clusters.

The tree is fitted on a bounded sample; every vector is then indexed under its leaf.  A
query walks the tree best bin first: a priority queue holds the nodes seen so far, the
most promising one is opened next, and leaves come out in the order in which they are
worth visiting.  How many vectors a query has to visit is calibrated on the sample: the
walk is widened until the wanted recall against brute force is reached.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedlens.llm.frames import bounded_sample, saved, whole_groups

#: Vectors of one leaf that a task compares at once; larger leaves are dealt out.
BLOCK = 4096


@dataclass
class Tree:
    """Centres of all nodes and the children of each; a node without children is a leaf."""

    centres: np.ndarray
    children: list[list[int]]

    def leaves(self, query: np.ndarray) -> Iterator[int]:
        """Leaves in best-bin-first order for one query vector."""
        scores = self.centres @ query
        queue = [(-scores[0], 0)]
        while queue:
            _, node = heapq.heappop(queue)
            if not self.children[node]:
                yield node
            for child in self.children[node]:
                heapq.heappush(queue, (-scores[child], child))

    def assign(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf of each vector: the nearest centre at every level."""
        at = np.zeros(len(vectors), dtype=np.int64)
        while True:
            moved = False
            for node in np.unique(at):
                if self.children[node]:
                    rows = np.flatnonzero(at == node)
                    below = np.array(self.children[node])
                    at[rows] = below[_nearest(vectors[rows], self.centres[below])]
                    moved = True
            if not moved:
                return at


def _nearest(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmax(vectors @ centres.T - (centres ** 2).sum(axis=1) / 2, axis=1)


def fit_tree(vectors: np.ndarray, branches: int = 8, leaf_size: int = 64, seed: int = 3) -> Tree:
    """Hierarchical k-means: split every node of more than ``leaf_size`` vectors."""
    rng = np.random.default_rng(seed)
    centres, children, waiting = [vectors.mean(axis=0)], [[]], [(0, np.arange(len(vectors)))]
    while waiting:
        node, rows = waiting.pop()
        if len(rows) <= leaf_size:
            continue
        own = vectors[rows]
        means = own[rng.choice(len(own), branches, replace=False)]
        for _ in range(10):
            group = _nearest(own, means)
            means = np.stack([own[group == k].mean(axis=0) if (group == k).any() else means[k]
                              for k in range(branches)])
        group = _nearest(own, means)
        filled = [k for k in range(branches) if (group == k).any()]
        if len(filled) < 2:
            continue
        for k in filled:
            children[node].append(len(centres))
            waiting.append((len(centres), rows[group == k]))
            centres.append(means[k])
            children.append([])
    return Tree(np.array(centres), children)


def calibrated_share(tree: Tree, vectors: np.ndarray, k: int, recall: float, queries: int = 300) -> float:
    """Smallest share of the vectors to visit so that queries find ``recall`` of their
    ``k`` nearest, measured on the sample against brute force."""
    leaf = tree.assign(vectors)
    sizes = np.bincount(leaf, minlength=len(tree.children))
    asked = np.arange(0, len(vectors), max(1, len(vectors) // queries))
    needed = []
    for row in asked:
        scores = vectors @ vectors[row]
        scores[row] = -np.inf
        top = np.argsort(-scores, kind="stable")[:min(k, len(vectors) - 1)]
        order = np.fromiter(tree.leaves(vectors[row]), dtype=np.int64)
        visited = np.cumsum(sizes[order])
        place = np.empty(len(sizes), dtype=np.int64)
        place[order] = np.arange(len(order))
        needed.append(visited[place[leaf[top]]] / len(vectors))
    found = np.sort(np.concatenate(needed))
    return float(found[min(len(found) - 1, int(np.ceil(recall * len(found))))]) if len(found) else 1.0


def nearest_vectors(vectors: DataFrame, every: int = 20, k: int = 20, recall: float = 0.96,
                    sample_rows: int = 20_000) -> DataFrame:
    """The ``k`` nearest vectors of each query: query_id, rank, vec_id, score.

    ``vectors`` has vec_id and embedding (array of float).  Queries are the rows whose
    vec_id is divisible by ``every``; candidates are all rows with another vec_id.  Ties go to
    the smaller vec_id.  Scores are inner products in double precision.

    A vector takes no part if its id is null or if it is null, empty, zero, or holds a null or
    non-finite component.  Repeated rows count once.  The tree is fitted on at most
    ``sample_rows`` vectors; every vector is indexed.  Equal vectors are searched as one and keep
    only the ids that can be among the nearest, so a vector that fills a third of the
    table does not fill a leaf.
    """
    spark = vectors.sparkSession
    usable = vectors.select("vec_id", "embedding").where(
        F.col("vec_id").isNotNull() & (F.size("embedding") > 0)
        & F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
        & F.exists("embedding", lambda x: x != 0)).select(
        "vec_id", "embedding", F.xxhash64("embedding").alias("k1"), F.xxhash64(F.lit(1), "embedding").alias("k2"))
    # Of equal vectors only the k + 1 smallest ids can be needed.  The first pass ranks
    # within salted parts, so no task sees all copies of a vector.
    salted = Window.partitionBy("k1", "k2", F.pmod(F.xxhash64("vec_id"), F.lit(64))).orderBy("vec_id")
    equal = Window.partitionBy("k1", "k2").orderBy("vec_id")
    kept = usable.withColumn("n", F.dense_rank().over(salted)).where(F.col("n") <= k + 1)
    kept = kept.withColumn("n", F.dense_rank().over(equal)).where(F.col("n") <= k + 1)
    points = saved(kept.groupBy("k1", "k2").agg(
        F.first("embedding").alias("embedding"), F.sort_array(F.collect_set("vec_id")).alias("ids"))
        .withColumn("point", F.monotonically_increasing_id()))
    sample = bounded_sample(points.select("k1", "embedding"), "k1", sample_rows).toArrow().sort_by("k1")
    if not sample.num_rows:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    known = _matrix(sample.column("embedding").combine_chunks())
    tree = fit_tree(known)
    share = calibrated_share(tree, known, k, recall)

    indexed = saved(points.select("point", "embedding", "ids").mapInArrow(
        _indexer(tree), "leaf long, point long, embedding array<float>, ids array<long>"))
    sizes = {row["leaf"]: row["n"] for row in indexed.groupBy("leaf").agg(F.count("*").alias("n")).collect()}
    asked = (usable.where(F.col("vec_id") % every == 0).select("k1", "k2").distinct()
             .join(points.select("k1", "k2", "point", "embedding"), ["k1", "k2"]))
    visits = asked.select("point", "embedding").mapInArrow(
        _walker(tree, sizes, share), "leaf long, part int, point long, embedding array<float>")
    parts = F.lit(1)
    if large := {leaf: -(-n // BLOCK) for leaf, n in sizes.items() if n > BLOCK}:
        parts = F.coalesce(F.create_map(*[F.lit(x) for pair in large.items() for x in pair])[F.col("leaf")], parts)
    no_ids = F.lit(None).cast("array<long>")
    placed = indexed.select("leaf", F.pmod(F.xxhash64("point"), parts).cast("int").alias("part"), "point",
                            "embedding", "ids").union(visits.select("leaf", "part", "point", "embedding", no_ids))
    near = (placed.withColumn("block", F.xxhash64("leaf", "part")).drop("leaf", "part")
            .repartition("block").sortWithinPartitions("block")
            .mapInArrow(_searcher(k), "point long, found array<struct<score: double, ids: array<long>>>"))
    # Every visited block offers its k best; a query visits a bounded number of blocks.
    pooled = near.groupBy("point").agg(F.flatten(F.collect_list("found")).alias("found"))
    queries = (usable.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query_id"), "k1", "k2")
               .distinct().join(points.select("k1", "k2", "point"), ["k1", "k2"]).select("query_id", "point"))
    flat = F.flatten(F.transform("found", lambda hit: F.transform(
        hit["ids"], lambda one: F.struct((-hit["score"]).alias("order"), one.alias("vec_id")))))
    best = F.slice(F.array_sort(F.filter(flat, lambda x: x["vec_id"] != F.col("query_id"))), 1, k)
    return (queries.join(pooled, "point").select("query_id", F.posexplode(best).alias("place", "hit"))
            .select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"),
                    (-F.col("hit.order")).alias("score")))


def _matrix(column: pa.Array) -> np.ndarray:
    """Rows of a list column as a matrix; shorter vectors are filled up with zeros."""
    lengths = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy().astype(np.float64)
    if len(lengths) and (lengths == lengths[0]).all():
        return flat.reshape(len(lengths), -1)
    out = np.zeros((len(lengths), lengths.max(initial=0)))
    out[np.arange(out.shape[1]) < lengths[:, None]] = flat
    return out


def _fitted(matrix: np.ndarray, width: int) -> np.ndarray:
    """``matrix`` cut or filled up to ``width`` columns, for walking the tree only."""
    return np.pad(matrix[:, :width], ((0, 0), (0, max(0, width - matrix.shape[1]))))


def _indexer(tree: Tree):
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                vectors = _fitted(_matrix(batch.column("embedding")), tree.centres.shape[1])
                yield pa.RecordBatch.from_arrays([pa.array(tree.assign(vectors)), *batch.columns],
                                                 names=["leaf", *batch.schema.names])

    return index


def _walker(tree: Tree, sizes: dict[int, int], share: float):
    """Emit each query once for every block of the leaves that it visits."""
    wanted = share * sum(sizes.values())

    def walk(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves, parts, rows = [], [], []
            if not batch.num_rows:
                continue
            for row, query in enumerate(_fitted(_matrix(batch.column("embedding")), tree.centres.shape[1])):
                seen = 0
                for leaf in tree.leaves(query):
                    for part in range(-(-sizes.get(leaf, 0) // BLOCK)):
                        leaves.append(leaf)
                        parts.append(part)
                        rows.append(row)
                    seen += sizes.get(leaf, 0)
                    if seen >= wanted:
                        break
            taken = batch.take(pa.array(rows, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [pa.array(leaves, pa.int64()), pa.array(parts, pa.int32()), *taken.columns],
                names=["leaf", "part", "point", "embedding"])

    return walk


def _searcher(k: int):
    """Best ``k`` distinct vectors of a block for each query that visits it."""
    kind = pa.list_(pa.struct([("score", pa.float64()), ("ids", pa.list_(pa.int64()))]))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "block"):
            block = table.column("block").to_numpy()
            bounds = np.concatenate(([0], np.flatnonzero(block[1:] != block[:-1]) + 1, [len(block)]))
            for start, stop in zip(bounds[:-1], bounds[1:]):
                group = table.slice(start, stop - start).combine_chunks()
                ids = group.column("ids").combine_chunks()
                stored = ids.is_valid().to_numpy(zero_copy_only=False)
                matrix = _matrix(group.column("embedding").combine_chunks())
                held, asks = matrix[stored], np.flatnonzero(~stored)
                lists = ids.filter(pa.array(stored)).to_pylist()
                # Among equal scores, the stable sort below keeps the smaller ids.
                order = sorted(range(len(lists)), key=lambda c: min(lists[c], default=math.inf))
                held, lists = held[order], [lists[c] for c in order]
                points, found = group.column("point").to_numpy()[asks], []
                for first in range(0, len(asks), 512):
                    scores = matrix[asks[first:first + 512]] @ held.T
                    # One more than asked for: the query's own vector may be among them.
                    top = np.argsort(-scores, axis=1, kind="stable")[:, :k + 1]
                    found += [[{"score": row[c], "ids": lists[c]} for c in best] for row, best in zip(scores, top)]
                yield pa.RecordBatch.from_arrays([pa.array(points), pa.array(found, kind)], names=["point", "found"])

    return search
