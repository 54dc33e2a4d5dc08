"""Approximate nearest neighbours by cosine on a hierarchical k-means tree.

The tree is fitted on a bounded sample and holds a bounded number of leaves;
every vector of the table is then filed under its leaf. A query walks the tree
best bin first: a priority queue always opens the most similar node left, so
leaves come in the order in which they promise neighbours. How many leaves a
search visits is calibrated on the sample against brute force: the number
widens until the wanted recall is reached. A query whose leaves hold too few
vectors goes on until they hold enough. The less the vectors cluster, the more
leaves a recall takes; without any clusters it is most of them.

Neighbouring leaves form bundles of about equal size. A query meets each bundle
once: one matrix product finds the likely candidates in the leaves that it
visits, and only the best go on. Their scores are computed in double precision
on the original vectors, pair by pair in the same order of additions, so equal
vectors get equal scores.

Defined cases: vectors that are null, zero, of another length than most, or
hold null or non-finite components take no part. Rows repeating an id and its
vector count once. Ties go to the smaller id. An empty table gives an empty
result; extra columns are ignored.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.common import materialize
from bramble.session import ship_package

#: Vectors the tree is fitted on, at most.
SAMPLE = 20_000
BRANCHES = 8
LEAF_SAMPLE = 160
CALIBRATION_QUERIES = 400
#: Vectors and queries that meet in one task.
BLOCK = 2_000
#: Queries scored at once; bounds the memory when every candidate ties.
SCORED_AT_ONCE = 64


@dataclass
class Tree:
    """Nodes in a list; a node has a centre and children, or a leaf number."""

    centres: list[np.ndarray] = field(default_factory=list)
    children: list[list[int]] = field(default_factory=list)
    leaf: list[int] = field(default_factory=list)
    leaves: int = 0
    visits: int = 1

    def leaf_order(self, unit: np.ndarray, most: int, sizes: dict[int, int] | None = None, least: int = 0) -> list[int]:
        """The first ``most`` leaves of a best-bin-first walk.

        With the ``sizes`` of the leaves, the walk goes on until its leaves hold
        ``least`` vectors.
        """
        far = -(self._matrix @ unit)
        queue, order, held = [(0.0, 0)], [], 0
        while queue and (len(order) < most or (sizes is not None and held < least)):
            _, node = heapq.heappop(queue)
            if self.leaf[node] >= 0:
                order.append(self.leaf[node])
                held += sizes.get(self.leaf[node], 0) if sizes else 0
            for child in self.children[node]:
                heapq.heappush(queue, (far[child], child))
        return order

    @cached_property
    def _matrix(self) -> np.ndarray:
        return np.stack(self.centres)

    def leaf_of(self, units: np.ndarray) -> np.ndarray:
        """The leaf that each unit vector belongs to."""
        out = np.empty(len(units), np.int64)
        todo = [(0, np.arange(len(units)))]
        while todo:
            node, rows = todo.pop()
            if self.leaf[node] >= 0:
                out[rows] = self.leaf[node]
            elif len(rows):
                kids = self.children[node]
                nearest = np.argmax(units[rows] @ np.stack([self.centres[c] for c in kids]).T, axis=1)
                todo += [(c, rows[nearest == k]) for k, c in enumerate(kids)]
        return out


def _k_means(units: np.ndarray, k: int, random: np.random.Generator) -> tuple[np.ndarray, np.ndarray]:
    centres = units[random.choice(len(units), k, replace=False)]
    for _ in range(12):
        nearest = np.argmax(units @ centres.T, axis=1)
        sums = np.stack([units[nearest == j].sum(axis=0) for j in range(k)])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(norms > 1e-12, sums / np.maximum(norms, 1e-12), centres)
    return centres, np.argmax(units @ centres.T, axis=1)


def fit_tree(units: np.ndarray, k: int, recall: float, seed: int = 5) -> Tree:
    """Fit the tree on unit vectors and calibrate how many leaves to visit."""
    random = np.random.default_rng(seed)
    tree = Tree([np.zeros(units.shape[1])], [[]], [-1])
    todo = [(0, np.arange(len(units)))]
    while todo:
        node, rows = todo.pop()
        if len(rows) > LEAF_SAMPLE:
            centres, nearest = _k_means(units[rows], BRANCHES, random)
            parts = [(j, rows[nearest == j]) for j in range(BRANCHES) if (nearest == j).any()]
            if len(parts) > 1:
                for j, part in parts:
                    tree.children[node].append(len(tree.centres))
                    todo.append((len(tree.centres), part))
                    tree.centres.append(centres[j])
                    tree.children.append([])
                    tree.leaf.append(-1)
                continue
        tree.leaf[node] = tree.leaves
        tree.leaves += 1
    leaves, hits = tree.leaf_of(units), np.zeros(tree.leaves)
    tried = random.choice(len(units), min(len(units), CALIBRATION_QUERIES), replace=False)
    for i in tried:
        near = units @ units[i]
        near[i] = -np.inf
        true = np.argsort(-near)[: min(k, len(units) - 1)]
        place = {leaf: p for p, leaf in enumerate(tree.leaf_order(units[i], tree.leaves))}
        np.add.at(hits, [place[leaf] for leaf in leaves[true]], 1)
    reached = np.cumsum(hits) / max(hits.sum(), 1)
    tree.visits = int(np.searchsorted(reached, recall) + 1) if hits.sum() else tree.leaves
    tree.visits = min(tree.visits, tree.leaves)
    return tree


def _best(queries: pd.DataFrame, vectors: pd.DataFrame, k: int) -> pd.DataFrame:
    """Every query's ``k`` best vectors among those in the leaves that it visits."""
    found = [pd.DataFrame({"query_id": [], "vec_id": [], "score": []})]
    if not len(queries) or not len(vectors):
        return found[0]
    q, v = np.stack(queries["wanted"]).astype(float), np.stack(vectors["vector"]).astype(float)
    q_norms, v_norms = (np.sqrt(np.einsum("ij,ij->i", x, x)) for x in (q, v))
    units = (v / v_norms[:, None]).T
    ids, own, leaf = vectors["vec_id"].to_numpy(), queries["query_id"].to_numpy(), vectors["leaf"].to_numpy()
    visits = np.zeros((len(q), leaf.max() + 1), bool)
    for i, leaves in enumerate(queries["leaves"]):
        visits[i, leaves[leaves <= leaf.max()]] = True
    for start in range(0, len(q), SCORED_AT_ONCE):
        part = slice(start, start + SCORED_AT_ONCE)
        rough = np.where(visits[part][:, leaf] & (ids != own[part, None]), q[part] / q_norms[part, None] @ units, -np.inf)
        bound = np.partition(rough, -k, axis=1)[:, -k] if len(v) > k else np.full(len(rough), -np.inf)
        # The product may round differently from the final score.
        i, j = np.nonzero((rough >= bound[:, None] - 1e-9) & (rough > -np.inf))
        score = np.einsum("ij,ij->i", q[start + i], v[j]) / (q_norms[start + i] * v_norms[j])
        order = np.lexsort([ids[j], -score, i])
        i, j, score = i[order], j[order], score[order]
        best = np.arange(len(i)) - np.searchsorted(i, i) < k
        found.append(pd.DataFrame({"query_id": own[start + i[best]], "vec_id": ids[j[best]], "score": score[best]}))
    return pd.concat(found[1:])


def _bundles(sizes: dict[int, int]) -> list[tuple[int, int]]:
    """``(leaf, bundle)``: neighbouring leaves together until they hold a block of vectors."""
    out, bundle, held = [], 0, 0
    for leaf in sorted(sizes):
        if held and held + sizes[leaf] > BLOCK:
            bundle, held = bundle + 1, 0
        out.append((leaf, bundle))
        held += sizes[leaf]
    return out


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 5, recall: float = 0.97, vec_id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` nearest found of every query row.

    ``is_query`` selects the queries from ``vectors``; candidates are all rows
    but a query's own.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    as_double = F.col(vector).cast("array<double>")
    sound = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(as_double, lambda x: x != 0)
    usable = vectors.where(sound & F.col(vec_id).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"), as_double.alias("vector"), is_query.alias("is_query")
    )
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    result = "query_id long, rank int, vec_id long, score double"
    if usual is None:
        return spark.createDataFrame([], result)
    usable = usable.where(F.size("vector") == usual["n"]).dropDuplicates(["vec_id", "vector"])
    share = min(1.0, SAMPLE / usual["count"])
    chosen = usable.where(F.pmod(F.xxhash64("vec_id"), F.lit(1 << 20)) <= int(share * (1 << 20))).orderBy(F.xxhash64("vec_id")).limit(SAMPLE)
    sample = np.array([r["vector"] for r in chosen.select("vector").collect()])
    if not len(sample):
        sample = np.array([r["vector"] for r in usable.limit(SAMPLE).select("vector").collect()])
    fitted = fit_tree(sample / np.linalg.norm(sample, axis=1, keepdims=True), k, recall)
    tree = spark.sparkContext.broadcast(fitted)

    def file_away(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                units = np.stack(batch["vector"])
                yield batch.assign(leaf=tree.value.leaf_of(units / np.linalg.norm(units, axis=1, keepdims=True)))

    filed = materialize(usable.mapInPandas(file_away, "vec_id long, vector array<double>, is_query boolean, leaf long"), "vector-leaves")
    # One row per leaf, so at most a few hundred.
    sizes = {r["leaf"]: r["n"] for r in filed.groupBy("leaf").agg(F.count_distinct("vec_id").alias("n")).collect()}
    bundle_of = dict(_bundles(sizes))

    def walk(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for query_id, wanted in zip(batch["vec_id"], batch["vector"]):
                visited: dict[int, list[int]] = {}
                # The query itself lies in one of its leaves.
                for leaf in tree.value.leaf_order(wanted / np.linalg.norm(wanted), tree.value.visits, sizes, k + 1):
                    if leaf in bundle_of:
                        visited.setdefault(bundle_of[leaf], []).append(leaf)
                out += [(query_id, wanted, bundle, leaves) for bundle, leaves in visited.items()]
            yield pd.DataFrame(out, columns=["query_id", "wanted", "bundle", "leaves"])

    asked = filed.where("is_query").select("vec_id", "vector")
    visits = materialize(asked.mapInPandas(walk, "query_id long, wanted array<double>, bundle long, leaves array<long>"), "leaf-visits")
    # A bundle meets its queries in one task, or in one for each pair of blocks.
    held = dict.fromkeys(bundle_of.values(), 0)
    for leaf, bundle in bundle_of.items():
        held[bundle] += sizes[leaf]
    blocks = [
        (r["bundle"], -(-held[r["bundle"]] // BLOCK), -(-r["count"] // BLOCK)) for r in visits.groupBy("bundle").count().collect()
    ]
    blocks = F.broadcast(spark.createDataFrame(blocks, "bundle long, v_blocks long, q_blocks long"))
    bundles = F.broadcast(spark.createDataFrame([*bundle_of.items()], "leaf long, bundle long"))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))
    v = filed.join(bundles, "leaf").join(blocks, "bundle").select(
        "vec_id", "vector", "leaf", "bundle", F.pmod(F.hash("vec_id"), F.col("v_blocks")).alias("v"), every("q_blocks").alias("q")
    )
    q = visits.join(blocks, "bundle").select(
        "query_id", "wanted", "leaves", "bundle", every("v_blocks").alias("v"), F.pmod(F.hash("query_id"), F.col("q_blocks")).alias("q")
    )
    cell = ["bundle", "v", "q"]
    met = q.groupBy(*cell).cogroup(v.groupBy(*cell)).applyInPandas(lambda a, b: _best(a, b, k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    unique = met.groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    return unique.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
