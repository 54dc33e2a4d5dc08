"""Exact nearest neighbours by blocked all-pairs search, and outliers.

Exact k-NN must compare every query with every candidate. Rows are hashed
into blocks of bounded size; each (query block, candidate block) pair is one
co-grouped Pandas task that rules out most pairs by matrix products, measures
the others and emits only the ``k`` best candidates per query. Memory per task
is bounded by the block size, and the rows leaving a task are ``k`` per query,
never the full pair list. A final per-query window keeps the global best ``k``.

Two vector layouts are supported: dense ``vec ARRAY<DOUBLE>`` points and
sparse ``(idxs ARRAY<INT>, vals ARRAY<DOUBLE>)`` documents.

Distance-based outliers follow Ramaswamy et al. (SIGMOD 2000); the pruned
variant uses the cut-off idea of Bay and Schwabacher (KDD 2003).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.functions.numeric import significant
from bramble.operators.iterate import cut_lineage, materialize
from bramble.operators.nearest import DenseVectors, SparseVectors, nearest
from bramble.operators.topk import top_k, top_k_per_group
from bramble.session import ship_package

#: Vector entries in a block, about, and rows below which no block is divided for the sake of more tasks.
BLOCK_ENTRIES, LEAST_ROWS = 5_000_000, 512

def _block_counts(queries: DataFrame, cands: DataFrame, column: str, sizes: tuple[int, int] | None, block_rows: int | None) -> list[int]:
    """Into how many blocks each side is dealt: few, as every block is sent once for each one of the other side."""
    rows = block_rows
    if not (rows and sizes):
        of_side = F.count(F.lit(1)), F.coalesce(F.sum(F.greatest(F.size(column), F.lit(1)).cast("long")), F.lit(1))
        (nq, eq), (nc, ec) = (side.agg(*of_side).first() for side in (queries, cands))
        sizes = nq, nc
        rows = rows or max(1, BLOCK_ENTRIES * (nq + nc) // (eq + ec))
    counts = [max(1, math.ceil(n / rows)) for n in sizes]
    # Enough pairs of blocks for all cores, as long as blocks are not tiny.
    while math.prod(counts) < 4 * queries.sparkSession.sparkContext.defaultParallelism:
        larger = max((0, 1), key=lambda side: sizes[side] / counts[side])
        if sizes[larger] / counts[larger] < 2 * LEAST_ROWS:
            break
        counts[larger] += 1
    return counts


def _pair_blocks(queries: DataFrame, cands: DataFrame, bq: int, bc: int):
    q = queries.withColumn("_qb", F.pmod(F.xxhash64("qid"), F.lit(bq))).withColumn(
        "_cb", F.explode(F.sequence(F.lit(0), F.lit(bc - 1)))
    )
    c = cands.withColumn("_cb", F.pmod(F.xxhash64("cid"), F.lit(bc))).withColumn(
        "_qb", F.explode(F.sequence(F.lit(0), F.lit(bq - 1)))
    )
    key = (F.col("_qb") * F.lit(bc) + F.col("_cb")).alias("_pair")
    return q.select(key, *queries.columns), c.select(key, *cands.columns)


def _best_of_blocks(
    queries: DataFrame, candidates: DataFrame, key: list[str], k: int, layout: str, exclude_self: bool, decimals: int | None
) -> DataFrame:
    """``(qid, cid, distance)``: every query's ``k`` nearest among the candidates that share its ``key``."""

    def best(qpdf: pd.DataFrame, cpdf: pd.DataFrame) -> pd.DataFrame:
        if qpdf.empty or cpdf.empty:
            return pd.DataFrame({"qid": [], "cid": [], "distance": []})
        if layout == "dense":
            vectors = DenseVectors(*(np.vstack([np.asarray(v, dtype=np.float64) for v in side["vec"]]) for side in (qpdf, cpdf)))
        else:
            vectors = SparseVectors(*((list(side["idxs"]), list(side["vals"])) for side in (qpdf, cpdf)))
        qids, cids = qpdf["qid"].to_numpy(), cpdf["cid"].to_numpy()
        rows, columns, distance = nearest(vectors, qids, cids, k, decimals, exclude_self)
        return pd.DataFrame({"qid": qids[rows], "cid": cids[columns], "distance": distance})

    id_type = dict(queries.dtypes)["qid"]
    cid_type = dict(candidates.dtypes)["cid"]
    return queries.groupBy(*key).cogroup(candidates.groupBy(*key)).applyInPandas(
        best, f"qid {id_type}, cid {cid_type}, distance double"
    )


def knn(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    layout: str = "dense",
    exclude_self: bool = False,
    block_rows: int | None = None,
    decimals: int | None = None,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """``(qid, rank, cid, distance)``: the ``k`` nearest candidates per query.

    ``queries(qid, ...)`` and ``candidates(cid, ...)`` carry ``vec`` (dense)
    or ``idxs``/``vals`` (sparse). Equal distances (rounded to ``decimals``
    when given) are ordered by candidate id. With ``exclude_self`` a
    candidate with the query's id is skipped. ``block_rows`` bounds the rows of
    a block; without it blocks are bounded by the entries of their vectors.
    ``sizes`` passes the row counts of both sides when the caller knows them.
    Queries are never dropped for sharing no term with a candidate: every
    candidate counts.
    """
    ship_package(queries.sparkSession)
    vec_cols = ["vec"] if layout == "dense" else ["idxs", "vals"]
    q = queries.select("qid", *vec_cols)
    c = candidates.select("cid", *vec_cols)
    qp, cp = _pair_blocks(q, c, *_block_counts(q, c, vec_cols[0], sizes, block_rows))

    local = _best_of_blocks(qp, cp, ["_pair"], k, layout, exclude_self, decimals)
    order_d = F.round("distance", decimals) if decimals is not None else F.col("distance")
    w = Window.partitionBy("qid").orderBy(order_d, F.col("cid"))
    return local.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def kth_neighbour_distance(
    queries: DataFrame, points: DataFrame, k: int, block_rows: int | None = None, sizes: tuple[int, int] | None = None
) -> DataFrame:
    """``(id, kth_distance)``: distance to the k-th nearest other point.

    Points with equal coordinates count at distance 0; with fewer than ``k``
    other points the furthest available one is used.
    """
    nn = knn(
        queries.select(F.col("id").alias("qid"), "vec"),
        points.select(F.col("id").alias("cid"), "vec"),
        k,
        exclude_self=True,
        block_rows=block_rows,
        sizes=sizes,
    )
    return nn.groupBy(F.col("qid").alias("id")).agg(F.max_by("distance", "rank").alias("kth_distance"))


def _top_outliers(kth: DataFrame, m: int) -> DataFrame:
    ranked = top_k(kth, [F.desc(significant("kth_distance", 9)), F.asc("id")], m)
    return ranked.select(F.col("rank").cast("int"), "id", "kth_distance")


def knn_outliers(points: DataFrame, k: int = 10, m: int = 5, block_rows: int | None = None) -> DataFrame:
    """``(rank, id, kth_distance)``: the ``m`` points furthest from their k-th neighbour."""
    return _top_outliers(kth_neighbour_distance(points, points, k, block_rows), m)


def knn_outliers_pruned(
    points: DataFrame, k: int = 10, m: int = 5, sample_rows: int = 512, seed: int = 17, block_rows: int | None = None
) -> DataFrame:
    """Same result as :func:`knn_outliers`, skipping points that cannot qualify.

    1. A hashed sample ``R`` of points gets exact k-th distances; the m-th
       largest of them is a cut-off ``c`` that the m-th outlier must reach.
    2. Every point's k-th distance *within R* bounds its true k-th distance
       from above (fewer candidates can only push the k-th further away).
    3. Points whose bound is strictly below ``c`` (compared after rounding to
       the 9 significant digits the ranking uses) cannot be among the top m;
       only the others get an exact search over all points.
    """
    n = points.count()
    if n <= max(sample_rows, k + 1, m):
        return knn_outliers(points, k, m, block_rows)
    sample = materialize(points.orderBy(F.xxhash64("id", F.lit(seed)), "id").limit(sample_rows), "outlier-sample")
    exact_sample = kth_neighbour_distance(sample, points, k, block_rows, sizes=(sample_rows, n))
    cutoff = exact_sample.orderBy(F.desc("kth_distance")).limit(m).agg(F.min("kth_distance")).first()[0]
    upper = kth_neighbour_distance(points, sample, k, block_rows, sizes=(n, sample_rows))
    # Ranks compare values rounded to 9 significant digits; rounding is
    # monotone, so a bound below the rounded cut-off can never tie with it.
    rounded_cutoff = float(f"{cutoff:.8e}")
    keep = upper.where(significant("kth_distance", 9) >= F.lit(rounded_cutoff)).select("id")
    survivors = cut_lineage(points.join(keep, "id", "left_semi"))
    return _top_outliers(kth_neighbour_distance(survivors, points, k, block_rows, sizes=(survivors.count(), n)), m)


def sparse_vectors(entries: DataFrame, id_col: str, ids: DataFrame) -> DataFrame:
    """``(id, idxs, vals)`` per id from long-form ``(id, idx, value)`` entries.

    ``ids`` lists every id, so an all-zero vector is an empty array rather
    than a missing row. Entries are sorted by index.
    """
    packed = entries.groupBy(id_col).agg(F.array_sort(F.collect_list(F.struct("idx", "value"))).alias("_e"))
    return ids.select(id_col).distinct().join(packed, id_col, "left").select(
        id_col,
        F.coalesce(F.col("_e.idx"), F.array().cast("array<int>")).alias("idxs"),
        F.coalesce(F.col("_e.value"), F.array().cast("array<double>")).alias("vals"),
    )


def vote(neighbours: DataFrame, label_col: str = "label") -> DataFrame:
    """``(qid, predicted)``: the label with most votes; ties to the best-ranked member."""
    votes = neighbours.groupBy("qid", label_col).agg(
        F.count(F.lit(1)).alias("votes"), F.min("rank").alias("best_rank")
    )
    w = Window.partitionBy("qid").orderBy(F.desc("votes"), F.asc("best_rank"))
    return votes.withColumn("_r", F.row_number().over(w)).where("_r = 1").select(
        "qid", F.col(label_col).alias("predicted")
    )


def _hyperplanes(seed: int, size: int, planes: int) -> np.ndarray:
    """Hyperplane coordinates for indices ``0..size-1``, the same in every task."""
    return np.random.default_rng(seed).standard_normal((size, planes)).astype(np.float64)


def _signatures(vectors: DataFrame, id_col: str, tables: int, bits: int, seed: int, size: int) -> DataFrame:
    """``(id, table, bucket)``: random-hyperplane (SimHash) buckets per table.

    Each task regenerates the hyperplanes from ``seed`` and projects its
    batch of sparse vectors with NumPy; nothing is broadcast.
    """
    ship_package(vectors.sparkSession)
    planes = tables * bits
    weights = (1 << np.arange(bits)).astype(np.int64)

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        r = _hyperplanes(seed, size, planes)
        for pdf in batches:
            if pdf.empty:
                continue
            lens = np.fromiter((len(a) for a in pdf["idxs"]), dtype=np.int64, count=len(pdf))
            ix = np.concatenate([np.asarray(a, dtype=np.int64) for a in pdf["idxs"]] + [np.zeros(0, np.int64)])
            x = np.concatenate([np.asarray(a, dtype=np.float64) for a in pdf["vals"]] + [np.zeros(0)])
            doc_of = np.repeat(np.arange(len(pdf)), lens)
            proj = np.zeros((len(pdf), planes))
            np.add.at(proj, doc_of, x[:, None] * r[ix])
            bitmat = (proj > 0).reshape(len(pdf), tables, bits).astype(np.int64)
            buckets = bitmat @ weights
            yield pd.DataFrame(
                {
                    id_col: np.repeat(pdf[id_col].to_numpy(), tables),
                    "table": np.tile(np.arange(tables, dtype=np.int32), len(pdf)),
                    "bucket": buckets.ravel(),
                }
            )

    id_type = dict(vectors.dtypes)[id_col]
    return vectors.select(id_col, "idxs", "vals").mapInPandas(sign, f"{id_col} {id_type}, table INT, bucket BIGINT")


def _bucket_blocks(queries: DataFrame, candidates: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both sides of every bucket, in blocks ``_qb`` and ``_cb`` of bounded size that all meet each other."""
    blocks = F.ceil(F.sum(F.size("idxs") + F.lit(1)) / BLOCK_ENTRIES).cast("int")
    bucket = ["table", "bucket"]
    # One row for each bucket.
    counts = queries.groupBy(*bucket).agg(blocks.alias("_qn")).join(candidates.groupBy(*bucket).agg(blocks.alias("_cn")), bucket)
    counts = F.broadcast(materialize(counts, "bucket-blocks"))

    def dealt(side: DataFrame, row: str, own: str, other: str) -> DataFrame:
        block = F.pmod(F.xxhash64(row), F.col(f"_{own}n")).cast("int").alias(f"_{own}b")
        each = F.explode(F.sequence(F.lit(0), F.col(f"_{other}n") - 1)).alias(f"_{other}b")
        return side.join(counts, bucket).select(*bucket, row, "idxs", "vals", block, each)

    return dealt(queries, "qid", "q", "c"), dealt(candidates, "cid", "c", "q")


def approx_knn(
    queries: DataFrame, candidates: DataFrame, k: int, tables: int = 8, bits: int = 10, seed: int = 11,
    decimals: int | None = 9,
) -> DataFrame:
    """``(qid, rank, cid, distance)`` with candidates from locality-sensitive hashing.

    A candidate shares a SimHash bucket with the query in at least one of
    ``tables`` tables; candidate lists are not capped. Candidates are scored
    by exact Euclidean distance. Queries with fewer than ``k`` candidates are
    answered by the exact blocked search, so every query gets ``k``
    neighbours when the corpus has them.
    """
    size = 1 + max(
        queries.select(F.max(F.array_max("idxs"))).first()[0] or 0,
        candidates.select(F.max(F.array_max("idxs"))).first()[0] or 0,
    )
    # Copies of one vector tie on every distance and ties go to the smaller id,
    # so only the k smallest ids of each distinct vector can ever be chosen;
    # the others are dropped (trimmed map-side) before any pairs are formed.
    # Both sides are read several times below, so each is materialised once.
    candidates = cut_lineage(
        top_k_per_group(candidates, ["idxs", "vals"], [F.asc("cid")], k, rank_col="_copy").drop("_copy")
    )
    # Identical query vectors have identical neighbours: score one
    # representative per distinct vector and hand its result to the others.
    all_queries = queries.select("qid", "idxs", "vals")
    queries = cut_lineage(
        top_k_per_group(all_queries, ["idxs", "vals"], [F.asc("qid")], 1, rank_col="_copy").drop("_copy")
    )
    owners = all_queries.join(
        queries.select(F.col("qid").alias("_rep"), "idxs", "vals"), ["idxs", "vals"]
    ).select("qid", "_rep")
    qs = _signatures(queries, "qid", tables, bits, seed, size)
    cs = _signatures(candidates, "cid", tables, bits, seed, size)
    scored = _best_of_blocks(
        *_bucket_blocks(queries.join(qs, "qid"), candidates.join(cs, "cid")), ["table", "bucket", "_qb", "_cb"], k, "sparse", False, decimals
    ).dropDuplicates(["qid", "cid"])
    order_d = F.round("distance", decimals) if decimals is not None else F.col("distance")
    w = Window.partitionBy("qid").orderBy(order_d, F.col("cid"))
    ranked = cut_lineage(scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k))
    n_cands = candidates.count()
    enough = ranked.groupBy("qid").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min(k, n_cands))
    short = queries.join(enough.select("qid"), "qid", "left_anti")
    if not short.isEmpty():
        exact = knn(short, candidates, k, layout="sparse", decimals=decimals)
        ranked = ranked.join(enough.select("qid"), "qid", "left_semi").unionByName(exact.select(*ranked.columns))
    return owners.join(ranked.withColumnRenamed("qid", "_rep"), "_rep").select("qid", "cid", "distance", "rank")
