"""Mines hard negatives: rows of another label that are nearly as close as a positive.

Scores are inner products. An anchor's positives are its best rows of the same
label; each positive opens a window of scores, a little below its own, in which
the best rows of other labels are the negatives. Both searches are threshold
joins of anchors with all rows, in pairs of blocks:

* An inverted index holds, for each slice of dimensions, the rows that need it.
  It omits a row's last dimensions where their norm shows that they alone cannot
  reach the threshold.
* Indexed slices are added up as partial scores. A pair is dropped once its
  partial score and the norms of what remains stay below the threshold; the
  others are scored exactly.
* Thresholds start high and are lowered for anchors whose windows are not full.
  The index then takes in more slices and the partial scores are continued.

A task returns the best few rows of each window, so the shuffle grows with the
anchors, not with the pairs compared.

Defined cases: rows with a null id, label or vector, with a null or non-finite
component, or with another number of components than most take no part. Of
several rows with one id, the one with the smallest label and vector counts. Ties
go to the smaller id. A positive with a negative score has no window. Components
are scaled and rounded down, so scores are exact; they must fit 64 bits. An
empty table gives an empty result; extra columns are ignored.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.common import materialize
from bramble.session import ship_package

#: Numbers in the vectors of a block; two blocks meet in one task.
BLOCK_NUMBERS = 1 << 20
#: Pairs whose partial scores a task holds at a time.
PAIRS_AT_ONCE = 1 << 21
#: Dimensions whose products are added up together.
SLICE = 8
#: Rows of the index that share their bounds.
POSTINGS = 1024
#: Steps from the highest possible score down to 0.
STEPS = 10
LEAST = -(1 << 62)


def _suffix_norms(vectors: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """The norm of what each row has from every cut on, and 0 at the end."""
    squares = np.add.reduceat(vectors.astype(float) ** 2, cuts, axis=1)
    sums = np.cumsum(squares[:, ::-1], axis=1)[:, ::-1]
    return np.sqrt(np.hstack([sums, np.zeros((len(vectors), 1))]))


def _scores(a: np.ndarray, c: np.ndarray, i: np.ndarray, j: np.ndarray) -> np.ndarray:
    """Exact inner products of pairs of rows."""
    out, most = np.empty(len(i), np.int64), max(1, PAIRS_AT_ONCE // a.shape[1])
    for at in range(0, len(i), most):
        part = slice(at, at + most)
        np.einsum("ij,ij->i", a[i[part]], c[j[part]], out=out[part])
    return out


def fill_windows(
    a: np.ndarray, c: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(anchor, window, row, score)``: the ``k`` best rows of ``c`` in each window of each row of ``a``.

    ``low`` and ``high`` bound the scores, one column for each window; a window
    whose ``low`` is above its ``high`` is closed. Equal scores rank in the
    order of ``c``.
    """
    found: list[tuple[np.ndarray, ...]] = [(np.empty(0, np.int64),) * 4]
    by_energy = np.argsort(-(c.astype(float) ** 2).sum(axis=0), kind="stable")
    a, c = a[:, by_energy], c[:, by_energy]
    cuts = np.arange(0, a.shape[1], SLICE)
    # Rows of similar length share a posting block, which has one set of bounds.
    by_norm = np.argsort(-_suffix_norms(c, cuts[:1])[:, 0], kind="stable")
    c, allowed = c[by_norm], allowed[:, by_norm]
    a_rest, c_rest = _suffix_norms(a, cuts), _suffix_norms(c, cuts)
    a_real, c_real, partial = a.astype(float), c.astype(float), np.zeros(allowed.shape)
    blocks = [slice(k, k + POSTINGS) for k in range(0, len(c), POSTINGS)]
    indexed = [0] * len(blocks)
    wanted = low <= high
    stop = np.where(wanted, low, -LEAST).min(axis=1)
    peak = a_rest[:, 0] * c_rest[:, 0].max(initial=0) + 1
    top = np.minimum(peak, np.where(wanted, high, LEAST).max(axis=1))
    rows, step = np.flatnonzero(wanted.any(axis=1)), 0
    partial, allowed = partial[rows], allowed[rows]
    while len(rows):
        step += 1
        at = top[rows] - peak[rows] * step / STEPS
        at = np.where(at > 0, np.maximum(at, stop[rows]), stop[rows])
        pairs = []
        for b, block in enumerate(blocks):
            # From this slice on, the rest alone cannot reach any threshold.
            reach = c_rest[block].max(axis=0) * a_rest[rows].max(axis=0) * (1 + 1e-9) >= at.min()
            needed = int(reach.sum()) if at.min() > 0 else len(cuts)
            if needed > indexed[b]:
                dims = slice(indexed[b] * SLICE, needed * SLICE)
                partial[:, block] += a_real[rows, dims] @ c_real[block, dims].T
                indexed[b] = needed
            rest = np.outer(a_rest[rows, indexed[b]], c_rest[block, indexed[b]])
            i, j = np.nonzero((partial[:, block] + rest >= (at - 1e-9 * peak[rows])[:, None]) & allowed[:, block])
            pairs.append((i, j + block.start))
        i, j = (np.concatenate(x) for x in zip(*pairs))
        score, j = _scores(a, c, rows[i], j), by_norm[j]
        reached = score >= at[i]
        i, j, score = i[reached], j[reached], score[reached]
        order = np.lexsort([j, -score, i])
        i, j, score = i[order], j[order], score[order]
        starts = np.searchsorted(i, np.arange(len(rows) + 1))
        open_: list[int] = []
        for n, row in enumerate(rows):
            own = score[starts[n] : starts[n + 1]]
            first = np.searchsorted(-own, -high[row])
            last = np.minimum(np.searchsorted(-own, -low[row], "right"), first + k)
            if at[n] > stop[row] and (wanted[row] & (last - first < k) & (low[row] < at[n])).any():
                open_.append(n)
                continue
            for w in np.flatnonzero(wanted[row] & (last > first)):
                chosen = starts[n] + np.arange(first[w], last[w])
                found.append((np.full(len(chosen), row), np.full(len(chosen), w), j[chosen], score[chosen]))
        rows, partial, allowed = rows[open_], partial[open_], allowed[open_]
    return tuple(np.concatenate(x) for x in zip(*found))


def _matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    flat = pa.concat_arrays([x.flatten() for x in vectors.chunks]).to_numpy()
    return flat.reshape(len(vectors), -1)


def _join_blocks(rows: DataFrame, anchors: DataFrame, sizes: tuple[int, int, int], same_label: bool, k: int) -> DataFrame:
    """``(anchor_id, window, vec_id, score)``: every block's best rows for each window of the anchors."""
    count, n_anchors, width = sizes
    parts = [max(1, -(-n * width // BLOCK_NUMBERS)) for n in (count, n_anchors)]
    numbers = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    # New names for the columns, as the anchors are rows of the same table.
    own = [F.col(x).alias(x) for x in ("vec_id", "label", "vector")]
    c = rows.select(*own, block(parts[0]).alias("c"), numbers(parts[1]).alias("a"))
    a = anchors.select("vec_id", "label", "vector", "low", "high", numbers(parts[0]).alias("c"), block(parts[1]).alias("a"))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        out = []
        if left.num_rows and right.num_rows:
            right = right.sort_by("vec_id")
            own, ids = left["vec_id"].to_numpy(), right["vec_id"].to_numpy()
            labels = np.unique(left["label"].to_pylist() + right["label"].to_pylist(), return_inverse=True)[1]
            mine, theirs = labels[: len(own)], labels[len(own) :]
            vectors, others = _matrix(left["vector"]), _matrix(right["vector"])
            n_windows = max(map(len, left["low"].to_pylist()))
            low, high = (
                np.array([x + [closed] * (n_windows - len(x)) for x in left[c].to_pylist()], np.int64).reshape(len(own), -1)
                for c, closed in (("low", 0), ("high", -1))
            )
            most = max(1, PAIRS_AT_ONCE // len(ids))
            for at in range(0, len(own), most):
                part = slice(at, at + most)
                allowed = ((mine[part, None] == theirs) == same_label) & (own[part, None] != ids)
                i, w, j, score = fill_windows(vectors[part], others, allowed, low[part], high[part], k)
                out.append(pa.table({"anchor_id": own[part][i], "window": w, "vec_id": ids[j], "score": score}))
        return pa.concat_tables(out) if out else pa.table({c: pa.array([], pa.int64()) for c in ("anchor_id", "window", "vec_id", "score")})

    met = a.groupBy("c", "a").cogroup(c.groupBy("c", "a")).applyInArrow(meet, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return met.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, nearest_percent: int = 95, farthest_percent: int = 50,
    scale: int = 256, vec_id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``is_anchor`` selects the anchors from ``vectors``. The negatives of a
    positive score from ``farthest_percent`` to ``nearest_percent`` of its
    score. Components become ``floor(scale * x)``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    as_double = F.col(vector).cast("array<double>")
    sound = F.forall(as_double, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(vector) > 0)
    usable = vectors.where(sound & F.col(vec_id).isNotNull() & F.col(label).isNotNull()).select(
        F.col(vec_id).cast("long").alias("vec_id"),
        F.struct(F.col(label).cast("string").alias("label"), F.transform(as_double, lambda x: F.floor(x * scale)).alias("vector")).alias("row"),
        is_anchor.alias("is_anchor"),
    )
    rows = usable.groupBy("vec_id").agg(F.min("row").alias("row"), F.max("is_anchor").alias("is_anchor")).select("vec_id", "row.*", "is_anchor")
    rows = materialize(rows, "scaled-vectors")
    widths = rows.groupBy(F.size("vector").alias("width")).agg(F.count(F.lit(1)).alias("n"), F.count_if("is_anchor").alias("anchors"))
    usual = widths.orderBy(F.desc("n"), "width").first()
    if usual is None:
        usual = {"width": 1, "n": 0, "anchors": 0}
    rows = rows.where(F.size("vector") == usual["width"])
    sizes = usual["n"], usual["anchors"], usual["width"]

    anchors = rows.where("is_anchor")
    whole = anchors.withColumn("low", F.array(F.lit(LEAST))).withColumn("high", F.array(F.lit(-LEAST)))
    best = _join_blocks(rows, whole, sizes, True, positives)
    # At most ``positives`` entries for each anchor, in their order.
    entry = F.struct("rank", F.col("vec_id").alias("id"), "score")
    best = best.groupBy("anchor_id").agg(F.sort_array(F.collect_list(entry)).alias("positives"))
    best = materialize(best, "positives")

    bounds = best.select(
        F.col("anchor_id").alias("vec_id"),
        F.transform("positives", lambda p: -F.floor(-p["score"] * F.lit(farthest_percent).cast("decimal(10,0)") / 100).cast("long")).alias("low"),
        F.transform("positives", lambda p: F.floor(p["score"] * F.lit(nearest_percent).cast("decimal(10,0)") / 100).cast("long")).alias("high"),
    )
    found = _join_blocks(rows, anchors.join(bounds, "vec_id"), sizes, False, negatives)
    of = F.element_at("positives", (F.col("window") + 1).cast("int"))
    return found.join(best, "anchor_id").select(
        "anchor_id", of["id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        of["score"].alias("positive_score"), F.col("score").alias("negative_score"),
    )
