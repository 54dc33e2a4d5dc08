"""Character-level line classification: sampling, encoding and scoring.

Lines are encoded as code points below 256, left-padded with -1. Sampling
with replacement maps hashed uniform draws onto per-class row positions by an
equi-join, so no class is ever gathered into one task. Recurrent scoring runs
in Arrow batches: the weights (model-sized, checked before broadcast) go to
every task and each batch of lines is unrolled with NumPy.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bramble.operators.iterate import materialize
from bramble.operators.ordering import with_positions
from bramble.session import ship_package

ALPHABET = 256
# A weights table above this many numbers is not broadcast for scoring.
MAX_WEIGHTS = 50_000_000
# Lines that a task scores together.
LINES_AT_ONCE = 1024


def uniform(seed: int, *cols: Column) -> Column:
    """A reproducible uniform draw in [0, 1) from a hash of ``seed`` and ``cols``."""
    h = F.xxhash64(F.lit(seed), *cols)
    return (F.shiftright(h, 11).cast("double") + F.lit(2.0**52)) / F.lit(2.0**53)


def _indexed(df: DataFrame, group: str | None) -> DataFrame:
    """Rows with a unique 0-based position (within ``group`` if given)."""
    key_parts = ([F.col(group)] if group else []) + [F.col("doc_id"), F.sha2(F.col("text"), 256)]
    keyed = df.withColumn("_key", F.concat_ws("\u0000", *key_parts))
    pos = with_positions(keyed, "_key")
    if not group:
        return pos.withColumn("_i", F.col("pos") - 1)
    starts = pos.groupBy(group).agg(F.min("pos").alias("_start"), F.count(F.lit(1)).alias("_n"))
    return pos.join(F.broadcast(starts), group).withColumn("_i", F.col("pos") - F.col("_start"))


def sample_per_class(docs: DataFrame, label: str, n_per_class: int, seed: int) -> DataFrame:
    """``(label, doc_id, text)``: ``n_per_class`` uniform draws per class with replacement.

    Draws of blank lines (empty or only white space) are dropped afterwards.
    """
    idx = _indexed(docs.select(F.col(label).alias("label"), "doc_id", "text"), "label")
    sizes = idx.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    draws = sizes.select(
        "label", "_n", F.explode(F.sequence(F.lit(0), F.lit(n_per_class - 1))).alias("_draw")
    ).select("label", F.floor(uniform(seed, F.col("label"), F.col("_draw")) * F.col("_n")).cast("long").alias("_i"))
    picked = draws.join(idx.select("label", "_i", "doc_id", "text"), ["label", "_i"])
    return picked.where(~F.col("text").rlike(r"(?U)^\s*$")).select("label", "doc_id", "text")


def char_codes(text: Column, max_len: int) -> Column:
    """Code points of ``text`` below 256, in order, at most ``max_len`` of them."""
    chars = F.filter(F.split(text, ""), lambda c: c != "")
    codes = F.filter(F.transform(chars, lambda c: F.ascii(c)), lambda x: x < ALPHABET)
    return F.slice(codes, 1, max_len)


def encode_lines(docs: DataFrame, max_len: int = 400) -> tuple[DataFrame, int]:
    """``(doc_id, class, codes)`` left-padded with -1 to the longest line, and that length.

    ``class`` is the label's position among the sorted distinct labels.
    """
    # Used twice (the global maximum, then the padding): keep the short arrays.
    raw = materialize(docs.select("doc_id", "label", char_codes(F.col("text"), max_len).alias("_c")), "char-codes")
    longest = raw.agg(F.coalesce(F.max(F.size("_c")), F.lit(0))).first()[0]
    labels = docs.select("label").distinct()
    classes = labels.select("label", (F.dense_rank().over(Window.orderBy("label")) - 1).alias("class"))
    padded = F.concat(F.array_repeat(F.lit(-1), F.lit(longest) - F.size("_c")), F.col("_c"))
    return (
        raw.join(F.broadcast(classes), "label")
        .select("doc_id", F.col("class").cast("int"), padded.alias("codes")),
        int(longest),
    )


def draw_minibatches(encoded: DataFrame, batch_size: int, n_batches: int, seed: int) -> DataFrame:
    """``(batch_id, slot, doc_id, class, codes)``: uniform draws with replacement."""
    idx = _indexed(encoded.withColumn("text", F.to_json(F.col("codes"))), None)
    n = idx.count()
    draws = (
        encoded.sparkSession.range(batch_size * n_batches)
        .select(
            (F.col("id") / batch_size).cast("int").alias("batch_id"),
            (F.col("id") % batch_size).cast("int").alias("slot"),
            F.floor(uniform(seed, F.col("id")) * F.lit(n)).cast("long").alias("_i"),
        )
    )
    return draws.join(idx.select("_i", "doc_id", "class", "codes"), "_i").select(
        "batch_id", "slot", "doc_id", "class", "codes"
    )


def one_hot_indices(codes: Column, length: int) -> Column:
    """Set positions ``code * length + position`` of a line's one-hot matrix, ascending."""
    flat = F.transform(codes, lambda c, p: F.when(c >= 0, c * F.lit(length) + p).otherwise(F.lit(-1)))
    return F.array_sort(F.filter(flat, lambda x: x >= 0))


def flatten_lines(encoded: DataFrame, length: int) -> DataFrame:
    """``(doc_id, class, size, indices)`` sparse one-hot vectors."""
    return encoded.select(
        "doc_id", "class", F.lit(ALPHABET * length).cast("int").alias("size"),
        one_hot_indices(F.col("codes"), length).alias("indices"),
    )


# ---------------------------------------------------------------------------
# Recurrent scoring.


def weights_from_table(table: DataFrame) -> dict[str, np.ndarray]:
    """``{name: matrix}`` from a ``(name, row, vec)`` table (size-checked)."""
    total = table.agg(F.coalesce(F.sum(F.size("vec")), F.lit(0))).first()[0]
    if total > MAX_WEIGHTS:
        raise ValueError(f"weights table of {total} numbers is too large to broadcast")
    out: dict[str, list] = {}
    for r in table.orderBy("name", "row").collect():
        out.setdefault(r["name"], []).append(r["vec"])
    return {k: np.asarray(v, dtype=np.float64) for k, v in out.items()}


def softmax(z: np.ndarray) -> np.ndarray:
    z = z - z.max(axis=1, keepdims=True)
    e = np.exp(z)
    return e / e.sum(axis=1, keepdims=True)


def _sigmoid(z: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-z))


def unroll(codes: np.ndarray, w: dict[str, np.ndarray], cell: str, forget_bias: float = 0.8, skip: int = 11) -> np.ndarray:
    """Final hidden state for a batch of padded code rows (``-1`` = no input).

    ``rnn``: ``h_t = tanh([x_t, h_{t-1}] W + b)``; ``skip_rnn`` adds
    ``h_{t-skip}`` (zero for the first ``skip`` steps) as a third input;
    ``lstm``: gates ``i, j, f, o`` from ``[x_t, h_{t-1}] W + b`` with the
    forget bias added to ``f``.
    """
    W, b = w["W"], w["b"].reshape(-1)
    n, steps = codes.shape
    x_rows = np.vstack([W[:ALPHABET], np.zeros((1, W.shape[1]))])  # last row: padding
    xin = np.where(codes < 0, ALPHABET, codes)
    if cell == "lstm":
        hidden = W.shape[1] // 4
        h = np.zeros((n, hidden))
        c = np.zeros((n, hidden))
        wh = W[ALPHABET : ALPHABET + hidden]
        for t in range(steps):
            g = x_rows[xin[:, t]] + h @ wh + b
            i, j, f, o = np.split(g, 4, axis=1)
            c = c * _sigmoid(f + forget_bias) + _sigmoid(i) * np.tanh(j)
            h = np.tanh(c) * _sigmoid(o)
        return h
    hidden = W.shape[1]
    wh = W[ALPHABET : ALPHABET + hidden]
    ws = W[ALPHABET + hidden : ALPHABET + 2 * hidden] if cell == "skip_rnn" else None
    history = deque(maxlen=skip)  # the states that later steps still read
    h = np.zeros((n, hidden))
    for t in range(steps):
        g = x_rows[xin[:, t]] + h @ wh + b
        if ws is not None and t >= skip:
            g = g + history[0] @ ws
        h = np.tanh(g)
        if ws is not None:
            history.append(h)
    return h


def score_lines(encoded: DataFrame, weights: DataFrame, cell: str = "rnn") -> DataFrame:
    """``(doc_id, class, probs, predicted)``: softmax of the last state's output.

    ``predicted`` is the first index of the largest probability.
    """
    ship_package(encoded.sparkSession)
    w = weights_from_table(weights)
    bw = encoded.sparkSession.sparkContext.broadcast(w)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ww = bw.value
        for pdf in batches:
            for at in range(0, len(pdf), LINES_AT_ONCE):
                part = pdf.iloc[at : at + LINES_AT_ONCE]
                codes = np.vstack([np.asarray(c, dtype=np.int64) for c in part["codes"]])
                h = unroll(codes, ww, cell)
                probs = softmax(h @ ww["W2"] + ww["b2"].reshape(-1))
                yield pd.DataFrame(
                    {
                        "doc_id": part["doc_id"],
                        "class": part["class"],
                        "probs": list(probs),
                        "predicted": probs.argmax(axis=1).astype(np.int32),
                    }
                )

    return encoded.select("doc_id", "class", "codes").mapInPandas(
        score, "doc_id STRING, class INT, probs ARRAY<DOUBLE>, predicted INT"
    )


def multiclass_metrics(scored: DataFrame) -> DataFrame:
    """Accuracy and mean cross-entropy ``-ln(probs[class])`` in one aggregate."""
    p_true = F.element_at(F.col("probs"), F.col("class") + 1)
    return scored.agg(
        F.avg((F.col("predicted") == F.col("class")).cast("double")).alias("accuracy"),
        F.avg(-F.log(p_true)).alias("cross_entropy"),
    )
