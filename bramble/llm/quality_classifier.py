"""Quality classifier: a linear SVM on n-grams scaled by Naive Bayes ratios.

A text becomes the set of its word and word-pair indicators, hashed to a fixed
range. Marks stay as they are, numbers and upper-case words are reduced to
their kind, and one more indicator says how large a share of the text repeats
itself. Each indicator is scaled by the log-count ratio of its classes; dual
coordinate descent then fits the hinge loss. A logistic curve fitted on
documents the model had not seen turns margins into probabilities.

The model is fitted on a bounded sample of labelled documents and applied to
every text in full.

Defined cases: null and empty texts are scored like any other, from the bias
and the indicator for texts without repetition. With no labels, every score is 0.5;
with labels of one kind only, it is that label. An empty table gives an empty
result. Other columns pass through; one named like the output is replaced.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.session import ship_package

#: Labelled documents the model is fitted on, about.
MAX_EXAMPLES = 10_000
SLOTS = 1 << 18
#: The first slots are for the bias and the shares of repetition.
RESERVED = 16
_TOKEN = re.compile(r"\w+|[^\w\s]+")


def _token_hash(token: str) -> int:
    kind = "\x00A" if len(token) > 1 and token.isupper() else "\x009" if token.isdigit() else token.lower()
    return zlib.crc32(kind.encode("utf-8", "surrogatepass"))


class _Hashes(dict):
    """Hashes of the tokens met so far."""

    def __missing__(self, token: str) -> int:
        found = _token_hash(token)
        if len(token) <= 64:
            self[token] = found
        return found


_hashes = _Hashes()


def _distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order; several times faster than ``np.unique`` on short arrays."""
    ordered = np.sort(values)
    return ordered[np.append(True, ordered[1:] != ordered[:-1])] if len(ordered) else ordered


def indicators(text: str | None) -> np.ndarray:
    """The sorted slots of a text's indicators, the bias first."""
    tokens = _TOKEN.findall(text or "")
    if len(_hashes) > 500_000:
        _hashes.clear()
    h = np.fromiter(map(_hashes.__getitem__, tokens), np.uint64, len(tokens))
    pairs = h[:-1] * np.uint64(0x9E3779B1) + h[1:] * np.uint64(0x85EBCA77)
    triples = pairs[:-1] * np.uint64(31) + h[2:]
    repeated = 0 if len(triples) < 10 else int(10 * (1 - len(_distinct(triples)) / len(triples)))
    both = np.concatenate([h * np.uint64(0xC2B2AE3D27D4EB4F), pairs * np.uint64(0x165667B19E3779F9)]) >> np.uint64(30)
    slots = _distinct((both % np.uint64(SLOTS - RESERVED)).astype(np.int32)) + RESERVED
    return np.concatenate([np.array([0, 1 + repeated], np.int32), slots])


@dataclass
class Model:
    weights: np.ndarray
    slope: float
    offset: float

    def score(self, text: str | None) -> float:
        x = indicators(text)
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(x) + self.offset, -40, 40))))

    def margin(self, x: np.ndarray) -> float:
        return float(self.weights[x].sum(dtype=float) / np.sqrt(len(x)))


def _ratios(rows: list[np.ndarray], y: np.ndarray) -> np.ndarray:
    counts = np.ones((2, SLOTS))
    for x, label in zip(rows, y):
        counts[int(label > 0), x] += 1
    seen = (counts > 1).any(axis=0)
    share = np.log(counts / counts.sum(axis=1, keepdims=True))
    out = np.where(seen, share[1] - share[0], 0.0)
    out[0] = 1.0
    return out


def fit_hinge(rows: list[np.ndarray], y: np.ndarray, cost: float = 1.0, epochs: int = 12, seed: int = 3) -> np.ndarray:
    """Weights per slot; ``y`` is -1 or 1. The ratios are folded in."""
    ratio = _ratios(rows, y)
    scaled = [ratio[x] / np.sqrt(len(x)) for x in rows]
    square = np.array([max(v @ v, 1e-12) for v in scaled])
    w, alpha = np.zeros(SLOTS), np.zeros(len(rows))
    random = np.random.default_rng(seed)
    for _ in range(epochs):
        for i in random.permutation(len(rows)):
            x, v = rows[i], scaled[i]
            moved = min(max(alpha[i] - (y[i] * (w[x] @ v) - 1) / square[i], 0.0), cost)
            if moved != alpha[i]:
                w[x] += (moved - alpha[i]) * y[i] * v
                alpha[i] = moved
    return w * ratio


def _logistic(margins: np.ndarray, positive: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the probability of a 1, with softened targets."""
    n1, n0 = positive.sum(), (~positive).sum()
    target = np.where(positive, (n1 + 1) / (n1 + 2), 1 / (n0 + 2))
    x = np.stack([margins, np.ones(len(margins))], axis=1)
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 1e-3 * np.eye(2), x.T @ (target - p) - 1e-3 * b)
        b += np.clip(step, -5, 5)
    return float(b[0]), float(b[1])


def fit(examples: DataFrame) -> Model:
    """Fit on ``examples(text, label)``, a bounded sample that is gathered as slots."""
    ship_package(examples.sparkSession)

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            yield pd.DataFrame({"label": b["label"], "x": [indicators(t).tobytes() for t in b["text"]]})

    found = examples.select("text", "label").mapInPandas(encode, "label int, x binary").orderBy("x", "label").collect()
    rows, y = [np.frombuffer(r["x"], np.int32) for r in found], np.array([2 * r["label"] - 1 for r in found])
    if len(set(y.tolist())) < 2:
        return Model(np.zeros(SLOTS, np.float32), 0.0, 0.0 if not len(y) else 10.0 * y[0])
    unseen = np.arange(len(y)) % 4 == 0
    slope, offset = 1.0, 0.0
    if len(set(y[unseen].tolist())) == 2 and len(set(y[~unseen].tolist())) == 2:
        w = fit_hinge([x for x, u in zip(rows, unseen) if not u], y[~unseen])
        margins = np.array([w[x].sum() / np.sqrt(len(x)) for x, u in zip(rows, unseen) if u])
        slope, offset = _logistic(margins, y[unseen] > 0)
    return Model(fit_hinge(rows, y).astype(np.float32), slope, offset)


def with_scores(docs: DataFrame, model: Model, text: str = "text", out: str = "score") -> DataFrame:
    """Add the probability that a text is of good quality."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([shared.value.score(t) for t in texts], dtype=float)

    return docs.withColumn(out, score(F.col(text)))
