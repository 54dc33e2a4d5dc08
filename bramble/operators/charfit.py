"""Trains character-level line classifiers on all partitions of a table.

Two models read a line's character codes: a recurrent network that goes through
them in order, and a network with one hidden layer over the flattened one-hot
matrix. Both are fitted alike. In every round each block of lines starts from
the shared weights, takes small gradient steps of its own (Adam) and returns the
change of its weights; the changes are averaged by the number of lines.

A table without training lines leaves the weights as they were initialised.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.operators.charmodels import ALPHABET, softmax
from bramble.operators.training import TrainingBlocks
from bramble.session import ship_package

log = logging.getLogger(__name__)

Weights = dict[str, np.ndarray]
#: A model's part of a step: ``(weights, codes, classes) -> (loss, gradient)``.
Gradient = Callable[[Weights, list[np.ndarray], np.ndarray], tuple[float, Weights]]

#: Lines that one block trains on between two averages, and least number of blocks.
BLOCK_LINES, LEAST_BLOCKS = 2_000, 4
#: Lines scored together.
SCORED_TOGETHER = 500


def _padded(codes: list[np.ndarray]) -> np.ndarray:
    """Codes as columns that end together; ``ALPHABET`` stands for no character."""
    out = np.full((max(1, max(map(len, codes))), len(codes)), ALPHABET)
    for k, line in enumerate(codes):
        if len(line):
            out[-len(line) :, k] = line
    return out


def _sums_by_code(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """One row for each code: the sum of its ``values``."""
    order = np.argsort(codes, kind="stable")
    present, starts = np.unique(codes[order], return_index=True)
    out = np.zeros((ALPHABET + 1, values.shape[1]), values.dtype)
    out[present] = np.add.reduceat(values[order], starts)
    return out[:ALPHABET]


# ---------------------------------------------------------------------------
# Recurrent network: h_t = tanh([x_t, h_(t-1)] W + b), classes from the last h.


def initial_recurrent(n_classes: int, hidden: int, seed: int) -> Weights:
    """Small random weights with a state that fades slowly from step to step."""
    random = np.random.default_rng(seed)
    carried = 0.8 * np.eye(hidden) + random.normal(0, 0.01, (hidden, hidden))
    return {
        "W": np.vstack([random.normal(0, 0.1, (ALPHABET, hidden)), carried]),
        "b": np.zeros((1, hidden)),
        "W2": random.normal(0, 0.1, (hidden, n_classes)),
        "b2": np.zeros((1, n_classes)),
    }


def _present(codes: np.ndarray) -> np.ndarray:
    """Which lines have begun, for the first steps: up to the one from which all have."""
    begun = codes < ALPHABET
    return begun[: np.count_nonzero(~begun.all(axis=1)), :, None]


def _states(w: Weights, codes: np.ndarray) -> np.ndarray:
    """The state before and after every step; it stays 0 until a line begins."""
    steps, n = codes.shape
    carried, present = w["W"][ALPHABET:], _present(codes)
    inputs = np.vstack([w["W"][:ALPHABET], np.zeros((1, carried.shape[1]))]) + w["b"]
    states = np.concatenate([np.zeros((1, n, carried.shape[1])), inputs[codes]])
    for t in range(steps):
        state = states[t + 1]
        state += states[t] @ carried
        np.tanh(state, out=state)
        if t < len(present):
            state *= present[t]
    return states


def recurrent_scores(w: Weights, codes: list[np.ndarray]) -> np.ndarray:
    return softmax(_states(w, _padded(codes))[-1] @ w["W2"] + w["b2"])


def recurrent_gradient(w: Weights, codes: list[np.ndarray], classes: np.ndarray) -> tuple[float, Weights]:
    """Mean cross-entropy and its gradient, followed back through every step."""
    padded = _padded(codes)
    states, carried = _states(w, padded), w["W"][ALPHABET:]
    steps, n = padded.shape
    error = softmax(states[-1] @ w["W2"] + w["b2"])
    loss = -np.log(np.maximum(error[np.arange(n), classes], 1e-300)).mean()
    error[np.arange(n), classes] -= 1
    error /= n
    back, change, present = error @ w["W2"].T, 1 - states[1:] ** 2, _present(padded)
    change[: len(present)] *= present
    for t in range(steps - 1, -1, -1):
        change[t] *= back
        back = change[t] @ carried.T
    flat = change.reshape(steps * n, -1)
    inputs = _sums_by_code(padded.ravel(), flat)
    return loss, {
        "W": np.vstack([inputs, states[:-1].reshape(steps * n, -1).T @ flat]),
        "b": flat.sum(axis=0, keepdims=True),
        "W2": states[-1].T @ error,
        "b2": error.sum(axis=0, keepdims=True),
    }


# ---------------------------------------------------------------------------
# One hidden layer over the flattened one-hot matrix of a line.


def initial_feedforward(n_classes: int, hidden: int, seed: int) -> Weights:
    random = np.random.default_rng(seed)
    return {
        "W": random.normal(0, 0.05, (ALPHABET, hidden)),
        "b": np.zeros((1, hidden)),
        "W2": random.normal(0, 0.1, (hidden, n_classes)),
        "b2": np.zeros((1, n_classes)),
    }


def _counts(codes: list[np.ndarray]) -> np.ndarray:
    line = np.repeat(np.arange(len(codes)), [len(c) for c in codes])
    cells = line * ALPHABET + np.concatenate([np.empty(0, np.int64), *codes]).astype(np.int64)
    return np.bincount(cells, minlength=len(codes) * ALPHABET).reshape(len(codes), ALPHABET).astype(float)


def feedforward_scores(w: Weights, codes: list[np.ndarray]) -> np.ndarray:
    """Class probabilities of a network over ``ALPHABET * L`` inputs.

    A code's first-layer weights are the same at every position. Free weights
    for each position would be some 20 million, most of which no training line
    ever touches; shared ones carry over to positions not seen. The sum over the
    set inputs is then the sum over the line's codes.
    """
    return softmax(np.tanh(_counts(codes) @ w["W"] + w["b"]) @ w["W2"] + w["b2"])


def feedforward_gradient(w: Weights, codes: list[np.ndarray], classes: np.ndarray) -> tuple[float, Weights]:
    counts, n = _counts(codes), len(codes)
    hidden = np.tanh(counts @ w["W"] + w["b"])
    error = softmax(hidden @ w["W2"] + w["b2"])
    loss = -np.log(np.maximum(error[np.arange(n), classes], 1e-300)).mean()
    error[np.arange(n), classes] -= 1
    error /= n
    back = error @ w["W2"].T * (1 - hidden**2)
    return loss, {
        "W": counts.T @ back, "b": back.sum(axis=0, keepdims=True), "W2": hidden.T @ error, "b2": error.sum(axis=0, keepdims=True),
    }


# ---------------------------------------------------------------------------
# Fitting and scoring.


def _minibatches(codes: list[np.ndarray], size: int, random: np.random.Generator) -> Iterator[np.ndarray]:
    """Lines of similar length together, in random order."""
    length = np.array([len(c) for c in codes]) // 20
    order = np.lexsort([random.random(len(codes)), length])
    starts = random.permutation(np.arange(0, len(order), size))
    yield from (order[s : s + size] for s in starts)


def _adam(
    w: Weights, codes: list[np.ndarray], classes: np.ndarray, gradient: Gradient, rate: float, batch: int, random: np.random.Generator
) -> tuple[Weights, float]:
    """One pass over the lines in small steps; the new weights and the summed loss."""
    w = {k: v.copy() for k, v in w.items()}
    mean, square = ({k: np.zeros_like(v) for k, v in w.items()} for _ in range(2))
    total = 0.0
    for step, lines in enumerate(_minibatches(codes, batch, random), 1):
        loss, change = gradient(w, [codes[k] for k in lines], classes[lines])
        total += loss * len(lines)
        norm = np.sqrt(sum(float((g**2).sum()) for g in change.values()))
        for k, g in change.items():
            g = g / max(1.0, norm)
            mean[k] = 0.9 * mean[k] + 0.1 * g
            square[k] = 0.99 * square[k] + 0.01 * g * g
            w[k] -= rate * (mean[k] / (1 - 0.9**step)) / (np.sqrt(square[k] / (1 - 0.99**step)) + 1e-6)
    return w, total


def fit_lines(
    lines: DataFrame, initial: Weights, gradient: Gradient, rounds: int = 12, rate: float = 0.003, batch: int = 16, seed: int = 7
) -> tuple[Weights, list[float]]:
    """Fit ``initial`` to ``lines(line_id, class, codes)``; the weights and each round's mean loss.

    The step size falls to a tenth over the rounds. The result does not depend
    on how the table is stored or on the number of executors.
    """
    n = lines.count()
    if not n:
        return initial, []

    def pack(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
        codes = [np.asarray(c, np.int64) for c in table["codes"].to_pylist()]
        return codes, table["class"].to_numpy()

    def work(block: tuple[list[np.ndarray], np.ndarray], sent: tuple[Weights, int]) -> list[np.ndarray]:
        (codes, classes), (w, k) = block, sent
        random = np.random.default_rng([seed, k, len(codes)])
        new, loss = _adam(w, codes, classes, gradient, rate * 0.1 ** (k / rounds), batch, random)
        return [*[(new[x] - w[x]) * len(codes) for x in w], np.array([loss])]

    weights, losses = initial, []
    groups = max(LEAST_BLOCKS, -(-n // BLOCK_LINES))
    with TrainingBlocks.of_groups(lines.select("line_id", "class", "codes"), "line_id", groups, pack) as blocks:
        for k in range(rounds):
            *changes, loss = blocks.total(work, (weights, k))
            weights = {x: w + change / n for (x, w), change in zip(weights.items(), changes)}
            losses.append(float(loss[0]) / n)
            log.info("round %d: mean loss %.4f", k + 1, losses[-1])
    return weights, losses


def predict_lines(lines: DataFrame, weights: Weights, scores: Callable[[Weights, list[np.ndarray]], np.ndarray]) -> DataFrame:
    """``(line_id, class, predicted)``: the most probable class, the first among equals."""
    ship_package(lines.sparkSession)
    sent = lines.sparkSession.sparkContext.broadcast(weights)

    def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for at in range(0, len(batch), SCORED_TOGETHER):
                part = batch.iloc[at : at + SCORED_TOGETHER]
                found = scores(sent.value, [np.asarray(c, np.int64) for c in part["codes"]]).argmax(axis=1)
                yield part[["line_id", "class"]].assign(predicted=found.astype(np.int32))

    key = lines.schema["line_id"].dataType.simpleString()
    return lines.select("line_id", "class", "codes").mapInPandas(predict, f"line_id {key}, class int, predicted int")


def weights_table(lines: DataFrame, weights: Weights) -> DataFrame:
    """The weights as ``(name, row, vec)``, the form that the scoring jobs read."""
    rows = [(name, k, [float(x) for x in row]) for name, matrix in weights.items() for k, row in enumerate(matrix)]
    schema = T.StructType([
        T.StructField("name", T.StringType()), T.StructField("row", T.IntegerType()), T.StructField("vec", T.ArrayType(T.DoubleType())),
    ])
    return lines.sparkSession.createDataFrame(rows, schema)


def with_codes(lines: DataFrame, line: str = "line") -> DataFrame:
    """Add ``codes``: the code points below ``ALPHABET`` of every character, in order."""
    ship_package(lines.sparkSession)

    @F.pandas_udf("array<int>")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [c for c in map(ord, t) if c < ALPHABET])

    return lines.withColumn("codes", encode(F.col(line)))
