"""Two-component binomial mixture fitted by EM.

Trials are compressed to ``(successes, trials, count)`` first, so every EM
round is one aggregate over a table whose size depends on the distinct trial
shapes, not on the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.iterate import cut_lineage


def _log_lik(x: Column, n: Column, p: float) -> Column:
    # ln(p^x (1-p)^(n-x)); the binomial coefficient cancels in the posterior.
    return x * F.lit(math.log(p)) + (n - x) * F.lit(math.log1p(-p))


def responsibilities(obs: DataFrame, p0: float, p1: float, x: str = "successes", n: str = "trials") -> Column:
    """``gamma0`` for each row: posterior of component 0 under equal weights."""
    diff = _log_lik(F.col(x), F.col(n), p1) - _log_lik(F.col(x), F.col(n), p0)
    return F.lit(1.0) / (F.lit(1.0) + F.exp(diff))


def mixture_responsibilities(obs: DataFrame, p0: float = 0.79, p1: float = 0.51) -> DataFrame:
    """``(id, gamma0, gamma1)``; a row with no trials gets 0.5 and 0.5."""
    g0 = responsibilities(obs, p0, p1)
    return obs.select("id", g0.alias("gamma0"), (F.lit(1.0) - g0).alias("gamma1"))


def fit_binomial_mixture(obs: DataFrame, p0: float = 0.79, p1: float = 0.51, rounds: int = 20) -> list[tuple[int, float, float]]:
    """Run ``rounds`` EM rounds; returns ``[(round, p0, p1), ...]``.

    Mixing weights stay fixed and equal. Each round is one Spark aggregate
    over the compressed trials; only the two new estimates come back.
    """
    shapes = cut_lineage(
        obs.groupBy("successes", "trials").agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    trace = []
    for r in range(1, rounds + 1):
        g0 = responsibilities(shapes, p0, p1)
        g1 = F.lit(1.0) - g0
        s = shapes.agg(
            F.sum(F.col("w") * g0 * F.col("successes")),
            F.sum(F.col("w") * g0 * F.col("trials")),
            F.sum(F.col("w") * g1 * F.col("successes")),
            F.sum(F.col("w") * g1 * F.col("trials")),
        ).first()
        p0, p1 = s[0] / s[1], s[2] / s[3]
        trace.append((r, float(p0), float(p1)))
    return trace
