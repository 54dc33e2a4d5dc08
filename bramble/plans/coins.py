"""Coin-trial mixture jobs (``flips``): E step and EM fit of two coin biases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.operators import mixture
from bramble.sources.tables import read_table


def mixture_responsibilities(spark: SparkSession, tables_dir: str, p0: float = 0.79, p1: float = 0.51) -> DataFrame:
    return mixture.mixture_responsibilities(read_table(spark, tables_dir, "flips"), p0, p1)


def fit_binomial_mixture(
    spark: SparkSession, tables_dir: str, p0: float = 0.79, p1: float = 0.51, rounds: int = 20
) -> DataFrame:
    """Estimates of both biases after each of ``rounds`` EM rounds."""
    trace = mixture.fit_binomial_mixture(read_table(spark, tables_dir, "flips"), p0, p1, rounds)
    return spark.createDataFrame(trace, "round INT, p0 DOUBLE, p1 DOUBLE")


MIXTURE_RESPONSIBILITIES_SQL = """
SELECT id,
  CASE WHEN trials = 0 THEN 0.5 ELSE
    pow(0.79, successes) * pow(0.21, trials - successes)
    / (pow(0.79, successes) * pow(0.21, trials - successes) + pow(0.51, successes) * pow(0.49, trials - successes))
  END AS gamma0,
  1 - CASE WHEN trials = 0 THEN 0.5 ELSE
    pow(0.79, successes) * pow(0.21, trials - successes)
    / (pow(0.79, successes) * pow(0.21, trials - successes) + pow(0.51, successes) * pow(0.49, trials - successes))
  END AS gamma1
FROM flips
"""

FIT_BINOMIAL_MIXTURE_SQL = """
WITH RECURSIVE em(round, p0, p1) AS (
  SELECT 0, 0.79::DOUBLE, 0.51::DOUBLE
  UNION ALL
  SELECT round + 1,
    sum(g0 * successes) / sum(g0 * trials),
    sum((1 - g0) * successes) / sum((1 - g0) * trials)
  FROM (
    SELECT em.round, f.successes, f.trials,
      pow(em.p0, f.successes) * pow(1 - em.p0, f.trials - f.successes)
      / (pow(em.p0, f.successes) * pow(1 - em.p0, f.trials - f.successes)
         + pow(em.p1, f.successes) * pow(1 - em.p1, f.trials - f.successes)) AS g0
    FROM em, flips f WHERE em.round < 20
  ) GROUP BY round
)
SELECT CAST(round AS INTEGER) AS round, p0, p1 FROM em WHERE round >= 1
"""
