"""Distance-based outliers over numeric points (``points``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from bramble.operators import neighbors as nb
from bramble.sources.tables import read_table


def knn_outliers(spark: SparkSession, tables_dir: str, k: int = 10, m: int = 5) -> DataFrame:
    """The ``m`` points furthest from their ``k``-th nearest neighbour."""
    return nb.knn_outliers(read_table(spark, tables_dir, "points"), k, m)


def knn_outliers_pruned(spark: SparkSession, tables_dir: str, k: int = 10, m: int = 5) -> DataFrame:
    """Same outliers, with points that cannot reach the top ``m`` pruned early."""
    return nb.knn_outliers_pruned(read_table(spark, tables_dir, "points"), k, m)


KNN_OUTLIERS_SQL = """
WITH p AS (SELECT id, vec FROM points),
d AS (
  SELECT a.id, sqrt(list_sum(list_transform(list_zip(a.vec, b.vec), lambda x: (x[1] - x[2]) * (x[1] - x[2])))) AS dist
  FROM p a JOIN p b ON a.id <> b.id
),
r AS (SELECT id, dist, row_number() OVER (PARTITION BY id ORDER BY dist) AS rk, count(*) OVER (PARTITION BY id) AS cnt FROM d),
kth AS (SELECT id, dist AS kth_distance FROM r WHERE rk = least(10, cnt))
SELECT CAST(row_number() OVER (ORDER BY CAST(printf('%.8e', kth_distance) AS DOUBLE) DESC, id) AS INTEGER) AS rank,
       id, kth_distance
FROM kth QUALIFY rank <= 5
"""

KNN_OUTLIERS_PRUNED_SQL = KNN_OUTLIERS_SQL
