"""Hard negatives against scoring every pair, on vectors made up for the test."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.llm import hard_negatives as mining

draw = np.random.default_rng(3)
CENTRES = draw.normal(size=(4, 12))
ROWS = [(k, (CENTRES[k % 4] + draw.normal(size=12) * 0.6).tolist(), (k % 4 + (k % 7 == 0)) % 4) for k in range(260)]
# Copies, zeros, opposite and very long vectors, and rows that take no part.
ROWS += [(k, ROWS[5][1], k % 2) for k in range(260, 300)]
ROWS += [(300, [0.0] * 12, 1), (301, [-x for x in ROWS[0][1]], 0), (302, [1000 * x for x in ROWS[1][1]], 2)]
ODD = [
    (303, None, 1), (304, [1.0] * 11, 1), (305, [math.nan] + [1.0] * 11, 1), (306, [None] + [1.0] * 11, 1), (307, [math.inf] * 12, 1),
    (308, [1.0] * 12, None), (None, [1.0] * 12, 1), (0, ROWS[0][1], ROWS[0][2]), (310, [], 1),
]
SCHEMA = "vec_id long, embedding array<double>, label int"


def expected(rows, every, positives=5, negatives=3):
    rows = sorted(rows)
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(256 * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = vectors @ vectors[a]
        order = np.lexsort([ids, -score])
        order = order[order != a]
        others = order[labels[order] != labels[a]]
        for p in order[labels[order] == labels[a]][:positives]:
            inside = (50 * score[p] <= 100 * score[others]) & (100 * score[others] <= 95 * score[p])
            out |= {(int(ids[a]), int(ids[p]), r + 1, int(ids[n]), int(score[p]), int(score[n])) for r, n in enumerate(others[inside][:negatives])}
    return out


@pytest.mark.parametrize("numbers", [1 << 20, 700])
def test_against_every_pair(spark, monkeypatch, numbers):
    monkeypatch.setattr(mining, "BLOCK_NUMBERS", numbers)
    monkeypatch.setattr(mining, "POSTINGS", 50)
    table = spark.createDataFrame([(*r, "clash", 1) for r in ROWS + ODD], SCHEMA + ", row string, rank int")
    got = [tuple(r) for r in mining.hard_negatives(table, F.col("vec_id") % 10 == 0).collect()]
    assert len(got) == len(set(got)) and set(got) == expected(ROWS, 10)


def test_few_or_no_rows(spark):
    table = spark.createDataFrame(ROWS + ODD, SCHEMA)
    anchors = F.col("vec_id") % 10 == 0
    assert mining.hard_negatives(table.limit(0), anchors).count() == 0
    assert mining.hard_negatives(table, F.lit(False)).count() == 0
    few = ROWS[:6]
    got = mining.hard_negatives(spark.createDataFrame(few, SCHEMA), F.lit(True)).collect()
    assert {tuple(r) for r in got} == expected(few, 1)
