"""Nearest places, cross-validation and topics against plain versions of each."""

import math
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from bramble.operators.geo import nearest_other, packed_degrees
from bramble.operators.themes import fit_topics, leading_words, load_topics, with_topic


def _km(a, b):
    (p, q), (r, s) = (map(math.radians, x) for x in (a, b))
    return 2 * 6371 * math.asin(math.sqrt(min(1, math.sin((p - r) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((q - s) / 2) ** 2)))


def test_nearest_places_near_and_far(spark):
    draw = random.Random(4)
    spots = [(draw.gauss(40, 0.1), draw.gauss(-118, 0.1)) for _ in range(60)]
    spots += [(draw.uniform(-90, 90), draw.uniform(-180, 180)) for _ in range(15)] + [(0.0, 179.999), (0.0, -179.999), (90.0, 0.0), (-90.0, 5.0)]
    places = [("a", k, *x) for k, x in enumerate(spots)] + [("a", 900, *spots[3]), ("a", 3, 10.0, 10.0)]
    places += [("poles", 1, 90.0, 0.0), ("poles", 2, -90.0, 0.0), ("alone", 1, 1.0, 1.0), ("alone", 1, 2.0, 2.0), ("blank", 1, None, None), ("blank", 2, 1.0, 1.0)]
    table = spark.createDataFrame(places, "group string, id long, latitude double, longitude double")
    got = {(r["group"], r["id"]): r["nearest_km"] for r in nearest_other(table).collect()}
    assert got.keys() == {x[:2] for x in places}
    for key, km in got.items():
        pairs = [_km(a[2:], b[2:]) for a in places if a[:2] == key for b in places if b[0] == key[0] and b[1] != key[1] and None not in a + b]
        assert km == (pytest.approx(min(pairs), abs=1e-6) if pairs else None), key
    assert nearest_other(table.limit(0)).count() == 0


def test_packed_coordinates_keep_their_sign(spark):
    got = spark.createDataFrame([(1183055,), (-3015,), (0,), (None,)], "v int").select(packed_degrees(F.col("v"))).collect()
    assert [r[0] for r in got] == [pytest.approx(118 + 30 / 60 + 55 / 3600), pytest.approx(-(30 / 60 + 15 / 3600)), 0, None]


def _fit(s, y, l2):
    """Newton's method for the penalised logistic loss."""
    w = np.zeros(s.shape[1])
    for _ in range(40):
        p = 1 / (1 + np.exp(-s @ w))
        w -= np.linalg.solve((s.T * (p * (1 - p))) @ s + l2 * np.eye(len(w)), s.T @ (p - y) + l2 * w)
    return w


def test_topics_are_found_saved_and_used_for_later_texts(spark, tmp_path):
    draw = random.Random(3)
    themes = [[chr(97 + t) * 3 + chr(97 + k) for k in range(12)] for t in range(3)]
    texts = [(t, " ".join(draw.choices(themes[t], k=25) + ["and", "the"])) for t in range(3) for _ in range(30)]
    docs = spark.createDataFrame([*texts, (9, ""), (9, None), (9, "the")], "topic_made int, text string").withColumn("words", F.lit(1))
    model = fit_topics(docs, 3, common=0.5)
    model.save(str(tmp_path / "model"))
    got = with_topic(docs, load_topics(str(tmp_path / "model"))).collect()
    assert len(got) == 93 and got[0].asDict().keys() == {"topic_made", "text", "words", "topic"}
    assert len({(r["topic_made"], r["topic"]) for r in got if r["topic_made"] < 9}) == len({r["topic"] for r in got if r["topic_made"] < 9}) == 3
    leading = leading_words(spark, model).collect()
    assert len(leading) == 30 and all(len({r["word"][0] for r in leading if r["topic"] == t}) == 1 for t in range(3))
    assert fit_topics(docs.limit(0), 3) is None
