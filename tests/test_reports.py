"""Reports on rows made up for the cases that ordinary tables lack."""

import datetime
import itertools
import random
from collections import defaultdict

import numpy as np
import pytest

from bramble.operators.graph import clustering, shortest_paths
from bramble.operators.relational import missing_pairs, name_repairs
from bramble.plans import genes
from bramble.sources.exchange import read_exchange, write_exchange
from bramble.sources.lines import parse_site_docs


def test_exchange_text_comes_back_exactly(spark, tmp_path):
    texts = [None, "", " ", "\\", "\\N", "\\p|\\\\s", "a|b||", "line\nbreak\r\n\r", " two  spaces ", "\'quoted\" é 日本 \t", "\\n\\", "|"]
    when = datetime.datetime(2024, 3, 31, 2, 30, 0, 123456)
    rows = [(k, t, when if k % 2 else None, datetime.date(1999, 12, 31), k / 7) for k, t in enumerate(texts)]
    table = spark.createDataFrame(rows, "id long, text string, at timestamp_ntz, day date, share double")
    write_exchange(table, str(tmp_path / "text"))
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Europe/Berlin")
        got = read_exchange(spark, str(tmp_path / "text"), table.schema).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert [tuple(r) for r in got] == rows
    assert len([x for f in (tmp_path / "text").glob("part-*") for x in f.read_bytes().splitlines()]) == len(rows)


def test_names_are_repaired_only_when_one_name_explains_them(spark):
    catalogue = ["Golden bell", "Moss", "Mosses", "Red Fern", "red fern", "Glass", None]
    asked = {
        "golden  BELL": "Golden bell", "\u00a0Golden bell\u2003": "Golden bell", "Golden bells": "Golden bell", "golden bellss": None,
        "mosss": "Moss", "MOSSES": "Mosses", "RED FERN": None, "red ferns": None, "Glass": None, "glas": None, "": None, "s": None, None: None,
    }
    names = spark.createDataFrame([(x,) for x in [*asked, *asked]], "name string")
    got = name_repairs(names, spark.createDataFrame([(x,) for x in catalogue], "name string")).collect()
    assert sorted(map(tuple, got)) == sorted((k, v) for k, v in asked.items() if v)


def test_missing_pairs_ignore_nulls(spark):
    groups = spark.createDataFrame([("a",), ("b",), ("a",), (None,)], "group string")
    members = spark.createDataFrame([("x",), ("y",), ("x",), (None,)], "member string")
    present = spark.createDataFrame([("a", "x"), ("a", None), (None, "y"), ("c", "y")], "group string, member string")
    assert sorted(map(tuple, missing_pairs(groups, members, present).collect())) == [("a", "y"), ("b", "x"), ("b", "y")]


def test_triangles_and_paths_of_a_hub_and_a_chain(spark):
    draw = random.Random(1)
    edges = [(0, k) for k in range(1, 40)] + [(draw.randrange(1, 40), draw.randrange(1, 40)) for _ in range(80)]
    edges += [(k, k + 1) for k in range(39, 46)] + [(60, 61), (5, 5), (7, 999)]
    nodes = spark.createDataFrame([(k,) for k in range(65)], "id long")
    near = defaultdict(set)
    for a, b in edges:
        if a != b and max(a, b) < 65:
            near[a].add(b)
            near[b].add(a)
    table = spark.createDataFrame(edges, "src long, dst long")
    for r in clustering(nodes, table).collect():
        closed = sum(b in near[a] for a, b in itertools.combinations(near[r["id"]], 2))
        possible = len(near[r["id"]]) * (len(near[r["id"]]) - 1) / 2
        assert (r["degree"], r["triangles"]) == (len(near[r["id"]]), closed)
        assert r["clustering"] == (pytest.approx(closed / possible) if possible else None)
    steps, frontier = {0: 0}, [0]
    for k in frontier:
        for other in near[k] - steps.keys():
            steps[other] = steps[k] + 1
            frontier.append(other)
    got = {r["id"]: (r["steps"], r["previous"]) for r in shortest_paths(nodes, table).collect()}
    assert got == {k: (steps.get(k), min((x for x in near[k] if k in steps and steps[x] == steps[k] - 1), default=None)) for k in range(65)}
    assert shortest_paths(nodes.limit(0), table).count() == 0


def test_pagerank_reports_its_last_round(spark, sf0001):
    (row,) = genes.pagerank_rounds(spark, sf0001).collect()
    assert 1 <= row["rounds"] <= 100 and (row["total_change"] < 0.01 or row["rounds"] == 100)


def test_site_lines_end_the_url_at_the_first_mark(spark):
    lines = ['<doc id="1" url="a">x">y', '<doc id="2" url="b"c">', '<doc id="3">no url', '<doc id="4" url="never closed', "", None]
    got = parse_site_docs(spark.createDataFrame([(x,) for x in lines], "line string")).collect()
    assert sorted(map(tuple, got)) == [("a", 'x">y'), ('b"c', "")]
