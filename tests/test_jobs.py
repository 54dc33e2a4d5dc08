"""Jobs whose result SQL cannot state: tolerances, brute force, laws, round trips."""

import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.plans import chars, genes, news, prescribing, sightings
from tests.oracle import duck


def test_approx_distinct_sighters_within_tolerance(spark, sf001):
    got = {(r["year"], r["name"]): r["approx_people"] for r in sightings.approx_distinct_sighters(spark, sf001).collect()}
    exact = duck(
        """SELECT year(sighted), name, count(DISTINCT person) FROM sightings
           WHERE name IS NOT NULL AND person IS NOT NULL AND sighted IS NOT NULL GROUP BY 1, 2""",
        sf001,
    )
    assert len(got) == len(exact)
    for y, n, e in exact:
        a = got[(y, n)]
        assert abs(a - e) <= (1 if e < 20 else 0.05 * e)


def test_approx_cost_quantiles_rank_error(spark, sf001):
    rows = prescribing.prescriptions(spark, sf001).select("period", F.col("nic").cast("double").alias("nic")).collect()
    by_period: dict[str, list[float]] = {}
    for r in rows:
        by_period.setdefault(r["period"], []).append(r["nic"])
    got = {r["period"]: (r["p50"], r["p90"]) for r in prescribing.approx_cost_quantiles_by_period(spark, sf001).collect()}
    assert set(got) == set(by_period)
    for period, values in by_period.items():
        values.sort()
        n = len(values)
        slack = max(1, 0.01 * n)
        for q, v in zip((0.5, 0.9), got[period]):
            positions = [i for i, x in enumerate(values) if x == v]
            assert positions, "the estimate is a value of the period"
            assert min(abs(p - q * (n - 1)) for p in positions) <= slack + 1


def test_top_ranked_genes_follow_ranks(spark, sf001):
    ranks = {r["id"]: r["rank"] for r in genes.gene_pagerank(spark, sf001).collect()}
    assert sum(ranks.values()) == pytest.approx(1.0)
    top = genes.top_ranked_genes(spark, sf001).orderBy("position").collect()
    want = sorted(ranks, key=lambda i: (-float(f"{ranks[i]:.11e}"), i))[:10]
    assert [r["id"] for r in top] == want


def test_sampled_lines_obey_the_sampling_laws(spark, sf0001):
    docs = {(r["label"], r["doc_id"], r["text"]) for r in news.parse_news_docs(spark, sf0001).collect()}
    a = chars.sample_char_lines(spark, sf0001, n_per_class=50, seed=3).collect()
    b = chars.sample_char_lines(spark, sf0001, n_per_class=50, seed=3).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b))
    counts: dict[str, int] = {}
    for r in a:
        assert (r["label"], r["doc_id"], r["text"]) in docs
        assert r["text"].strip() != ""
        counts[r["label"]] = counts.get(r["label"], 0) + 1
    assert all(n <= 50 for n in counts.values())


def test_minibatches_obey_the_laws(spark, sf0001):
    mb = chars.char_minibatches(spark, sf0001, batch_size=20, n_batches=5, seed=9).collect()
    assert len(mb) == 100 and len({(r["batch_id"], r["slot"]) for r in mb}) == 100
    enc = {(r["doc_id"], r["class"], tuple(r["codes"])) for r in chars.encode_char_lines(spark, sf0001).collect()}
    assert all((r["doc_id"], r["class"], tuple(r["codes"])) in enc for r in mb)


def test_flatten_round_trips_to_codes(spark, sf0001):
    enc = {r["doc_id"]: r["codes"] for r in chars.encode_char_lines(spark, sf0001).collect()}
    length = len(next(iter(enc.values())))
    for r in chars.flatten_one_hot(spark, sf0001).collect():
        assert r["size"] == 256 * length
        back = [-1] * length
        for i in r["indices"]:
            back[i % length] = i // length
        assert back == enc[r["doc_id"]]


def test_approx_knn_classifies_every_held_out_document(spark, sf0001):
    got = news.approx_news_knn_classify(spark, sf0001).collect()
    held = {r["doc_id"] for r in news.parse_news_docs(spark, sf0001).collect() if re.search(r"/[0-9]*0$", r["doc_id"])}
    assert {r["doc_id"] for r in got} == held
    labels = {d.split("/")[0] for d in held} | {r["predicted"] for r in got}
    assert all(r["predicted"] in labels for r in got)


def test_clean_and_quarantined_sightings_cover_every_id_once(spark, odd, tmp_path):
    clean = sightings.load_sightings(spark, odd, str(tmp_path / "load"))
    held = spark.read.parquet(str(tmp_path / "load" / "quarantine"))
    ids = [r[0] for r in clean.select("sight_id").collect()] + [r[0] for r in held.select("sight_id").collect()]
    distinct = duck("SELECT count(DISTINCT sight_id) FROM sightings", odd)[0][0]
    assert len(ids) == len(set(ids)) == distinct
    assert held.where("reason IS NULL").count() == 0
    assert clean.dropna().count() == clean.count()


def test_rx_quarantine_holds_every_rejected_line(spark, odd):
    bad = prescribing.rx_quarantine(spark, odd)
    good = prescribing.rx_load(spark, odd).count()
    headers = duck(
        """SELECT count(*) FROM rx_lines WHERE regexp_replace(line, '[^\\x00-\\x7F]', '', 'g')
           = 'SHA,PCT,PRACTICE,BNF CODE,BNF NAME,ITEMS,NIC,ACT COST,QUANTITY,PERIOD'""",
        odd,
    )[0][0]
    total = duck("SELECT count(*) FROM rx_lines", odd)[0][0]
    assert bad.count() + good + headers == total
    assert bad.where("problem IS NULL OR problem = 'header'").count() == 0
