"""Edge cases of the operators on small tables built in the tests."""

import math
import tracemalloc

import numpy as np
import pytest
from pyspark.sql import functions as F

from bramble.functions.sequence import hamming
from bramble.functions.text import tokenize
from bramble.operators import graph, neighbors, relational, tensor
from bramble.operators.charmodels import char_codes, encode_lines, one_hot_indices, unroll
from bramble.operators.nearest import DenseVectors, SparseVectors, nearest
from bramble.operators.sequence import all_pair_distances, classify_reads
from bramble.operators.versions import latest_per_key
from bramble.sources.lines import parse_bare_docs, parse_closed_docs, parse_fasta
from bramble.sources.prescriptions import good_rx_rows, check_rx_lines


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_tokenize_keeps_ascii_letter_runs(spark):
    df = spark.createDataFrame([("Ab1c é",), ("",)], "text STRING")
    assert [r[0] for r in df.select(tokenize("text")).collect()] == [["ab", "c"], []]


def test_divide_empty_divisor_returns_all_candidates(spark):
    cands = spark.createDataFrame([("a",), ("b",)], "who STRING")
    facts = spark.createDataFrame([("a", "x"), ("a", "x")], "who STRING, what STRING")
    none = spark.createDataFrame([], "what STRING")
    assert rows(relational.divide(cands, facts, none, "who", "what"), "who") == [("a",), ("b",)]


def test_divide_counts_repeated_facts_once(spark):
    cands = spark.createDataFrame([("a",), ("b",)], "who STRING")
    facts = spark.createDataFrame([("a", "x"), ("a", "x"), ("a", "y"), ("b", "x"), ("b", "x")], "who STRING, what STRING")
    req = spark.createDataFrame([("x",), ("y",)], "what STRING")
    assert rows(relational.divide(cands, facts, req, "who", "what"), "who") == [("a",)]


def test_densest_range_ties_and_shared_coordinates(spark):
    # coordinates 1,1,2,5,6 with weights; cap of 2 places
    places = spark.createDataFrame(
        [(1, 3), (1, 0), (2, 4), (5, 4), (6, 3), (9, 0)], "coord INT, w INT"
    )
    got = rows(relational.densest_range(places, "coord", "w", 2), "lo", "hi", "w")
    # [1,1] holds 2 places (3); [5,6] holds 2 places (7); [2,5] holds 2 places (8)
    assert got == [(2, 5, 8)]
    tied = spark.createDataFrame([(1, 5), (2, 5), (3, 0), (4, 5), (5, 5)], "coord INT, w INT")
    assert rows(relational.densest_range(tied, "coord", "w", 2), "lo", "hi") == [(1, 2), (4, 5)]


def test_latest_per_key_keeps_greatest_version(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 3, "c"), (1, 2, "b"), (2, 1, "z"), (2, 1, "z")], "k INT, v INT, x STRING")
    assert rows(latest_per_key(df, "k", "v"), "k", "v", "x") == [(1, 3, "c"), (2, 1, "z")]


def test_components_edge_cases(spark):
    nodes = spark.createDataFrame([(i,) for i in range(12)], "id BIGINT")
    # chain 0-1-2-3-4 (5 nodes), self-loop on 5, 6-7 pair, edge to unknown 99,
    # star 8..11 (4 nodes); 5 alone.
    edges = spark.createDataFrame(
        [(4, 3), (3, 2), (1, 2), (0, 1), (5, 5), (6, 7), (7, 6), (6, 99), (8, 9), (10, 8), (11, 8)],
        "src BIGINT, dst BIGINT",
    )
    cc = graph.connected_components(nodes, edges)
    got = dict(rows(cc, "id", "component"))
    assert [got[i] for i in range(12)] == [0, 0, 0, 0, 0, 5, 6, 6, 8, 8, 8, 8]
    band = graph.components_by_size(cc, 4, 5)
    assert sorted(r["id"] for r in band.collect()) == [0, 1, 2, 3, 4, 8, 9, 10, 11]


def test_long_chain_components_converge(spark):
    n = 300
    nodes = spark.range(n).withColumnRenamed("id", "id")
    edges = spark.range(n - 1).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    cc = graph.connected_components(nodes, edges)
    assert cc.agg(F.max("component"), F.count("*")).first() == (0, n)


def test_pagerank_two_nodes(spark):
    nodes = spark.createDataFrame([(1,), (2,)], "id BIGINT")
    edges = spark.createDataFrame([(1, 2)], "src BIGINT, dst BIGINT")
    got = dict(rows(graph.pagerank(nodes, edges), "id", "rank"))
    assert got[1] == pytest.approx(0.5) and got[2] == pytest.approx(0.5)


def test_pagerank_matches_numpy_power_iteration(spark):
    rng = np.random.default_rng(3)
    n = 40
    pairs = [(int(a), int(b)) for a, b in rng.integers(0, n, (90, 2))]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "id BIGINT")
    edges = spark.createDataFrame(pairs, "src BIGINT, dst BIGINT")
    out = np.zeros(n)
    for a, _ in pairs:
        out[a] += 1
    r = np.full(n, 1 / n)
    sink = out == 0
    for _ in range(100):
        c = np.zeros(n)
        for a, b in pairs:
            c[b] += r[a] / out[a]
        s = r[sink].sum()
        nxt = 0.15 / n + 0.85 * (c + (s - np.where(sink, r, 0)) / (n - 1))
        done = np.abs(nxt - r).sum() < 0.01
        r = nxt
        if done:
            break
    got = dict(rows(graph.pagerank(nodes, edges), "id", "rank"))
    assert max(abs(got[i] - r[i]) for i in range(n)) < 1e-12
    assert sum(got.values()) == pytest.approx(1.0)


def test_hamming_rules(spark):
    df = spark.createDataFrame([("ACGT", "CGTA"), ("ACGT", "ACNT"), ("ACG", "ACGT"), ("acgt", "ACGT")], "a STRING, b STRING")
    assert [r[0] for r in df.select(hamming(F.col("a"), F.col("b"))).collect()] == [4, None, None, None]


def test_classify_reads_ties_and_incomparable(spark):
    refs = spark.createDataFrame(
        [("c1", "Clean", "AAAA"), ("b1", "Bacteria", "AAAT"), ("b2", "Bacteria", "AATT"), ("c2", "Clean", "AAAT")],
        "seq_id STRING, ref_class STRING, seq STRING",
    )
    samples = spark.createDataFrame(
        [("s1", "AAAA"), ("s2", "AAAT"), ("s3", "NNNN"), ("s4", "TTTT")], "seq_id STRING, seq STRING"
    )
    got = dict(rows(classify_reads(samples, refs), "sample_id", "verdict"))
    # s1: Clean at 0. s2: both classes have one ref at 0 -> Not Sure.
    # s3: nothing comparable, 2 and 2 -> Not Sure. s4: Bacteria 2 (AATT) < Clean 3.
    assert got == {"s1": "Clean", "s2": "Not Sure", "s3": "Not Sure", "s4": "Bacteria"}


def _brute_kth(vecs, ids, k):
    out = {}
    for i, a in enumerate(vecs):
        d = sorted(float(np.sqrt(((a - b) ** 2).sum())) for j, b in enumerate(vecs) if ids[j] != ids[i])
        out[ids[i]] = d[min(k, len(d)) - 1] if d else None
    return out


def test_knn_outliers_duplicates_and_few_points(spark):
    vecs = [np.array([0.0, 0.0]), np.array([0.0, 0.0]), np.array([3.0, 4.0]), np.array([1.0, 0.0])]
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vecs)], "id BIGINT, vec ARRAY<DOUBLE>")
    got = {r["id"]: r["kth_distance"] for r in neighbors.kth_neighbour_distance(df, df, 10, block_rows=2).collect()}
    want = _brute_kth(vecs, list(range(4)), 10)
    assert got == pytest.approx(want)
    d1 = {r["id"]: r["kth_distance"] for r in neighbors.kth_neighbour_distance(df, df, 1).collect()}
    assert d1[0] == 0.0 and d1[1] == 0.0


def test_pruned_outliers_equal_plain_outliers(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(0, 1, (300, 5)), rng.normal(6, 1, (6, 5))])
    df = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(pts)], "id BIGINT, vec ARRAY<DOUBLE>")
    plain = [tuple(r) for r in neighbors.knn_outliers(df, 4, 5, block_rows=64).collect()]
    pruned = [tuple(r) for r in neighbors.knn_outliers_pruned(df, 4, 5, sample_rows=40, block_rows=64).collect()]
    assert sorted(plain) == sorted(pruned)
    want = _brute_kth(list(pts), list(range(len(pts))), 4)
    top = sorted(want.items(), key=lambda kv: (-kv[1], kv[0]))[:5]
    got = sorted((r[1], r[2]) for r in plain)
    assert [g[0] for g in got] == [t[0] for t in sorted(top)]
    assert [g[1] for g in got] == pytest.approx([t[1] for t in sorted(top)])


def test_sparse_knn_finds_neighbours_sharing_no_term(spark):
    q = spark.createDataFrame([("q", [0], [1.0])], "qid STRING, idxs ARRAY<INT>, vals ARRAY<DOUBLE>")
    c = spark.createDataFrame(
        [("far", [0], [5.0]), ("empty", [], []), ("other", [1], [0.5])], "cid STRING, idxs ARRAY<INT>, vals ARRAY<DOUBLE>"
    )
    got = rows(neighbors.knn(q, c, 2, layout="sparse"), "rank", "cid")
    # distance to empty is 1, to other is sqrt(1.25), to far is 4
    assert got == [(1, "empty"), (2, "other")]


def test_vote_tie_goes_to_best_ranked_label(spark):
    nn = spark.createDataFrame(
        [("q", 1, "B"), ("q", 2, "A"), ("q", 3, "A"), ("q", 4, "B")], "qid STRING, rank INT, label STRING"
    )
    assert rows(neighbors.vote(nn), "qid", "predicted") == [("q", "B")]


def test_cooccurrence_and_gram(spark):
    # three documents {1,2,4,5}, {1,2,5}, {2,3,5}; word 5 twice in the first
    counts = spark.createDataFrame(
        [("d1", 1, 1), ("d1", 2, 1), ("d1", 4, 1), ("d1", 5, 2), ("d2", 1, 1), ("d2", 2, 1), ("d2", 5, 1),
         ("d3", 2, 1), ("d3", 3, 1), ("d3", 5, 1)],
        "doc_id STRING, idx INT, n BIGINT",
    )
    co = dict(((r[0], r[1]), r[2]) for r in tensor.gram_matrix(counts, 6, binary=True).collect())
    assert co[(1, 2)] == 2 and co[(2, 5)] == 3 and co[(5, 5)] == 3 and (1, 3) not in co
    assert all(co[(a, b)] == co[(b, a)] for a, b in co)
    gram = dict(((r[0], r[1]), r[2]) for r in tensor.gram_matrix(counts, 6).collect())
    assert gram[(5, 5)] == 4 + 1 + 1 and gram[(1, 5)] == 2 + 1


def test_dominant_topic_ties_to_first_topic(spark):
    t = spark.createDataFrame(
        [("d1", "B", 0, 2), ("d2", "A", 0, 2), ("d3", "C", 1, 1)], "doc_id STRING, topic STRING, idx INT, n BIGINT"
    )
    assert rows(tensor.dominant_topic(t), "idx", "topic", "n") == [(0, "A", 2), (1, "C", 1)]


def test_char_codes_and_padding(spark):
    docs = spark.createDataFrame([("x/1", "T", "é€a"), ("x/2", "T", "abcd")], "doc_id STRING, label STRING, text STRING")
    enc, length = encode_lines(docs, 400)
    got = dict(rows(enc, "doc_id", "codes"))
    assert length == 4 and got["x/1"] == [-1, -1, 233, 97]
    flat = enc.select("doc_id", one_hot_indices(F.col("codes"), length).alias("i"))
    assert dict(rows(flat, "doc_id", "i"))["x/1"] == sorted([233 * 4 + 2, 97 * 4 + 3])
    empty = spark.createDataFrame([("",)], "text STRING").select(char_codes(F.col("text"), 5).alias("c"))
    assert empty.first()["c"] == []


@pytest.mark.parametrize("cell", ["rnn", "skip_rnn", "lstm"])
def test_recurrent_scores_match_a_step_by_step_run(spark, cell):
    from bramble.operators.charmodels import multiclass_metrics, score_lines

    hidden, classes, steps = 3, 4, 30
    random = np.random.default_rng(5)
    w = {
        "W": random.normal(size=(256 + hidden * (2 if cell == "skip_rnn" else 1), hidden * (4 if cell == "lstm" else 1))) / 2,
        "W2": random.normal(size=(hidden, classes)), "b2": random.normal(size=(1, classes)),
    }
    w["b"] = random.normal(size=(1, w["W"].shape[1]))
    lines = [(f"d{i}", i % classes, [-1] * i + random.integers(0, 256, steps - i).tolist()) for i in range(6)]
    table = [(name, i, row.tolist()) for name, m in w.items() for i, row in enumerate(m)]
    scored = score_lines(
        spark.createDataFrame(lines, "doc_id STRING, class INT, codes ARRAY<INT>"),
        spark.createDataFrame(table, "name STRING, row INT, vec ARRAY<DOUBLE>"), cell,
    )
    got = {r["doc_id"]: r for r in scored.collect()}

    def sigmoid(v):
        return 1 / (1 + np.exp(-v))

    losses, hits = [], 0
    for doc, label, codes in lines:
        states, memory = [np.zeros(hidden)], np.zeros(hidden)
        for t, code in enumerate(codes):
            letter = np.array([float(k == code) for k in range(256)])
            inputs = [letter, states[-1]]
            if cell == "skip_rnn":
                inputs.append(states[t - 10] if t >= 11 else np.zeros(hidden))
            gates = np.concatenate(inputs) @ w["W"] + w["b"][0]
            if cell == "lstm":
                let_in, new, forget, let_out = gates.reshape(4, hidden)
                memory = memory * sigmoid(forget + 0.8) + sigmoid(let_in) * np.tanh(new)
                states.append(np.tanh(memory) * sigmoid(let_out))
            else:
                states.append(np.tanh(gates))
        p = np.exp(states[-1] @ w["W2"] + w["b2"][0])
        p /= p.sum()
        assert np.allclose(got[doc]["probs"], p, atol=1e-12) and got[doc]["predicted"] == p.argmax()
        losses.append(-math.log(p[label]))
        hits += p.argmax() == label
    m = multiclass_metrics(scored).first()
    assert m["accuracy"] == pytest.approx(hits / len(lines)) and m["cross_entropy"] == pytest.approx(np.mean(losses))


def test_bare_doc_parser(spark):
    # made-up corpus lines
    lines = spark.createDataFrame(
        [("<doc id=A/1> hello, world ",), ("<doc id=A/1> hello, world ",), ("<doc id=B/2>no space",), ("</doc>",),
         ("",), ("<doc id=C> x",)],
        "line STRING",
    )
    assert rows(parse_bare_docs(lines), "doc_id", "label", "text") == [("A/1", "A", "hello, world "), ("C", "C", "x")]


def test_closed_doc_parser(spark):
    # made-up corpus lines; the ideographic space is part of the padding
    lines = spark.createDataFrame(
        [('<doc id="10">\t      pos text</doc>',), ('<doc id="21">\t　neg</doc>',), ('<doc id="3">\t  open',),
         ('<doc id="4"> x</doc>',)],
        "line STRING",
    )
    got = rows(parse_closed_docs(lines), "doc_id", "label", "text", "is_test")
    assert got == [("10", 1, "pos text", True), ("21", 0, "neg", True)]


def test_fasta_parser(spark):
    # made-up FASTA lines
    lines = spark.createDataFrame(
        [("s.fa", ">src|ID1 some desc <ACGT"), ("s.fa", ">src|ID1 some desc <ACGT"), ("s.fa", "junk"),
         ("s.fa", ">src|ID2<acgn")],
        "file STRING, line STRING",
    )
    got = rows(parse_fasta(lines), "source", "seq_id", "description", "seq")
    assert got == [("src", "ID1", "some desc", "ACGT"), ("src", "ID2", "", "acgn")]


def test_rx_parser_keeps_only_good_lines(spark):
    # made-up prescribing lines: one good line twice and one of each defect
    header = "SHA,PCT,PRACTICE,BNF CODE,BNF NAME,ITEMS,NIC,ACT COST,QUANTITY,PERIOD"
    good = "Q1,P1,A00001,0101010A0AAAAAA,Crème tablets    ,3,10.50,9.99,30,201501"
    lines = spark.createDataFrame(
        [(header,), (good,), (good,), ("Q1,P1,A00001,CODE,Name,3,10.50",),
         ("Q1,P1,A00001,CODE,Na,me,3,10.50,9.99,30,201501",), ("Q1,P1,A00001,CODE,Name,3,n/a,9.99,30,201501",),
         ("Q1,P1,A00001,CODE,Name,3,NaN,9.99,30,201501",), ("",)],
        "line STRING",
    )
    checked = check_rx_lines(lines)
    got = good_rx_rows(checked).collect()
    assert len(got) == 2 and got[0]["bnf_name"] == "Crme tablets" and str(got[0]["nic"]) == "10.50"
    problems = rows(checked.where(F.col("problem").isNotNull()), "problem")
    assert len(problems) == 6 and ("header",) in problems


@pytest.mark.parametrize("block_reads", [1, 3, 1024])
def test_reads_in_blocks_agree_with_comparing_each_pair(spark, block_reads):
    from collections import Counter

    # reads made up for the test: ties, copies, other lengths, odd letters, empty and null
    ref_rows = [("c1", "Clean", "AAAA"), ("b1", "Bacteria", "AAAT"), ("b2", "Bacteria", "AATT"), ("c2", "Clean", "AAAT"),
                ("c3", "Clean", "AAA"), ("c3", "Clean", "AAA"), ("b3", "Bacteria", None), ("b4", "Bacteria", "GGGGG" * 500)]
    sample_rows = [("s1", "AAAA"), ("s2", "AAAT"), ("s3", "NNNN"), ("s4", "TTTT"), ("s5", "AAC"), ("s6", ""), ("s7", None),
                   ("s8", "AATT"), ("s8", "AATT"), ("s9", "GGGGC" * 500), ("s10", "\u00c4AA")]
    refs = spark.createDataFrame(ref_rows, "seq_id STRING, ref_class STRING, seq STRING")
    samples = spark.createDataFrame(sample_rows, "seq_id STRING, seq STRING")

    def distance(a, b):
        if a is None or b is None or len(a) != len(b) or set(a + b) - set("ACGT"):
            return None
        return sum(x != y for x, y in zip(a, b))

    def verdict(seq):
        keys = []
        for name in ("Clean", "Bacteria"):
            found = [distance(seq, r) for _, c, r in ref_rows if c == name]
            found = [math.inf if d is None else d for d in found]
            keys.append((min(found), -found.count(min(found))))
        return "Not Sure" if keys[0] == keys[1] else "Clean" if keys[0] < keys[1] else "Bacteria"

    got = Counter(map(tuple, all_pair_distances(samples, refs, block_reads).collect()))
    assert got == Counter((i, j, c, distance(a, b)) for i, a in sample_rows for j, c, b in ref_rows)
    got = Counter(map(tuple, classify_reads(samples, refs, block_reads=block_reads).collect()))
    assert got == Counter((i, verdict(a)) for i, a in sample_rows)
    assert classify_reads(samples, refs.limit(0), block_reads=block_reads).distinct().count() == 10


def test_not_in_follows_sql_null_rules(spark):
    from bramble.operators.setops import not_in

    left = spark.createDataFrame([(1,), (2,), (None,)], "v INT")
    right = spark.createDataFrame([(2,)], "v INT")
    assert rows(not_in(left, right, "v"), "v") == [(1,)]
    with_null = spark.createDataFrame([(2,), (None,)], "v INT")
    assert not_in(left, with_null, "v").count() == 0


def test_remove_matching_keeps_unmatched_duplicates(spark):
    from bramble.operators.setops import remove_matching

    left = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "b"), (3, None)], "k INT, v STRING")
    right = spark.createDataFrame([(2, "b"), (3, None)], "k INT, v STRING")
    assert rows(remove_matching(left, right), "k", "v") == [(1, "a"), (1, "a")]


def test_update_from_replaces_matching_rows_only(spark):
    from bramble.operators.setops import update_from

    target = spark.createDataFrame([(1, 0.5, "x"), (2, 0.5, "y")], "id INT, rank DOUBLE, tag STRING")
    source = spark.createDataFrame([(2, 0.9)], "id INT, rank DOUBLE")
    assert rows(update_from(target, source, "id", ["rank"]), "id", "rank", "tag") == [(1, 0.5, "x"), (2, 0.9, "y")]


def test_shuffle_rows_is_reproducible(spark):
    from bramble.operators.setops import shuffle_rows

    df = spark.range(50)
    a = [r.id for r in shuffle_rows(df, 7).collect()]
    assert a == [r.id for r in shuffle_rows(df.repartition(5), 7).collect()]
    assert sorted(a) == list(range(50)) and a != list(range(50))


def test_read_delimited_keeps_spaces(spark, tmp_path):
    from bramble.sources.lines import read_delimited

    # made-up cipher lookup: a space and a comma are symbols
    path = tmp_path / "cipher.txt"
    path.write_text("a|1\n |2\n,|3\n")
    got = rows(read_delimited(spark, str(path), "letter STRING, value INT"), "value", "letter")
    assert got == [(1, "a"), (2, " "), (3, ",")]


def test_url_docs_and_labelled_lines(spark, tmp_path):
    from bramble.sources.lines import parse_url_docs, read_labeled_lines

    lines = spark.createDataFrame(
        [('<doc id="7" url="http://example.org/x">Some text</doc>',), ('<doc id="8">no url',), ("plain",)], "line STRING"
    )
    assert rows(parse_url_docs(lines), "doc_id", "url", "text") == [("7", "http://example.org/x", "Some text")]
    (tmp_path / "a.txt").write_text("one\ntwo\n")
    (tmp_path / "b.txt").write_text("three\n")
    got = rows(read_labeled_lines(spark, {str(tmp_path / "a.txt"): 0, str(tmp_path / "b.txt"): 1}), "label", "line")
    assert got == [(0, "one"), (0, "two"), (1, "three")]


def test_lsh_knn_with_one_bucket_equals_exact_search_despite_copies(spark):
    # made-up sparse vectors: many copies of one candidate and of one query
    cands = [(f"c{i:02d}", [0, 2], [1.0, 1.0]) for i in range(12)] + [
        ("d1", [1], [0.5]), ("d2", [0, 1], [0.2, 0.9]), ("d3", [], []), ("d4", [2], [3.0]),
    ]
    queries = [(f"q{i}", [0], [1.0]) for i in range(5)] + [("r1", [1, 2], [0.4, 0.4]), ("r2", [], [])]
    c = spark.createDataFrame(cands, "cid STRING, idxs ARRAY<INT>, vals ARRAY<DOUBLE>")
    q = spark.createDataFrame(queries, "qid STRING, idxs ARRAY<INT>, vals ARRAY<DOUBLE>")
    exact = rows(neighbors.knn(q, c, 4, layout="sparse", decimals=9), "qid", "rank", "cid")
    approx = rows(neighbors.approx_knn(q, c, 4, tables=1, bits=0), "qid", "rank", "cid")
    assert approx == exact


def test_upsert_is_idempotent_and_grouping_free(spark):
    import datetime as dt

    from bramble.plans.sightings import upsert

    schema = "sight_id BIGINT, name STRING, person STRING, location STRING, sighted DATE, recorded TIMESTAMP_NTZ"
    d = dt.date(2020, 5, 1)

    def at(day, hour):
        return dt.datetime(2020, 5, day, hour)

    # made-up deliveries over three days: a correction, a re-delivery and an older late row
    day1 = [(1, "A", "p", "x", d, at(1, 9)), (2, "B", "p", "x", d, at(1, 10))]
    day2 = [(1, "A2", "p", "y", d, at(2, 9)), (2, "B", "p", "x", d, at(1, 10))]
    day3 = [(1, "A0", "p", "z", d, at(1, 8)), (3, None, None, None, None, at(3, 1))]
    b1, b2, b3 = (spark.createDataFrame(b, schema) for b in (day1, day2, day3))
    empty = spark.createDataFrame([], schema)

    one_by_one = upsert(upsert(upsert(empty, b1), b2), b3)
    again = upsert(one_by_one, b2)
    grouped = upsert(upsert(empty, b1.unionByName(b2)), b3)
    all_at_once = upsert(empty, b1.unionByName(b2).unionByName(b3))
    want = rows(one_by_one, "sight_id", "name", "recorded")
    assert want == [(1, "A2", at(2, 9)), (2, "B", at(1, 10)), (3, None, at(3, 1))]
    for other in (again, grouped, all_at_once):
        assert rows(other, "sight_id", "name", "recorded") == want


@pytest.mark.parametrize("layout", ["dense", "sparse"])
def test_block_search_equals_measuring_every_pair(layout):
    rng = np.random.default_rng(3)
    table = np.round(rng.normal(0, 1, (6000, 12)) * (rng.random((6000, 12)) < 0.4), 1)
    table[5000:5200] = table[:200]  # copies tie, and ties go to the smaller id
    queries, ids = table[:300], rng.permutation(6000)
    if layout == "dense":
        vectors = DenseVectors(queries, table)
    else:
        vectors = SparseVectors(*(([np.flatnonzero(x) for x in side], [x[x != 0] for x in side]) for side in (queries, table)))
    row, column, distance = nearest(vectors, ids[:300], ids, 5, 9, True)
    for i in range(300):
        far = np.sqrt(((table - queries[i]) ** 2).sum(axis=1))
        far[i] = np.inf
        want = np.lexsort([ids, np.round(far, 9)])[:5]
        assert column[row == i].tolist() == want.tolist()
        assert distance[row == i] == pytest.approx(far[want], abs=1e-9)


def test_blocks_are_few_however_many_rows(spark):
    points = spark.range(200_000).select("id", F.array(F.lit(1.0)).alias("vec"))
    # Every block is sent once for each block of the other side.
    assert math.prod(neighbors._block_counts(points, points, "vec", None, None)) <= 8 * spark.sparkContext.defaultParallelism


def test_skip_network_keeps_only_the_states_it_reads():
    rng = np.random.default_rng(8)
    w = {"W": rng.normal(0, 0.3, (256 + 8, 4)), "b": np.zeros((1, 4))}
    codes = rng.integers(-1, 256, (500, 2000))
    tracemalloc.start()
    got = unroll(codes, w, "skip_rnn")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    states = [np.zeros((500, 4))] * 11
    x = np.vstack([w["W"][:256], np.zeros((1, 4))])
    for t in range(2000):
        states.append(np.tanh(x[codes[:, t]] + states[-1] @ w["W"][256:260] + states[-11] @ w["W"][260:]))
    assert np.allclose(got, states[-1])
    assert peak < 2 * codes.nbytes


def test_messages_are_packed_before_they_are_gathered(spark):
    rows = [(m, seq, seq * 7 % 5) for m in ("a", "b") for seq in range(1, 4001)]
    message = spark.createDataFrame(rows, "doc_id string, seq int, value int").repartition(7, "seq")
    # No letter for code 4.
    key = {"a": "x, é", "b": "12 3"}
    cipher = spark.createDataFrame([(m, c, i) for m in key for i, c in enumerate(key[m])], "doc_id string, letter string, value int")
    out = relational.decode(message, cipher)
    expected = {m: "".join(key[m][v] for n, _, v in rows if n == m and v < 4) for m in key}
    assert {r["doc_id"]: r["decoded"] for r in out.collect()} == expected
    plan = out._jdf.queryExecution().executedPlan().toString()
    assert "MapInArrow" in plan


def test_short_vectors_are_measured_for_all_queries_at_once():
    rng = np.random.default_rng(5)
    table = np.zeros((3140, 2000))
    for row in table:
        row[rng.choice(2000, 30, replace=False)] = rng.random(30)
    table /= np.linalg.norm(table, axis=1)[:, None]
    table[100:140] *= 0.01  # near to every query
    sides = table[:100], table[100:]
    vectors, pairs = SparseVectors(*(([np.flatnonzero(x) for x in side], [x[x != 0] for x in side]) for side in sides)), []
    measure = vectors.distances
    vectors.distances = lambda rows, columns: (pairs.append(len(rows)), measure(rows, columns))[1]
    _, column, distance = nearest(vectors, np.arange(100), np.arange(3040), 10, 9, False)
    far = np.sqrt(2 * (1 - sides[0] @ sides[1].T) + (sides[1] ** 2).sum(axis=1) - 1)
    best = np.argsort(np.round(far, 9), axis=1, kind="stable")[:, :10]
    assert (column.reshape(100, 10) == best).all()
    assert distance.reshape(100, 10) == pytest.approx(np.take_along_axis(far, best, axis=1), abs=1e-9)
    assert sum(pairs) < 2000
