"""The audit of sources against counting with dictionaries, on made-up texts."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa

from bramble.llm import source_divergence
from bramble.llm.source_divergence import equal_runs, source_divergence as audit

WORD = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
FOLD = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
BILLION = 10**9


def expected(rows, min_docs, top):
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        words = WORD.findall((text or "").translate(FOLD))
        counts[lang or "", source or ""].update(words)
        docs[lang or ""].update(set(words))
    out = set()
    for lang in {k[0] for k in counts}:
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        own = {s: c for (k, s), c in counts.items() if k == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + BILLION * (count[t] + 5) // total for t in kept}

        p, q = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        for s in own:
            pairs = sorted((-sum(abs(p[s][t] - p[o][t]) for t in kept), o.encode()) for o in own if o != s)
            terms = sorted((q[t] - p[s][t], t.encode()) for t in kept if own[s][t] and p[s][t] > q[t])[:top]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


def test_audit_against_counting(spark, monkeypatch):
    monkeypatch.setattr(source_divergence, "SHARES_AT_ONCE", 20)
    draw = random.Random(4)
    long = "straßenbahnhaltestellenverzeichnis" * 3
    vocabulary = ["The", "the", "a", "naïve", "Ärger", "ärger", "日本語", "x1y", "don't", long, long + "e", long[:48], "abcdefgh", "abcdefghi"]
    rows = [
        (draw.choice(["en", "de", None]), draw.choice(["s1", "s2", "S1", "", None]), " ".join(draw.choices(vocabulary, k=draw.randint(0, 40))))
        for _ in range(120)
    ]
    rows += [("en", "silent", None), ("en", "silent", ""), ("xx", "alone", "word"), ("en", "one", "the " * 100_000)]
    docs = spark.createDataFrame([(*r, "clash", 1) for r in rows], "lang string, source string, text string, term string, n int")
    got = audit(docs, min_docs=9, top_terms=4)
    assert {tuple(r) for r in got.collect()} == expected(rows, 9, 4)
    assert got.count() == len(expected(rows, 9, 4))
    assert audit(docs.limit(0)).count() == 0


def test_equal_words_meet_in_one_run():
    draw = random.Random(2)
    words = ["".join(draw.choices("ab", k=draw.choice([1, 2, 7, 8, 9, 16, 17, 47, 48, 49, 90]))) for _ in range(400)]
    words += ["a" * n for n in range(1, 120)] * 2
    data = np.frombuffer(("".join(words)).encode() + bytes(8), np.uint8).copy()
    lengths = np.array([len(w) for w in words])
    order, run = equal_runs(data, np.cumsum(lengths) - lengths, lengths)
    seen = defaultdict(set)
    for k, r in zip(order, run):
        seen[r].add(words[k])
    assert sorted(order) == list(range(len(words)))
    assert all(len(s) == 1 for s in seen.values()) and len(seen) == len(set(words))


def test_shares_are_exact_for_large_counts():
    count, total = np.array([5, 7 * 10**14, 10**15 - 1]), np.array([10**15, 9 * 10**14, 10**15])
    assert source_divergence._billionths(count, total).tolist() == [BILLION * int(c) // int(t) for c, t in zip(count, total)]


def test_words_do_not_run_across_documents():
    text = pa.array([b"ab", b"", b"ab", b"c d"], pa.large_binary())
    names = pa.array(["x"] * 4)
    got = source_divergence._shard_counts(names, names, text).to_pylist()
    assert sorted((r["term"], r["n"], r["docs"]) for r in got) == [("ab", 2, 2), ("c", 1, 1), ("d", 1, 1)]


def test_long_texts_are_counted_in_several_shards():
    text = ["word " * 200_000] * 100
    batch = pa.RecordBatch.from_pydict({"lang": ["en"] * 100, "source": ["web"] * 100, "text": text})
    parts = list(source_divergence.shards(iter([batch])))
    assert sum(b.num_rows for part in parts for b in part) == 100
    assert max(sum(b.column("text").nbytes for b in part) for part in parts) < 2 * source_divergence.SHARD_BYTES
