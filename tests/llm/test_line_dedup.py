"""Repeated lines against counting them, on made-up texts with odd rows."""

from collections import defaultdict

import numpy as np
import pytest

from bramble.llm import line_dedup

MENU = "Home | Products | Prices | Contact | Terms of use"
ACCENTED = "é" * 39  # 78 bytes, but too short
TEXTS = [
    (1, f"first\n{MENU}\nlast"), (2, f"  {MENU.upper()}\t\n{ACCENTED}"), (3, f"{MENU}\n{MENU}\n\n"), (4, MENU), (5, f"{MENU}\r\nend"),
    (5, f"another row of five\n{MENU}"), (6, None), (7, ""), (8, ACCENTED), (9, ACCENTED), (10, ACCENTED), (11, ACCENTED),
    (12, "É" * 40), (13, "é" * 40), (None, MENU), (None, MENU), (14, "word " * 200_000 + "\n" + MENU), (15, "\n" * 50),
]


def expected(rows, min_docs=5, min_chars=40):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    key = lambda line: line.strip(" \t\n\x0b\f\r").translate(fold)
    holders = defaultdict(set)
    for k, text in rows:
        for line in (text or "").split("\n"):
            if k is not None and len(key(line)) >= min_chars:
                holders[key(line)].add(k)
    out = []
    for k, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if k is None or len(holders[key(x)]) < min_docs or max(holders[key(x)]) == k]
        out.append((k, None if text is None else "\n".join(kept), len(lines), len(lines) - len(kept)))
    return sorted(out, key=repr)


def test_repeated_lines_against_counting(spark):
    docs = spark.createDataFrame([(*r, "clash", 7) for r in TEXTS], "doc_id long, text string, segment string, n_lines int")
    got = line_dedup.drop_repeated_lines(docs)
    assert got.columns == ["doc_id", "text", "segment", "n_lines", "n_dropped"]
    rows = sorted(((r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in got.collect()), key=repr)
    assert rows == expected(TEXTS)
    assert sum(r[3] for r in rows) == 7
    assert line_dedup.drop_repeated_lines(docs.limit(0)).count() == 0


def test_a_full_filter_changes_no_result(spark, monkeypatch):
    monkeypatch.setattr(line_dedup, "seen_twice", lambda texts, min_chars, bits: np.full(bits // 8, 255, np.uint8))
    docs = spark.createDataFrame(TEXTS, "doc_id long, text string")
    rows = [(r["doc_id"], r["text"], r["n_lines"], r["n_dropped"]) for r in line_dedup.drop_repeated_lines(docs).collect()]
    assert sorted(rows, key=repr) == expected(TEXTS)


@pytest.mark.parametrize("partitions", [1, 5])
def test_filter_suspects_few_lines_besides_repeated_ones(spark, partitions):
    lines = [f"line number {k} is long enough to take part in it" for k in range(3000)]
    texts = [("\n".join(lines[k : k + 10]),) for k in range(0, 3000, 10)] + [("\n".join(lines[::100]),)]
    found = line_dedup.seen_twice(spark.createDataFrame(texts, "text string").repartition(partitions), 40, 1 << 20)
    held = line_dedup._holds(found, line_dedup._places([line_dedup.line_digests(x.encode(), 40)[0] for x in lines], 1 << 20))
    assert held[::100].all() and held.sum() < 40
