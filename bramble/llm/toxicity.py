"""Scores toxicity by the nearest labelled examples, with those as evidence.

Texts are compared by TF-IDF cosine over the words and word beginnings that mark
toxic examples, which a likelihood-ratio test selects; over all words, rare ones
would drown them. Beginnings catch inflected and compound forms. All other words
of a text share one term, so a single mark weighs less in a long text. The examples form an inverted index in blocks that keeps the
largest weight of every word per block. A search opens blocks in the order of
their best possible cosine and stops when none can enter the nearest ``K``, so
the result is exact.

The neighbours vote with their cosine against a small weight for "not toxic".
An isotonic curve, fitted on examples that vote without themselves, turns
votes into probabilities.

Document frequencies are counted over the whole corpus. The examples are a
bounded sample of the labelled documents.

Defined cases: a null or empty text has no neighbours and gets the probability
of a vote of 0. Without labels, or with labels of one kind only, no word is
selected and every score is 0. Examples
with equal cosine rank by id. An empty table gives an empty result. Other
columns pass through; ones named like the outputs are replaced.
"""

from __future__ import annotations

import itertools
import re
from string import punctuation as PUNCTUATION
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.session import ship_package

#: Labelled documents that serve as examples, about.
MAX_EXAMPLES = 20_000
#: Marking words, at most; the strongest are taken.
MAX_WORDS = 5_000
#: Least likelihood ratio (G squared) of a marking word.
MIN_EVIDENCE = 25.0
K = 15
BLOCK = 256
NOT_TOXIC = 1.0
BEGINNINGS = (3, 4, 5, 6, 7)
#: Text that a task remembers, about.
REMEMBERED_BYTES = 100 << 20
#: The term that stands for all words without a mark.
OTHER = 0
_WORD = re.compile(r"[^\W\d_]+")


def words(text: str | None) -> list[str]:
    return _WORD.findall((text or "").lower())


def terms(word: str) -> list[str]:
    """A word and its beginnings, which end in a hyphen."""
    return [word, *[word[:n] + "-" for n in BEGINNINGS if n < len(word)]]


class Marks:
    """Counts the marking terms of texts; remembers pieces of text while there is room.

    Most pieces between white space are a single word without a mark, with or
    without punctuation around it. Only the others are looked at one by one.
    """

    def __init__(self, place: dict[str, int]):
        self.place = place
        self.openings = {t[: BEGINNINGS[0]] for t in place if t.endswith("-")}
        self._forget()

    def _is_plain(self, piece: str) -> bool:
        word = piece.strip(PUNCTUATION)
        return word.isalpha() and word not in self.place and word[: BEGINNINGS[0]] not in self.openings

    def __reduce__(self) -> tuple:
        return Marks, (self.place,)

    def _forget(self) -> None:
        self.seen: set[str] = set()
        self.special: dict[str, Counter] = {}
        self.room = REMEMBERED_BYTES

    def _learn(self, pieces: set[str]) -> None:
        for piece in itertools.filterfalse(self._is_plain, pieces):
            found: Counter = Counter()
            for w in _WORD.findall(piece):
                found.update([self.place[t] for t in terms(w) if t in self.place] or (OTHER,))
            if found != {OTHER: 1}:
                self.special[piece] = found
        self.seen |= pieces
        self.room -= sum(map(len, pieces)) + 100 * len(pieces)

    def count(self, text: str | None) -> Counter:
        if self.room < 0:
            self._forget()
        pieces = (text or "").lower().split()
        self._learn(set(pieces) - self.seen)
        special = list(filter(self.special.__contains__, pieces))
        found = Counter({OTHER: len(pieces) - len(special)})
        for piece, n in Counter(special).items():
            for mark, each in self.special[piece].items():
                found[mark] += n * each
        return +found


@dataclass
class Index:
    """Examples as rows of unit TF-IDF vectors over the marking words."""

    marks: Marks
    idf: np.ndarray
    ids: list
    toxic: np.ndarray
    vectors: list[dict[int, float]]
    calls: tuple[np.ndarray, np.ndarray] = (np.array([0.0, 1.0]), np.array([0.0, 1.0]))

    def __post_init__(self) -> None:
        self.unmarked: list[tuple[float, int]] | None = None
        blocks = -(-len(self.vectors) // BLOCK)
        self.largest = np.zeros((len(self.idf), blocks), np.float32)
        self.postings: list[dict[int, tuple[np.ndarray, np.ndarray]]] = []
        for b in range(blocks):
            lists: dict[int, list[tuple[int, float]]] = {}
            for row, vector in enumerate(self.vectors[b * BLOCK : (b + 1) * BLOCK]):
                for word, weight in vector.items():
                    lists.setdefault(word, []).append((row, weight))
            self.postings.append({w: (np.array([r for r, _ in x]), np.array([v for _, v in x])) for w, x in lists.items()})
            for word, x in lists.items():
                # Rounded up, so that it stays an upper bound.
                self.largest[word, b] = np.nextafter(np.float32(max(v for _, v in x)), np.float32(2))

    def vector(self, text: str | None) -> dict[int, float]:
        raw = {w: (1 + np.log(n)) * self.idf[w] for w, n in sorted(self.marks.count(text).items())}
        norm = np.sqrt(sum(x * x for x in raw.values()))
        return {w: float(x / norm) for w, x in raw.items()} if norm else {}

    def nearest(self, vector: dict[int, float], without: int = -1) -> list[tuple[float, int]]:
        """``(cosine, example)`` of the nearest examples, best first."""
        if not vector or not self.vectors:
            return []
        if vector.keys() == {OTHER} and without < 0 and self.unmarked is not None:
            return self.unmarked
        bounds = np.array(list(vector.values())) @ self.largest[list(vector)]
        best: list[tuple[float, int]] = []
        for b in np.argsort(-bounds, kind="stable"):
            if bounds[b] <= 0 or (len(best) == K and bounds[b] + 1e-6 < best[-1][0]):
                break
            scores = np.zeros(BLOCK)
            for word, weight in vector.items():
                if word in self.postings[b]:
                    rows, weights = self.postings[b][word]
                    scores[rows] += weight * weights
            if 0 <= without - b * BLOCK < BLOCK:
                scores[without - b * BLOCK] = 0
            least = best[-1][0] if len(best) == K else np.partition(scores, -K)[-K]
            rows = np.flatnonzero((scores >= least) & (scores > 0))
            rows = rows[np.argsort(-scores[rows], kind="stable")][:K]
            found = [(float(scores[r]), int(b) * BLOCK + int(r)) for r in rows]
            best = sorted(best + found, key=lambda x: (-x[0], x[1]))[:K]
        return best

    def vote(self, neighbours: list[tuple[float, int]]) -> float:
        total = sum(s for s, _ in neighbours)
        return sum(s for s, i in neighbours if self.toxic[i]) / (total + NOT_TOXIC)

    def score(self, vote: float) -> float:
        return float(np.interp(vote, *self.calls))


def _isotonic(votes: np.ndarray, toxic: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The rising step curve nearest to the labels, as points to interpolate."""
    parts: list[list[float]] = []
    for v in np.unique(votes):
        same = toxic[votes == v]
        parts.append([float(same.sum()), float(len(same)), v * len(same)])
        while len(parts) > 1 and parts[-2][0] * parts[-1][1] >= parts[-1][0] * parts[-2][1]:
            last = parts.pop()
            parts[-1] = [a + b for a, b in zip(parts[-1], last)]
    return np.array([v / n for _, n, v in parts]), np.array([t / n for t, n, _ in parts])


def fit(examples: DataFrame, corpus: DataFrame, text: str = "text") -> Index:
    """Build the index from ``examples(doc_id, text, label)``, a bounded sample."""
    spark = examples.sparkSession
    ship_package(spark)
    split = F.udf(lambda t: sorted({x for w in set(words(t)) for x in terms(w)}), "array<string>", useArrow=True)
    counts = {r["label"]: r["count"] for r in examples.groupBy("label").count().collect()}
    n1, n0 = float(counts.get(1, 0)), float(counts.get(0, 0))
    chosen: list = []
    if n1 and n0:
        per = examples.select("label", F.explode(split("text")).alias("word")).groupBy("word").agg(
            F.sum(F.col("label")).cast("double").alias("a"), F.sum(1 - F.col("label")).cast("double").alias("b")
        )
        cell = lambda seen, due: F.when(seen > 0, seen * F.log(seen / due)).otherwise(0.0)
        a, b = F.col("a"), F.col("b")
        p = (a + b) / (n1 + n0)
        evidence = 2 * (cell(a, p * n1) + cell(b, p * n0) + cell(n1 - a, (1 - p) * n1) + cell(n0 - b, (1 - p) * n0))
        marked = per.where((a / n1 > 2 * b / n0) & (p < 1)).withColumn("evidence", evidence).where(F.col("evidence") >= MIN_EVIDENCE)
        chosen = [r["word"] for r in marked.orderBy(F.desc("evidence"), "word").limit(MAX_WORDS).collect()]
    marks = Marks({w: k + 1 for k, w in enumerate(chosen)})
    if not chosen:
        return Index(marks, np.ones(1), [], np.zeros(0, bool), [], (np.array([0.0, 1.0]), np.array([0.0, 0.0])))

    def frequencies(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        n, total = np.zeros(len(chosen) + 1, np.int64), 0
        for batch in batches:
            total += len(batch)
            for t in batch["text"]:
                n[list(marks.count(t))] += 1
        yield pd.DataFrame({"word": [*range(len(n)), -1], "n": [*n, total]})

    found = corpus.select(F.col(text).alias("text")).mapInPandas(frequencies, "word int, n long").groupBy("word").agg(F.sum("n").alias("n"))
    df = {r["word"]: r["n"] for r in found.collect()}
    idf = np.array([np.log((1 + df[-1]) / (1 + df[k])) + 1 for k in range(len(chosen) + 1)])
    empty = Index(marks, idf, [], np.zeros(0, bool), [])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for b in batches:
            found = [empty.vector(t) for t in b["text"]]
            yield pd.DataFrame({"doc_id": b["doc_id"], "label": b["label"], "w": [list(v) for v in found], "x": [list(v.values()) for v in found]})

    key = examples.schema["doc_id"].dataType.simpleString()
    rows = examples.select("doc_id", "text", "label").mapInPandas(encode, f"doc_id {key}, label int, w array<int>, x array<double>")
    rows = rows.orderBy("doc_id", "w").collect()
    # Texts without a mark all have the same vector; the first K of them are as
    # good as all, as ties go to the smaller id.
    silent = [r for r in rows if r["w"] == [OTHER]]
    kept = [r for r in rows if r["w"] and r["w"] != [OTHER]]
    # Examples with the same strongest term share blocks, which sharpens the bounds.
    kept.sort(key=lambda r: (r["w"][int(np.argmax(r["x"]))], r["doc_id"]))
    kept = silent[:K] + kept
    index = Index(
        marks, idf, [r["doc_id"] for r in kept], np.array([r["label"] > 0 for r in kept], bool), [dict(zip(r["w"], r["x"])) for r in kept]
    )
    index.unmarked = index.nearest({OTHER: 1.0})
    votes = [index.vote(index.nearest(v, without=i)) for i, v in enumerate(index.vectors)]
    others = silent[K:]
    votes += [index.vote(index.unmarked)] * len(others)
    index.calls = _isotonic(np.array(votes), np.array([*index.toxic, *[r["label"] > 0 for r in others]], float))
    return index


def with_toxicity(docs: DataFrame, index: Index, text: str = "text", score: str = "score", evidence: str = "evidence") -> DataFrame:
    """Add the probability of toxicity and the nearest examples behind it."""
    spark = docs.sparkSession
    ship_package(spark)
    shared = spark.sparkContext.broadcast(index)

    @F.pandas_udf("struct<score:double,evidence:array<struct<example:string,cosine:double,toxic:boolean>>>")
    def judge(texts: pd.Series) -> pd.DataFrame:
        ix, scores, reasons = shared.value, [], []
        for t in texts:
            near = ix.nearest(ix.vector(t))
            scores.append(ix.score(ix.vote(near)))
            reasons.append([{"example": str(ix.ids[i]), "cosine": s, "toxic": bool(ix.toxic[i])} for s, i in near[:3]])
        return pd.DataFrame({"score": scores, "evidence": reasons})

    judged = docs.withColumn("_judged", judge(F.col(text)))
    return judged.withColumn(score, F.col("_judged.score")).withColumn(evidence, F.col("_judged.evidence")).drop("_judged")
