"""Joins documents whose five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every document is reduced to a hash of its shingle set and MinHash bands.
   Documents with equal sets become one entry with a number of copies.
2. Entries that share a band are tied to the smallest entry of that band, and
   the connected groups of these ties hold all candidates together.
3. Inside a group, MinHash values are compared a few at a time. A pair is
   dropped once the posterior probability that its similarity reaches the
   threshold falls below a tolerance; the others are verified exactly on
   their shingles. Groups that are too large for one task are compared block
   by block, each pair of blocks in a task of its own.

Nothing is emitted per pair: a task returns each entry's number of links and
a spanning tree of what is linked. At exactly 0.8, a pair shares no band with
a probability of 0.0006, and less the more similar it is.

Defined cases: documents of one to four words have one shingle, the whole
text; null and empty texts are alone in their class; letter case is ignored;
rows with a repeated id or none are judged by their own texts, and a class has
a null id only if all its documents do. An empty table gives an
empty result. Extra columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.llm.common import ASCII_SPACE, materialize
from bramble.operators.graph import connected_components
from bramble.session import ship_package

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 40, 8
COMPARED_AT_ONCE = 32
#: A pair is dropped when it reaches the threshold with less probability.
TOLERANCE = 1e-6
#: Entries compared with each other in one task.
BLOCK = 2_000
#: Characters of text in one block, about; very long texts make smaller blocks.
BLOCK_CHARS = 32_000_000

_random = np.random.Generator(np.random.PCG64(20_240_229))
_BYTE = _random.integers(1, 1 << 63, 256, dtype=np.uint64)
_PLACE = np.uint64(0x9E3779B97F4A7C15)
_WORD = _random.integers(1, 1 << 63, SHINGLE_WORDS, dtype=np.uint64) | np.uint64(1)
_SCALE = _random.integers(1, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32) | np.uint32(1)
_SHIFT = _random.integers(0, 1 << 32, BANDS * BAND_ROWS, dtype=np.uint32)
_IN_BAND = _random.integers(1, 1 << 63, BAND_ROWS, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.isin(np.arange(256), list(ASCII_SPACE.encode()))


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(29))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word windows."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)
    space = _IS_SPACE[data]
    starts = np.flatnonzero(~space & np.concatenate([[True], space[:-1]])[: len(space)])
    if not len(starts):
        return np.empty(0, np.uint64)
    at = np.arange(starts[0], len(data))
    position = (at - np.repeat(starts, np.diff(np.append(starts, len(data))))).astype(np.uint64)
    values = _mixed(_BYTE[data[starts[0] :]] + position * _PLACE)
    values[space[starts[0] :]] = 0
    words = _mixed(np.add.reduceat(values, starts - starts[0]))
    if len(words) < SHINGLE_WORDS:
        return _mixed((words * _WORD[: len(words)]).sum(keepdims=True, dtype=np.uint64))
    count = len(words) - SHINGLE_WORDS + 1
    windows = sum(words[k : k + count] * _WORD[k] for k in range(SHINGLE_WORDS))
    return np.unique(_mixed(windows))


def signature(hashes: np.ndarray) -> np.ndarray:
    """MinHash values of a non-empty shingle set."""
    low = (hashes >> np.uint64(32)).astype(np.uint32)
    out = np.full(len(_SCALE), 0xFFFFFFFF, np.uint32)
    for k in range(0, len(low), 128):
        np.minimum(out, (low[k : k + 128, None] * _SCALE + _SHIFT).min(axis=0), out=out)
    return out


def _sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets, bands = [], []
        for text in batch["text"]:
            hashes = shingles(text)
            if not len(hashes):
                sets.append(None)
                bands.append(None)
                continue
            sets.append(int.from_bytes(hashlib.blake2b(hashes.tobytes(), digest_size=8).digest(), "little", signed=True))
            rows = signature(hashes).reshape(BANDS, BAND_ROWS).astype(np.uint64)
            keys = _mixed((rows * _IN_BAND).sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _PLACE)
            bands.append(keys.view(np.int64))
        yield pd.DataFrame({
            "doc_id": batch["doc_id"], "text_hash": batch["text_hash"], "set_id": pd.array(sets, "Int64"), "bands": bands,
            "chars": batch["text"].str.len().fillna(0).astype("int64"),
        })


@lru_cache
def _least_matches(threshold: float, tolerance: float) -> tuple[tuple[int, int], ...]:
    """For every number of compared values, how many must be equal to go on.

    With a uniform prior, the similarity after ``m`` of ``n`` equal values has
    a Beta(m + 1, n - m + 1) distribution.
    """
    grid = (np.arange(20_000) + 0.5) / 20_000
    steps = []
    for n in range(COMPARED_AT_ONCE, BANDS * BAND_ROWS + 1, COMPARED_AT_ONCE):
        for m in range(n + 1):
            log = m * np.log(grid) + (n - m) * np.log1p(-grid)
            density = np.exp(log - log.max())
            if density[grid >= threshold].sum() >= tolerance * density.sum():
                steps.append((n, m))
                break
    return tuple(steps)


def _similar(left: list[np.ndarray], right: list[np.ndarray], same: bool, threshold: float) -> np.ndarray:
    """Which entries of ``left`` and ``right`` reach the threshold, as a matrix."""
    a, b = np.stack([signature(s) for s in left]), np.stack([signature(s) for s in right])
    linked = np.zeros((len(left), len(right)), bool)
    owner = np.repeat(np.arange(len(right)), [len(s) for s in right])
    postings = np.concatenate(right)
    order = np.argsort(postings, kind="stable")
    postings, owner = postings[order], owner[order]
    sizes = np.array([len(s) for s in right])
    for i, own in enumerate(left):
        others = np.arange(i + 1 if same else 0, len(right))
        equal, seen = np.zeros(len(others), np.int64), 0
        for n, least in _least_matches(threshold, TOLERANCE):
            equal += (b[others, seen:n] == a[i, seen:n]).sum(axis=1)
            others, equal, seen = others[equal >= least], equal[equal >= least], n
            if not len(others):
                break
        if len(others):
            first, last = np.searchsorted(postings, own, "left"), np.searchsorted(postings, own, "right")
            spans = last - first
            at = np.repeat(first - np.cumsum(spans) + spans, spans) + np.arange(spans.sum())
            shared = np.bincount(owner[at], minlength=len(right))[others]
            linked[i, others] = shared >= threshold * (len(own) + sizes[others] - shared) - 1e-9
    return linked | linked.T if same else linked


def _trees(linked: np.ndarray) -> np.ndarray:
    """The first entry of every entry's connected part."""
    root = np.full(len(linked), -1)
    for i in range(len(linked)):
        if root[i] < 0:
            root[i], edge = i, np.array([i])
            while len(edge):
                edge = np.flatnonzero(linked[edge].any(axis=0) & (root < 0))
                root[edge] = i
    return root


def near_duplicates(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, text_hash, class_id, n_links, kept)``, one row per document.

    ``class_id`` is the smallest id of all documents that are linked directly
    or through others, ``n_links`` the number of other documents at or above
    the threshold. ``kept`` marks one text of every class; ``text_hash`` is
    ``xxhash64`` of the text, to find it by.
    """
    ship_package(docs.sparkSession)
    key = docs.schema[doc_id].dataType.simpleString()
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(F.col(text)).alias("text_hash"))
    sketch = materialize(
        texts.mapInPandas(_sketch, f"doc_id {key}, text_hash long, set_id long, bands array<long>, chars long"), "shingle-sketch"
    )
    # Rows with an id stand for their copies before rows without one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash"))
    sets = sketch.where("set_id is not null").groupBy("set_id").agg(
        first.alias("first"), F.count(F.lit(1)).alias("copies"), F.first("bands").alias("bands"), F.max("chars").alias("chars")
    )
    sets = materialize(sets, "shingle-sets")

    keyed = sets.select("set_id", F.explode("bands").alias("band"))
    shared = keyed.groupBy("band").agg(F.min("set_id").alias("least"), F.max("set_id").alias("most")).where("least < most")
    ties = materialize(
        keyed.join(shared, "band").where("set_id > least").select(F.col("set_id").alias("src"), F.col("least").alias("dst")).distinct(),
        "band-ties",
    )
    tied = ties.select(F.col("src").alias("id")).unionByName(ties.select(F.col("dst").alias("id"))).distinct()
    groups = connected_components(tied, ties).select(F.col("id").alias("set_id"), F.col("component").alias("group"))
    groups = materialize(groups.join(sets.drop("bands"), "set_id"), "candidate-groups")

    # A group goes to one task, or to one for each pair of its blocks; small
    # groups share tasks.
    parts = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK, F.sum("chars") / BLOCK_CHARS, F.lit(1.0))).cast("int").alias("blocks")
    sizes = groups.groupBy("group").agg(parts)
    tasks = groups.agg(parts).first()["blocks"]
    block = F.pmod(F.hash("set_id"), F.col("blocks"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda k: F.struct(F.least(k, "block").alias("a"), F.greatest(k, "block").alias("b")))
    cell = F.when(F.col("blocks") > 1, F.struct(F.col("group").alias("g"), "p.a", "p.b")).otherwise(
        F.struct(F.pmod(F.hash("group"), F.lit(tasks)).cast("long").alias("g"), F.lit(-1).alias("a"), F.lit(-1).alias("b"))
    )
    members = groups.join(sizes, "group").withColumn("block", block).select("first", "set_id", "group", "copies", "block", F.explode(pairs).alias("p"), "blocks")
    members = members.select(F.col("first.doc_id").alias("doc_id"), F.col("first.text_hash").alias("text_hash"), "set_id", "group", "copies", "block", cell.alias("cell"))
    wanted = members.groupBy("doc_id", "text_hash", "set_id", "group", "copies", "block").agg(F.collect_list("cell").alias("cells"))
    # Copies without an id cannot be told apart, so one of them is fetched.
    no_id = texts.where("doc_id is null").groupBy("doc_id", "text_hash").agg(F.first("text").alias("text"))
    source = texts.where("doc_id is not null").select("doc_id", "text_hash", "text").unionByName(no_id).alias("t")
    same = F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_hash") == F.col("w.text_hash"))
    located = (
        source.join(wanted.alias("w").hint("shuffle_hash"), same)
        .select("text", "set_id", "group", "copies", "block", F.explode("cells").alias("cell"))
        .select("text", "set_id", "group", "copies", "block", "cell.g", "cell.a", "cell.b")
    )

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("set_id").sort_values(["group", "set_id"], ignore_index=True)
        sets_ = [shingles(t) for t in rows["text"]]
        out = []
        for _, part in rows.groupby("group", sort=False):
            ids, copies = part["set_id"].to_numpy(), part["copies"].to_numpy()
            own = [sets_[i] for i in part.index]
            if rows["a"][0] == rows["b"][0]:
                linked = _similar(own, own, True, threshold)
            else:
                left, right = (np.flatnonzero(part["block"] == rows[x][0]) for x in "ab")
                linked = np.zeros((len(own), len(own)), bool)
                if len(left) and len(right):
                    linked[np.ix_(left, right)] = _similar([own[i] for i in left], [own[i] for i in right], False, threshold)
                linked |= linked.T
            out.append(pd.DataFrame({"set_id": ids, "root": ids[_trees(linked)], "links": linked @ copies}))
        return pd.concat(out)

    compared = materialize(
        located.groupBy("g", "a", "b").applyInPandas(compare, "set_id long, root long, links long"), "verified-links"
    )
    links = compared.groupBy("set_id").agg(F.sum("links").alias("links"))
    trees = compared.where("set_id != root").select(F.col("set_id").alias("src"), F.col("root").alias("dst"))
    joined = connected_components(compared.select(F.col("set_id").alias("id")), trees)
    known = groups.join(joined.withColumnRenamed("id", "set_id"), "set_id").join(links, "set_id")
    heads = known.groupBy("component").agg(F.min("first").alias("head"))
    linked_sets = known.join(heads, "component").select("set_id", "head", "links")
    classes = sets.select("set_id", "first", "copies").join(linked_sets, "set_id", "left").select(
        "set_id", F.coalesce("head", "first").alias("head"), (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    )
    return sketch.drop("bands", "chars").join(classes, "set_id", "left").select(
        "doc_id", "text_hash", F.when(F.col("head").isNull(), F.col("doc_id")).otherwise(F.col("head.doc_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        (F.col("head").isNull() | (F.col("head.doc_id").eqNullSafe(F.col("doc_id")) & (F.col("head.text_hash") == F.col("text_hash")))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = 0.8, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep one document of every class, with all its columns."""
    kept = near_duplicates(docs, threshold, doc_id, text).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash")).distinct()
    hashed = docs.withColumn("_text_hash", F.xxhash64(F.col(text)))
    same = hashed[doc_id].eqNullSafe(kept["_id"]) & (hashed["_text_hash"] == kept["_hash"])
    return hashed.join(kept, same, "left_semi").dropDuplicates([doc_id, "_text_hash"]).drop("_text_hash")
