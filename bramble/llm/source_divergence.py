"""Audits how far the sources of each language differ in the words they use.

Words are counted by sorting pointers. A task lays the texts of its documents
end to end as bytes, notes where every word starts, and sorts these pointers by
eight-byte slices of the words: all by the first slice, then only words that
still tie by the next one. Runs of equal words give their occurrences and
documents per source. Spark adds up these counts, which are as many as a task
has different words, not as many as the corpus has.

Every source, and the language as a whole, gives each frequent word a smoothed
share of its words in billionths. The report ranks, for each source, the other
sources by the total difference of their shares, and the words that the source
uses more than its language does. Integer arithmetic keeps all figures exact.

Defined cases: words are runs of ASCII letters and all characters beyond ASCII;
only A to Z are lower-cased. A null text, language or source reads as an empty
string. Every row is a document. A source without frequent words is compared
like any other; a language without frequent words has differences of 0. An empty
table gives an empty report; extra columns are ignored. The report has a row for
each pair of sources of a language, so the totals of the sources, one row each,
are small beside it and are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bramble.llm.common import materialize
from bramble.session import ship_package

#: Bytes of text whose pointers are sorted together.
SHARD_BYTES = 24 << 20
#: Words are sorted by this many slices of eight bytes; longer ones that still
#: tie are few and are compared whole.
SLICES = 6
#: Shares of words are compared in tables of this many numbers.
SHARES_AT_ONCE = 1 << 22
BILLION = 1_000_000_000

_BYTES = np.arange(256)
_IS_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_IN_WORD = _IS_UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | (_BYTES >= 0x80)
_LOWER = np.where(_IS_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)


def _slice(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, k: int) -> np.ndarray:
    """The ``k``-th eight bytes of every word as a number; 0 beyond its end."""
    anywhere = np.ndarray(len(data) - 7, ">u8", data, strides=(1,))
    left = np.clip(lengths - 8 * k, 0, 8)
    values = anywhere[np.where(left > 0, starts + 8 * k, 0)].astype(np.uint64)
    return np.where(left > 0, values >> ((8 - left) * 8 % 64).astype(np.uint64), np.uint64(0))


def equal_runs(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pointers in an order that puts equal words together, and the number of each one's run.

    ``data`` holds at least eight bytes after the last word.
    """
    key = _slice(data, starts, lengths, 0)
    order = np.argsort(key)
    key = key[order]
    opens = np.concatenate([[True], key[1:] != key[:-1]])
    tied = np.arange(len(order))
    for k in range(1, SLICES + 1):
        # Only runs of several words, one of them longer than what is sorted.
        run = np.cumsum(opens[tied])
        sizes = np.bincount(run)
        longer = np.bincount(run, lengths[order[tied]] > 8 * k) > 0
        still = ((sizes > 1) & longer)[run]
        tied, run = tied[still], run[still]
        if not len(tied):
            break
        words = order[tied]
        if k < SLICES:
            key = _slice(data, starts[words], lengths[words], k)
            by = np.lexsort([key, run])
        else:
            rest = [data[s + 8 * k : s + n].tobytes() for s, n in zip(starts[words], lengths[words])]
            ranks = {w: i for i, w in enumerate(set(rest))}
            key = np.array([ranks[w] for w in rest])
            by = np.lexsort([key, run])
        order[tied], key, run = words[by], key[by], run[by]
        opens[tied] = np.concatenate([[True], (key[1:] != key[:-1]) | (run[1:] != run[:-1])])
    return order, np.cumsum(opens) - 1


def _shard_counts(lang: pa.Array, source: pa.Array, text: pa.Array) -> pa.RecordBatch | None:
    """``(lang, source, term, n, docs)`` of a few documents, one row for each."""
    offsets = np.frombuffer(text.buffers()[1], np.int64)[text.offset : text.offset + len(text) + 1]
    size = int(offsets[-1] - offsets[0])
    if not size:
        return None
    data = np.zeros(size + 8, np.uint8)
    data[:size] = np.frombuffer(text.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = _IN_WORD[data[: size + 1]]
    first = np.zeros(size + 1, bool)
    first[offsets] = True
    starts = np.flatnonzero(inside & (first | ~np.concatenate([[False], inside[:-1]])))
    ends = np.flatnonzero(inside[:-1] & (first[1:] | ~inside[1:])) + 1
    if not len(starts):
        return None
    np.take(_LOWER, data, out=data)
    row = np.searchsorted(offsets, starts, "right") - 1
    order, run = equal_runs(data, starts, ends - starts)
    # Occurrences of each word in each document, then in each source.
    per_doc, n = np.unique(run * len(text) + row[order], return_counts=True)
    langs, sources = lang.dictionary_encode(), source.dictionary_encode()
    groups = langs.indices.to_numpy().astype(np.int64) * len(sources.dictionary) + sources.indices.to_numpy()
    width = len(langs.dictionary) * len(sources.dictionary)
    cells, cell = np.unique(per_doc // len(text) * width + groups[per_doc % len(text)], return_inverse=True)
    words = np.searchsorted(run, np.arange(run[-1] + 1))
    words = order[words]
    lengths = (ends - starts)[words]
    to = np.concatenate([[0], np.cumsum(lengths)])
    letters = data[np.repeat(starts[words] - to[:-1], lengths) + np.arange(to[-1])]
    terms = pa.Array.from_buffers(pa.large_string(), len(words), [None, pa.py_buffer(to), pa.py_buffer(letters)])
    group = cells % width
    return pa.RecordBatch.from_arrays(
        [
            langs.dictionary.take(pa.array(group // len(sources.dictionary))),
            sources.dictionary.take(pa.array(group % len(sources.dictionary))),
            terms.take(pa.array(cells // width)).cast(pa.string()),
            pa.array(np.bincount(cell, n).astype(np.int64)),
            pa.array(np.bincount(cell)),
        ],
        ["lang", "source", "term", "n", "docs"],
    )


def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """The rows of all batches in parts of about ``SHARD_BYTES`` of text."""
    held, size = [], 0
    for batch in batches:
        # A batch of long texts is more than one shard.
        rows = max(1, batch.num_rows * SHARD_BYTES // max(SHARD_BYTES, batch.column("text").nbytes))
        for at in range(0, batch.num_rows, rows):
            held.append(batch.slice(at, rows))
            size += held[-1].column("text").nbytes
            if size >= SHARD_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def term_counts(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, docs)`` of ``docs(lang, source, text)``: occurrences and documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for held in shards(batches):
            lang, source = (pa.concat_arrays([b.column(c) for b in held]) for c in ("lang", "source"))
            text = pa.concat_arrays([b.column("text").cast(pa.large_binary()) for b in held])
            if len(text) and (counted := _shard_counts(lang, source, text)):
                yield counted

    found = docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, docs long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _billionths(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """``floor(1e9 * count / total)`` by long division, three digits at a time."""
    quotient, rest = np.divmod(count, total)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, total)
        quotient = quotient * 1000 + digits
    return quotient


def source_divergence(
    docs: DataFrame, min_docs: int = 30, smoothing: int = 5, top_terms: int = 50, lang: str = "lang", source: str = "source", text: str = "text"
) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: what sets the sources of a language apart.

    Part ``pair`` has every other source of the language, with the sum over
    all frequent words of the difference in billionths; part ``term`` has the
    ``top_terms`` words that the source uses most beyond the language's share.
    Frequent words occur in at least ``min_docs`` documents of the language.
    """
    spark = docs.sparkSession
    ship_package(spark)
    read = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(n) for c, n in ((lang, "lang"), (source, "source"), (text, "text"))])
    counts = term_counts(read)
    kept = counts.groupBy("lang", "term").agg(
        F.collect_list(F.struct("source", "n")).alias("sources"), F.sum("n").alias("lang_n"), F.sum("docs").alias("docs")
    )
    kept = materialize(kept.where(F.col("docs") >= min_docs).drop("docs"), "frequent-terms")
    by_source = kept.select("lang", "term", "lang_n", F.inline("sources"))
    whole = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    groups = (
        read.select("lang", "source").distinct()
        .join(by_source.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left")
        .join(whole, "lang", "left")
        .fillna(0, ["total", "terms", "lang_total"])
        .withColumn("total", F.col("total") + smoothing * F.col("terms"))
        .withColumn("lang_total", F.col("lang_total") + smoothing * F.col("terms"))
    )
    groups = materialize(groups, "source-totals")
    totals: dict[str, dict[str, int]] = {}
    for r in groups.orderBy("lang", "source").toLocalIterator():
        totals.setdefault(r["lang"], {})[r["source"]] = r["total"]
    known = spark.sparkContext.broadcast(totals)

    def differences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for name in set(langs):
                sources = {s: i for i, s in enumerate(known.value[name])}
                total = np.array([*known.value[name].values()])
                rows = np.flatnonzero(langs == name)
                most = max(1, SHARES_AT_ONCE // len(sources))
                for at in range(0, len(rows), most):
                    lists = batch.column("sources").take(pa.array(rows[at : at + most]))
                    own = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
                    found = lists.flatten()
                    place = np.array([sources[s] for s in found.field("source").to_pylist()])
                    counts = np.full((len(sources), len(lists)), smoothing)
                    counts[place, own] += found.field("n").to_numpy()
                    shares = _billionths(counts, total[:, None])
                    for i, s in enumerate(sources):
                        if i + 1 < len(sources):
                            gaps = np.abs(shares[i + 1 :] - shares[i]).sum(axis=1)
                            others = [*sources][i + 1 :]
                            yield pa.RecordBatch.from_pydict(
                                {"lang": [name] * len(others), "a": [s] * len(others), "b": others, "value": pa.array(gaps)}
                            )

    gaps = kept.select("lang", "sources").mapInArrow(differences, "lang string, a string, b string, value long")
    gaps = gaps.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    way = lambda a, b: F.struct(F.col(a).alias("source"), F.col(b).alias("item"))
    both = gaps.select("lang", "value", F.inline(F.array(way("a", "b"), way("b", "a"))))
    names = groups.select("lang", "source")
    pairs = (
        names.join(names.withColumnRenamed("source", "item"), "lang").where(F.col("source") != F.col("item"))
        .join(both, ["lang", "source", "item"], "left")
        .select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))
    )
    share = lambda count, total: F.expr(f"1 + cast({count} + {smoothing} as decimal(20, 0)) * {BILLION} div {total}")
    terms = (
        by_source.join(groups, ["lang", "source"])
        .withColumn("value", share("n", "total") - share("lang_n", "lang_total"))
        .where("value > 0")
        .select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value")
    )
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    ranked = terms.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", F.row_number().over(order)).unionByName(ranked)
