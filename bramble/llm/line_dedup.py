"""Removes lines that many documents share, such as menus and licence texts.

1. Every task hashes the long lines of its documents into two Bloom filters:
   one of lines seen, one of lines seen in a second document. Merging two tasks
   marks a line as seen twice also where each of them saw it once, so no
   repeated line is missed. Filters are merged segment by segment, each in a
   task of its own.
2. Only lines in the second filter can be repeated. Their 128-bit digests alone
   are shuffled, counted exactly, and the document that keeps the line is chosen.
3. Every document loses the confirmed lines that another document keeps.

The filters grow with the text up to ``MAX_FILTER_BITS``, which serves about 10
GB of text well. Fuller filters suspect more lines: results stay exact, and at
worst the digests of all long lines are shuffled, a fraction of their text.

Defined cases: a null or empty text is one empty line; a null stays null. Lines
are compared without ASCII white space around them and without regard to the
case of A to Z. A line counts once per document, and rows with the same id are
one document. Rows without an id keep their lines and count for none. An empty
table gives an empty result. Other columns pass through; ones named like the
added ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from bramble.llm.common import materialize
from bramble.session import ship_package

#: Bytes of text per bit of a filter: about ten bits for a line of 80 bytes.
BYTES_PER_BIT = 8
MIN_FILTER_BITS, MAX_FILTER_BITS = 1 << 20, 1 << 30
#: Bits that each line sets.
PROBES = 3
#: Bytes of a filter that are merged in one task.
SEGMENT = 1 << 16


def line_digests(text: bytes, min_chars: int) -> list[bytes | None]:
    """The digest of every line's key; None for keys of fewer characters."""
    out = []
    for line in text.split(b"\n"):
        key = line.strip()
        size = len(key)
        # A character has one to four bytes.
        long = size >= min_chars and (size >= 4 * min_chars or key.isascii() or len(key.decode("utf-8", "replace")) >= min_chars)
        out.append(xxh3_128_digest(key.lower()) if long else None)
    return out


def _document_lines(batch: pa.RecordBatch, min_chars: int) -> tuple[np.ndarray, list[bytes]]:
    """The distinct long lines of every document: its row in the batch, and the digest."""
    counts, found = [], []
    for text in batch.column("text").cast(pa.large_binary()).to_pylist():
        own = set(line_digests(text, min_chars)) if text else set()
        own.discard(None)
        counts.append(len(own))
        found += own
    return np.repeat(np.arange(len(counts)), counts), found


def _places(digests: list[bytes], bits: int) -> np.ndarray:
    """The bits of every digest, one column for each."""
    halves = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 2)
    steps = np.arange(PROBES, dtype=np.uint64)
    return (halves[:, :1] + steps * (halves[:, 1:] | np.uint64(1))) & np.uint64(bits - 1)


def _put(bitmap: np.ndarray, places: np.ndarray) -> None:
    np.bitwise_or.at(bitmap, (places >> np.uint64(3)).ravel(), (1 << (places & np.uint64(7))).astype(np.uint8).ravel())


def _holds(bitmap: np.ndarray, places: np.ndarray) -> np.ndarray:
    return ((bitmap[places >> np.uint64(3)] >> (places & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)


def seen_twice(texts: DataFrame, min_chars: int, bits: int) -> np.ndarray:
    """The filter of lines that at least two rows of ``texts(text)`` hold, as a bitmap."""

    def local_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(bits // 8, np.uint8), np.zeros(bits // 8, np.uint8)
        for batch in batches:
            _, digests = _document_lines(batch, min_chars)
            if digests:
                places = _places(digests, bits)
                _, first, times = np.unique(places[:, 0] + (places[:, 1] << np.uint64(32)), return_index=True, return_counts=True)
                distinct = places[first]
                _put(twice, distinct[(times > 1) | _holds(once, distinct)])
                _put(once, distinct)
        parts = once.reshape(-1, SEGMENT), twice.reshape(-1, SEGMENT)
        for k in np.flatnonzero(parts[0].any(axis=1)):
            again = parts[1][k].tobytes() if parts[1][k].any() else None
            yield pa.RecordBatch.from_pydict(
                {"segment": pa.array([k], pa.int32()), "once": [parts[0][k].tobytes()], "twice": pa.array([again], pa.binary())}
            )

    def merge(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(SEGMENT, np.uint8), np.zeros(SEGMENT, np.uint8)
        for batch in batches:
            for seen, again in zip(batch.column("once").to_pylist(), batch.column("twice").to_pylist()):
                seen = np.frombuffer(seen, np.uint8)
                twice |= once & seen
                once |= seen
                if again:
                    twice |= np.frombuffer(again, np.uint8)
        if twice.any():
            yield pa.RecordBatch.from_pydict({"segment": pa.array([key[0].as_py()], pa.int32()), "twice": [twice.tobytes()]})

    local = texts.mapInArrow(local_filters, "segment int, once binary, twice binary")
    merged = np.zeros((bits // 8 // SEGMENT, SEGMENT), np.uint8)
    for row in local.groupBy("segment").applyInArrow(merge, "segment int, twice binary").toLocalIterator():
        merged[row["segment"]] = np.frombuffer(row["twice"], np.uint8)
    return merged.ravel()


def _without(texts: pd.Series, dropped: pd.Series, min_chars: int) -> pd.DataFrame:
    kept, counts = [], []
    for text, drop in zip(texts, dropped):
        if text is None or drop is None:
            kept.append(None)
            counts.append(0)
            continue
        data, gone = text.encode("utf-8", "surrogatepass"), {bytes(d) for d in drop}
        lines = [x for x, d in zip(data.split(b"\n"), line_digests(data, min_chars)) if d not in gone]
        kept.append(b"\n".join(lines).decode("utf-8", "surrogatepass"))
        counts.append(data.count(b"\n") + 1 - len(lines))
    return pd.DataFrame({"text": pd.Series(kept, dtype=object), "n": counts})


def drop_repeated_lines(
    docs: DataFrame, min_docs: int = 5, min_chars: int = 40, doc_id: str = "doc_id", text: str = "text",
    max_filter_bits: int = MAX_FILTER_BITS,
) -> DataFrame:
    """``docs`` without repeated lines in ``text``, plus ``n_lines`` before and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_docs`` documents or
    more hold stays only in the one with the largest id. Its other lines keep
    their order and exact form.
    """
    spark = docs.sparkSession
    ship_package(spark)
    known = docs.where(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    size = known.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = min(max(MIN_FILTER_BITS, 1 << (size // BYTES_PER_BIT).bit_length()), max_filter_bits)
    repeated = spark.sparkContext.broadcast(seen_twice(known.select("text"), min_chars, bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, digests = _document_lines(batch, min_chars)
            if digests:
                chosen = np.flatnonzero(_holds(repeated.value, _places(digests, bits)))
                lines = pa.array([digests[k] for k in chosen], pa.binary())
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(row[chosen])), lines], ["doc_id", "line"])

    key = docs.schema[doc_id].dataType.simpleString()
    found = materialize(known.mapInArrow(suspects, f"doc_id {key}, line binary"), "suspected-lines")
    # Both sides of the join are tables, so that Spark can split a line that
    # very many documents share.
    confirmed = found.groupBy("line").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
    confirmed = materialize(confirmed.where(F.col("n") >= min_docs).drop("n"), "repeated-lines")
    lost = found.join(confirmed, "line").where(F.col("doc_id") < F.col("keeper"))
    lost = lost.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_lost"), F.lit(0).cast("long").alias("_spread"))

    # Rows without an id match nothing; a hash keeps them from meeting in one task.
    spread = F.when(F.col(doc_id).isNull(), F.xxhash64(text)).otherwise(F.lit(0).cast("long"))
    joined = docs.drop("n_lines", "n_dropped").withColumn("_own", spread)
    same = joined[doc_id].eqNullSafe(lost["_id"]) & (joined["_own"] == lost["_spread"])
    joined = joined.join(lost.hint("shuffle_hash"), same, "left")
    cut = F.pandas_udf(lambda t, d: _without(t, d, min_chars), "text string, n long")
    joined = joined.withColumn("_cut", cut(F.when(F.col("_lost").isNotNull(), F.col(text)), F.col("_lost")))
    before = F.size(F.split(F.coalesce(F.col(text), F.lit("")), "\n", -1)).cast("long")
    return (
        joined.withColumn("n_lines", before)
        .withColumn("n_dropped", F.col("_cut.n"))
        .withColumn(text, F.coalesce("_cut.text", F.col(text)))
        .drop("_own", "_id", "_spread", "_lost", "_cut")
    )
