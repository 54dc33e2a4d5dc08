"""Packs tokenised documents into sequences of a fixed capacity.

Only lengths matter for packing, and there are no more lengths than the
capacity has tokens. So the plan is made from the number of pieces of each
length: for every length, longest first, single lengths, pairs and triples
that exactly fill the gap are looked up among the lengths still available and
consumed in bulk; what no combination fills is placed by best fit. The plan
has a few thousand entries however large the corpus is. Every piece then
finds its place from its length and its rank among the pieces of that length.

Defined cases: a null text is an empty one, a single closing id. Repeated
rows are packed as often as they occur. An empty table gives an empty result.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from bramble.llm.common import materialize
from bramble.session import ship_package

SEPARATOR_ID = 0
#: Words kept per worker; beyond that the cache starts anew.
CACHED_WORDS = 600_000
#: Pieces of one length that are ranked in one task.
RANKED_TOGETHER = 200_000


def _word_and_marks(tokenizer: Tokenizer) -> re.Pattern[str]:
    """A word and the punctuation behind it, which the tokenizer encodes apart.

    Letters whose normal form holds a mark are left out, as the tokenizer joins
    that mark to the punctuation.
    """
    letters = [c for c in map(chr, range(0x110000)) if c.isalpha()]
    forms = tokenizer.normalizer.normalize_str(" ".join(letters)).split(" ") if tokenizer.normalizer else letters
    joining = "".join(c for c, form in zip(letters, forms) if not form.isalpha())
    return re.compile(rf"([^\W\d_{joining}]+)([!-&(-/:-@\[-^{{-~]+)")


class _Encoder:
    """A word-level tokenizer with the ids of words met before.

    Words live in two generations: when the newer one is full it replaces the
    older one, and words still in use move back. Memory stays bounded and
    frequent words stay known.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        self.parted = _word_and_marks(self.tokenizer)
        self.recent: dict[str, bytes] = {"": b""}
        self.older: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        encoded = self.tokenizer.encode_batch_fast(words, add_special_tokens=False)
        self.recent.update((w, struct.pack(f"<{len(e.ids)}I", *e.ids)) for w, e in zip(words, encoded))

    def text_ids(self, text: str) -> bytes:
        for c in "\t\n\x0b\f\r":
            text = text.replace(c, " ")
        words = text.split(" ")
        if len(self.recent) > CACHED_WORDS:
            self.older, self.recent = self.recent, {"": b""}
        recent, older = self.recent, self.older
        if missing := {w for w in words if w not in recent}:
            recent.update((w, older[w]) for w in missing if w in older)
            parts = {w: m.groups() for w in missing if w not in recent and (m := self.parted.fullmatch(w))}
            whole = {x for w in missing for x in parts.get(w, (w,)) if x not in recent}
            recent.update((w, older[w]) for w in whole if w in older)
            if new := [w for w in whole if w not in recent]:
                self._learn(new)
            recent.update((w, recent[x] + recent[y]) for w, (x, y) in parts.items())
        return b"".join([recent[w] for w in words])


_encoders: dict[int, _Encoder] = {}


def default_tokenizer() -> str:
    """The word-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_texts(texts: list[str], definition: str) -> list[bytes]:
    """Ids of every text as little-endian 32-bit numbers.

    The tokenizer drops white space and never joins across it, so words can
    be encoded once and looked up afterwards.
    """
    key = hash(definition)
    if key not in _encoders:
        _encoders[key] = _Encoder(definition)
    return [_encoders[key].text_ids(t) for t in texts]


def token_pieces(
    docs: DataFrame, tokenizer_json: str | None = None, capacity: int = 2048, doc_id: str = "doc_id", text: str = "text",
    with_ids: bool = False,
) -> DataFrame:
    """``(doc_id, piece, start, length, ids_crc32[, ids])``: documents cut at the capacity.

    ``tokenizer_json`` is a word-level ``tokenizers`` file on the driver; its
    definition (a few MB) travels with the job. Each document ends with the
    separator id. ``with_ids`` adds the ids themselves.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_json or default_tokenizer(), encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())
    end = np.array([SEPARATOR_ID], "<u4").tobytes()
    columns = ["doc_id", "piece", "start", "length", "ids_crc32"] + ["ids"] * with_ids

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            ids = encode_texts(["" if t is None else t for t in batch["text"]], definition.value)
            for key, data in zip(batch["doc_id"], ids):
                data += end
                for k, at in enumerate(range(0, len(data), 4 * capacity)):
                    part = data[at : at + 4 * capacity]
                    row = (key, k, at // 4, len(part) // 4, zlib.crc32(part))
                    rows.append((*row, np.frombuffer(part, "<u4").astype("int32")) if with_ids else row)
            yield pd.DataFrame(rows, columns=columns)

    key_type = docs.schema[doc_id].dataType.simpleString()
    schema = f"doc_id {key_type}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    chosen = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInPandas(cut, schema)


class _Available:
    """Lengths still to place, with the sums of one, two and three of them."""

    def __init__(self, counts: dict[int, int], capacity: int):
        self.n = np.zeros(capacity + 1, np.int64)
        for length, count in counts.items():
            self.n[length] = count

    def pair(self, total: int, least: int = 1) -> tuple[int, int] | None:
        a = np.arange(least, total // 2 + 1)
        if not len(a):
            return None
        b = total - a
        fits = np.flatnonzero((self.n[a] > 0) & (self.n[b] > 0) & ((a != b) | (self.n[a] > 1)))
        return (int(b[fits[0]]), int(a[fits[0]])) if len(fits) else None

    def filling(self, gap: int) -> tuple[int, ...] | None:
        """Available lengths, at most three, whose sum is exactly ``gap``."""
        if gap == 0:
            return ()
        if self.n[gap] > 0:
            return (gap,)
        if found := self.pair(gap):
            return found
        for third in np.flatnonzero(self.n[: gap // 3 + 1]):
            self.n[third] -= 1
            found = self.pair(gap - int(third), int(third))
            self.n[third] += 1
            if found:
                return (*found, int(third))
        return None


def packing_plan(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """``(lengths in a sequence, how many such sequences)`` that use up ``counts``."""
    left = _Available(counts, capacity)
    plan: list[tuple[tuple[int, ...], int]] = []
    loose: list[tuple[int, int]] = []
    for length in range(capacity, 0, -1):
        while left.n[length] > 0:
            left.n[length] -= 1
            rest = left.filling(capacity - length)
            left.n[length] += 1
            if rest is None:
                loose.append((length, int(left.n[length])))
                left.n[length] = 0
                break
            need = Counter((length, *rest))
            times = int(min(left.n[x] // k for x, k in need.items()))
            for x, k in need.items():
                left.n[x] -= k * times
            plan.append((tuple(sorted(need.elements(), reverse=True)), times))
    # Best fit, longest first, on groups of equally filled sequences.
    open_: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    for length, count in loose:
        while count:
            gap = min((g for g in open_ if g >= length), default=None)
            if gap is None:
                each = capacity // length
                for size in filter(None, (each if count >= each else 0, count % each)):
                    times = count // each if size == each and count >= each else 1
                    open_.setdefault(capacity - size * length, []).append(((length,) * size, times))
                count = 0
                continue
            content, times = open_[gap].pop()
            used = min(times, count)
            if times > used:
                open_[gap].append((content, times - used))
            if not open_[gap]:
                del open_[gap]
            open_.setdefault(gap - length, []).append(((*content, length), used))
            count -= used
    return plan + [group for groups in open_.values() for group in groups]


def _slots(plan: list[tuple[tuple[int, ...], int]]) -> pd.DataFrame:
    """For each length, which ranks go to which sequences and offsets."""
    taken: Counter = Counter()
    rows, sequence = [], 0
    for content, times in plan:
        offset = 0
        for length, each in sorted(Counter(content).items(), reverse=True):
            rows.append((length, taken[length], each, sequence, offset))
            taken[length] += each * times
            offset += each * length
        sequence += times
    slots = pd.DataFrame(rows, columns=["length", "first", "each", "sequence", "offset"])
    return slots.sort_values(["length", "first"], ignore_index=True)


def pack(pieces: DataFrame, capacity: int = 2048) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with a ``length`` of 1 to ``capacity``.

    ``pieces`` also needs ``doc_id``, ``piece`` and ``ids_crc32``, which put
    pieces of equal length in a fixed order; it is read twice. Other columns
    pass through.
    """
    ship_package(pieces.sparkSession)
    counts = {int(r["length"]): r["count"] for r in pieces.groupBy("length").count().collect()}
    slots = pieces.sparkSession.sparkContext.broadcast(_slots(packing_plan(counts, capacity)))
    slices = max([1, *(-(-n // RANKED_TOGETHER) for n in counts.values())])
    sliced = pieces.withColumn("_slice", F.pmod(F.xxhash64("doc_id", "piece", "ids_crc32"), F.lit(slices)))
    before = Window.partitionBy("length").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sliced.groupBy("length", "_slice").count().select(
        "length", "_slice", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_slice").orderBy("doc_id", "piece", "ids_crc32")
    ranked = sliced.withColumn("_row", F.row_number().over(within) - 1).join(starts, ["length", "_slice"])
    placed = ranked.withColumn("_rank", F.col("_row") + F.col("_before"))

    @F.pandas_udf("struct<sequence_id:long,offset:long>")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        s = slots.value
        width = max(counts.values()) + 1
        at = np.searchsorted(s["length"].to_numpy() * width + s["first"].to_numpy(), length * width + rank, "right") - 1
        chosen = s.iloc[at]
        k = rank.to_numpy() - chosen["first"].to_numpy()
        each = chosen["each"].to_numpy()
        return pd.DataFrame({
            "sequence_id": chosen["sequence"].to_numpy() + k // each,
            "offset": chosen["offset"].to_numpy() + k % each * length.to_numpy(),
        })

    kept = [c for c in pieces.columns if c not in ("sequence_id", "offset")]
    return placed.withColumn("_at", place("length", "_rank")).select(*kept, "_at.sequence_id", "_at.offset")


def pack_documents(docs: DataFrame, tokenizer_json: str | None = None, capacity: int = 2048) -> DataFrame:
    """Tokenise, cut and pack whole documents; one row per piece."""
    return pack(materialize(token_pieces(docs, tokenizer_json, capacity), "token-pieces"), capacity)
