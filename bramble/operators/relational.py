"""Relational analytics expressed as DataFrame plans.

Relational division, coverage ratios, densest ranges and message decoding.
Each operator takes DataFrames and column names and returns a DataFrame;
scalars that the plan needs (a divisor size, a maximum) stay inside the plan
as scalar subqueries.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.operators.ordering import with_positions


def divide(candidates: DataFrame, facts: DataFrame, required: DataFrame, who: str, what: str) -> DataFrame:
    """Relational division: candidates holding a fact for every required value.

    ``candidates(who)``, ``facts(who, what)``, ``required(what)``. Repeated
    facts count once; an empty divisor returns every candidate. The facts are
    semi-joined to the divisor first, so only relevant rows are shuffled.
    """
    req = required.select(what).distinct()
    n_required = req.select(F.count(F.lit(1))).scalar()
    hits = (
        facts.join(req, what, "left_semi")
        .groupBy(who)
        .agg(F.count_distinct(what).alias("_hits"))
    )
    return (
        candidates.select(who).distinct()
        .join(hits, who, "left")
        .where(F.coalesce(F.col("_hits"), F.lit(0)) == n_required)
        .select(who)
    )


def densest_range(places: DataFrame, coord: str, weight: str, max_points: int = 20) -> DataFrame:
    """Closed ranges ``[lo, hi]`` of existing coordinates with the most weight.

    ``places`` has one row per place with its coordinate and weight. A range
    holds every place whose coordinate lies in it and is valid when it holds at
    most ``max_points`` places. Every valid range with the largest total
    weight is returned as ``(lo, hi, weight)``.

    Since every coordinate holds at least one place, a valid range spans at
    most ``max_points`` distinct coordinates: each start is paired with its
    next ``max_points - 1`` coordinates by an equi-join on global positions,
    which costs O(n * max_points) instead of a cubic range join.
    """
    per_coord = places.groupBy(coord).agg(
        F.count(F.lit(1)).alias("cnt"), F.sum(weight).cast("long").alias("w")
    )
    pos = with_positions(per_coord, coord, ["cnt", "w"])
    starts = pos.select(
        F.col(coord).alias("lo"),
        "pos",
        (F.col("cum_cnt") - F.col("cnt")).alias("cnt_before"),
        (F.col("cum_w") - F.col("w")).alias("w_before"),
        F.explode(F.sequence(F.lit(0), F.lit(max_points - 1))).alias("_off"),
    ).select("lo", "cnt_before", "w_before", (F.col("pos") + F.col("_off")).alias("end_pos"))
    ends = pos.select(F.col("pos").alias("end_pos"), F.col(coord).alias("hi"), "cum_cnt", "cum_w")
    ranges = (
        starts.join(ends, "end_pos")
        .where(F.col("cum_cnt") - F.col("cnt_before") <= max_points)
        .select("lo", "hi", (F.col("cum_w") - F.col("w_before")).alias(weight))
    )
    best = ranges.select(F.max(weight)).scalar()
    return ranges.where(F.col(weight) == best)


def _packed(rows: DataFrame, msg: str, first: str, second: str) -> DataFrame:
    """``(msg, first, second)`` with one row per message and its values as two arrays.

    Every task packs the rows it reads before messages are gathered, so that only a
    few pieces of a message meet, never its single rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).dictionary_encode()
            row = ids.indices.to_numpy()
            ends = np.cumsum(np.bincount(row, minlength=len(ids.dictionary)))
            offsets = pa.array(np.concatenate([[0], ends]), pa.int32())
            order = pa.array(np.argsort(row, kind="stable"))
            lists = [pa.ListArray.from_arrays(offsets, batch.column(i).take(order)) for i in (1, 2)]
            yield pa.RecordBatch.from_arrays([ids.dictionary, *lists], names=[msg, first, second])

    types = dict(rows.dtypes)
    schema = f"`{msg}` {types[msg]}, `{first}` array<{types[first]}>, `{second}` array<{types[second]}>"
    pieces = rows.where(F.col(msg).isNotNull()).select(msg, first, second).mapInArrow(pack, schema)
    gathered = pieces.groupBy(msg).agg(F.collect_list(F.struct(first, second)).alias("_p"))
    return gathered.select(msg, F.flatten(f"_p.{first}").alias(first), F.flatten(f"_p.{second}").alias(second))


def decode(message: DataFrame, cipher: DataFrame, msg: str = "doc_id") -> DataFrame:
    """Replace each code by its letter and join the letters in ``seq`` order.

    ``message(msg, seq, value)``, ``cipher(msg, letter, value)``: every message
    has its own cipher. Letters are kept exactly (spaces and commas included);
    a code that the cipher lacks gives no letter. Each side is gathered into one
    row per message, so the join is one row per message rather than one per
    character.
    """

    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            texts = []
            for seq, codes, values, letters in zip(frame["seq"], frame["value"], frame["_key"], frame["letter"]):
                key = {value: letter or "" for value, letter in zip(values.tolist(), letters)}
                if len(key) < len(values):
                    raise ValueError("a cipher has two letters for one code")
                texts.append("".join([key.get(code, "") for code in codes[np.lexsort((codes, seq))].tolist()]))
            yield pd.DataFrame({msg: frame[msg], "decoded": texts})

    keys = _packed(cipher, msg, "letter", "value").withColumnRenamed("value", "_key")
    both = _packed(message, msg, "seq", "value").join(keys, msg)
    return both.mapInPandas(read, f"`{msg}` {dict(message.dtypes)[msg]}, decoded string")


def key_duplicates(df: DataFrame, key: str, check: str) -> DataFrame:
    """``(check, value, n)`` for every ``key`` value held by more than one row."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select(F.lit(check).alias("check"), F.col(key).cast("string").alias("value"), "n")
    )


def dangling_references(child: DataFrame, col: str, parent: DataFrame, parent_col: str, check: str) -> DataFrame:
    """``(check, value, n)`` for every non-NULL ``col`` value absent from the parent."""
    keys = parent.select(F.col(parent_col).alias(col)).where(F.col(col).isNotNull()).distinct()
    return (
        child.where(F.col(col).isNotNull())
        .groupBy(col)
        .agg(F.count(F.lit(1)).alias("n"))
        .join(keys, col, "left_anti")
        .select(F.lit(check).alias("check"), F.col(col).cast("string").alias("value"), "n")
    )


def plain_form(name: Column) -> Column:
    """A name in lower case, without white space around it and with single spaces inside."""
    return F.lower(F.trim(F.regexp_replace(name, r"(?U)\s+", " ")))


def name_repairs(names: DataFrame, catalogue: DataFrame) -> DataFrame:
    """``(name, repaired)`` for the ``names(name)`` that one catalogue name explains.

    Names in ``catalogue(name)`` need no repair. Others are looked up by their
    plain form and, if nothing has it, once more without a final "s". A name that
    several catalogue names could explain is left alone.
    """
    known = catalogue.where(F.col("name").isNotNull()).select("name").distinct()
    forms = known.groupBy(plain_form(F.col("name")).alias("form")).agg(F.count(F.lit(1)).alias("n"), F.min("name").alias("found"))
    unknown = names.where(F.col("name").isNotNull()).select("name").distinct().join(known, "name", "left_anti")
    asked = unknown.withColumn("form", plain_form(F.col("name"))).withColumn("short", F.regexp_extract("form", "(?s)^(.*)s$", 1))
    whole = forms.select("form", F.col("n").alias("n1"), F.col("found").alias("found1"))
    short = forms.select(F.col("form").alias("short"), F.col("n").alias("n2"), F.col("found").alias("found2"))
    # Without a final "s" the second form must match nothing.
    asked = asked.withColumn("short", F.when(F.col("form").endswith("s"), F.col("short")))
    tried = asked.join(whole, "form", "left").join(short, "short", "left")
    repaired = F.when(F.col("n1").isNull(), F.when(F.col("n2") == 1, F.col("found2"))).when(F.col("n1") == 1, F.col("found1"))
    return tried.select("name", repaired.alias("repaired")).where(F.col("repaired").isNotNull())


def missing_pairs(groups: DataFrame, members: DataFrame, present: DataFrame) -> DataFrame:
    """``(group, member)``: the pairs of a known group and member that ``present`` lacks.

    The members, one catalogue, travel as an array; each group takes away what it
    has, so no pair is built that is not part of the result. NULLs match nothing.
    """
    whole = members.where(F.col("member").isNotNull()).agg(F.sort_array(F.collect_set("member")).alias("all"))
    own = present.groupBy("group").agg(F.collect_set("member").alias("own"))
    asked = groups.where(F.col("group").isNotNull()).select("group").distinct().join(own, "group", "left")
    rest = F.array_except(whole.scalar(), F.coalesce("own", F.array().cast("array<string>")))
    return asked.select("group", F.explode(rest).alias("member"))
