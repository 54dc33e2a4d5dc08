"""Mixes sources to target weights by balanced sampling.

Each source gets a target number of words: its share of the mix by weight,
but never more than ``max_repeats`` times what it has; what a full source
cannot take goes to the others by weight. A document of a source with rate
``r`` (target over size) is taken ``floor(r)`` times for certain and once more
with probability ``r - floor(r)``.

Those draws use the cube method: probabilities move inside the null space of
two constraints, the number of words and of documents, until almost every one
is 0 or 1, so both totals hold exactly on the way. Documents do this in
blocks; the few left open in each block meet in the next round, and
only the last ones of a source are rounded freely ("landing").

Defined cases: null texts have size 0; a null source is a source of its own,
ordered last; an empty table gives an empty result; a mix of empty texts has
targets of 0. Equal input gives an equal mix, whatever the partitioning.
"""

from __future__ import annotations

import math
import random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bramble.llm.common import materialize, words_of
from bramble.session import ship_package

#: Documents that move their probabilities together in one task.
BLOCK = 10_000
#: Documents of different magnitudes that each block holds back for the landing.
HELD = 14


def source_targets(
    units: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 2.0
) -> DataFrame:
    """``(source, n_units, source_size, target)`` from ``units(source, size)``.

    The mix holds ``share`` times all words. Sources take the weights in turn,
    ordered by code point, nulls last. The windows here run over one row per
    source.
    """
    per = units.groupBy("source").agg(F.count(F.lit(1)).alias("n_units"), F.sum("size").cast("long").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = per.withColumn("weight", F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int")))
    # Sources fill up in the order of capacity over weight. The level is right
    # at the first source that it leaves below its capacity.
    capacity = F.col("source_size") * F.lit(float(max_repeats))
    filling = Window.orderBy(capacity / F.col("weight"), F.col("source").asc_nulls_last())
    before = filling.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) * F.lit(float(share)) - F.coalesce(F.sum(capacity).over(before), F.lit(0.0))) / (
        F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    )
    levels = weighted.withColumn("capacity", capacity).withColumn("level", level)
    found = F.min(F.when(F.col("level") * F.col("weight") <= F.col("capacity"), F.struct(F.col("capacity") / F.col("weight"), "level"))).over(whole)
    target = F.coalesce(F.least(F.col("capacity"), F.col("weight") * F.col("_found")["level"]), F.col("capacity"))
    return levels.withColumn("_found", found).select("source", "n_units", "source_size", target.alias("target"))


def _landing(sizes: list[float], chances: list[float]) -> list[float]:
    """The subset whose sizes, then whose number, come nearest to what is due."""
    totals, numbers = np.zeros(1), np.zeros(1)
    for size in sizes:
        totals, numbers = np.concatenate([totals, totals + size]), np.concatenate([numbers, numbers + 1])
    off = np.abs(totals - np.dot(sizes, chances))
    best = int(np.lexsort([np.abs(numbers - sum(chances)), off])[0])
    return [float(best >> k & 1) for k in range(len(sizes))]


def flight(sizes: list[float], chances: list[float], draw: random.Random, land: bool) -> list[float]:
    """Move inclusion chances to 0 or 1, keeping sum(size * chance) and sum(chance).

    At most two chances stay open, and those of one document of every
    magnitude, which are held back. With ``land`` they are rounded together:
    sizes of all magnitudes can add up to almost any remainder.
    """
    p = list(chances)
    open_ = [i for i, x in enumerate(p) if 0 < x < 1]
    held = list({math.frexp(sizes[i])[1]: i for i in open_ if sizes[i]}.values())[-HELD:]
    waiting = iter([i for i in open_ if i not in set(held)])
    active: list[int] = []
    while True:
        while len(active) < 3 and (i := next(waiting, None)) is not None:
            active.append(i)
        if len(active) == 3:
            a, b, c = (sizes[i] for i in active)
            v = [b - c, c - a, a - b]
            if not any(v):
                v = [1.0, -1.0, 0.0]
        elif len(active) == 2 and sizes[active[0]] == sizes[active[1]]:
            v = [1.0, -1.0]
        else:
            break
        up = min(((1 - p[i]) / x if x > 0 else -p[i] / x) for i, x in zip(active, v) if x)
        down = min((p[i] / x if x > 0 else (p[i] - 1) / x) for i, x in zip(active, v) if x)
        step = up if draw.random() * (up + down) < down else -down
        for i, x in zip(active, v):
            p[i] += step * x
            p[i] = 0.0 if p[i] < 1e-9 else 1.0 if p[i] > 1 - 1e-9 else p[i]
        active = [i for i in active if 0 < p[i] < 1]
    if land:
        last = active + held
        for i, x in zip(last, _landing([sizes[i] for i in last], [p[i] for i in last])):
            p[i] = x
    return p


def mix(
    units: DataFrame, share: float = 1.5, weights: tuple[float, ...] = (5, 2, 1), max_repeats: float = 2.0, seed: int = 17
) -> DataFrame:
    """Add ``source_size``, ``target`` and ``copies`` to ``units(unit_id, source, size)``.

    ``copies`` is how often the mix takes the unit. The units should be narrow:
    they are written once and shuffled once.
    """
    spark = units.sparkSession
    ship_package(spark)
    targets = materialize(source_targets(units, share, weights, max_repeats), "mix-targets")
    rate = F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(max_repeats)))).otherwise(0.0)
    matched = targets.withColumnRenamed("source", "_source")
    rated = units.join(matched, units["source"].eqNullSafe(matched["_source"])).drop("_source")
    state = rated.withColumn("copies", F.floor(rate).cast("long")).withColumn("chance", rate - F.floor(rate))
    most = targets.agg(F.max("n_units")).first()[0] or 0
    schema = T.StructType([f for f in state.schema if f.name != "_block"])
    done, round_ = [], 0
    while True:
        # A source's open units after each round are known from its size:
        # a few for every block.
        blocks = F.greatest(F.ceil(F.col("n_units") / BLOCK), F.lit(1)).cast("long")
        dealt = state.withColumn("_block", F.pmod(F.xxhash64("unit_id", "size", F.lit(seed + round_)), blocks)).withColumn("_last", blocks == 1)
        number = round_

        def settle(block: pd.DataFrame) -> pd.DataFrame:
            # Large documents settle first, so the last ones, which are
            # rounded, are small.
            block = block.sort_values(["size", "unit_id"], ascending=False, kind="stable", ignore_index=True)
            draw = random.Random(f"{seed}-{number}-{block['source'][0]}-{block['_block'][0]}")
            block["chance"] = flight(block["size"].tolist(), block["chance"].tolist(), draw, bool(block["_last"][0]))
            block["n_units"] = (HELD + 2) * math.ceil(block["n_units"][0] / BLOCK)
            return block[schema.names]

        settled = materialize(dealt.groupBy("source", "_block").applyInPandas(settle, schema), "mix-round")
        done.append(settled.where("chance in (0.0, 1.0)"))
        if most <= BLOCK:
            break
        most = (HELD + 2) * math.ceil(most / BLOCK)
        state, round_ = settled.where("chance not in (0.0, 1.0)"), round_ + 1
    out = done[0]
    for more in done[1:]:
        out = out.unionByName(more)
    return out.withColumn("copies", F.col("copies") + F.col("chance").cast("long")).drop("chance", "n_units")


def mix_documents(
    docs: DataFrame, doc_id: str = "doc_id", source: str = "source", text: str = "text", **options: object
) -> DataFrame:
    """The mix itself: every document as often as it is taken, with all its columns.

    Rows with equal id, source and text are decided together.
    """
    keyed = docs.withColumn("_text_hash", F.xxhash64(F.col(text)))
    named = keyed.withColumn("_unit", F.concat_ws("-", F.col(doc_id).cast("string"), "_text_hash"))
    size = F.size(words_of(F.col(text))).cast("long")
    units = named.select(F.col("_unit").alias("unit_id"), F.col(source).alias("source"), size.alias("size"))
    units = units.groupBy("unit_id", "source").agg(F.sum("size").alias("size"))
    taken = mix(units, **options).where("copies > 0").select(
        F.col("unit_id").alias("_taken"), F.col("source").alias("_source"), "copies"
    )
    same = (named["_unit"] == taken["_taken"]) & named[source].eqNullSafe(taken["_source"])
    repeated = named.join(taken, same).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[named[c] for c in docs.columns])
