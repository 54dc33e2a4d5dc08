"""Quality rules as a ledger: measure once, decide many times.

``with_ledger`` evaluates every rule on every document once and stores the
measurements together with one failure bit per rule. Policies are versioned
sets of rules; applying one is a bitwise test on the stored bits, so a policy
can be changed or compared without reading a text again. ``ablation`` counts
from the same bits what each rule rejects and what it alone rejects.

Everything is computed inside one row with built-in functions: there is no
shuffle, and a document's cost is near-linear in its length (one sort of its
word windows).

Defined cases: a null or empty text has no words, so every measurement is 0
and the length rule fails. Repeated rows get equal ledgers. An empty table
gives an empty result. Other columns pass through; one already named like the
ledger column is replaced.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.common import let, words_of

WINDOW = 3

#: Rule name -> test that is true where a document fails. The order fixes the
#: bit of each rule, so new rules go to the end.
RULES = {
    "too_few_words": lambda m: m["n_words"] < 50,
    "repeated_windows": lambda m: 100 * m["n_repeat_words"] > 50 * m["n_words"],
    "symbols": lambda m: 100 * m["n_symbols"] > 25 * m["n_words"],
    "duplicate_lines": lambda m: (m["n_dup_lines"] > 3) & (2 * m["n_dup_lines"] > m["n_lines"]),
    "upper_case": lambda m: 2 * m["n_upper"] > m["word_chars"],
    "word_length": lambda m: (m["word_chars"] < 2 * m["n_words"]) | (m["word_chars"] > 15 * m["n_words"]),
}

#: Policy version -> rules that reject. Published versions never change.
POLICIES = {
    1: ("too_few_words", "repeated_windows"),
    2: tuple(RULES),
}


def policy_mask(version: int) -> int:
    """The failure bits that reject a document under a policy version."""
    order = list(RULES)
    return sum(1 << order.index(name) for name in POLICIES[version])


def _repeated_words(words: Column) -> Column:
    """How many words lie in a window of three words that occurs again in the text.

    Equal windows meet by sorting numbers that hold a window's hash in the
    upper bits and its position in as many lower bits as this text needs;
    neighbours then compare their full hashes.
    """
    hashes = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0))),
        lambda w, i: F.xxhash64(w, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def covered(h: Column, low: Column) -> Column:
        full = lambda packed: F.get(h, packed.bitwiseAND(low).cast("int"))

        def again(packed: Column) -> Column:
            pairs = F.transform(
                packed, lambda x, i: F.when(x.bitwiseXOR(F.get(packed, i + 1)) <= low, F.array(x, F.get(packed, i + 1)))
            )
            return let(F.array_distinct(F.flatten(F.filter(pairs, lambda p: p.isNotNull()))), equal)

        def equal(close: Column) -> Column:
            same = lambda x, k: F.coalesce(full(x) == full(F.get(close, k)), F.lit(False))
            return F.filter(close, lambda x, i: same(x, i + 1) | same(x, i - 1))

        upper = F.lit((1 << 63) - 1).bitwiseAND(F.bitwise_not(low))
        packed = let(upper, lambda u: F.sort_array(F.transform(h, lambda x, i: x.bitwiseAND(u).bitwiseOR(i))))
        starts = F.transform(let(packed, again), lambda x: x.bitwiseAND(low))
        return F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(*[i + k for k in range(WINDOW)])))))

    def counted(h: Column) -> Column:
        low = F.pow(F.lit(2.0), F.ceil(F.log2(F.size(h) + 1.0))).cast("long") - 1
        return F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(low, lambda m: covered(h, m)))

    return let(hashes, counted)


def _measured(text: Column) -> Column:
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))

    def row(words: Column) -> Column:
        return let(
            lines,
            lambda ls: F.struct(
                F.size(words).cast("long").alias("n_words"),
                F.aggregate(words, F.lit(0).cast("long"), lambda acc, w: acc + F.length(w)).alias("word_chars"),
                F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
                F.size(ls).cast("long").alias("n_lines"),
                (F.size(ls) - F.size(F.array_distinct(ls))).cast("long").alias("n_dup_lines"),
                _repeated_words(words).cast("long").alias("n_repeat_words"),
                F.regexp_count(text, F.lit(r"\p{Lu}")).cast("long").alias("n_upper"),
            ),
        )

    return let(words_of(text), row)


def with_ledger(docs: DataFrame, text: str = "text", out: str = "ledger") -> DataFrame:
    """Add the struct ``out``: every measurement and ``bits``, the rules failed."""

    def judged(m: Column) -> Column:
        bits = sum(
            (F.when(fails(m), F.lit(1 << k)).otherwise(F.lit(0)) for k, fails in enumerate(RULES.values())),
            F.lit(0),
        )
        names = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_upper")
        return F.struct(bits.cast("long").alias("bits"), *[m[n].alias(n) for n in names])

    return docs.withColumn(out, let(_measured(F.coalesce(F.col(text), F.lit(""))), judged))


def accepted(ledger: str = "ledger", version: int = 2) -> Column:
    """True where a policy version keeps the document."""
    return F.col(ledger)["bits"].bitwiseAND(policy_mask(version)) == 0


def ablation(ledgers: DataFrame, ledger: str = "ledger", version: int = 2) -> DataFrame:
    """``(rule, rejected, rejected_alone)`` of a policy version.

    ``rejected_alone`` is how many more documents the policy would keep
    without that rule. Documents are first counted by their bits, so at most
    one row per combination of rules is expanded.
    """
    order = list(RULES)
    failed = F.col("bits").bitwiseAND(policy_mask(version))
    counts = ledgers.groupBy(F.col(ledger)["bits"].alias("bits")).count().select(failed.alias("bits"), "count")
    rules = F.array(*[F.struct(F.lit(n).alias("rule"), F.lit(1 << order.index(n)).alias("bit")) for n in POLICIES[version]])
    each = counts.select("bits", "count", F.explode(rules).alias("r"))
    return each.groupBy(F.col("r.rule").alias("rule")).agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("rejected"),
        F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_alone"),
    )
