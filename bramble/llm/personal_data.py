"""Finds personal data by weak supervision, in built-in functions only.

Four strict patterns (e-mail address, IP address, payment card, international
phone number) always count. Looser candidates (national phone numbers, social
security numbers, named persons) are judged: labelers vote on every span, from
its form, from gazetteers and from the words before it. Expectation
maximisation estimates how reliable each labeler is without any labelled data,
and a logistic classifier trained on its posteriors makes the final decision.

Spans with the same votes are alike to both models, so they are fitted on the
counts of vote patterns, at most a few hundred rows. Texts are read once, and
each stays in its row.

Defined cases: a null or empty text has no spans; offsets count code points,
with an exclusive end; repeated rows get equal results; an empty table gives an
empty one. All other columns pass through; one named like the output is
replaced.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.llm.common import let, materialize

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "national", "ssn", "person")
#: Characters before a span that the context labelers read. Earlier spans of its
#: kind and what only joins a list do not count, so all of a list has one context.
CONTEXT = 40
_LIST_JOINT = r"^[\s,;/&|*-]*+(?:(?:and|or|und|oder|et|ou|y|o)\s++)?+$"
_MARK = "\x01"

GIVEN_NAMES = (
    "James|John|Robert|Michael|William|David|Richard|Joseph|Thomas|Charles|Daniel|Matthew|Anthony|Mark|Paul|Steven|Andrew|"
    "Mary|Patricia|Jennifer|Linda|Elizabeth|Barbara|Susan|Jessica|Sarah|Karen|Nancy|Lisa|Margaret|Sandra|Ashley|Emily|"
    "Hans|Klaus|Peter|Ursula|Sabine|Pierre|Jean|Marie|Sophie|Carlos|Maria|Juan|Carmen|Luis|Ana"
)
#: Possessive repetition keeps long runs linear. A match may start at the end
#: of the one before it, or where no address character stands before it.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "national": r"(?<![0-9+.(-])\(?[2-9][0-9]{2}\)?[\x20.-][0-9]{3}[\x20.-][0-9]{4}(?![0-9-])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "person": rf"\b(?:{GIVEN_NAMES})\x20[A-Z][a-z]+(?:\x20[A-Z][a-z]+)?+\b",
}
_SUPPORTS = r"(?i)\b(?:phone|tel|telephone|call|fax|mobile|cell|contact|e-?mail|mail|ssn|social security|name|named|mr|mrs|ms|dr|born|patient|customer|card|visa|ip|host|address|reach)\b[^\n]*$"
_OPPOSES = r"(?i)\b(?:version|isbn|order|invoice|part|model|figure|page|section|chapter|build|item|ref)\b[^\n]*$"
LABELERS = ("form", "gazetteer", "context", "counter_context")


def _digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    each = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(2 * d.cast("int") - F.when(d.cast("int") > 4, 9).otherwise(0)),
    )
    return F.aggregate(each, F.lit(0), lambda total, d: total + d) % 10 == 0


def _sound(kind: str, span: Column) -> Column:
    """What a match must satisfy beyond its pattern."""
    if kind == "ip":
        part = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])"
        return span.rlike(rf"^{part}(?:\.{part}){{3}}$")
    if kind == "card":
        return let(_digits(span), lambda d: F.when(F.length(d).between(14, 19), _passes_luhn(d)).otherwise(False))
    if kind == "phone":
        return F.length(_digits(span)).between(10, 15)
    return F.lit(True)


def _matches(text: Column, kind: str) -> Column:
    """``(start, end, value, before)`` of every sound match of one kind."""
    # Marks around the matches split the text into gaps and matches in turn.
    parts = F.split(F.regexp_replace(text, PATTERNS[kind], f"{_MARK}$0{_MARK}"), _MARK)
    nothing = F.array().cast("array<struct<start:long,end:long,value:string,before:string>>")

    def step(acc: Column, part: Column) -> Column:
        end = acc["at"] + F.length(part["value"])
        span = F.struct(acc["at"].alias("start"), end.alias("end"), part["value"].alias("value"), acc["last"].alias("before"))
        found = F.when((part["i"] % 2 == 1) & _sound(kind, part["value"]), F.concat(acc["found"], F.array(span))).otherwise(acc["found"])
        skipped = (part["i"] % 2 == 1) | part["value"].rlike(_LIST_JOINT)
        read = F.right(F.concat(acc["last"], F.right(part["value"], F.lit(CONTEXT))), F.lit(CONTEXT))
        return F.struct(end.alias("at"), F.when(skipped, acc["last"]).otherwise(read).alias("last"), found.alias("found"))

    def located(ps: Column) -> Column:
        start = F.struct(F.lit(0).cast("long").alias("at"), F.lit("").alias("last"), nothing.alias("found"))
        numbered = F.transform(ps, lambda p, i: F.struct(p.alias("value"), i.alias("i")))
        return F.when(F.size(ps) == 1, nothing).otherwise(F.aggregate(numbered, start, step, lambda acc: acc["found"]))

    return let(parts, located)


def _votes(kind: str, span: Column) -> Column:
    """Every labeler's vote on a span: 1 for personal data, -1 against, 0 for none."""
    digits = _digits(span["value"])
    if kind == "person":
        form = F.when(span["value"].rlike(r"^\S+ \S+ \S+$"), 1).otherwise(0)
        listed = F.when(span["value"].rlike(r"(?:Street|Road|Avenue|University|County|River|Park|Day)$"), -1).otherwise(0)
    else:
        form = F.when(digits.rlike(r"^(\d)\1*$"), -1).when(F.lit(kind in ("email", "card", "phone", "ip")), 1).otherwise(
            F.when(digits.rlike("^(?:000|666|9)") if kind == "ssn" else digits.rlike("^..[01]"), -1).otherwise(0)
        )
        listed = F.when(digits.rlike("^(?:123456789|1234567890|078051120|219099999)"), -1).otherwise(0)
    return F.struct(
        form.alias("form"), listed.alias("gazetteer"), F.when(span["before"].rlike(_SUPPORTS), 1).otherwise(0).alias("context"),
        F.when(span["before"].rlike(_OPPOSES), -1).otherwise(0).alias("counter_context"),
    )


def candidates(docs: DataFrame, text: str = "text", out: str = "spans") -> DataFrame:
    """Add every candidate span: ``(start, order, kind, end, votes)``, in order."""
    clean = F.replace(F.coalesce(F.col(text), F.lit("")), F.lit(_MARK), F.lit("\x02"))

    def described(t: Column, order: int, kind: str) -> Column:
        return F.transform(
            _matches(t, kind),
            lambda s: F.struct(
                s["start"].alias("start"), F.lit(order).alias("order"), F.lit(kind).alias("kind"), s["end"].alias("end"),
                _votes(kind, s).alias("votes"),
            ),
        )

    def all_kinds(t: Column) -> Column:
        return F.concat(*[described(t, order, kind) for order, kind in enumerate(KINDS)])

    return docs.withColumn(out, F.sort_array(let(clean, all_kinds)))


def estimate_posteriors(votes: np.ndarray, counts: np.ndarray, sure: np.ndarray, rounds: int = 50) -> np.ndarray:
    """Probability of personal data for each vote pattern, by expectation maximisation.

    Each labeler has a chance to vote right when it votes. ``sure`` patterns
    are personal data by definition and anchor the estimate.
    """
    accuracy, prior = np.full(votes.shape[1], 0.8), 0.5
    p = np.where(sure, 1.0, 0.5)
    for _ in range(rounds):
        odds = np.log(prior / (1 - prior)) + votes @ np.log(accuracy / (1 - accuracy))
        p = np.where(sure, 1.0, 1 / (1 + np.exp(-odds)))
        right = (counts[:, None] * ((votes > 0) * p[:, None] + (votes < 0) * (1 - p[:, None]))).sum(axis=0)
        voted = (counts[:, None] * (votes != 0)).sum(axis=0)
        # Eight earlier votes, most of them right, keep rare labelers in bounds.
        accuracy = np.clip((right + 6) / (voted + 8), 0.55, 0.99)
        loose = ~sure
        prior = float(np.clip(((counts * p)[loose].sum() + 2) / (counts[loose].sum() + 4), 0.05, 0.95))
    return p


def train_classifier(features: np.ndarray, target: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression on soft targets, by Newton steps."""
    w = np.zeros(features.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(features @ w, -30, 30)))
        hessian = (features * (counts * p * (1 - p))[:, None]).T @ features + np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, features.T @ (counts * (target - p)) - w), -3, 3)
    return w


def _fit(found: DataFrame, spans: str) -> dict[str, float]:
    """Classifier weights by feature: the labelers, the loose kinds and a bias."""
    patterns = (
        found.select(F.explode(spans).alias("s"))
        .groupBy("s.kind", *[F.col(f"s.votes.{v}").alias(v) for v in LABELERS]).count()
        .orderBy("kind", *LABELERS).collect()
    )
    loose = KINDS[len(BASE_KINDS) :]
    if not patterns:
        return {name: 0.0 for name in ("bias", *LABELERS, *loose)}
    votes = np.array([[r[v] for v in LABELERS] for r in patterns], float)
    counts = np.log1p(np.array([r["count"] for r in patterns], float))
    sure = np.array([r["kind"] in BASE_KINDS for r in patterns])
    kinds = np.array([[float(r["kind"] == k) for k in loose] for r in patterns])
    features = np.hstack([np.ones((len(votes), 1)), votes, kinds])
    weights = train_classifier(features, estimate_posteriors(votes, counts, sure), counts)
    return dict(zip(("bias", *LABELERS, *loose), map(float, weights)))


def with_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", out: str = "personal_data", threshold: float = 0.5) -> DataFrame:
    """Every document's other columns with ``out``: ``(kind, start, end)`` of its spans.

    The text itself is left out, so that what is written between the two
    passes stays small.
    """
    found = materialize(candidates(docs, text, out).drop(text), "personal-data-candidates")
    weights = _fit(found, out)

    def accepted(s: Column) -> Column:
        total = F.lit(weights["bias"])
        for v in LABELERS:
            total = total + F.lit(weights[v]) * s["votes"][v]
        for k in KINDS[len(BASE_KINDS) :]:
            total = total + F.when(s["kind"] == k, weights[k]).otherwise(0.0)
        supported = (s["votes"]["context"] == 1) | (s["votes"]["form"] == 1)
        return supported & (total > float(np.log(threshold / (1 - threshold))))

    base = lambda s: s["order"] < len(BASE_KINDS)

    def decided(spans: Column) -> Column:
        strict = F.filter(spans, base)
        apart = lambda s: ~F.exists(strict, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"]))
        return F.filter(spans, lambda s: base(s) | (accepted(s) & apart(s)))

    slim = lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    return found.withColumn(out, F.transform(decided(F.col(out)), slim))
