"""Finds credentials in texts and prices how hard each value is to guess.

Three patterns find assignments, access key ids and long hexadecimal runs.
Values that stand in a credential context without matching them (a passphrase
in prose, a quoted value with punctuation) are judged by their guess cost: a
dynamic program splits the value into common words, dates, repeats, keyboard
walks and brute-force characters so that the number of guesses an attacker
needs is least. Only values that stay hard to guess are reported, so
placeholders such as ``changeme123`` and ordinary words are not.

Defined cases: a null or empty text has no secrets; repeated rows get equal
results; an empty table gives an empty one; offsets count code points, with an
exclusive end. All other columns pass through; one already named like the
output column is replaced.
"""

from __future__ import annotations

import math
import re
from bisect import bisect_right
from collections.abc import Iterator
from itertools import accumulate

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bramble.session import ship_package

KINDS = ("assign", "access", "hex", "context")
BASE_KINDS = KINDS[:3]

ASSIGN = re.compile(
    r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
)
# A run that is long enough starts where the pattern without a length would
# start, so the minimum can stand in the pattern.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
CONTEXT = re.compile(
    r"""(?ai:pass(?:word|wd|phrase|code)|\bpwd|secret|token|credential|(?:api|access|private)[ _-]?key)"""
    r"""(?ai:["']?[ \t]*(?:[:=]|=>|\bis\b|\bwas\b)[ \t]*)["'`]?([^\s"'`<>]{8,})"""
)

MIN_LOG10_GUESSES = 10.0

#: Common words of passwords, most frequent first; a word costs its rank.
COMMON_WORDS = (
    "password the you love pass admin welcome monkey dragon master hello login secret test user root change me "
    "changeme default example sample your my new old token key api access abc letmein sunshine princess football "
    "baseball shadow superman batman summer winter spring autumn iloveyou trust no one guest public private temp "
    "demo dummy placeholder replace value here insert none null true false company server database prod dev"
).split()
#: Joints, endings, beginnings and words of ordinary text, which long words and
#: compounds are made of; they rank after the common ones.
PROSE_PARTS = (
    "-of-the- -to-the- -in-the- -of- -to- -and- -in- -by- -for- -on- https:// http:// www. .com .org .html and/or ation ations ition "
    "ically ability ibility abilities ibilities ational ization isation ments ment ness able ible ance ence ences ingly ously "
    "fully ional ionally ative atively ician ology ological ography ographic ousness iveness fulness lessness worthy ship ships "
    "ement ements ution ssion ction ctions ctive cation ication ification ified ifying ating ated ering tional istic "
    "istically arian ature ental entally mente miento mientos amiento aciones iciones idades idad ación ción ements issement "
    "issant ellement ement euse iques ique ungen ungs lichkeit ichkeit igkeit igkeiten keit keiten schaft schaften lichen licher "
    "liches lich ischen ischer isches ierung ierungen ieren iert heit heiten inter under over trans counter super micro multi "
    "hyper pseudo electro photo techno socio extra ultra anti auto mis dis non pre pro con com sub self well high low long short "
    "full half user time work world life hand part child woman place week case point number group problem fact people year "
    "water money story month night study book word business issue side kind head house service friend father mother power hour "
    "game line member city community name president team minute idea body information back parent face others level office door "
    "health person history party result morning reason research girl moment teacher force education open close free simple "
    "strong weak large small great good better best first last next early late young important different public able known "
    "given made based related specific defined established describ respons represent environ develop govern manage require "
    "communic administr organ institut construct product character particul approxim experi express impress accept account "
    "accomplish acknowledg appropri authent author autom avail certain circum commerc compet compreh comput concentr condition "
    "config confident connect consequen consider consist contin contribut conven correct correspond cert demonstr depend "
    "determin differen direct discrimin distinguish distribut document effect elabor embarrass encourag encrypt enterpr enthusias "
    "entertain equipment especial essential exampl excell explan extraordinar familiar fundament generat identif illustr "
    "implement inform infrastruct initial instruct intellig interest interpret introduc investig knowledge legisl licens "
    "mathemat measure mechan misunderst necessar negoti neighbo nevertheless notwithstanding observ occasion operat opportun "
    "parliament particip perform perman philosoph photograph possib practic predict prefer preserv principl probab process "
    "profession program pronunc protect psycholog qualif quantit recogn recommend refriger register relation reproduc reput "
    "resist restrict revolution satisf schedul scient secur separat signific situat special stand statist straight strateg "
    "structur subsequen substan success suffic surpris surround sustain system techn temper thermo throughout together "
    "tradition transform transpar transport understood unfortunate universit variable vegetab vulner whatsoever "
    "confidential undisclosed password protected passphrase credential unknown hidden stored somewhere elsewhere everything "
    "nothing something anything everyone required optional redacted removed encrypted string variable horse battery staple "
    "arbeit anwend benutz bedeut bestimm daten schutz grund gesell wissen verordnung versicher verant wort regier entwickl "
    "unter über zusammen gegen selbst staat recht bundes kranken haus sicher heits geschwindig wirtschaft öffentlich "
    "gouvern établ dével compréh caract commun sécur respons naturel conoc desarroll gobiern funcion establec estable contra "
    "seña entre mot passe clave secreto geheim kennwort passwort wachtwoord"
).split()


def _ranked(words: list[str]) -> tuple[dict[str, int], dict[str, int]]:
    """The rank of every word, and the longest word's length by its first two characters."""
    return {w: k + 1 for k, w in reversed([*enumerate(words)])}, {w[:2]: len(w) for w in sorted(words, key=len)}


_PASSWORD_WORDS, _ALL_WORDS = _ranked(COMMON_WORDS), _ranked([*COMMON_WORDS, *PROSE_PARTS])
#: Neighbouring keys in reading order; a walk may run either way.
KEY_ROWS = ("qwertyuiop", "asdfghjkl", "zxcvbnm", "1234567890", "abcdefghijklmnopqrstuvwxyz")
_STEPS = {a + b for row in KEY_ROWS for a, b in [*zip(row, row[1:]), *zip(row[1:], row)]}
_DATE = re.compile(
    r"(?:19|20)\d\d[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:0[1-9]|[12]\d|3[01])|(?:0[1-9]|[12]\d|3[01])[-/.]?(?:0[1-9]|1[0-2])[-/.]?(?:19|20)\d\d|(?:19|20)\d\d"
)
_LEET = str.maketrans("4301$@5!7", "aeolsasit")

#: Decimal logarithms of the choices for one character.
_SPOKEN, _FREE, _SIGN, _JOINT = map(math.log10, (7, 26, 33, 3))
#: Three consonants in a row or more, as free choices have and words rarely do.
_CROWDED = re.compile(r"(?ai:[b-df-hj-np-tv-xz]{3,})")


def _character_costs(value: str, prose: bool) -> list[float]:
    # Letters of invented but pronounceable words need fewer guesses than
    # free choices from the alphabet.
    if not prose:
        return [1.0 if c.isdigit() else _SPOKEN if c.islower() else _FREE if c.isalpha() else _SIGN for c in value]
    costs = []
    for before, c in zip(" " + value, value):
        if not c.isalpha():
            costs.append(_JOINT if c in "-_" else _SIGN)
        elif c.isupper():
            costs.append(_SPOKEN if before.isupper() else _FREE)
        else:
            # Scripts without case may put no spaces between words.
            costs.append(_SPOKEN if c.islower() else 0.0)
    for m in _CROWDED.finditer(value):
        costs[m.start() + 2 : m.end()] = [_FREE] * (m.end() - m.start() - 2)
    return costs


def _run_ends(holds: list[bool]) -> list[int]:
    """For every place, the next one at or after it where ``holds`` is false."""
    ends = [len(holds)] * (len(holds) + 1)
    for i in range(len(holds) - 1, -1, -1):
        ends[i] = ends[i + 1] if holds[i] else i
    return ends


def log10_guesses(value: str) -> float:
    """Decimal logarithm of the guesses for the cheapest split of ``value``.

    Keyboard walks and repeats are located once, so the time grows with the
    length of the value only.
    """
    low = value.lower()
    plain = low.translate(_LEET)
    n = len(value)
    best = [0.0] + [math.inf] * n
    new_part = math.log10(2)
    # Values without a digit may be ordinary text, which has more words.
    prose = not any(map(str.isdigit, value))
    ranks, longest = _ALL_WORDS if prose else _PASSWORD_WORDS
    costs = _character_costs(value, prose)
    walks = _run_ends([low[i : i + 2] in _STEPS for i in range(n - 1)])
    repeats = [(w, _run_ends([a == b for a, b in zip(value, value[w:])])) for w in (1, 2, 3, 4) if w < n]

    def offer(end: int, cost: float) -> None:
        best[end] = min(best[end], cost)

    for i in range(n):
        at = best[i]
        mixed = i > 0 and value[i].isdigit() != value[i - 1].isdigit()
        offer(i + 1, at + costs[i] + new_part * mixed)
        reach = max(longest.get(low[i : i + 2], 0), longest.get(plain[i : i + 2], 0))
        for end in range(i + 2, min(n, i + reach) + 1):
            rank = ranks.get(low[i:end]) or 2 * ranks.get(plain[i:end], 0)
            if rank:
                cased = value[i:end] != low[i:end]
                offer(end, at + math.log10(rank + 1) + new_part * (1 + cased))
        if found := _DATE.match(value, i):
            offer(found.end(), at + math.log10(365 * 100 if found.end() - i > 4 else 100) + new_part)
        end = walks[i] + 1
        if end - i >= 3:
            offer(end, at + math.log10(40 * (end - i)) + new_part)
        for width, same in repeats:
            if i + width >= n:
                break
            end = i + width + (same[i] - i) // width * width
            if end - i >= max(3, 2 * width):
                unit = sum(costs[i : i + width])
                offer(end, at + unit + math.log10((end - i) // width) + new_part)
    return best[n]


def find_secrets(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, log10_guesses)`` of one text, by start, then kind."""
    text = text or ""
    found = [
        ("assign", m.start(), m.end(), log10_guesses(m[1])) for m in ASSIGN.finditer(text) if len(m[1]) >= 6
    ]
    found += [("access", m.start(), m.end(), log10_guesses(m[0])) for m in ACCESS.finditer(text)]
    found += [("hex", m.start(), m.end(), log10_guesses(m[0])) for m in HEX.finditer(text)]
    taken = sorted((s, e) for _, s, e, _ in found)
    starts, reach = [s for s, _ in taken], list(accumulate((e for _, e in taken), max))
    for m in CONTEXT.finditer(text):
        cost = log10_guesses(m[1].rstrip(".,;:!?)"))
        start, end = m.start(1), m.start(1) + len(m[1].rstrip(".,;:!?)"))
        # A pattern may end inside the value, which then counts as a whole.
        earlier = bisect_right(starts, start)
        if cost >= MIN_LOG10_GUESSES and not (earlier and reach[earlier - 1] >= end):
            found.append(("context", start, end, cost))
    return sorted(found, key=lambda x: (x[1], KINDS.index(x[0])))


def _scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
    for batch in texts:
        yield pd.Series([find_secrets(t) for t in batch], dtype=object)


def _redact(texts: Iterator[pd.Series], mask: str) -> Iterator[pd.Series]:
    for batch in texts:
        out = []
        for text in batch:
            parts, at = [], 0
            for _, start, end, _ in find_secrets(text):
                if end > at:
                    parts += [text[at:start] if start > at else "", mask if start >= at else ""]
                    at = end
            out.append(text if not parts else "".join([*parts, text[at:]]))
        yield pd.Series(out, dtype=object)


def with_secrets(docs: DataFrame, text: str = "text", out: str = "secrets") -> DataFrame:
    """Add ``out``: array of ``(kind, start, end, log10_guesses)``, in order."""
    ship_package(docs.sparkSession)
    scan = F.pandas_udf(_scan, "array<struct<kind:string,start:long,end:long,log10_guesses:double>>")
    return docs.withColumn(out, scan(F.col(text)))


def redact_secrets(docs: DataFrame, text: str = "text", mask: str = "<secret>") -> DataFrame:
    """Replace every secret in ``text``; texts without one stay as they are."""
    ship_package(docs.sparkSession)

    def redacted(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        return _redact(texts, mask)

    redacted.__annotations__ = {}
    return docs.withColumn(text, F.pandas_udf(redacted, "string", F.PandasUDFType.SCALAR_ITER)(F.col(text)))


def span_list(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
