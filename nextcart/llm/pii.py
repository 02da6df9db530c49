"""Find personal data in texts, and replace it.

Regular expressions propose spans, checksums confirm them where the kind has
one (Luhn for card numbers, mod 97 for bank accounts), and words just before
a span raise or lower its score.  The four basic kinds (``BASIC_KINDS``) are
reported wherever pattern and check agree; the others need a score of
``MIN_SCORE``, because their patterns alone also match harmless strings.

A null or empty text has no spans.  Spans of different kinds may overlap.
Work is linear in the text's length, also for very long runs of one class.
"""

from __future__ import annotations

import re
import string

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nextcart.llm.tables import read

BASIC_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASIC_KINDS, "iban", "secret")
MIN_SCORE = 0.6
CONTEXT_CHARS = 40

SPANS = T.ArrayType(
    T.StructType()
    .add("kind", T.StringType())
    .add("start", T.IntegerType())
    .add("end", T.IntegerType())
    .add("score", T.DoubleType())
)

# An address is found from its "@": the part before it is the run of these characters.
_LOCAL = frozenset(string.ascii_letters + string.digits + "._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGIT = re.compile(r"[0-9]")
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
_SECRET = re.compile(r"(?<![A-Za-z0-9_])[A-Za-z0-9_]{24,}(?![A-Za-z0-9_])")

# Length of an account number by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST",
        26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
        31: "MT SC", 32: "LC",
    }.items()
    for country in countries.split()
}

# Words that make a kind more likely when they stand just before a span.
_CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|server|host)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|credit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|call|tel|mobile)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank)\b", re.I),
    "secret": re.compile(r"(?:token|secret|passw(?:or)?d|api[_ -]?key|\bkey)\b", re.I),
}
# What pattern and check are worth before the context is read.
_BASE_SCORE = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.7, "secret": 0.3}
_CONTEXT_BONUS = 0.4


def luhn_valid(digits: str) -> bool:
    """True if the last digit is the Luhn check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def mod97_valid(account: str) -> bool:
    """True if an international bank account number leaves 1 modulo 97."""
    compact = account.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in compact[4:] + compact[:4])) % 97 == 1


def _emails(text: str):
    done = 0
    for match in _DOMAIN.finditer(text):
        start = match.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < match.start():
            done = match.end()
            yield start, done


def _accounts(text: str):
    """Bank account numbers, also where capitals or digits follow.

    The pattern runs on into such words.  So the number may end before any
    space in the match: first where its country's length says, then from the
    longest to the shortest.
    """
    match = _IBAN.search(text)
    while match:
        start, found = match.start(), match[0]
        ends = [len(found), *(i for i in range(len(found) - 1, 0, -1) if found[i] == " ")]
        sizes = {end: end - found.count(" ", 0, end) for end in ends}
        ends = [end for end in ends if sizes[end] >= 15]
        ends.sort(key=lambda end: sizes[end] != _IBAN_LENGTHS.get(found[:2]))
        valid = next((end for end in ends if mod97_valid(found[:end])), None)
        if valid:
            yield start, start + valid
        match = _IBAN.search(text, start + (valid or 4))


def _digit_spans(text: str):
    for m in _IP.finditer(text):
        parts = [p.lstrip("0") for p in m[0].split(".")]
        if all(len(p) <= 3 and int(p or 0) <= 255 for p in parts):
            yield "ip", m.start(), m.end()
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 14:
            digits = m[0].replace(" ", "").replace("-", "")
            if 14 <= len(digits) <= 19 and luhn_valid(digits):
                yield "card", m.start(), m.end()
    for m in _PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            yield "phone", m.start(), m.end()
    for start, end in _accounts(text):
        yield "iban", start, end
    for m in _SECRET.finditer(text):
        if sum(c.isdigit() for c in m[0]) >= 4 and not m[0].isdigit():
            yield "secret", m.start(), m.end()


def find_spans(text: str | None) -> list[tuple[str, int, int, float]]:
    """``(kind, start, end, score)`` of one text, in code points, ordered by start and kind."""
    if not text:
        return []
    found = [("email", s, e) for s, e in _emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found.extend(_digit_spans(text))
    scored = []
    for kind, start, end in found:
        before = text[max(0, start - CONTEXT_CHARS) : start]
        score = min(1.0, _BASE_SCORE[kind] + _CONTEXT_BONUS * bool(_CONTEXT[kind].search(before)))
        if kind in BASIC_KINDS or score >= MIN_SCORE:
            scored.append((kind, start, end, score))
    return sorted(scored, key=lambda s: (s[1], KINDS.index(s[0])))


def replace_spans(text: str, spans: list[tuple[str, int, int, float]]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    pieces, done = [], 0
    for kind, start, end, _ in spans:
        if start >= done:
            pieces.append(text[done:start])
            pieces.append(f"[{kind.upper()}]")
        done = max(done, end)
    return "".join(pieces) + text[done:]


@F.pandas_udf(SPANS)
def personal_spans(texts: pd.Series) -> pd.Series:
    """The spans of each text, as an array column."""
    return texts.map(lambda t: [dict(zip(("kind", "start", "end", "score"), s)) for s in find_spans(t)])


@F.pandas_udf(T.StringType())
def without_personal_data(texts: pd.Series) -> pd.Series:
    """Each text with its personal data replaced; null stays null."""
    return texts.map(lambda t: replace_spans(t, find_spans(t)) if t else t)


def find_personal_data(docs: DataFrame, text: str = "text", out: str = "pii_spans") -> DataFrame:
    """Add the array column ``out`` with the personal data of column ``text``."""
    return docs.withColumn(out, personal_spans(F.col(text)))


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace the personal data in column ``text``; all other columns and rows stay."""
    return docs.withColumn(text, without_personal_data(F.col(text)))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def _of_kinds(spans: Column, kinds: tuple[str, ...]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts by kind and the spans as text.

    ``base_sha256`` is the digest of the basic kinds' spans, to compare two
    runs without shipping the spans; ``spans`` lists all kinds.
    """
    found = find_personal_data(read(spark, data_dir, "documents").select("doc_id", "text")).drop("text")
    spans = F.col("pii_spans")
    counts = [F.size(_of_kinds(spans, (kind,))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    basic = _of_kinds(spans, BASIC_KINDS)
    return found.select(
        "doc_id",
        *counts,
        F.sha2(_joined(basic).cast("binary"), 256).alias("base_sha256"),
        _joined(spans).alias("spans"),
        F.array_max(F.transform(spans, lambda s: s["score"])).alias("top_score"),
    )
