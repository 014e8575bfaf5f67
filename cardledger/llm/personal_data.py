"""Finding and masking personal data in texts.

Patterns propose spans; a check confirms those that have one (Luhn for card
numbers, remainder 97 for bank accounts, ranges for addresses and digit counts);
words nearby raise the score.  Within a kind, spans are leftmost and do not
overlap; spans of different kinds may.

A null text has no spans and stays null when masked; an empty table gives an
empty result; equal texts get equal spans; other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardledger.llm.words import slices

KINDS = ("email", "ip", "card", "phone", "iban")
SPANS = "array<struct<kind: string, start: int, end: int, score: double>>"
_SPANS = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))

_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])")
#: Characters of a bank account number by the country code it begins with.
ACCOUNT_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
LEAST_ACCOUNT = 12

#: Score of a span by its pattern and check alone, and the words before it that add to it.
SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.9}
CONTEXT = {
    "email": re.compile(r"\b(?:e-?mail|contact|write)\b", re.I),
    "ip": re.compile(r"\b(?:ip|address|host|server|client)\b", re.I),
    "card": re.compile(r"\b(?:card|visa|mastercard|amex|credit|payment)\b", re.I),
    "phone": re.compile(r"\b(?:phone|tel|call|mobile|fax)\b", re.I),
    "iban": re.compile(r"\b(?:iban|account|bank|transfer)\b", re.I),
}
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.1


def luhn(digits: str) -> bool:
    """Whether the digits pass the check that card numbers carry."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def mod_97(account: str) -> bool:
    """Whether an international bank account number passes its check."""
    moved = account[4:] + account[:4]
    return int("".join(str(int(c, 36)) for c in moved)) % 97 == 1


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses: the longest run of allowed characters before an at sign that a domain follows."""
    end, at = 0, text.find("@")
    while at >= 0:
        if (domain := _DOMAIN.match(text, at + 1)) and at > end:
            start = at
            while start > end and text[start - 1] in _LOCAL_PART:
                start -= 1
            if start < at:
                end = domain.end()
                yield start, end
        at = text.find("@", max(at + 1, end))


def _accounts(text: str, begin: int, end: int, listed: bool) -> Iterator[tuple[int, int]]:
    while proposed := _IBAN.search(text, begin, end):
        begin, found = proposed.start(), proposed[0]
        after = begin + 1
        while (found[:2] in ACCOUNT_LENGTHS) == listed and len(account := found.replace(" ", "")) >= LEAST_ACCOUNT:
            if len(account) == ACCOUNT_LENGTHS.get(account[:2], len(account)) and mod_97(account):
                after = begin + len(found)
                yield begin, after
                break
            found = found.rpartition(" ")[0]
        begin = after


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank account numbers, each as long as its country has them.

    Words in capitals and numbers after an account look like more of its groups, and
    those before it like its beginning, so all ends and beginnings are tried.  Between
    the accounts of listed countries, those of others have the longest end that passes.
    """
    done = 0
    for start, end in [*_accounts(text, 0, len(text), True), (len(text), len(text))]:
        yield from _accounts(text, done, start, False)
        if start < end:
            yield start, end
        done = end


def _digits(text: str) -> str:
    return re.sub("[^0-9]", "", text)


def find_spans(text: str) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) of all spans, by kind as in ``KINDS``, then by start."""
    found = [("email", a, b) for a, b in emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15]
    found += [("iban", a, b) for a, b in accounts(text)]
    near = lambda kind, start: bool(CONTEXT[kind].search(text, max(0, start - CONTEXT_CHARS), start))
    return [(kind, a, b, min(1.0, SCORES[kind] + CONTEXT_SCORE * near(kind, a))) for kind, a, b in found]


def find_personal_data(documents: DataFrame) -> DataFrame:
    """doc_id and the spans of each text: kind, start and end in characters (end exclusive), score."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ("kind", "start", "end", "score")
        for batch in slices(batches):
            spans = [[dict(zip(names, s)) for s in find_spans(text or "")] for text in batch.column("text").to_pylist()]
            yield pa.record_batch([batch.column("doc_id"), pa.array(spans, _SPANS)], names=["doc_id", "spans"])

    return documents.select("doc_id", "text").mapInArrow(find, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, spans {SPANS}")


def mask_text(text: str, min_score: float) -> str:
    """The text with each span of at least ``min_score`` replaced by its kind in brackets."""
    out, done = [], 0
    for start, end, kind in sorted((a, -b, kind) for kind, a, b, score in find_spans(text) if score >= min_score):
        if start >= done:
            out += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, -end)
    return "".join([*out, text[done:]]) if out else text


def mask_personal_data(documents: DataFrame, min_score: float = 0.5) -> DataFrame:
    """The documents with personal data in their texts masked; all other columns stay as they are."""
    order = documents.columns

    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [None if t is None else mask_text(t, min_score) for t in batch.column("text").to_pylist()]
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return documents.mapInArrow(mask, documents.schema).select(*[f"`{c}`" for c in order])


def personal_data_summary(found: DataFrame) -> DataFrame:
    """Counts and digests of ``find_personal_data``: counts by kind, a hash of the four basic kinds' spans, all spans as text."""
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    basic = F.filter("spans", lambda s: s["kind"] != "iban")
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    counts = [count(kind) for kind in KINDS]
    return found.select("doc_id", *counts[:4], F.sha2(listed(basic), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"), counts[4])
