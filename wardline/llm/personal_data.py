"""Finding and masking personal data in texts.

Regular expressions propose spans, validators confirm them (Luhn for payment
cards, mod 97 for bank accounts, ranges for addresses and digit counts for
phones), and words shortly before a span raise its score. Spans of the BASE
kinds are reported whatever their score; those of other kinds need ``least``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.llm.texts import read_table, slices


class Kind(NamedTuple):
    score: float
    context: re.Pattern


def _near(words: str) -> re.Pattern:
    return re.compile(rf"\b(?:{words})\b", re.IGNORECASE)


BASE = ["email", "ip", "card", "phone"]
KINDS = {
    "email": Kind(0.9, _near("e-?mail|mail|contact|write|address")),
    "ip": Kind(0.6, _near("ip|host|server|client|address|login")),
    "card": Kind(0.8, _near("card|visa|mastercard|amex|credit|debit|payment|karte|tarjeta|carte")),
    "phone": Kind(0.6, _near("phone|tel|call|mobile|fax|telefon|teléfono|téléphone")),
    "iban": Kind(0.7, _near("iban|account|bank|konto|cuenta|compte")),
}
#: Characters before a span in which context words count, and what one adds to the score.
CONTEXT_CHARS, CONTEXT_SCORE = 40, 0.2

# The look-behinds and possessive repeats only keep long runs of digits linear; they match what the plain forms do.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# a look-ahead, as the next account may begin within what is proposed here
_IBAN = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]){11,30}(?![A-Za-z0-9])))")
#: Characters of a bank account number by country code, without blanks.
IBAN_LENGTHS = {code: length for length, codes in {
    15: "NO", 16: "BE", 18: "DK FI FO FK GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV", 29: "BR EG PS QA UA",
    30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU"}.items() for code in codes.split()}


def luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def mod97(account: str) -> bool:
    """The check digits of international bank account numbers."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """An address is a domain with the run of name characters before it, from the last address on."""
    done = 0
    for found in _DOMAIN.finditer(text):
        start = at = found.start()
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        if start < at:
            done = found.end()
            yield start, done


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Account numbers end with a word: where their country's length says or, for other codes, at the last end that fits.

    What follows after a blank can look like more of the number.
    """
    done = 0
    for found in _IBAN.finditer(text):
        if found.start() < done:
            continue
        words, length = found[1].split(" "), IBAN_LENGTHS.get(found[1][:2])
        while words:
            account = "".join(words)
            if len(account) >= 15 and length in (None, len(account)) and mod97(account):
                done = found.start() + len(" ".join(words))
                yield found.start(), done
                break
            words.pop()


def spans(text: str | None, least: float = 0.7) -> list[tuple[str, int, int, float]]:
    """(kind, start, end, score) in code points, end exclusive, by kind and start; none for null."""
    found: list[tuple[str, int, int]] = []
    if not text:
        return []
    if "@" in text:
        found += (("email", *x) for x in _emails(text))
    found += (("ip", *m.span()) for m in _IP.finditer(text)
              if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")))
    found += (("card", *m.span()) for m in _CARD.finditer(text)
              if m.end() - m.start() >= 13 and 13 <= len(d := _digits(m[0])) <= 19 and luhn(d))
    if "+" in text:
        found += (("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m[0])) <= 15)
    found += (("iban", *x) for x in _accounts(text))
    scored = []
    for kind, start, end in found:
        known = KINDS[kind]
        near = known.context.search(text, max(0, start - CONTEXT_CHARS), start)
        score = min(1.0, known.score + CONTEXT_SCORE * bool(near))
        if kind in BASE or score >= least:
            scored.append((kind, start, end, round(score, 2)))
    return scored


def masked(text: str | None, least: float = 0.7) -> str | None:
    """``text`` with each stretch of personal data replaced by its kind in brackets."""
    out, at = [], 0
    for kind, start, end, _ in sorted(spans(text, least), key=lambda s: (s[1], -s[2])):
        if start >= at:
            out += [text[at:start], f"[{kind.upper()}]"]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


SPAN_TYPE = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))


def find_personal_data(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", least: float = 0.7) -> DataFrame:
    """(doc_id, found): found lists each span's kind, start, end and score; empty for null texts."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "text"):
            rows = [[dict(zip(("kind", "start", "end", "score"), s)) for s in spans(t, least)]
                    for t in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(rows, SPAN_TYPE)], names=["doc_id", "found"])

    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    return rows.mapInArrow(run, "doc_id long, found array<struct<kind:string,start:int,end:int,score:double>>")


def mask_personal_data(docs: DataFrame, text: str = "text", least: float = 0.7) -> DataFrame:
    """``docs`` with personal data in ``text`` masked; rows and other columns stay as they are."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, text):
            at = part.schema.get_field_index(text)
            texts = pa.array([masked(t, least) for t in part.column(at).to_pylist()], part.schema.field(at).type)
            yield part.set_column(at, part.schema.field(at), texts)

    return docs.mapInArrow(run, docs.schema)


def _joined(found: Column) -> Column:
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document: counts of the base kinds, their digest, and all spans."""
    found = find_personal_data(read_table(spark, data_dir, "documents"))
    kinds = F.transform("found", lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in BASE]
    base = F.filter("found", lambda s: s["kind"].isin(BASE))
    return found.select("doc_id", *counts, F.sha2(_joined(base), 256).alias("base_sha256"), _joined(F.col("found")).alias("spans"))
