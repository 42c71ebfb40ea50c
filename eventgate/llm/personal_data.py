"""Personal data in texts: patterns propose spans, checks confirm them, and words nearby adjust their score.

Email addresses, IP addresses, card numbers and international phone numbers are
told by their form alone. Bank accounts must pass their checksum. What could as well
be something else, such as a phone number without a country code, counts only where
words before it say so.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.tables import documents

# Kinds in the order in which spans with the same start are listed.
KINDS = ["email", "ip", "card", "phone", "iban", "national_id", "local_phone", "birth_date"]
FOUND = "array<struct<kind: string, start: int, end: int, score: double>>"
LEAST_SCORE = 0.5

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
AT_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# What stands before a match is checked after its first character: the search for that one is then fast.
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
IBAN = re.compile(r"[A-Z](?<![A-Za-z0-9]{2})[A-Z][0-9]{2}(?: ?[A-Z0-9]){11,30}")
NATIONAL_ID = re.compile(r"[0-8](?<![0-9-].)(?!(?<=0)00|(?<=6)66)[0-9]{2}-(?!00)[0-9]{2}-(?!0000)[0-9]{4}(?![0-9-])")
LOCAL_PHONE = re.compile(r"[(0-9](?<![0-9+(].)(?:(?<=\()[0-9]{2,5}\) ?|(?<!\()[0-9]{1,4}[ ./-])[0-9]{3,4}[ .-]?[0-9]{3,5}(?![0-9])")
BIRTH_DATE = re.compile(r"[0-9](?<![0-9]{2})(?:(?:(?<=1)9|(?<=2)0)[0-9]{2}-[01][0-9]-[0-3][0-9]|[0-9]?[./][0-3]?[0-9][./](?:19|20)[0-9]{2})(?![0-9])")

# Length of a bank account number by country.
IBAN_LENGTHS = {
    "AD": 24, "AE": 23, "AL": 28, "AT": 20, "AZ": 28, "BA": 20, "BE": 16, "BG": 22, "BH": 22, "BR": 29, "BY": 28, "CH": 21,
    "CR": 22, "CY": 28, "CZ": 24, "DE": 22, "DK": 18, "DO": 28, "EE": 20, "EG": 29, "ES": 24, "FI": 18, "FO": 18, "FR": 27,
    "GB": 22, "GE": 22, "GI": 23, "GL": 18, "GR": 27, "GT": 28, "HR": 21, "HU": 28, "IE": 22, "IL": 23, "IQ": 23, "IS": 26,
    "IT": 27, "JO": 30, "KW": 30, "KZ": 20, "LB": 28, "LC": 32, "LI": 21, "LT": 20, "LU": 20, "LV": 21, "LY": 25, "MC": 27,
    "MD": 24, "ME": 22, "MK": 19, "MR": 27, "MT": 31, "MU": 30, "NL": 18, "NO": 15, "PK": 24, "PL": 28, "PS": 29, "PT": 25,
    "QA": 29, "RO": 24, "RS": 22, "SA": 24, "SC": 31, "SE": 24, "SI": 19, "SK": 24, "SM": 27, "ST": 25, "SV": 28, "TL": 23,
    "TN": 24, "TR": 26, "UA": 29, "VA": 22, "VG": 24, "XK": 20,
}

# Score of a confirmed span of each kind, and the words before it (in English, German, French and Spanish)
# that raise or lower the score by NEARBY. Kinds below LEAST_SCORE need such a word to count.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.8, "iban": 0.9, "national_id": 0.3, "local_phone": 0.3, "birth_date": 0.3}
NEARBY = 0.2
REACH = 40
FOR = {
    "ip": "ip|host|server|address|adresse|dirección",
    "card": "card|visa|mastercard|amex|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|call|mobile|fax|telefon|handy|téléphone|teléfono|móvil",
    "iban": "iban|account|konto|compte|cuenta",
    "national_id": "ssn|social security|national id",
    "local_phone": "phone|tel|call|mobile|fax|telefon|handy|téléphone|teléfono|móvil",
    "birth_date": "born|birth|birthday|dob|geboren|geburtsdatum|né|née|nacido|nacida|nacimiento",
}
AGAINST = {
    "ip": "version|release|section",
    "card": "order|invoice|isbn|serial|tracking",
    "local_phone": "order|invoice|isbn|serial|version",
}
FOR, AGAINST = ({kind: re.compile(rf"\b(?:{words})\b", re.IGNORECASE) for kind, words in table.items()} for table in (FOR, AGAINST))


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 if d > 9 else d for d in doubled)) % 10 == 0


def passes_mod_97(account: str) -> bool:
    """Whether an account number without spaces holds the right check digits."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    for domain in AT_DOMAIN.finditer(text):
        start = domain.start()
        while start > last and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < domain.start():
            last = domain.end()
            yield start, last


def _accounts(text: str) -> Iterator[tuple[int, int]]:
    """Bank accounts: as many characters as the country's numbers have, where the checksum is right."""
    for match in IBAN.finditer(text):
        length, place = IBAN_LENGTHS.get(match[0][:2], 0), match.start()
        account = match[0].replace(" ", "")[:length]
        if not length or len(account) < length or not passes_mod_97(account):
            continue
        while length:
            length -= text[place] != " "
            place += 1
        if not text[place : place + 1].isalnum():
            yield match.start(), place


def _proposed(text: str) -> Iterator[tuple[str, int, int]]:
    """Spans whose form and checks are right, kind by kind, each kind from left to right without overlaps."""
    if "@" in text:
        yield from (("email", *span) for span in _emails(text))
    for match in IP.finditer(text):
        if all(len(part.lstrip("0")) < 4 and int(part[-3:]) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "") if match.end() - match.start() > 13 else ""
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    if "+" in text:
        for match in PHONE.finditer(text):
            if 10 <= sum(map(str.isdigit, match[0])) <= 15:
                yield "phone", *match.span()
    yield from (("iban", *span) for span in _accounts(text))
    for kind, pattern in (("national_id", NATIONAL_ID), ("local_phone", LOCAL_PHONE), ("birth_date", BIRTH_DATE)):
        yield from ((kind, *match.span()) for match in pattern.finditer(text))


def find_in_text(text: str) -> list[dict]:
    """Scored spans of one text, by start and kind. What lies inside a longer span of a kind listed earlier is left out."""
    found = []
    for kind, start, end in _proposed(text):
        before = text[max(0, start - REACH) : start]
        score = SCORES[kind]
        if kind in FOR and FOR[kind].search(before):
            score += NEARBY
        if kind in AGAINST and AGAINST[kind].search(before):
            score -= NEARBY
        score = round(min(score, 1.0), 2)
        if score >= LEAST_SCORE:
            found.append({"kind": kind, "start": start, "end": end, "score": score})
    found.sort(key=lambda f: (f["start"], KINDS.index(f["kind"])))
    reach, kept = 0, []
    for span in found:
        if span["end"] > reach or KINDS.index(span["kind"]) < 4:
            kept.append(span)
        reach = max(reach, span["end"])
    return kept


def _find(texts: pa.Array) -> pa.Array:
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
    return pa.array([find_in_text(t.as_py() or "") for t in texts], spans)


def personal_spans(text: str | Column) -> Column:
    """The personal data in a text column, as an array of (kind, start, end, score).

    Places count code points from 0, and ``end`` is the first one after the span.
    Spans are ordered by start, then kind. Null and empty texts hold none.
    """
    return F.arrow_udf(_find, FOUND)(text)


def mask_personal(docs: DataFrame) -> DataFrame:
    """``docs`` with each span of personal data in ``text`` replaced by its kind in brackets; other columns and rows stay as they are."""
    kind = lambda span: F.concat(F.lit("["), span["kind"], F.lit("]"))
    step = lambda done, span: F.when(span["end"] <= done["place"], done).otherwise(F.struct(
        F.concat(done["text"], F.substring(F.col("text"), done["place"] + 1, F.greatest(span["start"] - done["place"], F.lit(0))), kind(span)).alias("text"),
        F.greatest(span["end"], done["place"]).alias("place")))
    rest = lambda done: F.concat(done["text"], F.substring(F.col("text"), done["place"] + 1, F.length("text")))
    start = F.struct(F.lit("").alias("text"), F.lit(0).alias("place"))
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), F.aggregate(personal_spans("text"), start, step, rest)))


def _listed(spans: Column) -> Column:
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data: counts of the kinds told by form alone, a digest of those spans, and all spans."""
    found = documents(spark, data_dir).select("doc_id", personal_spans("text").alias("found"))
    by_form = F.filter("found", lambda s: s["kind"].isin(KINDS[:4]))
    count = lambda kind: F.size(F.filter("found", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, KINDS[:4]), F.sha2(_listed(by_form), 256).alias("base_sha256"), _listed(F.col("found")).alias("spans"))
