"""All names, numbers and addresses in these tests are made up."""

import random
import re

from eventgate.llm.personal_data import find_in_text, mask_personal, passes_luhn, passes_mod_97, personal_data, personal_spans

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits):
    total = 0
    for place, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + place % 2)
        total += value // 10 + value % 10
    return total % 10 == 0


def holds(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(part) <= 255 for part in found.split(".")),
        "card": lambda: 14 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 10 <= len(digits) <= 15,
    }[kind]()


def by_form(text):
    """The four kinds told by form, found with the plain patterns alone."""
    spans = [(m.start(), place, kind, m.end()) for place, (kind, p) in enumerate(PLAIN.items()) for m in re.finditer(p, text) if holds(kind, m[0])]
    return [(kind, start, end) for start, _, kind, end in sorted(spans)]


def spans(text):
    return [(s["kind"], s["start"], s["end"]) for s in find_in_text(text)]


def test_same_spans_as_the_plain_patterns():
    pick = random.Random(5)
    pieces = ["a", "B", "é", "@", ".", "..", "+", "-", " ", "(", ")", "_", "%", "0", "1", "7", "25", "255", "256", "4111", "1111", "0004", "\n", "x@y.z", "+49 30"]
    for _ in range(20000):
        text = "".join(pick.choice(pieces) for _ in range(pick.randint(0, 25)))
        assert [s for s in spans(text) if s[0] in PLAIN] == by_form(text), text


def test_checksums():
    assert passes_luhn("4111111111111111") and not passes_luhn("4111111111111112")
    assert passes_mod_97("GB82WEST12345698765432") and not passes_mod_97("GB82WEST12345698765431")


def test_bank_accounts_end_with_their_last_character():
    assert spans("IBAN GB82 WEST 1234 5698 7654 32 BIC ABCDEF")[0] == ("iban", 5, 32)
    assert spans("IBAN GB82 WEST 1234 5698 7654 33") == []
    assert ("iban", 0, 22) not in spans("GB82WEST123456987654321")


def test_words_nearby_decide_what_form_cannot():
    assert spans("SSN: 123-45-6789") == [("national_id", 5, 16)]
    assert spans("SSN: 100-45-6789, not 000-45-6789 or 666-45-6789") == [("national_id", 5, 16)]
    assert spans("part 123-45-6789") == []
    assert spans("call (030) 555 1234 now") == [("local_phone", 5, 19)]
    assert spans("size (030) 555 1234 now") == []
    assert spans("born 1980-02-29") == [("birth_date", 5, 15)]
    assert find_in_text("server 10.0.0.1")[0]["score"] > find_in_text("at 10.0.0.1")[0]["score"] > find_in_text("version 10.0.0.1")[0]["score"]


def test_very_long_texts():
    for text in ("a" * 300_000, "1" * 300_000, "+1" + "(" * 300_000, "a." * 200_000, "@" * 200_000, "1 " * 200_000, "1." * 200_000):
        assert find_in_text(text + " a@b.c")[-1]["kind"] == "email"


def test_odd_rows_and_masking(spark):
    rows = [(1, None, "x"), (1, "", None), (None, "ä a@b.c, +1 234 567 8901", "y"), (2, "🎈 a@b.c", "z"), (3, "5", "5")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, found string")
    found = [[tuple(s) for s in r.spans] for r in docs.select(personal_spans("text").alias("spans")).collect()]
    assert found == [[], [], [("email", 2, 7, 0.9), ("phone", 9, 24, 0.8)], [("email", 2, 7, 0.9)], []]
    assert [r.text for r in mask_personal(docs).collect()] == [None, "", "ä [email], [phone]", "🎈 [email]", "5"]
    assert mask_personal(docs.limit(0)).columns == docs.columns


def test_counts_and_digests(spark, tmp_path):
    docs = spark.createDataFrame([(7, "call a@b.co or 030 555 1234"), (8, None)], "doc_id long, text string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    first, second = sorted(personal_data(spark, str(tmp_path)).collect())
    assert (first.doc_id, first.n_email, first.n_ip, first.n_card, first.n_phone, first.spans) == (7, 1, 0, 0, 0, "email:5:11,local_phone:15:27")
    assert second.base_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855" and second.spans == ""
