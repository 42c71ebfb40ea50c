import hashlib
import re

from pyspark.sql import functions as F

from eventgate.llm import exact_copies

LONG = "Many words, in one text. " * 900
ROWS = [
    (1, "a b", "x"), (2, "ab ", "y"), (3, "a  b", None), (4, None, "x"), (5, "", "x"), (6, " \n", "x"), (7, LONG, "x"),
    (8, LONG.replace(" ", "\n\t"), "x"), (9, LONG[:-3] + "x.", "x"), (10, "z" * 20000, "x"), (11, "z" * 20000 + " ", "x"),
    (12, "z" * 20001, "x"), (13, "a b", "x"), (14, "ab", "x"), (None, "ab", "x"), (14, "ab", "x"), (15, "only", "x"),
]
SCHEMA = "doc_id long, text string, kept string"


def expected(rows):
    groups = {}
    for row in rows:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]", "", row[1] or ""), []).append(row)
    for body, group in groups.items():
        first = min(group, key=lambda r: (-len(r[1] or ""), r[0] is not None, r[0] or 0))
        for k, row in enumerate(group):
            yield row[0], first[0], len(group), row is first, hashlib.sha256(body.encode()).hexdigest()


def test_groups_of_equal_texts(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    got = sorted(map(tuple, exact_copies.mark_copies(docs).collect()), key=str)
    assert got == sorted(expected(ROWS), key=str)
    assert exact_copies.mark_copies(docs.limit(0)).count() == 0


def test_a_clash_of_identifiers_draws_new_ones(spark):
    weak = lambda chunk, seed: F.array(F.when(F.lit(seed) == 0, F.length(chunk).cast("long")).otherwise(F.xxhash64(chunk)))
    docs = spark.createDataFrame(ROWS, SCHEMA)
    assert exact_copies.verified_seed(docs.selectExpr("coalesce(text, '') body"), weak) == 1
    assert sorted(map(tuple, exact_copies.mark_copies(docs, weak).collect()), key=str) == sorted(expected(ROWS), key=str)


def test_drop_copies_keeps_all_columns(spark):
    docs = spark.createDataFrame(ROWS, SCHEMA)
    kept = exact_copies.drop_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [3, 6, 8, 9, 11, 12, 13, 15]


def test_drop_copies_keeps_every_different_text(spark):
    rows = [(None, "one"), (None, "another"), (None, "o ne"), (None, "a third"), (1, "shared, and longer"), (1, "alone"), (0, "shared, and longer "), (1, "alone")]
    kept = exact_copies.drop_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, kept), key=str) == sorted([(None, "o ne"), (None, "another"), (None, "a third"), (0, "shared, and longer "), (1, "alone")], key=str)
