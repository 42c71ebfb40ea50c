"""Exact copies of documents, found by comparing recipes of content-defined chunks.

Each text, without its white space, is cut where its own content says so: at the
first punctuation mark after 1,024 characters, or after 8,192. Equal texts are cut
alike, so two texts are equal exactly when their ordered chunk identifiers are.
The chunks' bytes are shuffled once, already deduplicated per task, to verify that
no identifier stands for two different chunks; after that only the short lists of
identifiers move, however long the documents are.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.tables import documents, free_name, stored

WHITE_SPACE = " \t\n\x0b\x0c\r"
CHUNK = r"(?s).{1024,8191}?[.,;:!?]|.{1,8192}"


def chunk_key(chunk: Column, seed: int) -> Column:
    """A 128-bit identifier of a chunk, as two longs."""
    return F.array(F.xxhash64(F.lit(2 * seed), chunk), F.xxhash64(F.lit(2 * seed + 1), chunk))


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def verified_seed(texts: DataFrame, key: Callable[[Column, int], Column] = chunk_key) -> int:
    """The first seed under which every identifier stands for one chunk text in all of ``texts.body``."""
    seed = 0
    while True:
        chunks = texts.select(F.explode(_chunks(F.col("body"))).alias("chunk")).select(
            key(F.col("chunk"), seed).alias("key"), "chunk"
        )
        clashes = chunks.distinct().groupBy("key").count().filter("count > 1")
        if clashes.isEmpty():
            return seed
        seed += 1


def mark_copies(docs: DataFrame, key: Callable[[Column, int], Column] = chunk_key) -> DataFrame:
    """For each row of ``docs`` (doc_id, text; other columns are ignored), its group of equal texts.

    Texts are equal when they are the same without white space; null counts as
    empty, and all empty texts form one group. Of a group, the row with the most
    characters stays, then the smallest doc_id (a null id before any other), then
    the first of repeated rows. Returns doc_id, keep_id (the staying row's id),
    group_size, kept and text_sha256 (of the text without white space).
    """
    return _marked(docs, F.monotonically_increasing_id(), key).drop("row")


def _marked(docs: DataFrame, row: Column, key: Callable[[Column, int], Column] = chunk_key) -> DataFrame:
    """The result of :func:`mark_copies` with ``row``, a number that tells the rows apart."""
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), row.alias("row")).select(
        "doc_id", "row", F.length("text").alias("length"), F.translate("text", WHITE_SPACE, "").alias("body")
    )
    seed = verified_seed(texts, key)
    recipes = stored(
        texts.select(
            "doc_id",
            "row",
            "length",
            F.sha2("body", 256).alias("text_sha256"),
            F.flatten(F.transform(_chunks(F.col("body")), lambda chunk: key(chunk, seed))).alias("recipe"),
        ),
        "recipes",
    )
    groups = (
        recipes.groupBy("recipe")
        .agg(F.count("*").alias("n"), F.min(F.struct(-F.col("length"), "doc_id", "row")).alias("first"))
        .filter("n > 1")
        .select("recipe", "n", F.col("first.doc_id").alias("first_id"), F.col("first.row").alias("first_row"))
    )
    alone = F.col("n").isNull()
    return recipes.join(groups, "recipe", "left").select(
        "doc_id",
        F.when(alone, F.col("doc_id")).otherwise(F.col("first_id")).alias("keep_id"),
        F.coalesce("n", F.lit(1)).cast("long").alias("group_size"),
        (alone | (F.col("row") == F.col("first_row"))).alias("kept"),
        "text_sha256",
        "row",
    )


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`mark_copies` keeps, all columns as they are.

    Only equal texts compete: every different text stays, also where ids are null or
    repeat. The rows are numbered in a stored copy, so that each decision finds its own row.
    """
    name = free_name(docs, "row")
    numbered = stored(docs.withColumn(name, F.monotonically_increasing_id()), "numbered")
    kept = _marked(numbered, F.col(name)).filter("kept").select(F.col("row").alias(name))
    return numbered.join(kept, name, "left_semi").select(*docs.columns)


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the document that stays for its text."""
    return mark_copies(documents(spark, data_dir))
