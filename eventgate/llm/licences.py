"""Licence notices in documents, recognised sentence by sentence.

A text is evened out to lower-case words, and the known licence sentences are looked
up wherever a sentence or a line begins. What is left of the text is a short list of
sentence identifiers, in which a licence is the ordered run of its rule.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventgate.llm.licence_notices import NOTICES
from eventgate.llm.tables import documents

# Known sentences by identifier, and the runs of identifiers that name a licence, unknown sentences between them aside.
SENTENCES = dict(enumerate(dict.fromkeys(s for _, notice in NOTICES for s in notice), 1))
_number = {s: k for k, s in SENTENCES.items()}
RULES = [(licence, [_number[s] for s in notice]) for licence, notice in NOTICES]
# No sentence runs on past its full stop, a line without letters and digits, or words that introduce a list or an address.
END = "\x01"
BREAK = r"(?<!\bv)[.!?](?![a-z0-9])|(?<=license at|conditions:|are met:)\s|\n[^a-z0-9\n]*+(?=\n)"
# Any words up to the end of the sentence.
FREE_WORDS = r"[a-z0-9 \n]+?"


def pattern(sentence: str) -> str:
    """A regular expression for the sentence's letters and digits in lower case, on one line or wrapped over several."""
    words = re.sub("[^a-z0-9{|}…]+", " ", sentence.lower()).strip()
    return words.replace("{", "(?:").replace("}", ")").replace(" ", "[ \n]+").replace("…", FREE_WORDS)


def find_licences(docs: DataFrame, sentences: dict[int, str] | None = None, rules: list[tuple[str, list[int]]] | None = None) -> DataFrame:
    """Licences named in each row of ``docs`` (doc_id, text; other columns are ignored).

    A known sentence is found where it begins and ends with a sentence or a line of
    the text, also wrapped over lines or in comments. Free wording in it can be of any
    length, but the words before it begin a new sentence wherever they begin a line, so
    that no part of a text is searched again for each of them. Returns doc_id, sentences
    (identifiers of the known sentences, in order) and licences (sorted, each
    once); both are empty for null and empty texts.
    """
    known = {k: pattern(s) for k, s in (sentences or SENTENCES).items()}
    # Fixed wordings first, the longest before others that it begins with.
    either = "|".join(sorted(known.values(), key=lambda p: ("(?:" in p, -len(p))))
    evened = F.regexp_replace(F.regexp_replace(F.lower(F.coalesce("text", F.lit(""))), BREAK, END), f"[^a-z0-9\n{END}]+", " ")
    openings = "|".join(sorted({p.split(FREE_WORDS)[0] for p in known.values() if FREE_WORDS in p}))
    if openings:
        evened = F.regexp_replace(evened, f"\n(?= ?(?:{openings}))", END)
    at = F.regexp_extract_all(evened, F.lit(f"(?:^|[\n{END}]) ?({either})(?= ?(?:[\n{END}]|\\z))"), F.lit(1))
    found = F.transform(at, lambda s: F.coalesce(*[F.when(s.rlike(f"^(?:{p})\\z"), F.lit(k)) for k, p in known.items()]))
    order = F.concat(F.lit(","), F.array_join("sentences", ","), F.lit(","))
    named = [F.when(order.contains("," + ",".join(map(str, ids)) + ","), F.lit(name)) for name, ids in rules or RULES]
    licences = F.array_sort(F.array_distinct(F.array_compact(F.array(*named))))
    return docs.select("doc_id", found.alias("sentences")).select(
        "doc_id", "sentences", F.when(F.size("sentences") > 0, licences).otherwise(F.array().cast("array<string>")).alias("licences")
    )


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of every document."""
    return find_licences(documents(spark, data_dir))
