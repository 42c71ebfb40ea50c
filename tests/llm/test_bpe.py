import hashlib
import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventgate.llm import bpe

DEFINITION = bpe.read_vocabulary()
THEIRS = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], bpe.VOCABULARY))
OURS = bpe.PairBpe(DEFINITION)
# Made up for the test: special tokens inside text, odd white space, marks that compose, repeats.
TEXTS = [
    None, "", " ", "a", "aaaaaaaaaaa", "Hello  World's ½ 12 <|endoftext|> a", " <|ENDOFTEXT|> b<|startoftext|>", "ΑΣ é\x1cx \x00\x85y",
    "don't they'll WE'VE  x", "é​ \U0001f600\U0001f600!!", "abababab babab " * 3000, "<|endoftext|>", "힣İ",
]


def expected(text):
    ids = THEIRS.encode(text or "", add_special_tokens=False).ids
    return len(ids), " ".join(map(str, ids)), THEIRS.decode(ids, skip_special_tokens=False)


def round_trip(texts):
    ids = OURS.encode(texts)
    both = [bpe.joined(ids, names, " ").to_pylist() for names in (OURS.decimals, OURS.tokens)]
    return list(zip(map(len, ids.to_pylist()), *both, strict=True))


def test_same_ids_and_texts_as_the_tokenizer():
    assert round_trip([t or "" for t in TEXTS]) == [expected(t) for t in TEXTS]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(max_size=60), min_size=1, max_size=4))
def test_any_text(texts):
    assert round_trip(texts) == [expected(t) for t in texts]


def test_merges_follow_rank_order_and_take_the_left_pair_first():
    ranks = {("a", "a"): 0, ("aa", "b"): 1, ("b", "c"): 2}
    assert bpe.merge_all([list("aaa"), list("aabc"), list("xbc"), ["a"]], ranks) == [["aa", "a"], ["aab", "c"], ["x", "bc"], ["a"]]


def test_documents(spark):
    rows = [(k, t, "x") for k, t in enumerate(TEXTS)] + [(None, "a", "x"), (1, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    want = [(i, n, digest(ids), digest(text)) for i, (n, ids, text) in ((i, expected(t)) for i, t, _ in rows)]
    assert sorted(map(tuple, bpe.digests(bpe.encode_documents(docs, DEFINITION), DEFINITION).collect()), key=str) == sorted(want, key=str)
    assert bpe.encode_documents(docs.limit(0), DEFINITION).count() == 0


def test_ids_come_out_and_decode_to_the_text(spark):
    texts = {1: "Hello  World's ½ naïve Straße 12!", 2: None, 3: "a <|endoftext|> 힣\n😀"}
    encoded = bpe.encode_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), DEFINITION)
    assert {r.doc_id: r.ids for r in encoded.collect()} == {k: THEIRS.encode(t or "", add_special_tokens=False).ids for k, t in texts.items()}
    decoded = {r.doc_id: r.text for r in bpe.decode_documents(encoded, DEFINITION).collect()}
    assert decoded == {1: "hello world 's ½ naïve straße 1 2 !", 2: "", 3: "a <|endoftext|> 힣 😀"}


@pytest.mark.parametrize("words", [[], [["a"]]])
def test_no_merges(words):
    assert bpe.merge_all(words, {}) == words
