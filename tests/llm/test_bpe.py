"""Tokens are compared with those of the tokenizers library, and decoding with the texts that went in."""

import hashlib
import itertools
import json
import os
import random

import pytest
from tokenizers import Tokenizer

from daybook.llm.bpe import TokenAutomaton, decode, encode, spell, token_digests


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def library(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def odd_texts():
    rng = random.Random(4)
    fixed = [
        "", "a" * 5000, " " * 37, "\n\n\n  x", "<|endoftext|>hi <|endoftext|>", "don't 'll", "\x1c\x1d a\x85b\xa0c​d᠎e",
        "日本語 テスト 🙂🙂", "----------======", "１２３ ½ Ⅷ ²", "hahahahahaha",
    ]
    drawn = ["".join(rng.choices("abcdehtins  '\n0é-=", k=rng.randint(1, 60))) for _ in range(2000)]
    return fixed + drawn + ["".join(rng.choices("ab", k=30)) for _ in range(200)]


def test_same_tokens_as_the_library(vocabulary, library):
    with open(vocabulary, encoding="utf-8") as f:
        automaton = TokenAutomaton(json.load(f))
    for text in odd_texts():
        ids = library.encode(text, add_special_tokens=False).ids
        assert automaton.encode(text) == ids
        assert spell(automaton.label, ids) == text
    cut = library.encode("🙂", add_special_tokens=False).ids[:1]
    assert spell(automaton.label, cut) == library.decode(cut, skip_special_tokens=False)


def test_merges_apply_by_rank_not_by_length():
    """A made-up vocabulary in which the longest token is not on the word's path."""
    tokens = ["a", "b", "c", "d", "bc", "ab", "abc", "cd"]
    automaton = TokenAutomaton({"model": {"vocab": {t: i for i, t in enumerate(tokens)}, "merges": ["b c", "a b", "a bc", "c d"]}})
    path = lambda word: [tokens[i] for i in automaton.path(word)]
    assert path(b"abcd") == ["abc", "d"] and path(b"abd") == ["ab", "d"] and path(b"acd") == ["a", "cd"]


def apply_merges(word, merges):
    """The tokens of ``word`` when the merges are applied one by one."""
    tokens = [*word]
    for left, right in merges:
        at = 0
        while at < len(tokens) - 1:
            if (tokens[at], tokens[at + 1]) == (left, right):
                tokens[at : at + 2] = [left + right]
            at += 1
    return tokens


@pytest.mark.parametrize("seed", range(12))
def test_compiled_table_against_merging_step_by_step(seed):
    """Random vocabularies over three letters, and all words of up to eight of them."""
    rng, tokens, merges = random.Random(seed), ["a", "b", "c"], []
    while len(merges) < 25:
        left, right = rng.choices(tokens, k=2)
        # As in training, a merge joins neighbours that do occur once the earlier merges were applied.
        if left + right not in tokens and apply_merges(left + right, merges) == [left, right]:
            merges.append((left, right))
            tokens.append(left + right)
    automaton = TokenAutomaton({"model": {"vocab": {t: i for i, t in enumerate(tokens)}, "merges": [list(m) for m in merges]}})
    for size in range(1, 9):
        for word in map("".join, itertools.product("abc", repeat=size)):
            assert [tokens[i] for i in automaton.path(word.encode())] == apply_merges(word, merges), word


def test_round_trip_of_a_table(spark, vocabulary):
    rows = [(1, "Some text"), (1, "Some text"), (None, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' AS ids")
    got = decode(encode(docs, vocabulary), vocabulary).collect()
    assert [r["decoded"] for r in got] == [t or "" for _, t in rows] and got[2]["ids"] == []
    assert encode(docs.where("doc_id > 9"), vocabulary).count() == 0


def test_given_documents(spark, small, library):
    texts = {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    for r in token_digests(spark, small).collect():
        text = texts.pop(r["doc_id"])
        ids = library.encode(text, add_special_tokens=False).ids
        joined = ",".join(map(str, ids)).encode()
        assert (r["n_tokens"], r["ids_sha256"]) == (len(ids), hashlib.sha256(joined).hexdigest())
        assert r["decoded_sha256"] == hashlib.sha256(text.encode()).hexdigest()
    assert not texts
