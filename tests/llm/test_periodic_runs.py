"""Runs are compared with those found by looking at every period of every text; the texts are made up for the test."""

import hashlib
import random

import numpy as np
import pytest

from daybook.llm.periodic_runs import Extensions, collapse_runs, find_runs, run_digests


def all_runs(words, min_length, min_exponent):
    found = set()
    for period in range(1, len(words) // min_exponent + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_exponent * period) and not any(
                all(words[i] == words[i + p] for i in range(start, start + length - p)) for p in range(1, period)
            ):
                found.add((start, length, period))
            start = end + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def made_up_words(rng):
    words = []
    for _ in range(rng.randint(0, 6)):
        unit = [rng.randint(0, rng.choice([1, 2, 5])) for _ in range(rng.randint(1, 9))]
        words += (unit * rng.randint(1, 12))[: rng.randint(1, 90)]
    return words


@pytest.mark.parametrize("limits", [(6, 4), (2, 2), (5, 3)])
def test_finds_all_runs(limits):
    rng = random.Random(sum(limits))
    for _ in range(100):
        texts = [made_up_words(rng) for _ in range(rng.randint(0, 5))]
        items = np.array([w for t in texts for w in t], np.int64)
        bounds = np.append(0, np.cumsum([len(t) for t in texts])).astype(np.int64)
        want = [(i, *r) for i, t in enumerate(texts) for r in all_runs(t, *limits)]
        assert [tuple(map(int, r)) for r in find_runs(items, bounds, *limits)] == want


def test_extensions_equal_those_compared_item_by_item():
    rng = np.random.default_rng(4)
    text = np.append(np.tile(rng.integers(0, 3, 40), 12) + (rng.random(480) < 0.01), 99)
    a, b = rng.integers(0, len(text), (2, 3000))
    a, b = a[a != b], b[a != b]

    def extension(i, j):
        same = 0
        while max(i, j) + same < len(text) and text[i + same] == text[j + same]:
            same += 1
        return same

    assert Extensions(text)(a, b).tolist() == [extension(i, j) for i, j in zip(a, b)]


def collapsed(words, runs):
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def test_collapses_texts_and_keeps_other_columns(spark):
    rng = random.Random(8)
    texts = ["  ".join(f"wörd{w}" for w in made_up_words(rng)) + rng.choice(["", "\n", " x"]) for _ in range(60)]
    texts += [None, "", " \t", "la " * 200_000, "no runs here", "no runs here"]
    docs = spark.createDataFrame([(i, t, "kept", 1) for i, t in enumerate(texts)], "doc_id long, text string, found string, runs int")
    got = {r["doc_id"]: r for r in collapse_runs(docs).collect()}
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(words) > 10_000 else all_runs(words, 6, 4)
        assert [(r["start"], r["length"], r["period"]) for r in got[i]["runs"]] == runs
        assert (got[i]["n_words"], got[i]["collapsed"], got[i]["found"]) == (len(words), collapsed(words, runs), "kept")


def test_digests_name_the_run_with_most_periods(spark):
    rows = [(1, "a " * 6 + "b c " * 6), (2, "a b c"), (3, None)]
    first, *others = run_digests(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    lines = hashlib.sha256(b"0,6,1\n6,12,2\n").hexdigest()
    assert tuple(first) == (1, 2, 0, 6, 1, 6000, lines, hashlib.sha256(b"a b c").hexdigest())
    assert [tuple(r[1:6]) for r in others] == [(0, None, None, None, None)] * 2
    assert run_digests(spark.createDataFrame([], "doc_id long, text string")).count() == 0
