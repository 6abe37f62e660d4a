"""Repeated strings are compared with a count of every string of every text."""

import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from daybook.llm import suffix_dedup
from daybook.llm.suffix_dedup import remove_repeated_bytes, repeated_bytes, suffix_order


def expected(rows, width):
    texts = [(doc, (text or "").encode()) for doc, text in rows]
    places = Counter(hash(t[i : i + width]) for _, t in texts for i in range(len(t) - width + 1))
    out = []
    for doc, t in texts:
        gone = np.zeros(len(t) + 1, int)
        for i in range(len(t) - width + 1):
            if places[hash(t[i : i + width])] > 1:
                gone[i] += 1
                gone[i + width] -= 1
        gone = np.cumsum(gone)[:-1] > 0
        spans = int((np.diff(np.append(0, gone.astype(int))) == 1).sum())
        out.append((doc, len(t), int(gone.sum()), spans, hashlib.sha256(bytes(np.frombuffer(t, np.uint8)[~gone])).hexdigest()))
    return sorted(out, key=str)


def digests(df):
    return sorted(
        ((r["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in df.collect()),
        key=str,
    )


def made_up_rows(seed):
    """Texts with shared passages, periodic stretches, zero bytes, nulls and repeated rows."""
    rng = random.Random(seed)
    passages = ["".join(rng.choice("abcé\0 zyx") for _ in range(rng.randint(10, 90))) for _ in range(6)]
    rows = []
    for i in range(50):
        text = ""
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.6 else rng.choice("abé") * rng.randint(1, 120)
            text += "".join(rng.choice("abcdef") for _ in range(rng.randint(0, 30)))
        rows.append((i, text))
    return rows + [(50, None), (51, ""), (None, rows[4][1]), (5, rows[5][1]), (7, "same id, other text " * 3)]


def test_suffixes_come_in_the_order_of_their_bytes():
    rng = np.random.default_rng(3)
    text = np.append(rng.integers(97, 101, 3000), np.zeros(20)).astype(np.uint8)
    wanted = np.zeros(len(text), bool)
    wanted[:3001] = True
    raw = text.tobytes()
    order = suffix_order(text, wanted, 16)
    assert sorted(order) == list(range(3001))
    assert [raw[i : i + 16] for i in order] == sorted(raw[i : i + 16] for i in range(3001))


@pytest.mark.parametrize("crowded", [0, 1000])
def test_removes_strings_with_a_second_place(spark, monkeypatch, crowded):
    monkeypatch.setattr(suffix_dedup, "CROWDED", crowded)
    rows = made_up_rows(crowded)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert digests(remove_repeated_bytes(docs, width=24)) == expected(rows, 24)


def test_empty_table_and_clashing_columns(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, key int, kept int")
    got = remove_repeated_bytes(docs)
    assert got.columns == ["doc_id", "text", "key", "kept", "n_bytes", "n_removed", "n_spans"] and got.count() == 0


def test_given_documents(spark, small):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in repeated_bytes(spark, small).collect()), key=str)
    assert got == expected(rows, 200)
    assert sum(r[2] for r in got) > 0
