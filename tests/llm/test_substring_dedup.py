"""Passages are compared with a dictionary of every window of every document."""

import hashlib
import random

from pyspark.sql import functions as F

from daybook.llm.substring_dedup import remove_repeated_passages, repeated_passages


def expected(rows, window):
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i : i + window])
            if doc is not None:
                first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = [False] * len(words)
        for i in range(len(words) - window + 1):
            if doc is not None and first[tuple(words[i : i + window])] < doc:
                gone[i : i + window] = [True] * window
        kept = b" ".join(w for w, g in zip(words, gone) if not g)
        out.append((doc, len(words), sum(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def digests(df):
    left = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return sorted((tuple(r) for r in df.select("doc_id", "n_words", "n_removed", F.sha2(left, 256)).collect()), key=str)


def made_up_rows(seed):
    """Texts over a few words, with copies, shared passages, periodic stretches, nulls and repeated rows."""
    rng = random.Random(seed)
    words = ["a", "bb", "Ccc", "dé", "e e", "f"]
    passages = [[rng.choice(words) for _ in range(rng.randint(5, 40))] for _ in range(6)]
    rows = []
    for i in range(60):
        text = []
        for _ in range(rng.randint(0, 5)):
            text += rng.choice(passages) if rng.random() < 0.5 else [rng.choice(words)] * rng.randint(1, 30)
            text += [rng.choice(words) for _ in range(rng.randint(0, 9))]
        rows.append((i, rng.choice([" ", "\n", " \t "]).join(text)))
    return rows + [(60, None), (61, ""), (62, " \n"), (None, rows[3][1]), (5, rows[5][1]), (7, rows[9][1])]


def test_removes_what_an_earlier_document_holds(spark):
    for seed in (1, 2):
        rows = made_up_rows(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        assert digests(remove_repeated_passages(docs, window=12)) == expected(rows, 12)


def test_white_space_of_kept_words_stays_and_clashing_columns_are_replaced(spark):
    shared = " ".join(f"w{i}" for i in range(50))
    rows = [(1, f"  x\n{shared} y", "k"), (2, f"one\n\ntwo {shared}  three\tfour ", "k"), (3, " un\ttouched ", "k")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key string").withColumn("n_words", F.lit("old"))
    got = {r["doc_id"]: r for r in remove_repeated_passages(docs).collect()}
    assert got[1]["text"] == rows[0][1] and got[3]["text"] == rows[2][1]
    assert got[2]["text"] == "one\n\ntwo three\tfour " and got[2]["n_words"] == 54 and got[2]["key"] == "k"


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert remove_repeated_passages(docs).count() == 0


def test_given_documents(spark, small):
    rows = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    got = sorted((tuple(r) for r in repeated_passages(spark, small).collect()), key=str)
    assert got == expected(rows, 50)
    assert sum(r[2] for r in got) > 0
