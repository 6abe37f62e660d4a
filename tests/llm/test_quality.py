"""Counts are compared with a plain count word by word; the classifier is measured on rows it was not trained on."""

import random
import re
from collections import Counter

from daybook.llm.quality import STATS, document_quality, score_quality, train_models


def slow_stats(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    found, inside = Counter(windows), set()
    for i, w in enumerate(windows):
        if found[w] > 1:
            inside |= {i, i + 1, i + 2}
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    symbols = sum(c in "#*$%&|<>" for c in text)
    return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(inside)


def made_up_texts(n, seed=5):
    """Clean texts, texts full of symbols, and texts with an invented term of abuse."""
    rng = random.Random(seed)
    syllables = ["ba", "to", "ri", "mel", "ka", "né", "su"]
    rows = []
    for i in range(n):
        words = ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(rng.randint(60, 120))]
        junk, toxic = i % 5 == 0, i % 7 == 0
        if junk:
            words = [w + "###" for w in words]
        if toxic:
            words[rng.randrange(len(words))] = "zorgul" + rng.choice(syllables)
        rows.append((i, " ".join(words), int(not junk), int(toxic)))
    return rows


def test_counts_of_odd_texts(spark):
    texts = [None, "", " \n\n ", "a b c a b c d", "é|é <x>\né|é <x>\n\né|é", "x " * 5000, "one\ttwo\x0bthree", "a\n a\na \na"]
    docs = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r["doc_id"]: r for r in score_quality(docs, (None, None)).collect()}
    for i, text in enumerate(texts):
        assert tuple(got[i][s] for s in STATS) == slow_stats(text)
        assert got[i]["base_failed"] and got[i]["kept"] is False and got[i]["p_junk"] is None


def test_verdicts_on_rows_that_were_not_labelled(spark):
    rows = made_up_texts(1500)
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int, toxic int")
    labels = docs.where("doc_id < 1200").select("doc_id", "quality", "toxic")
    labels = labels.union(spark.createDataFrame([(5, None, 1), (None, 1, 0), (10**9, 1, 0)], labels.schema))
    got = {r["doc_id"]: r["kept"] for r in score_quality(docs, train_models(docs, labels)).collect()}
    unseen = [(got[i], q == 1 and t == 0) for i, _, q, t in rows[1200:]]
    assert sum(a == b for a, b in unseen) >= 0.97 * len(unseen)


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert train_models(docs, labels) == (None, None)
    assert score_quality(docs, (None, None)).count() == 0


def test_given_documents(spark, small):
    texts = {r["doc_id"]: r["text"] for r in spark.read.parquet(f"{small}/documents.parquet").collect()}
    rows = document_quality(spark, small).collect()
    assert len(rows) == len(texts)
    for r in rows:
        stats = slow_stats(texts[r["doc_id"]])
        assert tuple(r[s] for s in STATS) == stats
        assert r["base_failed"] == (stats[0] < 50 or 100 * stats[4] > 50 * stats[0])
        assert not (r["base_failed"] and r["kept"])
