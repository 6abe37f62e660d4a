"""Shards are checked against the rules they promise, and the heap against choosing the least load by hand."""

import random
import zlib
from collections import defaultdict

from daybook.llm.sharding import assign_shards, document_shards, schedule


def check(rows, texts):
    """Sizes and checksums are right, equal texts are together, slots have no gaps; returns bytes by shard."""
    slots, shards, loads = defaultdict(list), defaultdict(set), defaultdict(int)
    assert sorted((str(r["doc_id"]), r["size"], r["text_crc32"]) for r in rows) == sorted(
        (str(d), len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for d, t in texts
    )
    for r in rows:
        slots[r["shard"]].append(r["slot"])
        shards[r["text_crc32"], r["size"]].add(r["shard"])
        loads[r["shard"]] += r["size"]
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(s) == 1 for s in shards.values())
    return loads


def test_least_loaded_bin_gets_the_next_size():
    sizes = sorted((random.Random(1).randint(1, 99) for _ in range(200)), reverse=True)
    loads = [0] * 7
    for size, bin_ in zip(sizes, schedule(sizes, 7)):
        assert loads[bin_] == min(loads)
        loads[bin_] += size


def test_shards_are_even_and_groups_stay_together(spark):
    rng = random.Random(2)
    texts = [(i, "x" * rng.randint(0, 3000) + str(i % 2900)) for i in range(3000)]
    texts += [(5000 + i, "copied text") for i in range(400)] + [(None, None), (None, ""), (1, texts[1][1])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").selectExpr("*", "1 AS size", "2 AS shard", "3 AS part")
    loads = check(assign_shards(docs).collect(), texts)
    assert len(loads) == 16 and max(loads.values()) <= 1.01 * min(loads.values())
    assert assign_shards(docs.where("doc_id < 0")).count() == 0


def test_given_documents(spark, small):
    texts = [(r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect()]
    rows = document_shards(spark, small).collect()
    check(rows, texts)
    assert {(r["law"], r["grown_shard"]) for r in rows} == {("bytes", None)}
