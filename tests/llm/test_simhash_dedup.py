"""Groups are compared with a search over all pairs of fingerprints."""

import random

import numpy as np
import pytest
import xxhash

from daybook.llm import simhash_dedup
from daybook.llm.components import components
from daybook.llm.simhash_dedup import fingerprint, linked_pairs, near_duplicate_groups, near_duplicates, near_links


def slow_fingerprint(text):
    words = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "").encode().split()
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s, seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def slow_groups(prints, bits=3):
    """Smallest position of each group, by flooding over all pairs."""
    root = list(range(len(prints)))
    pairs = [(i, j) for i in range(len(prints)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= bits]
    changed = True
    while changed:
        changed = False
        for i, j in pairs:
            if root[i] != root[j]:
                root[i] = root[j] = min(root[i], root[j])
                changed = True
    return root


def near_prints(seed, n):
    rng = random.Random(seed)
    out = set()
    while len(out) < n:
        base = rng.choice([*out, rng.getrandbits(64)]) if out and rng.random() < 0.8 else rng.getrandbits(64)
        for _ in range(rng.randint(0, 5)):
            base ^= 1 << rng.randrange(64)
        out.add(base)
    return sorted(out)


def test_trie_walk_finds_all_near_pairs():
    prints = near_prints(1, 400)
    left, right = linked_pairs(np.array(prints, np.uint64), np.array([0, 250, 400]), 3)
    want = {(i, j) for i in range(400) for j in range(i + 1, 400) if (i < 250) == (j < 250) and (prints[i] ^ prints[j]).bit_count() <= 3}
    assert {(min(p), max(p)) for p in zip(left.tolist(), right.tolist())} == want and len(left) == len(want)


@pytest.mark.parametrize("bucket", [8, 1000])
def test_links_connect_what_all_pairs_connect(spark, monkeypatch, bucket):
    monkeypatch.setattr(simhash_dedup, "BUCKET", bucket)
    signed = np.array(near_prints(2, 500), np.uint64).view(np.int64)
    prints = np.sort(signed).tolist()
    roots = components(near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long")))
    got = {r["node"]: r["root"] for r in roots.collect()}
    want = slow_groups([p % (1 << 64) for p in prints])
    assert [got.get(p, p) for p in prints] == [prints[i] for i in want]


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (200, 200)]
    got = {r["node"]: r["root"] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


def test_fingerprints_of_odd_texts():
    for text in (None, "", " \n", "One", "one two", "A b\tC  d", "É é É é e", "x " * 70_000, "a\x85b c d"):
        assert fingerprint(text) % (1 << 64) == slow_fingerprint(text)


def test_null_ids_repeated_rows_and_empty_tables(spark):
    rows = [(3, "same words in here"), (1, "Same words  in here"), (None, "same words in here"), (1, None), (9, ""), (9, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS fingerprint", "2 AS digest")
    got = sorted((str(r["doc_id"]), r["component"]) for r in near_duplicates(docs).collect())
    assert got == [("1", 1), ("1", 1), ("3", 1), ("9", 1), ("9", 1), ("None", 1)]
    assert near_duplicates(docs.where("doc_id > 99")).count() == 0


def test_given_documents(spark, small):
    rows = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").collect())
    prints = [slow_fingerprint(t) for _, t in rows]
    want = [(d, f"{p:016x}", rows[g][0]) for (d, _), p, g in zip(rows, prints, slow_groups(prints))]
    got = sorted(tuple(r) for r in near_duplicate_groups(spark, small).collect())
    assert got == want and any(d != g for d, _, g in got)
