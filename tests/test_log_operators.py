"""Templates, replica comparison and disorder against plain Python."""

import collections
import random
import re
import unicodedata

import numpy as np
import pytest

from brute import decode_utf8, table
from daybook.operators.disorder import inversions
from daybook.operators.replicas import compare_replicas, differing_stretches, store_with_summary
from daybook.plans import log_queries
from daybook.schemas import ARCHIVE_ROW_SCHEMA
from daybook.sources.tables import read_archive_rows


@pytest.fixture(params=["sf001", "odd"])
def tables(request):
    return request.getfixturevalue(request.param)


def is_word(c):
    return unicodedata.category(c)[0] == "L" or unicodedata.category(c) == "Nd"


def test_templates(spark, tables):
    split = collections.defaultdict(list)
    for m in table(tables, "topic_messages"):
        if m["topic"] is not None and m["value"] is not None:
            text = decode_utf8(m["value"])
            marked = "".join(c if is_word(c) else "\0" for c in text)
            split[m["topic"]].append((text, [(w.start(), w.end()) for w in re.finditer("[^\0]+", marked)]))
    want = collections.Counter()
    for topic, rows in split.items():
        counts = collections.Counter((k, text[a:b]) for text, words in rows for k, (a, b) in enumerate(words))
        for text, words in rows:
            out, end = "", 0
            for k, (a, b) in enumerate(words):
                word = text[a:b]
                variable = any(unicodedata.category(c) == "Nd" for c in word) or counts[k, word] * 100 < len(rows)
                out, end = out + text[end:a] + ("<*>" if variable else word), b
            want[topic, out + text[end:]] += 1
    got = log_queries.payload_templates(spark, tables).collect()
    assert {tuple(r[:2]): r[2] for r in got} == want and len(got) == len(want)


def test_inversions_equal_those_of_all_pairs():
    rng = np.random.default_rng(1)
    for n in [0, 1, 2, 3, 17, 64, 65, 200]:
        ranks, weights = rng.permutation(n), rng.integers(1, 9, n)
        want = sum(int(weights[i] * weights[j]) for i in range(n) for j in range(i + 1, n) if ranks[i] > ranks[j])
        assert inversions(ranks, weights) == want


def test_replicas_differ_where_their_rows_do(spark, odd, tmp_path):
    rng = random.Random(4)
    rows = [tuple(r) for r in read_archive_rows(spark, f"{odd}/archive_rows.parquet").collect()]
    copy = []
    for r in rows:
        chance = rng.random()
        copy += [] if chance < 0.001 else [r, r] if chance < 0.002 else [(*r[:4], r[4] + " ", r[5])] if chance < 0.003 else [r]
    copy.append((*rows[0][:3], -7, *rows[0][4:]))
    rng.shuffle(copy)
    sides = {"a": rows, "b": copy}
    for name, side in sides.items():
        store_with_summary(spark.createDataFrame(side, ARCHIVE_ROW_SCHEMA), str(tmp_path / name))
    held = [collections.defaultdict(collections.Counter) for _ in sides]
    for found, side in zip(held, sides.values()):
        for r in side:
            found[r[1:4]][r] += 1
    want = {(*k, "missing" if k not in held[1] else "extra" if k not in held[0] else "changed")
            for k in held[0].keys() | held[1].keys() if held[0].get(k) != held[1].get(k)}
    got = [tuple(r) for r in compare_replicas(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()]
    assert set(got) == want and len(got) == len(want) > 3
    stretches = {(k[0], k[1], k[2] // 1000) for k in want}
    assert {tuple(r) for r in differing_stretches(spark, str(tmp_path / "a"), str(tmp_path / "b")).collect()} == stretches
    assert len(stretches) < len({(r[1], r[2], r[3] // 1000) for r in rows})
    assert compare_replicas(spark, str(tmp_path / "a"), str(tmp_path / "a")).count() == 0
