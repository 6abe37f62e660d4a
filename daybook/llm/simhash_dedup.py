"""Grouping near-duplicate documents whose SimHash fingerprints differ in a few bits.

Fingerprints are the leaves of a binary trie. The self-join walks pairs of
nodes downwards together, adds up the bits in which they differ, and gives a
pair up once it exceeds the budget. Spark divides the work by the pigeonhole
rule: of ``max_bits + 1`` blocks of bits, two linked fingerprints agree in one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import column_function, in_pieces
from daybook.llm.components import components
from daybook.llm.saved import Saved, same_text, saved, unpack, with_row

#: Fingerprints in one bucket beyond which it is divided by further bits.
BUCKET = 1000
#: Fingerprints whose buckets are walked together.
WALK = 10_000


def fingerprint(text: str | None, shingle: int = 3) -> int:
    """Majority of each bit over the XXH64 hashes (seed 42) of all word shingles, as a signed 64-bit number."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in zip(starts, ends[min(shingle, len(words)) - 1 :].tolist())]
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        part = np.array(hashes[at : at + (1 << 16)], ">u8")
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view(">i8")[0])


def linked_pairs(prints: np.ndarray, buckets: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs within ``max_bits`` bits of each other in one bucket.

    ``prints`` are distinct, unsigned and sorted inside each bucket; ``buckets`` are the first positions and the end.
    """
    a0, a1 = buckets[:-1], buckets[1:]
    b0, b1, differ = a0, a1, np.zeros(len(a0), np.int8)
    left, right = [], []
    for bit in range(63, -1, -1):
        ones = np.append(0, np.cumsum((prints >> np.uint64(bit)) & np.uint64(1))).astype(np.int64)
        same = a0 == b0
        a, b = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        other = ~same
        children = [
            (a0, a, b0, b, differ),
            (a, a1, b, b1, differ),
            (a0, a, b, b1, differ + 1),
            (a[other], a1[other], b0[other], b[other], differ[other] + 1),
        ]
        a0, a1, b0, b1, differ = (np.concatenate(x) for x in zip(*children))
        alive = (a1 > a0) & (b1 > b0) & (differ <= max_bits) & ~((a0 == b0) & (a1 - a0 == 1))
        leaves = alive & (a1 - a0 == 1) & (b1 - b0 == 1)
        near = np.bitwise_count(prints[a0[leaves]] ^ prints[b0[leaves]]) <= max_bits
        left.append(a0[leaves][near])
        right.append(b0[leaves][near])
        a0, a1, b0, b1, differ = (x[alive & ~leaves] for x in (a0, a1, b0, b1, differ))
        if not len(a0):
            break
    return np.concatenate(left), np.concatenate(right)


def _smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of n positions, the smallest position reachable over the pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[left], root[right])
        new = root.copy()
        np.minimum.at(new, root[left], low)
        np.minimum.at(new, root[right], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _walk_buckets(max_bits: int):
    """From fingerprints sorted by bucket to links that connect what the bucket's pairs connect."""

    def solve(mask: np.ndarray, prints: np.ndarray) -> pa.RecordBatch:
        bucket = prints & mask
        new = np.append(True, (mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1]))
        order = np.lexsort((prints, np.cumsum(new)))
        prints = prints[order]
        root = _smallest_linked(len(prints), *linked_pairs(prints, np.append(np.flatnonzero(new), len(prints)), max_bits))
        linked = np.flatnonzero(root != np.arange(len(root)))
        return pa.RecordBatch.from_arrays([pa.array(prints[x].view(np.int64)) for x in (linked, root[linked])], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mask, prints = np.zeros(0, np.uint64), np.zeros(0, np.uint64)
        for batch in batches:
            new = [batch.column(c).to_numpy().view(np.uint64) for c in ("mask", "fingerprint")]
            mask, prints = np.append(mask, new[0]), np.append(prints, new[1])
            while len(prints) > WALK + BUCKET:
                bucket = prints & mask
                ends = np.flatnonzero((mask[1:] != mask[:-1]) | (bucket[1:] != bucket[:-1])) + 1
                stop = int(ends[np.searchsorted(ends, WALK, "right") - 1])
                yield solve(mask[:stop], prints[:stop])
                mask, prints = mask[stop:], prints[stop:]
        if len(prints):
            yield solve(mask, prints)

    return run


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _divisions(masks: list[int], parts: int) -> list[tuple[int, int]]:
    """Each mask with each way to add one of ``parts`` blocks of its free bits."""
    out = []
    for mask in masks:
        free = [1 << b for b in range(63, -1, -1) if not mask >> b & 1]
        out += [(mask, mask | sum(block.tolist())) for block in np.array_split(np.array(free, object), parts) if len(block)]
    return out


def near_links(prints: DataFrame, max_bits: int = 3) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints within ``max_bits`` bits, directly or over others.

    A bucket of more than ``BUCKET`` fingerprints is divided again by the same
    rule, applied to the bits that are still free, until every bucket is small.
    """
    spark = prints.sparkSession
    executors.ship_package(spark)
    open_, masks, links = prints.select("fingerprint", F.lit(0).cast("long").alias("mask")), [0], None
    while masks:
        ways = _divisions(masks, max_bits + 1)
        table = spark.createDataFrame([(_signed(a), _signed(b)) for a, b in ways], "mask long, wider long")
        rows = open_.join(F.broadcast(table), "mask").select("fingerprint", F.col("wider").alias("mask"))
        bucket = ["mask", F.expr("fingerprint & mask").alias("bucket")]
        sizes = Saved(rows.groupBy(*bucket).count().where(f"count > {BUCKET}").select("mask", "bucket"), "crowded")
        rows = rows.withColumn("bucket", F.expr("fingerprint & mask"))
        small = rows.join(sizes.df, ["mask", "bucket"], "left_anti")
        found = small.repartition("mask", "bucket").sortWithinPartitions("mask", "bucket").select("mask", "fingerprint")
        found = found.mapInArrow(_walk_buckets(max_bits), "a long, b long")
        links = found if links is None else links.unionByName(found)
        masks = [r["mask"] % (1 << 64) for r in sizes.df.select("mask").distinct().collect()]
        if masks:
            open_ = saved(rows.join(sizes.df, ["mask", "bucket"], "left_semi").select("fingerprint", "mask"), "open")
    return links


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One row per document: its id, ``digest`` of its text, ``fingerprint``, ``component`` and ``root``.

    Letters A-Z count as lower case; words are separated by ASCII white space.
    A text of fewer words than ``shingle`` is one shingle; one without words
    (null, empty) has fingerprint zero and links like any other. ``component`` is
    the smallest id reachable over links of at most ``max_bits`` differing bits;
    null ids are grouped but never name a component unless they are alone.
    ``root`` is the smallest fingerprint of the component. Repeated rows come
    back as often as they came.
    """
    executors.ship_package(docs.sparkSession)
    marks = column_function(in_pieces(lambda texts: pa.array([fingerprint(t, shingle) for t in texts.to_pylist()], pa.int64())), "long")
    text = F.col(f"`{text_column}`").cast("string")
    table = saved(
        docs.select(F.col(f"`{id_column}`").alias("doc"), F.xxhash64(text).alias("digest"), marks(text).alias("fingerprint")),
        "fingerprints",
    )
    prints = saved(table.groupBy("fingerprint").agg(F.min("doc").alias("doc")), "distinct-fingerprints")
    roots = components(near_links(prints, max_bits))
    classes = prints.join(roots, prints["fingerprint"] == roots["node"], "left").select(
        "fingerprint", "doc", F.coalesce("root", "fingerprint").alias("root")
    )
    least = classes.groupBy("root").agg(F.min("doc").alias("component"))
    named = classes.join(least, "root").select("fingerprint", "component", "root")
    return table.join(named, "fingerprint").select(F.col("doc").alias(id_column), "digest", "fingerprint", "component", "root")


def keep_one_of_each_group(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """The documents with the smallest id of each group of near-duplicates, with all their columns.

    Of rows with this id, one stays. A document without an id stays only if no other of its group has one.
    """
    groups = near_duplicates(docs, id_column, text_column, shingle, max_bits)
    texts = groups.groupBy("root", F.col(f"`{id_column}`").alias("doc"), "digest").agg(F.count(F.lit(1)).alias("rows"))
    first = F.min(F.struct(F.col("doc").isNull().alias("unnamed"), "doc", "digest", "rows")).alias("first")
    kept = saved(texts.groupBy("root").agg(first).select("first.doc", "first.digest", "first.rows"), "kept")
    keyed = with_row(docs, id_column, text_column)
    rows = keyed.join(kept, same_text(keyed, kept)).select("row", keyed["doc"], keyed["digest"])
    if not kept.where("rows > 1").isEmpty():
        rows = rows.dropDuplicates(["doc", "digest"])
    return unpack(rows, docs.columns)


def near_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the smallest id among its near-duplicates."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicates(docs).select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), F.col("component").alias("component_id")
    )
