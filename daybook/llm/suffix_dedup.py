"""Removing byte strings that occur more than once anywhere in the corpus.

Windows that may repeat are gathered by key (see ``repeats``), equal stretches
once each with the number of their places. The suffixes that start in them are
then sorted in two stages: only suffixes not larger than their successor are
sorted directly, and scanning the buckets of first bytes from small to large
puts all others into place. Neighbours in the sorted order with a common prefix
as long as the window are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import column_function, in_pieces, map_arrow
from daybook.llm.repeats import repeated_runs, window_runs
from daybook.llm.saved import same_text, saved, unpack, with_row

#: Bytes of the gram that names a window.
GRAM = 64
#: Bytes of text whose suffixes are sorted together; the text of one key is never divided.
BLOCK_BYTES = 1 << 20
#: A key with more different stretches than this is compared string by string instead of in one block.
CROWDED = 1000


def suffix_order(text: np.ndarray, wanted: np.ndarray, width: int) -> np.ndarray:
    """The wanted positions in the order of the ``width`` bytes that start there.

    Every wanted position whose byte is larger than the next must have a wanted successor.
    """
    larger = text[:-1] > text[1:]
    positions = np.flatnonzero(wanted)
    direct = positions[~larger[positions]]
    suffixes = np.lib.stride_tricks.sliding_window_view(text, width)[direct]
    direct = direct[np.argsort(suffixes.view(f"S{width}").ravel(), kind="stable")]
    limits = np.searchsorted(text[direct], np.arange(257))
    induced: list[list[np.ndarray]] = [[] for _ in range(256)]
    order = []
    for byte in range(256):
        bucket = np.concatenate([*induced[byte], direct[limits[byte] : limits[byte + 1]]])
        if not len(bucket):
            continue
        order.append(bucket)
        before = bucket[bucket > 0].astype(np.int64) - 1
        before = before[wanted[before] & larger[before]]
        first = text[before]
        before = before[np.argsort(first, kind="stable")]
        for value, start, stop in zip(*_groups(text[before])):
            induced[value].append(before[start:stop])
    return np.concatenate(order).astype(np.int64) if order else np.zeros(0, np.int64)


def _groups(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    starts = np.flatnonzero(np.append(True, values[1:] != values[:-1])) if len(values) else np.zeros(0, np.int64)
    return values[starts], starts, np.append(starts[1:], len(values))


def common_prefixes(text: np.ndarray, order: np.ndarray, width: int) -> np.ndarray:
    """For neighbours in ``order``: do their first ``width`` bytes agree?"""
    same = np.ones(max(len(order) - 1, 0), bool)
    for offset in range(width):
        alike = np.flatnonzero(same)
        if not len(alike):
            break
        same[alike] = text[order[alike] + offset] == text[order[alike + 1] + offset]
    return same


def repeated_starts(segments: list[bytes], owned: np.ndarray, places: np.ndarray, width: int) -> list[np.ndarray]:
    """For each segment, which of its first ``owned`` positions start a string that has a second place."""
    lengths = np.array([len(s) for s in segments])
    text = np.frombuffer(b"".join(segments), np.uint8)
    starts = np.cumsum(lengths) - lengths
    wanted, own = np.zeros(len(text), bool), np.zeros(len(text), bool)
    for start, length, n in zip(starts, lengths, owned):
        wanted[start : start + length - width + 1] = True
        own[start : start + n] = True
    order = suffix_order(text, wanted, width)
    order = order[own[order]]
    group = np.cumsum(np.append(0, ~common_prefixes(text, order, width)))[: len(order)]
    total = np.bincount(group, places[np.searchsorted(starts, order, "right") - 1])
    repeated = np.zeros(len(text), bool)
    repeated[order[total[group] > 1]] = True
    return [np.flatnonzero(repeated[start : start + n]) for start, n in zip(starts, owned)]


def _segment(data: bytes, start: int, n: int, width: int) -> bytes:
    """The bytes of ``n`` windows, and of those after them that the last one's place in the order hangs on."""
    last = start + n - 1
    while last + 1 < len(data) and data[last] > data[last + 1]:
        last += 1
    last += last + 1 >= len(data)
    return data[start : last + width].ljust(last + width - start, b"\0")


def _read_segments(keyed: DataFrame, text_column: str, contents: DataFrame, width: int) -> DataFrame:
    wanted = contents.groupBy(F.col("source.doc").alias("doc"), F.col("source.digest").alias("digest")).agg(
        F.collect_list(F.struct("key", "content", "places", "source.start", "source.n")).alias("wanted")
    )
    once = keyed.select("doc", "digest", F.col("row")[text_column].cast("string").alias("text"))
    texts = once.join(wanted, same_text(once, wanted)).select("text", "wanted")

    def read(batch: pa.RecordBatch):
        for text, found in zip(batch.column("text"), batch.column("wanted")):
            data, rows = text.as_py().encode(), found.as_py()
            yield pa.RecordBatch.from_pylist(
                [
                    {k: r[k] for k in ("key", "content", "places", "n")} | {"bytes": _segment(data, r["start"], r["n"], width)}
                    for r in rows
                ],
                pa.schema([("key", pa.int64()), ("content", pa.int64()), ("places", pa.int64()), ("n", pa.int32()), ("bytes", pa.binary())]),
            )

    return map_arrow(texts, read, "key long, content long, places long, n int, bytes binary")


def _sort_blocks(width: int):
    """Sort the suffixes of segments that arrive ordered by key, whole keys at a time."""

    def solve(rows: list[dict]) -> pa.RecordBatch:
        found = repeated_starts(
            [r["bytes"] for r in rows], np.array([r["n"] for r in rows]), np.array([r["places"] for r in rows]), width
        )
        out = [(r["key"], r["content"], f) for r, f in zip(rows, found) if len(f)]
        return pa.RecordBatch.from_arrays(
            [pa.array([o[0] for o in out], pa.int64()), pa.array([o[1] for o in out], pa.int64()), pa.array([o[2] for o in out], pa.list_(pa.int32()))],
            ["key", "content", "starts"],
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > BLOCK_BYTES and row["key"] != rows[-1]["key"]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row["bytes"])
        if rows:
            yield solve(rows)

    return run


def _cut(width: int):
    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept, n_bytes, n_removed, n_spans = [], [], [], []
        for text, found in zip(texts, runs):
            data = (text.as_py() or "").encode()
            out, removed, spans = data, 0, 0
            if found.is_valid:
                starts = np.sort(np.concatenate([r["start"].as_py() + r["starts"].values.to_numpy() for r in found]))
                new = np.flatnonzero(np.append(True, starts[1:] > starts[:-1] + width))
                first, last = starts[new], starts[np.append(new[1:], len(starts)) - 1] + width
                removed, spans = int((last - first).sum()), len(new)
                out = b"".join(data[a:b] for a, b in zip(np.append(0, last), np.append(first, len(data))))
            kept.append(out)
            n_bytes.append(len(data))
            n_removed.append(removed)
            n_spans.append(spans)
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.binary()), *[pa.array(x, pa.int64()) for x in (n_bytes, n_removed, n_spans)]],
            ["kept", "n_bytes", "n_removed", "n_spans"],
        )

    return column_function(in_pieces(cut), "kept binary, n_bytes long, n_removed long, n_spans long")


def remove_repeated_bytes(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", width: int = 200
) -> DataFrame:
    """Remove each byte covered by a string of ``width`` bytes that also starts anywhere else in the corpus.

    Texts are taken as UTF-8 and strings never cross texts; other places in the
    same text and overlapping ones count. All strings are judged on the input.
    Returns the input columns with ``kept`` (the remaining bytes, which may
    split a character), ``n_bytes``, ``n_removed`` and ``n_spans`` (removed
    stretches); input columns of these names are replaced.

    A null text counts as empty. Repeated rows are places of their own, so they
    empty each other if long enough.
    """
    keyed = with_row(docs, id_column, text_column)
    runs = window_runs(keyed, text_column, "byte", width, min(GRAM, width))
    shared = repeated_runs(runs, (F.count(F.lit(1)) > 1) | F.bool_or("folded")).df
    contents = saved(
        shared.groupBy("key", "content").agg(
            F.count(F.lit(1)).alias("places"), F.min(F.struct("doc", "digest", "start", "n")).alias("source")
        ),
        "contents",
    )
    crowded = contents.groupBy("key").agg((F.count(F.lit(1)) > CROWDED).alias("crowded"))
    segments = saved(
        _read_segments(keyed, text_column, contents, width).dropDuplicates(["key", "content"]).join(crowded, "key"), "segments"
    )

    executors.ship_package(docs.sparkSession)
    by_key = segments.where("NOT crowded").drop("crowded").repartition("key").sortWithinPartitions("key")
    sorted_starts = by_key.mapInArrow(_sort_blocks(width), "key long, content long, starts array<int>")

    strings = segments.where("crowded").select(
        "key", "content", "places", "bytes", F.explode(F.sequence(F.lit(0), F.col("n") - 1)).alias("start")
    ).select("key", "content", "places", "start", F.sha2(F.expr(f"substring(bytes, start + 1, {width})"), 256).alias("string"))
    repeated = strings.groupBy("string").agg(F.sum("places").alias("places")).where("places > 1").select("string")
    compared = strings.join(repeated, "string", "left_semi").groupBy("key", "content").agg(F.collect_list("start").alias("starts"))

    found = (
        shared.join(saved(sorted_starts.unionByName(compared), "starts"), ["key", "content"])
        .groupBy("doc", "digest")
        .agg(F.collect_list(F.struct("start", "starts")).alias("runs"))
    )
    joined = keyed.join(found, same_text(keyed, found), "left").select(
        "row", _cut(width)(F.col("row")[text_column].cast("string"), F.col("runs")).alias("cut")
    )
    return unpack(joined, docs.columns, **{c: F.col("cut")[c] for c in ("kept", "n_bytes", "n_removed", "n_spans")})


def repeated_bytes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document is 200 bytes or more that stand elsewhere too, and a fingerprint of the rest."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return remove_repeated_bytes(docs).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
