"""Removing long word passages that an earlier document already holds.

The corpus is seen as a De Bruijn graph whose edges are windows of ``window``
consecutive words. Stretches of edges that always occur together form
nonbranching paths and are compacted to one row each, whatever the number of
documents that share them; where passages diverge, the path is opened into its
single edges. Every path keeps the coordinates of its first source, and a
passage is removed only after the words at those coordinates were compared
with it.
"""

from __future__ import annotations

from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.llm.arrays import column_function, in_pieces, map_arrow
from daybook.llm.repeats import repeated_runs, window_runs
from daybook.llm.saved import same_text, saved, unpack, with_row

#: Words of the gram that names a window; shorter grams would join more unrelated windows.
GRAM = 20


def _proof(words: list[bytes]) -> bytes:
    return blake2b(b" ".join(words), digest_size=16).digest()


def _read_sources(keyed: DataFrame, text_column: str, paths: DataFrame, window: int) -> DataFrame:
    """Read each path's words at its source: one row for the path, and one for each edge of a branching path."""
    wanted = paths.groupBy(F.col("source.doc").alias("doc"), F.col("source.digest").alias("digest")).agg(
        F.collect_list(F.struct("key", "content", "source.start", "source.n", "branching")).alias("paths")
    )
    once = keyed.select("doc", "digest", F.col("row")[text_column].cast("string").alias("text"))
    texts = once.join(wanted, same_text(once, wanted)).select(once["doc"], "text", "paths")
    kind = keyed.schema["doc"].dataType.simpleString()

    def read(batch: pa.RecordBatch):
        for doc, text, found in zip(batch.column("doc"), batch.column("text"), batch.column("paths")):
            words, rows = text.as_py().encode().split(), []
            for p in found.as_py():
                key, content, start, n = p["key"], p["content"], p["start"], p["n"]
                rows.append((key, content, -1, _proof(words[start : start + n + window - 1])))
                if p["branching"]:
                    rows += [(key, content, i, _proof(words[start + i : start + i + window])) for i in range(n)]
            columns = list(zip(*rows))
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array([doc.as_py()] * len(rows), doc.type), pa.array(columns[0], pa.int64()),
                    pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.int32()), pa.array(columns[3], pa.binary()),
                ],
                ["doc", "key", "content", "edge", "proof"],
            )

    return map_arrow(texts, read, f"doc {kind}, key long, content long, edge int, proof binary")


def _cut(window: int):
    """An Arrow function from texts and their repeated runs to what is left of them."""

    def cut(texts: pa.Array, runs: pa.Array) -> pa.Array:
        kept_texts, n_words, n_removed = [], [], []
        for text, found in zip(texts.to_pylist(), runs.to_pylist()):
            data = (text or "").encode()
            words = data.split()
            gone = np.zeros(len(words) + 1, np.int32)
            for run in found or ():
                start, n = run["start"], run["n"]
                if _proof(words[start : start + n + window - 1]) != run["proof"]:
                    continue
                for edge in range(n) if run["edges"] is None else run["edges"]:
                    gone[start + edge] += 1
                    gone[min(start + edge + window, len(words))] -= 1
            gone = np.cumsum(gone[:-1]) > 0
            n_words.append(len(words))
            n_removed.append(int(gone.sum()))
            if gone.any():
                kept, at = [], 0
                starts = []
                for word in words:
                    at = data.index(word, at)
                    starts.append(at)
                    at += len(word)
                starts.append(len(data))
                edges = np.flatnonzero(np.diff(np.concatenate(([True], gone, [True])).astype(np.int8)))
                if not gone[0]:
                    kept.append(data[: starts[0]])
                kept += [data[starts[a] : starts[b]] for a, b in zip(edges[::2], edges[1::2])]
                text = b"".join(kept).decode()
            kept_texts.append(text)
        return pa.StructArray.from_arrays(
            [pa.array(kept_texts, pa.string()), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["text", "n_words", "n_removed"],
        )

    return column_function(in_pieces(cut), "text string, n_words long, n_removed long")


def remove_repeated_passages(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", window: int = 50
) -> DataFrame:
    """Cut every word inside ``window`` words that also stand, in order, in a document with a smaller id.

    Words are separated by ASCII white space and compared unchanged. All
    windows are judged on the input. Returns the input columns with the text
    cut, and ``n_words`` and ``n_removed``. White space between kept words stays
    as it was; a text without repeats comes back unchanged.

    A null text has no words and stays null. A document without an id keeps its
    words and takes none from others. Rows with equal ids take nothing from
    each other. Input columns called ``n_words`` or ``n_removed`` are replaced.
    """
    keyed = with_row(docs, id_column, text_column)
    runs = window_runs(keyed.where("doc IS NOT NULL"), text_column, "word", window, min(GRAM, window))
    shared = repeated_runs(runs, F.min("doc") < F.max("doc")).df

    paths = shared.groupBy("key", "content").agg(F.min(F.struct("doc", "digest", "start", "n")).alias("source"))
    paths = saved(paths, "paths")
    branches = paths.groupBy("key").agg((F.count(F.lit(1)) > 1).alias("branching"))
    sources = saved(_read_sources(keyed, text_column, paths.join(branches, "key"), window).distinct(), "sources")

    edges = sources.where("edge >= 0")
    first = edges.groupBy("key", "proof").agg(F.min("doc").alias("first_doc"))
    opened = (
        edges.join(first, ["key", "proof"])
        .groupBy("key", "content")
        .agg(F.collect_list(F.struct("edge", "first_doc")).alias("edges"))
    )
    proofs = sources.where("edge < 0").select("key", "content", "proof", F.col("doc").alias("path_doc"))
    paths = saved(proofs.join(opened, ["key", "content"], "left"), "read-paths")

    earlier = F.transform(F.filter("edges", lambda e: e["first_doc"] < F.col("doc")), lambda e: e["edge"])
    found = (
        shared.join(paths, ["key", "content"])
        .where((F.col("path_doc") < F.col("doc")) | F.exists("edges", lambda e: e["first_doc"] < F.col("doc")))
        .withColumn("edges", earlier)
        .groupBy("doc", "digest")
        .agg(F.collect_list(F.struct("start", "n", "proof", "edges")).alias("runs"))
    )
    joined = keyed.join(found, same_text(keyed, found), "left").select(
        "row", _cut(window)(F.col("row")[text_column].cast("string"), F.col("runs")).alias("cut")
    )
    return unpack(
        joined, docs.columns,
        **{text_column: F.col("cut.text"), "n_words": F.col("cut.n_words"), "n_removed": F.col("cut.n_removed")},
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document repeats 50 words of an earlier one, and a fingerprint of the words that stay."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    left = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.trim(left), 256).alias("kept_sha256")
    )
