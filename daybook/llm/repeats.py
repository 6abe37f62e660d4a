"""Finding the stretches of a corpus whose windows may occur more than once.

A window is a fixed number of consecutive items (bytes or words) of one text.
Among the short grams inside a window, the one with the smallest hash is the
window's *key*. The key depends on the window alone, so equal windows have
equal keys wherever they stand. Neighbouring windows mostly share a key, and
such a run of windows is one row: a corpus of n items gives about
2n / (window - gram) rows, not n. Runs whose key occurs nowhere else hold no
repeated window; only the others go on to an exact comparison.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daybook.llm.arrays import (
    byte_hashes, flat_bytes, map_arrow, mix, pieces, ranges, sliding_minimum, span_hashes, split_words, window_hashes,
)
from daybook.llm.saved import Saved


def _items(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray]:
    if unit == "byte":
        data, bounds = flat_bytes(texts)
        return byte_hashes(data), bounds
    words = split_words(texts)
    return span_hashes(words.data, words.starts, words.ends), words.bounds


def _runs(items: np.ndarray, bounds: np.ndarray, window: int, gram: int) -> dict[str, np.ndarray]:
    """Row, start, number of windows, key and content hash of each run."""
    counts = np.maximum(np.diff(bounds) - window + 1, 0)
    at = ranges(bounds[:-1], counts)
    if not len(at):
        kinds = {"row": int, "start": int, "n": int, "key": np.uint64, "content": np.uint64, "folded": bool}
        return {k: np.zeros(0, t) for k, t in kinds.items()}
    grams = window_hashes(items, gram)
    keys = sliding_minimum(grams, window - gram + 1)[at]
    breaks = np.flatnonzero((keys[1:] != keys[:-1]) | (at[1:] != at[:-1] + 1)) + 1
    first, stop = np.append(0, breaks), np.append(breaks, len(at))
    # Periodic text can share one key for ever: no run is longer than a window, so its two end windows cover it.
    parts = -(-(stop - first) // window)
    first, stop = ranges(np.zeros_like(parts), parts) * window + np.repeat(first, parts), np.repeat(stop, parts)
    n = np.minimum(stop - first, window)
    starts = at[first]
    content = n.astype(np.uint64)
    for edge in (starts, starts + n - 1):
        for offset in [*range(0, window - gram, gram), window - gram]:
            content = mix(content * np.uint64(0x9E3779B97F4A7C15) + grams[edge + offset])
    row = np.searchsorted(bounds, starts, "right") - 1
    # A window that starts with its smallest gram, in a run that goes on with the same key, has that gram twice.
    again = np.append(0, np.cumsum(grams[at] == keys))
    folded = again[first + n - 1] > again[first]
    return {"row": row, "start": starts - bounds[row], "n": n, "key": keys[first], "content": content, "folded": folded}


def window_runs(keyed: DataFrame, text_column: str, unit: str, window: int, gram: int) -> DataFrame:
    """One row for each run of windows: doc, digest, key, content, start (in items), n (windows), folded.

    Only a folded run can hold the same window twice.
    """
    kind = keyed.schema["doc"].dataType.simpleString()

    def find(batch: pa.RecordBatch):
        for piece in pieces(batch, "text"):
            found = _runs(*_items(piece.column("text"), unit), window, gram)
            rows = pa.array(found["row"])
            yield pa.RecordBatch.from_arrays(
                [
                    piece.column("doc").take(rows), piece.column("digest").take(rows),
                    pa.array(found["key"].view(np.int64)), pa.array(found["content"].view(np.int64)),
                    pa.array(found["start"].astype(np.int32)), pa.array(found["n"].astype(np.int32)), pa.array(found["folded"]),
                ],
                ["doc", "digest", "key", "content", "start", "n", "folded"],
            )

    texts = keyed.select("doc", "digest", F.col("row")[text_column].cast("string").alias("text"))
    return map_arrow(texts, find, f"doc {kind}, digest long, key long, content long, start int, n int, folded boolean")


def repeated_runs(runs: DataFrame, repeated: Column) -> Saved:
    """The runs whose key fulfils ``repeated``, an aggregate over all runs of a key."""
    found = Saved(runs, "runs")
    keys = found.df.groupBy("key").agg(repeated.alias("repeated")).where("repeated").select("key")
    out = Saved(found.df.join(keys, "key", "left_semi"), "repeated-runs")
    found.drop()
    return out
