"""Numpy views over Arrow text columns, shared by the corpus operators.

The texts of a batch lie back to back in one Arrow buffer. Working on that
buffer as a whole replaces a Python loop over words by a few array operations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import executors

#: Text bytes handled at once; the arrays built from them take some forty times as much memory.
PIECE_BYTES = 1 << 20

_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_CODES = np.random.default_rng(20150622).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def map_arrow(df: DataFrame, function: Callable, schema: str) -> DataFrame:
    """``mapInArrow`` with a function from one record batch to any number of record batches."""
    executors.ship_package(df.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from function(batch)
            give_back()

    return df.mapInArrow(run, schema)


def give_back() -> None:
    """Return free Arrow memory to the system; a worker would keep the most that any batch took."""
    pa.default_memory_pool().release_unused()


def column_function(function: Callable, kind: str) -> Callable:
    """An Arrow UDF that runs once per row: Spark may repeat deterministic ones in every filter on their result."""

    def run(*columns: pa.Array) -> pa.Array:
        out = function(*columns)
        give_back()
        return out

    return F.arrow_udf(run, kind).asNondeterministic()


def pieces(batch: pa.RecordBatch, column: str, limit: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of whole rows whose texts hold about ``limit`` bytes; a longer text comes alone."""
    _, ends = flat_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = int(np.searchsorted(ends, ends[start] + limit, "right")) - 1
        stop = min(max(stop, start + 1), batch.num_rows)
        yield batch.slice(start, stop - start)
        start = stop


def in_pieces(function: Callable[..., pa.Array]) -> Callable[..., pa.Array]:
    """``function`` of a text column and others, applied to a piece at a time, so that few texts are unpacked at once."""

    def run(texts: pa.Array, *others: pa.Array) -> pa.Array:
        columns = [texts, *others]
        batch = pa.RecordBatch.from_arrays(columns, ["text", *map(str, range(len(others)))])
        return pa.concat_arrays([function(*piece.columns) for piece in pieces(batch, "text")] or [function(*columns)])

    return run


def flat_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts back to back, and the n + 1 row bounds; a null text has no bytes."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset : texts.offset + len(texts) + 1] if len(texts) else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


class Words(NamedTuple):
    """The words ``[^\\x20\\x09-\\x0D]+`` of a piece of texts."""

    data: np.ndarray  #: bytes of all texts
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    bounds: np.ndarray  #: the n + 1 bounds of the rows, counted in words


def split_words(texts: pa.Array) -> Words:
    """Find all words of all texts; no word crosses a row."""
    data, rows = flat_bytes(texts)
    inside = ~_IS_SPACE[data]
    first = np.ones(len(data) + 1, bool)
    first[1:-1] = ~inside[:-1]
    first[rows] = True
    starts = np.flatnonzero(inside & first[:-1])
    last = np.ones(len(data), bool)
    last[:-1] = ~inside[1:] | first[1:-1]
    ends = np.flatnonzero(inside & last) + 1
    return Words(data, starts, ends, np.searchsorted(starts, rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that sums of products of them make good hashes."""
    x = x ^ (x >> np.uint64(32))
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(29)
    return x


def byte_hashes(data: np.ndarray) -> np.ndarray:
    """A random 64-bit code for each byte."""
    return _BYTE_CODES[data]


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans, equal wherever the same bytes stand."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    # A span's polynomial is a difference of running sums; an odd multiplier has an inverse, which shifts it to zero.
    powers = np.full(len(data) + 1, _MULTIPLIER, np.uint64)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * powers[:-1], out=sums[1:])
    inverse = np.full(int(starts[-1]) + 1, pow(_MULTIPLIER, -1, 1 << 64), np.uint64)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[ends] - sums[starts]) * inverse[starts] + (ends - starts).astype(np.uint64))


def window_hashes(items: np.ndarray, width: int) -> np.ndarray:
    """Hashes of every ``width`` consecutive items; windows may cross rows, which the caller leaves out."""
    if len(items) < width:
        return np.zeros(0, np.uint64)
    out, have = mix(items), 1
    while have < width:
        step = min(have, width - have)
        out = mix(out[: len(out) - step] * np.uint64(_MULTIPLIER) + out[step:])
        have += step
    return out


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of every ``width`` consecutive values."""
    have = 1
    while have < width and len(values):
        step = min(have, width - have)
        values = np.minimum(values[:-step], values[step:])
        have += step
    return values


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... for each start, back to back."""
    total = int(lengths.sum())
    if not total:
        return np.zeros(0, np.int64)
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(total)
