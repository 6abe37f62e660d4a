"""Finding stretches of text that repeat with a fixed period, such as a phrase said over and over.

Two positions agree for as long as their longest common extension (LCE) says.
To answer that for any two, only the suffixes at positions of a difference
cover are sorted: for any two positions some small shift brings both onto the
cover. So an extension compares a few words up to that shift, and the rest is
the least common prefix between two places of the sorted order, which a sparse
table holds. Runs of period p are then found from the positions 0, p, 2p, ...
of each text, so all periods together take n/1 + n/2 + n/3 + ... looks.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import Words, column_function, pieces, ranges, split_words
from daybook.llm.saved import unpack

#: Differences of these numbers give every number modulo COVERED.
COVER, COVERED = (1, 5, 11, 24, 25, 27), 31
#: Positions looked at together.
LOOKS = 1 << 18


def _shifts() -> np.ndarray:
    """For two positions modulo COVERED, the smallest shift that brings both onto the cover."""
    on = np.isin(np.arange(COVERED), COVER)
    at = np.arange(COVERED)
    both = [on[(at[:, None] + s) % COVERED] & on[(at[None, :] + s) % COVERED] for s in range(COVERED)]
    return np.argmax(both, axis=0)


SHIFTS = _shifts()


class Extensions:
    """Longest common extensions in a sequence of numbers that ends with one found nowhere else."""

    def __init__(self, items: np.ndarray):
        self.items = items
        n = len(items)
        on = np.zeros(COVERED, bool)
        on[list(COVER)] = True
        sampled = np.flatnonzero(on[np.arange(n) % COVERED])
        self._rank = np.zeros(n, np.int64)
        order, levels = self._sort(sampled)
        self._rank[order] = np.arange(len(order))
        self._least = self._table(self._neighbours(order, levels))

    def _sort(self, sampled: np.ndarray) -> tuple[np.ndarray, list[tuple[int, np.ndarray]]]:
        """The sampled suffixes in order, and their ranks by their first 31, 62, 124, ... items."""
        n = len(self.items)
        padded = np.append(self.items + 1, np.zeros(COVERED, np.int64)).astype(">u4")
        blocks = np.lib.stride_tricks.sliding_window_view(padded, COVERED)[sampled].view(f"S{4 * COVERED}").ravel()
        by_block = np.argsort(blocks, kind="stable")
        order, blocks = sampled[by_block], blocks[by_block]
        new = np.append(True, blocks[1:] != blocks[:-1]) if len(order) else np.zeros(0, bool)
        # A rank is the place of the first suffix that starts alike; position n and beyond count as smallest.
        rank = np.full(n + 1, -1, np.int64)
        rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
        width, levels = COVERED, [(COVERED, rank.copy())]
        while True:
            alone = new & np.append(new[1:], True)
            open_ = np.flatnonzero(~alone)
            if not len(open_):
                return order, levels
            at = order[open_]
            first, after = rank[at], rank[np.minimum(at + width, n)]
            again = np.lexsort((after, first))
            at, first, after = at[again], first[again], after[again]
            order[open_] = at
            new[open_] = np.append(True, (first[1:] != first[:-1]) | (after[1:] != after[:-1]))
            rank[order] = np.maximum.accumulate(np.where(new, np.arange(len(order)), 0))
            width *= 2
            levels.append((width, rank.copy()))

    def _neighbours(self, order: np.ndarray, levels: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Common prefix of each suffix and the next in order."""
        a, b = order[:-1].copy(), order[1:].copy()
        n = len(self.items)
        for width, rank in reversed(levels):
            same = rank[np.minimum(a, n)] == rank[np.minimum(b, n)]
            a[same] += width
            b[same] += width
        return a - order[:-1] + self._compare(a, b, np.full(len(a), COVERED))

    def _compare(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many of at most ``most`` items agree from ``a`` and ``b`` on, one by one."""
        same = np.zeros(len(a), np.int64)
        going = np.flatnonzero(most > 0)
        step = 0
        while len(going):
            going = going[self.items[a[going] + step] == self.items[b[going] + step]]
            step += 1
            same[going] = step
            going = going[most[going] > step]
        return same

    @staticmethod
    def _table(prefixes: np.ndarray) -> list[np.ndarray]:
        """Row k holds the least of every 2**k neighbours."""
        table, width = [prefixes], 1
        while 2 * width <= len(prefixes):
            table.append(np.minimum(table[-1][:-width], table[-1][width:]))
            width *= 2
        return table

    def __call__(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The number of items that agree from ``a`` and from ``b`` on; the two must differ."""
        shift = SHIFTS[a % COVERED, b % COVERED]
        found = self._compare(a, b, shift)
        synced = np.flatnonzero(found == shift)
        if len(synced):
            left, right = self._rank[(a + shift)[synced]], self._rank[(b + shift)[synced]]
            left, right = np.minimum(left, right), np.maximum(left, right)
            level = np.frexp((right - left).astype(float))[1] - 1
            least = np.empty(len(synced), np.int64)
            for k in np.unique(level):
                of = np.flatnonzero(level == k)
                least[of] = np.minimum(self._least[k][left[of]], self._least[k][right[of] - (1 << int(k))])
            found[synced] += least
        return found


def find_runs(items: np.ndarray, bounds: np.ndarray, min_length: int, min_exponent: int) -> np.ndarray:
    """(row, start, length, period) of every run in each row of ``items``, by row, start and period.

    A run keeps its smallest period, cannot be longer and holds that period at
    least ``min_exponent`` (2 or more) times.
    """
    sizes = np.diff(bounds)
    # One item of its own after every row: no extension leaves its row.
    rows = np.repeat(np.arange(len(sizes)), sizes)
    text = np.empty(len(items) + len(sizes), np.int64)
    text[np.arange(len(items)) + rows] = items
    ends = bounds[1:] + np.arange(len(sizes))
    text[ends] = np.arange(len(sizes)) + (int(items.max()) + 1 if len(items) else 0)
    starts = ends - sizes
    found = [np.zeros((0, 4), np.int64)]
    extend = None
    for row, period in _periods(sizes, min_exponent):
        looks = (sizes[row] - 1) // period
        at = starts[row]
        x, p, s = ranges(np.zeros_like(looks), looks), np.repeat(period, looks), np.repeat(at, looks)
        x = s + x * p
        far = x + (min_exponent - 1) * p
        near = np.flatnonzero((text[x] == text[x + p]) & (far < np.repeat(ends[row], looks)))
        near = near[text[far[near] - p[near]] == text[far[near]]]
        if not len(near):
            continue
        x, p, s = x[near], p[near], s[near]
        extend = extend or Extensions(text)
        ahead = extend(x, x + p)
        # The first look into a run sees it go on for all but less than one period.
        first = np.flatnonzero(ahead > (min_exponent - 2) * p)
        x, p, s, ahead = x[first], p[first], s[first], ahead[first]
        before = np.maximum(x - p, s)
        inner = (before < x) & (extend(before, before + p) >= p)
        x, p, before, ahead = (v[~inner] for v in (x, p, before, ahead))
        low, high = before, x.copy()
        while (low < high).any():
            middle = (low + high) // 2
            reaches = extend(middle, middle + p) >= x - middle
            high = np.where(reaches, middle, high)
            low = np.where(reaches, low, middle + 1)
        length = x + p + ahead - high
        long = (length >= min_length) & (length >= min_exponent * p)
        found.append(np.column_stack([np.searchsorted(ends, high, "right"), high, length, p])[long])
    runs = np.concatenate(found)
    runs = runs[np.lexsort((runs[:, 3], runs[:, 2], runs[:, 1]))]
    # A run is found with multiples of its period too.
    new = np.append(True, (runs[1:, 1:3] != runs[:-1, 1:3]).any(axis=1))[: len(runs)]
    runs = runs[new]
    runs[:, 1] -= starts[runs[:, 0]]
    return runs[np.lexsort((runs[:, 3], runs[:, 1], runs[:, 0]))]


def _periods(sizes: np.ndarray, min_exponent: int):
    """All rows with each of their possible periods, in portions of about LOOKS looks."""
    many = sizes // min_exponent
    row, period = np.repeat(np.arange(len(sizes)), many), ranges(np.ones_like(many), many)
    total = np.cumsum(sizes[row] // period)
    start = 0
    while start < len(row):
        stop = max(int(np.searchsorted(total, (total[start - 1] if start else 0) + LOOKS, "right")), start + 1)
        yield row[start:stop], period[start:stop]
        start = stop


def _numbered(words: Words) -> np.ndarray:
    """A number for each word, the same for the same word."""
    lengths = words.ends - words.starts
    data = words.data[ranges(words.starts, lengths)]
    bounds = np.append(0, np.cumsum(lengths))
    column = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return column.dictionary_encode().indices.to_numpy().astype(np.int64)


def _joined(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each row, joined by single spaces."""
    starts, lengths = words.starts[kept], (words.ends - words.starts)[kept] + 1
    data = np.append(words.data, np.uint8(0x20))[ranges(starts, lengths)]
    stops = np.cumsum(lengths)
    data[stops - 1] = 0x20
    counts = np.append(0, np.cumsum(kept))[words.bounds]
    last = np.append(0, stops)[counts]
    # The space after a row's last word goes.
    full = np.flatnonzero(counts[1:] > counts[:-1])
    data = np.delete(data, last[1:][full] - 1)
    bounds = last - np.append(0, np.cumsum(counts[1:] > counts[:-1]))
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def collapse_runs(docs: DataFrame, text_column: str = "text", min_length: int = 6, min_exponent: int = 4) -> DataFrame:
    """Find each text's runs of repeated words, and cut each down to its first period.

    A run is a longest possible stretch of words in which words ``period``
    apart are the same, for the smallest such period, that has ``min_length``
    words and ``min_exponent`` periods. Adds ``n_words``, ``runs`` (start,
    length, period, in words, by start and period) and ``collapsed`` (the words
    outside runs and in the first period of one, joined by spaces; a word that
    any run would drop is dropped). Input columns of these names are replaced.
    A null or empty text has no words; repeated rows are treated alike.
    """
    executors.ship_package(docs.sparkSession)

    def run(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            words = split_words(piece.column("text"))
            runs = find_runs(_numbered(words), words.bounds, min_length, min_exponent)
            row, start, length, period = runs.T
            first = words.bounds[row] + start
            change = np.zeros(len(words.starts) + 1, np.int64)
            np.add.at(change, first + period, 1)
            np.add.at(change, first + length, -1)
            offsets = np.searchsorted(row, np.arange(piece.num_rows + 1)).astype(np.int32)
            columns = pa.StructArray.from_arrays([pa.array(c) for c in (start, length, period)], ["start", "length", "period"])
            parts.append(pa.StructArray.from_arrays(
                [
                    pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(offsets), columns),
                    _joined(words, np.cumsum(change)[:-1] == 0).cast(pa.string()),
                ],
                ["n_words", "runs", "collapsed"],
            ))
        return pa.concat_arrays(parts)

    find = column_function(run, "n_words long, runs array<struct<start: long, length: long, period: long>>, collapsed string")
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    found = docs.select(row.alias("row"), find(F.col(f"`{text_column}`").cast("string")).alias("found"))
    return unpack(found, docs.columns, **{c: F.col("found")[c] for c in ("n_words", "runs", "collapsed")})


def run_digests(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the one with most periods, and fingerprints of all runs and of the collapsed text.

    Of runs with equally many periods the first counts.
    """
    found = collapse_runs(docs.select("doc_id", "text"))
    best = F.reduce(
        "runs", F.lit(None).cast("struct<start: long, length: long, period: long>"),
        lambda best, r: F.when(best.isNull() | (r["length"] * best["period"] > best["length"] * r["period"]), r).otherwise(best),
    )
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), best.alias("best"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    ).select(
        "doc_id", "n_runs", "best.*", F.expr("1000 * best.length div best.period").alias("exponent_milli"), "runs_sha256", "collapsed_sha256"
    )
