"""Judging URLs by rules on hosts and paths, without joining pages to the rules.

A URL is looked up like in a block list: every parent domain with every leading
folder is a key, and the longest listed key decides. Listed keys are held in a
cascade of Bloom filters. The first level holds the listed keys, the second
those other keys of the corpus that the first lets through, the third the
listed keys that the second lets through, and so on until none is left. For all
keys of the corpus the answer is then exact.
"""

from __future__ import annotations

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import column_function, mix
from daybook.llm.saved import saved

#: The largest level, in bits, that is sent to the tasks (128 MB). Longer lists of rules need more than one cascade.
MOST_BITS = 1 << 30


class Rule(NamedTuple):
    """``verdict`` ("allow" or "block") for a host with all its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str


class Level(NamedTuple):
    """One Bloom filter."""

    bits: np.ndarray
    size: int
    hashes: int
    seed: int

    def places(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """The bits of each key, a row for each hash function."""
        seed = np.uint64(2 * self.seed + 1)
        first, step = mix(a * seed), mix(b * seed) | np.uint64(1)
        return (first + np.arange(self.hashes, dtype=np.uint64)[:, None] * step) % np.uint64(self.size)

    def holds(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        at = self.places(a, b)
        return ((self.bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(0)


def is_listed(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact for all keys of the corpus that the cascade was built for."""
    answer, open_ = np.zeros(len(a), bool), np.arange(len(a))
    for depth, level in enumerate(levels):
        open_ = open_[level.holds(a[open_], b[open_])]
        answer[open_] = depth % 2 == 0
    return answer


def _keys(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return tuple(batch.column(c).to_numpy(zero_copy_only=False).view(np.uint64) for c in ("a", "b"))


def _build_level(keys: DataFrame, count: int, chance: float, seed: int) -> Level:
    """Set the bits of ``keys`` in tasks and join them by byte, so the filter's own size bounds what comes back."""
    hashes = max(1, round(-math.log2(chance)))
    size = max(64, math.ceil(count * hashes / math.log(2)))
    if size > MOST_BITS:
        raise ValueError(f"{count} keys need {size} bits, more than the {MOST_BITS} of one filter")
    empty = Level(np.zeros(0, np.uint8), size, hashes, seed)

    def places(batches):
        for batch in batches:
            at = np.unique(empty.places(*_keys(batch)))
            yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(3)).view(np.int64)), pa.array((at & np.uint64(7)).astype(np.int32))], ["byte", "bit"])

    found = keys.select("a", "b").mapInArrow(places, "byte long, bit int")
    table = found.groupBy("byte").agg(F.bit_or(F.expr("shiftleft(1, bit)")).alias("bits")).toArrow()
    bits = np.zeros(size // 8 + 1, np.uint8)
    bits[table["byte"].to_numpy()] = table["bits"].to_numpy()
    return empty._replace(bits=bits)


def build_cascade(universe: DataFrame, listed: Column) -> list[Level]:
    """Levels that tell, for each ``key`` of ``universe``, whether the condition ``listed`` holds for it."""
    executors.ship_package(universe.sparkSession)
    hashed = universe.select(F.xxhash64("key").alias("a"), F.xxhash64("key", F.lit("b")).alias("b"), listed.alias("listed"))
    hashed = saved(hashed.distinct(), "url-keys")
    sides = [hashed.where("listed"), hashed.where("NOT listed")]
    counts, levels = [s.count() for s in sides], []
    while counts[0]:
        # The first level lets through about as many other keys as there are listed ones; later levels halve.
        chance = 0.5 if levels else min(0.5, counts[0] / max(counts[1], 1) / math.sqrt(2))
        levels.append(_build_level(sides[0], counts[0], chance, len(levels)))

        def passing(batches, level=levels[-1]):
            for batch in batches:
                yield batch.filter(pa.array(level.holds(*_keys(batch)).astype(bool)))

        through = saved(sides[1].select("a", "b").mapInArrow(passing, "a long, b long"), "url-keys")
        sides, counts = [through, sides[0]], [through.count(), counts[0]]
    return levels


def with_host_and_path(pages: DataFrame, url_column: str = "url") -> DataFrame:
    """Add ``host`` (A-Z in lower case) and ``path``; both are empty for a null URL or one without ``://``."""
    pattern = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    url = F.coalesce(F.col(f"`{url_column}`").cast("string"), F.lit(""))
    host = F.translate(F.regexp_extract(url, pattern, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumns({"host": host, "path": F.regexp_extract(url, pattern, 2)})


def url_keys(labels: int, folders: int) -> Column:
    """All keys of ``host`` and ``path`` with at most so many host labels and leading folders, longest first."""
    names, parts = F.split("host", r"\."), F.split("path", "/")
    upto = lambda most, size: F.when(size > 0, F.sequence(F.lit(1), F.least(F.lit(most), size))).otherwise(F.array().cast("array<int>"))
    hosts = F.transform(upto(labels, F.size(names)), lambda n: F.array_join(F.slice(names, -n, n), "."))
    paths = F.transform(upto(folders, F.size(parts) - 1), lambda n: F.concat(F.array_join(F.slice(parts, 1, n), "/"), F.lit("/")))
    keys = F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))
    ordered = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("size"), k.alias("key"))))
    return F.transform(ordered, lambda k: k["key"])


def judge_urls(pages: DataFrame, rules: list[Rule], url_column: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict``; input columns of these names are replaced.

    The longest fitting rule decides. A URL that no rule fits is allowed and has a
    null ``rule``. A rule's path must start and end with a slash.
    """
    if any(not (r.path.startswith("/") and r.path.endswith("/")) for r in rules):
        raise ValueError("a rule's path starts and ends with /")
    spark = pages.sparkSession
    depth = max((r.host.count(".") + 1 for r in rules), default=1), max((r.path.count("/") for r in rules), default=1)
    columns = [c for c in pages.columns if c not in ("rule", "verdict", "_keys", "_found")]
    split = with_host_and_path(pages.select(*[F.col(f"`{c}`") for c in columns]), url_column)
    split = split.withColumn("_keys", url_keys(*depth))
    universe = split.select(F.explode("_keys").alias("key")).distinct()
    table = spark.createDataFrame([(r.host + r.path, r.verdict) for r in rules], "rule string, verdict string")
    marked = saved(universe.join(table, universe["key"] == table["rule"], "left"), "marked-keys")
    cascades = spark.sparkContext.broadcast(
        [build_cascade(marked, F.col("verdict").isNotNull()), build_cascade(marked.where("verdict IS NOT NULL"), F.col("verdict") == "block")]
    )

    def look_up(a: pa.Array, b: pa.Array) -> pa.Array:
        """Place of the first listed key, counted from 1, negative if it blocks; 0 if none is listed."""
        bounds = a.offsets.to_numpy()
        hashes = [x.values.to_numpy(zero_copy_only=False)[bounds[0] : bounds[-1]].view(np.uint64) for x in (a, b)]
        listed, blocks = (is_listed(levels, *hashes) for levels in cascades.value)
        hits, bounds = np.flatnonzero(listed), bounds - bounds[0]
        first = np.append(hits, len(listed))[np.searchsorted(hits, bounds[:-1])]
        there = first < bounds[1:]
        sign = np.where(np.append(blocks, False)[first], -1, 1)
        return pa.array(np.where(there, (first - bounds[:-1] + 1) * sign, 0), pa.int32())

    hashed = [F.transform("_keys", lambda k: F.xxhash64(k)), F.transform("_keys", lambda k: F.xxhash64(k, F.lit("b")))]
    found = split.withColumn("_found", column_function(look_up, "int")(*hashed))
    return found.withColumns(
        {
            "rule": F.when(F.col("_found") != 0, F.try_element_at("_keys", F.abs("_found"))),
            "verdict": F.when(F.col("_found") < 0, "block").otherwise("allow"),
        }
    ).drop("_keys", "_found")


#: Sites in general are open, a few language editions are not.
LANGUAGE_EDITIONS = [
    Rule("com", "/", "allow"), Rule("example.com", "/en/", "block"), Rule("www.example.com", "/en/", "allow"),
    Rule("net", "/es/", "block"), Rule("net", "/fr/", "block"),
]


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Host, path, deciding rule and verdict for the URL of every page."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url")
    return judge_urls(pages, LANGUAGE_EDITIONS).select("page_id", "host", "path", "rule", "verdict")
