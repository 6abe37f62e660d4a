"""Dropping junk and abusive documents with simple counts and a classifier trained on labelled rows.

The classifier is a logistic regression over hashed words and character
n-grams, one for low quality and one for toxicity. Each is trained on part of
the labelled rows and calibrated on the rest, so its scores are probabilities
and fixed thresholds keep their meaning when the data change.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import (
    Words, byte_hashes, column_function, flat_bytes, map_arrow, mix, pieces, ranges, span_hashes, split_words, window_hashes,
)

#: Features are hashed to this many bits.
BITS = 18
#: Bytes of a character n-gram.
GRAM = 5
#: Labelled rows used for training: at most about this many of each combination of labels.
ROWS_PER_LABEL = 3000
#: A document is dropped if it is junk, or toxic, with at least this probability.
JUNK, TOXIC = 0.5, 0.5

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_SYMBOL = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _per_row(marks: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.diff(np.append(0, np.cumsum(marks, dtype=np.int64))[bounds])


def _repeated_words(hashes: np.ndarray, words: Words) -> np.ndarray:
    """Words inside 3-word windows that the same row holds twice or more."""
    counts = np.maximum(np.diff(words.bounds) - 2, 0)
    at = ranges(words.bounds[:-1], counts)
    keys = window_hashes(hashes, 3)[at] ^ mix(np.repeat(np.arange(1, len(counts) + 1, dtype=np.uint64), counts))
    order = np.argsort(keys)
    twin = keys[order][1:] == keys[order][:-1]
    again = at[order[np.append(twin, False) | np.append(False, twin)]] if len(at) else at
    inside = np.zeros(len(hashes), bool)
    for offset in range(3):
        inside[again + offset] = True
    return _per_row(inside, words.bounds)


def _repeated_lines(text: str | None) -> int:
    lines = [x for x in (text or "").encode().split(b"\n") if x.strip()]
    return len(lines) - len(set(lines))


def text_stats(texts: pa.Array, words: Words) -> dict[str, np.ndarray]:
    """The counts in ``STATS`` for each text."""
    data, rows = flat_bytes(texts)
    hashes = span_hashes(words.data, words.starts, words.ends)
    letters = np.append(0, np.cumsum((data & 0xC0) != 0x80, dtype=np.int64))
    lengths = letters[words.ends] - letters[words.starts]
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(np.append(0, np.cumsum(lengths))[words.bounds]),
        "n_symbols": _per_row(_SYMBOL[data], rows),
        "n_dup_lines": np.array([_repeated_lines(t) for t in texts.to_pylist()], np.int64),
        "n_repeat_words": _repeated_words(hashes, words),
    }


def base_failed(stats: dict[str, np.ndarray]) -> np.ndarray:
    """Too short to judge, or mostly made of repeated phrases."""
    return (stats["n_words"] < 50) | (100 * stats["n_repeat_words"] > 50 * stats["n_words"])


def features(texts: pa.Array, words: Words) -> list[np.ndarray]:
    """The distinct hashed words and character n-grams of each text; A-Z count as lower case."""
    _, rows = flat_bytes(texts)
    data, shift = _LOWER[words.data], np.uint64(64 - BITS)
    whole = (span_hashes(data, words.starts, words.ends) >> shift).astype(np.int32)
    grams = (window_hashes(byte_hashes(data), GRAM) >> shift).astype(np.int32)
    last, out = np.empty(1 << BITS, np.int32), []
    for i in range(len(texts)):
        found = np.concatenate([whole[words.bounds[i] : words.bounds[i + 1]], grams[rows[i] : max(rows[i], rows[i + 1] - GRAM + 1)]])
        # Of equal features, the one whose number was written last stays.
        number = np.arange(len(found), dtype=np.int32)
        last[found] = number
        out.append(found[last[found] == number])
    return out


class Model(NamedTuple):
    """A calibrated logistic regression: P = 1 / (1 + exp(-(slope * (sum of weights + bias) + shift)))."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, found: np.ndarray) -> float:
        return float(_logistic(self.slope * float(self.weights[found].sum()) + self.shift))


def _logistic(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def train(rows: list[np.ndarray], labels: np.ndarray, chances: np.ndarray, passes: int = 6) -> Model | None:
    """Fit on four fifths of the rows and calibrate on the rest; None unless both labels are in both parts.

    ``chances`` are the rates at which the rows were drawn; calibration undoes them.
    """
    rng = np.random.default_rng(7)
    order = rng.permutation(len(rows))
    fit, held = order[len(rows) // 5 :], order[: len(rows) // 5]
    if min(labels[fit].sum(), (1 - labels[fit]).sum(), labels[held].sum(), (1 - labels[held]).sum()) < 1:
        return None
    size, batch = 1 << BITS, 128
    seen = np.zeros(size, np.int32)
    for i in fit:
        seen[rows[i]] += 1
    common = seen >= 4
    weights, squares = np.zeros(size, np.float32), np.full(size, 1e-6, np.float32)
    bias, bias_squares = 0.0, 1e-6
    for _ in range(passes):
        for part in np.array_split(rng.permutation(fit), max(1, len(fit) // batch)):
            found = [rows[i][common[rows[i]]] for i in part]
            row = np.repeat(np.arange(len(part)), [len(x) for x in found])
            found = np.concatenate(found)
            error = _logistic(np.bincount(row, weights[found], len(part)) + bias) - labels[part]
            slope = np.bincount(found, error[row], size).astype(np.float32) / len(part) + np.float32(1e-4) * weights
            squares += slope * slope
            weights -= np.float32(0.1) * slope / np.sqrt(squares)
            bias_squares += error.mean() ** 2
            bias -= 0.1 * error.mean() / np.sqrt(bias_squares)
    margins = np.array([weights[rows[i]].sum() for i in held]) + bias
    scale, shift = _calibrate(margins, labels[held], 1 / chances[held])
    return Model(weights, scale, shift + scale * bias)


def _calibrate(margins: np.ndarray, labels: np.ndarray, weights: np.ndarray) -> tuple[float, float]:
    """Slope and shift that make margins into probabilities (Platt), by Newton steps on the weighted likelihood."""
    positive, negative = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (positive + 1) / (positive + 2), 1 / (negative + 2))
    x, at = np.stack([margins, np.ones_like(margins)]), np.array([1.0, 0.0])
    for _ in range(50):
        p = _logistic(at @ x)
        hessian = (x * weights * p * (1 - p)) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, (x * weights) @ (p - target) + 1e-3 * (at - [1, 0]))
        at = at - step / max(1.0, np.abs(step).max())
        if np.abs(step).max() < 1e-6:
            break
    return max(float(at[0]), 1e-3), float(at[1])


def _labelled_rows(docs: DataFrame, labels: DataFrame, id_column: str, text_column: str) -> pa.Table:
    """Features of a bounded, reproducible sample of the labelled documents that pass the base rules."""
    known = labels.where("quality IS NOT NULL AND toxic IS NOT NULL").select(F.col(id_column).alias("doc"), "quality", "toxic")
    sizes = known.groupBy("quality", "toxic").count()
    chance = F.least(F.lit(1.0), F.lit(float(ROWS_PER_LABEL)) / F.col("count"))
    drawn = known.join(F.broadcast(sizes), ["quality", "toxic"]).withColumn("chance", chance)
    drawn = drawn.where(F.pmod(F.xxhash64("doc"), F.lit(1_000_000)) < F.col("chance") * 1_000_000).drop("count")
    texts = docs.select(F.col(f"`{id_column}`").alias("doc"), F.col(f"`{text_column}`").cast("string").alias("text"))
    texts = texts.join(F.broadcast(drawn), "doc").select("text", "quality", "toxic", "chance")

    def read(batch: pa.RecordBatch):
        for piece in pieces(batch, "text"):
            text = piece.column("text")
            words = split_words(text)
            passed = pa.array(~base_failed(text_stats(text, words)))
            found = pa.array(features(text, words), pa.list_(pa.int32()))
            columns = [piece.column(c).cast(t) for c, t in (("quality", pa.int32()), ("toxic", pa.int32()), ("chance", pa.float64()))]
            yield pa.RecordBatch.from_arrays([found, *columns], ["features", "quality", "toxic", "chance"]).filter(passed)

    return map_arrow(texts, read, "features array<int>, quality int, toxic int, chance double").toArrow()


def train_models(
    docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> tuple[Model | None, Model | None]:
    """Models of low quality and of toxicity, from at most about ``4 * ROWS_PER_LABEL`` labelled documents."""
    table = _labelled_rows(docs, labels, id_column, text_column)
    if not table.num_rows:
        return None, None
    table = table.combine_chunks()
    bounds = table["features"].chunk(0).offsets.to_numpy()
    flat = table["features"].chunk(0).values.to_numpy()
    rows = [flat[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
    chances = table["chance"].to_numpy()
    return train(rows, (table["quality"].to_numpy() == 0) * 1, chances), train(rows, (table["toxic"].to_numpy() == 1) * 1, chances)


def score_quality(
    docs: DataFrame, models: tuple[Model | None, Model | None], text_column: str = "text"
) -> DataFrame:
    """Add the counts in ``STATS``, ``base_failed``, ``p_junk``, ``p_toxic`` and ``kept`` to every document.

    A null text has no words, so the base rules drop it, like every text below
    50 words. Without a trained model its probability is null and only the base
    rules decide. Input columns with the names of new ones are replaced.
    """
    executors.ship_package(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(models)
    fields = [*[(s, pa.int64()) for s in STATS], ("base_failed", pa.bool_()), ("p_junk", pa.float64()), ("p_toxic", pa.float64())]

    def score(texts: pa.Array) -> pa.Array:
        parts = []
        for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            text = piece.column("text")
            words = split_words(text)
            stats = text_stats(text, words)
            found = features(text, words)
            odds = [[None if m is None else m.probability(f) for f in found] for m in shared.value]
            columns = [*[stats[s] for s in STATS], base_failed(stats), *odds]
            parts.append(pa.StructArray.from_arrays([pa.array(c, t) for c, (_, t) in zip(columns, fields)], [n for n, _ in fields]))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.struct(fields))

    kind = ", ".join([*[f"{s} long" for s in STATS], "base_failed boolean, p_junk double, p_toxic double"])
    others = [c for c in docs.columns if c not in {"kept", *[n for n, _ in fields]}]
    scored = docs.select(
        *[F.col(f"`{c}`") for c in others], column_function(score, kind)(F.col(f"`{text_column}`").cast("string")).alias("_scores")
    )
    s = F.col("_scores")
    kept = ~s["base_failed"] & (F.coalesce(s["p_junk"], F.lit(0.0)) < JUNK) & (F.coalesce(s["p_toxic"], F.lit(0.0)) < TOXIC)
    return scored.select(*[F.col(f"`{c}`") for c in others], *[s[n].alias(n) for n, _ in fields], kept.alias("kept"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Counts and verdict for every document, with models trained on the labelled ones."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    models = train_models(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return score_quality(docs, models).select("doc_id", *STATS, "base_failed", "kept", "p_junk", "p_toxic")
