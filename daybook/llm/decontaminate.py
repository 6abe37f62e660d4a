"""Finding benchmark questions in training documents, also with other numbers, names or units.

Both sides are rewritten as templates: numbers, names and units become typed
slots, a name of several words just one, and other words lose case and outer
punctuation. Windows of template words are joined by hash, and so are windows of
the words as they are, which also finds copies of questions that are mostly
numbers and names. A match counts only if it is long enough and its slots are
consistent: wherever the question repeats a value, the document repeats one too.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.arrays import map_arrow, pieces, ranges, span_hashes, split_words, window_hashes
from daybook.llm.saved import same_text, saved, unpack, with_row

#: Words in a window, and how many of them must be no slots for a match with other values.
WINDOW, LITERALS = 8, 4
#: An item of fewer words than a window counts only where it stands as a sentence or line of its own; one of fewer than these says nothing.
LEAST_ITEM = 3
#: Consecutive words that make a match, or parts of one alignment with as many windows; a shorter item must match as a whole.
LEAST_WORDS = 12
#: Bits of the filter by which tasks drop windows that no item has: 8 MB, whatever the number of items.
FILTER_BITS = 26

#: Words taken as units.
UNITS = (
    "mm cm m km inch inches foot feet ft yard yards mile miles mg g kg gram grams kilogram kilograms ounce ounces oz "
    "pound pounds lb lbs ton tons ml l litre litres liter liters gallon gallons second seconds minute minutes hour hours "
    "day days week weeks month months year years cent cents dollar dollars euro euros usd eur percent % degrees mph km/h"
).split()
#: Words that are no names, though a sentence may open with them; those that are also names, such as Will, are not listed.
FUNCTION_WORDS = (
    "a an the this that these those each every all both some any no not i you he she it we they me him her us them my your his its our their "
    "who whom whose which what when where why how is are was were be been am do does did has have had can could would shall should might must "
    "if then else so than as at by for from in into of off on onto out over under to up down with without within about above after again against "
    "along among around before behind below between beyond during near since through toward towards until upon and or but nor yet because although "
    "though while whether also there here now once only just"
).split()

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_DIGIT = np.isin(np.arange(256), np.arange(ord("0"), ord("9") + 1))
_OUTER = np.isin(np.arange(256), np.frombuffer(b"\"'()[]{}<>.,;:!?*_`~-", np.uint8))
_BREAK = np.isin(np.arange(256), np.frombuffer(b".!?:;)", np.uint8))
NUMBER, UNIT, NAME = 1, 2, 3
#: Keeps hashes of words as they are apart from those of template words.
_AS_IT_IS = np.uint64(0xA5A5A5A5A5A5A5A5)


def _hashes(words: list[str]) -> np.ndarray:
    words = split_words(pa.array([" ".join(words)]))
    return span_hashes(words.data, words.starts, words.ends)


class Sequence(NamedTuple):
    """The words of some texts, either as they are or as templates."""

    words: np.ndarray  #: hash of each word; of its type for a slot
    kinds: np.ndarray  #: type of slot, 0 for other words
    values: np.ndarray  #: hash of what stands there
    places: np.ndarray  #: number of the word in all texts, counted as they are
    breaks: np.ndarray  #: for each word and the end, whether a sentence or line may begin there
    bounds: np.ndarray  #: the n + 1 bounds of the texts


def read_words(texts: pa.Array) -> tuple[Sequence, Sequence]:
    """The words as they are, and as templates, in which neighbouring words of a name are one slot.

    A word's type depends on the word alone, so a question has the same template wherever it stands.
    """
    words = split_words(texts)
    data, starts, ends, n = words.data, words.starts.copy(), words.ends.copy(), len(words.starts)
    if not n:
        none = Sequence(np.zeros(0, np.uint64), np.zeros(0, np.int8), np.zeros(0, np.uint64), np.zeros(0, np.int64), np.ones(1, bool), words.bounds)
        return none, none
    for _ in range(3):
        starts += (ends - starts > 1) & _OUTER[data[starts]]
        ends -= (ends - starts > 1) & _OUTER[data[ends - 1]]
    values = span_hashes(_LOWER[data], starts, ends)
    digits = np.append(0, np.cumsum(_DIGIT[data]))
    number = digits[ends] > digits[starts]
    first, second = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    capital = ((first >= ord("A")) & (first <= ord("Z"))) | ((first == 0xC3) & (second >= 0x80) & (second <= 0x9E))
    name = capital & ~np.isin(values, _hashes(FUNCTION_WORDS))
    kinds = np.select([number, np.isin(values, _hashes(UNITS)), name], [NUMBER, UNIT, NAME], 0).astype(np.int8)

    breaks, lines = np.ones(n + 1, bool), np.append(0, np.cumsum(data == ord("\n")))
    last = words.ends[:-1] - 1
    breaks[1:-1] = _BREAK[data[last]] | _BREAK[data[np.maximum(last - 1, words.starts[:-1])]] | (lines[words.starts[1:]] > lines[last])
    breaks[words.bounds] = True
    plain = Sequence(values, kinds, values, np.arange(n), breaks, words.bounds)

    # A name goes on as long as no punctuation stands between its words.
    goes_on = np.zeros(n, bool)
    goes_on[1:] = (kinds[1:] == NAME) & (kinds[:-1] == NAME) & (ends[:-1] == words.ends[:-1]) & (starts[1:] == words.starts[1:]) & ~breaks[1:-1]
    heads = np.flatnonzero(~goes_on)
    within = np.arange(n) - np.repeat(heads, np.diff(np.append(heads, n)))
    whole = np.add.reduceat(values * (2 * within + 1).astype(np.uint64), heads)
    kinds = kinds[heads]
    return plain, Sequence(
        np.where(kinds > 0, kinds.astype(np.uint64), whole), kinds, whole, heads, breaks[np.append(heads, n)], np.searchsorted(heads, words.bounds)
    )


WINDOWS_SCHEMA = "digest long, template boolean, width int, place int, word int, size int, hash long, slots array<long>"


def _windows(df: DataFrame, widths: list[int], bitmap=None) -> DataFrame:
    """Windows of the texts as they are and as templates, with ``hash`` and the ``doc`` and ``digest`` of their text.

    ``place`` is that of the first word, ``word`` the same in the text as it is,
    and ``size`` the number of words of the text. Without ``bitmap`` the texts
    are items, and only a whole item makes a window of fewer than ``WINDOW``
    words. With it they are documents. The ``slots`` of a template have the
    value of each slot, else 0; in documents they have the value of every word,
    since the item says which of them are slots.
    """
    kind = df.schema["doc"].dataType.simpleString()

    def read(batch: pa.RecordBatch):
        for piece in pieces(batch, "text"):
            for template, text in enumerate(read_words(piece.column("text"))):
                sizes = np.diff(text.bounds)
                literals = np.append(0, np.cumsum(text.kinds == 0))
                slots = (np.where(text.kinds > 0, text.values, 0) if bitmap is None else text.values).view(np.int64)
                for width in widths:
                    counts = np.maximum(sizes - width + 1, 0)
                    if bitmap is None and width < WINDOW:
                        counts[sizes > width] = 0
                    at = ranges(text.bounds[:-1], counts)
                    row = np.repeat(np.arange(len(counts)), counts)
                    hashes = window_hashes(text.values, width)[at] ^ _AS_IT_IS
                    keep = np.ones(len(at), bool) if width == WINDOW else text.breaks[at] & text.breaks[at + width]
                    if template:
                        enough = literals[at + width] - literals[at] >= LITERALS
                        hashes = np.where(enough, window_hashes(text.words, width)[at], hashes)
                        keep &= enough | (width == WINDOW)
                    if bitmap is not None:
                        bit = hashes >> np.uint64(64 - FILTER_BITS)
                        keep &= (bitmap.value[bit >> np.uint64(3)] >> (bit & np.uint64(7)).astype(np.uint8)) & 1 > 0
                    at, row, hashes = at[keep], row[keep], hashes[keep]
                    known = width * template  # words as they are need no slots
                    yield pa.RecordBatch.from_arrays(
                        [
                            piece.column("doc").take(pa.array(row)), piece.column("digest").take(pa.array(row)),
                            pa.array(np.full(len(at), bool(template))), pa.array(np.full(len(at), width, np.int32)),
                            pa.array((at - text.bounds[row]).astype(np.int32)),
                            pa.array((text.places[at] - text.places[text.bounds[row]]).astype(np.int32)),
                            pa.array(sizes[row].astype(np.int32)), pa.array(hashes.view(np.int64)),
                            pa.ListArray.from_arrays(
                                pa.array(np.arange(len(at) + 1, dtype=np.int32) * known), pa.array(slots[at[:, None] + np.arange(known)].ravel())
                            ),
                        ],
                        ["doc", "digest", "template", "width", "place", "word", "size", "hash", "slots"],
                    )

    return map_arrow(df, read, f"doc {kind}, {WINDOWS_SCHEMA}")


def _bitmap(windows: DataFrame) -> np.ndarray:
    """The filter's bytes; Spark joins the bits of each byte, so at most ``2 ** FILTER_BITS / 8`` rows arrive."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    found = windows.groupBy(F.shiftright(bit, 3).alias("byte")).agg(F.bit_or(F.expr(f"shiftleft(1, int(shiftrightunsigned(hash, {64 - FILTER_BITS}) & 7))")).alias("bits"))
    table, out = found.toArrow(), np.zeros(1 << (FILTER_BITS - 3), np.uint8)
    out[table["byte"].to_numpy()] = table["bits"].to_numpy()
    return out


def _texts(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    return with_row(df, id_column, text_column).select("doc", "digest", F.col("row")[text_column].cast("string").alias("text"))


def _matches(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Every match of a text of ``docs`` with one of ``items``; ids may repeat, so a digest tells their texts apart."""
    wanted = saved(_windows(items, [*range(LEAST_ITEM, WINDOW + 1)]), "item-windows")
    found_widths = wanted.groupBy("width").agg(F.max("size").alias("longest")).collect()
    bitmap = docs.sparkSession.sparkContext.broadcast(_bitmap(wanted))
    found = _windows(docs, [r["width"] for r in found_widths], bitmap)

    # A phrase may be common to many items and documents. Only where a document has as many windows
    # close together as some item with this one needs is it worth a row for each of the items.
    needed = F.least(F.lit(LEAST_WORDS), F.col("size"))
    least = wanted.groupBy("hash", "template").agg(F.min(needed - F.col("width") + 1).alias("least"))
    longest = max((r["longest"] for r in found_widths), default=0)
    near = Window.partitionBy("doc", "digest", "template", "width").orderBy("place").rangeBetween(-longest, longest)
    found = found.join(least, ["hash", "template"]).withColumn("near", F.count("*").over(near)).where("near >= least")

    wanted = wanted.select(
        F.col("doc").alias("item"), F.col("digest").alias("item_digest"), F.col("place").alias("item_place"),
        F.col("word").alias("item_word"), F.col("size").alias("item_words"), "hash", "template", F.col("slots").alias("item_slots"),
    )
    pairs = F.filter(F.arrays_zip("item_slots", "slots"), lambda p: p["item_slots"] != 0)
    matches = (
        found.join(wanted, ["hash", "template"])
        .groupBy("doc", "digest", "template", "width", "item", "item_digest", "item_words", (F.col("place") - F.col("item_place")).alias("shift"))
        .agg(
            F.min("word").alias("place"), F.min(F.struct("word", F.col("word") - F.col("item_word")))["col2"].alias("aligned"),
            F.collect_set("item_place").alias("places"),
            F.array_distinct(F.flatten(F.collect_set(pairs))).alias("pairs"),
        )
    )
    # Each value of the item stands for one of the document; two of them may have become equal.
    consistent = F.size(F.array_distinct(F.transform("pairs", lambda p: p["item_slots"]))) == F.size("pairs")
    # Where the templates of an alignment contradict each other, its unchanged parts are no match either.
    alignment = Window.partitionBy("doc", "digest", "item", "item_digest", "aligned")
    return (
        matches.withColumn("consistent", F.min(consistent).over(alignment))
        .where("consistent")
        .withColumn("n_words", F.size("places") + F.col("width") - 1)
        .where(F.col("n_words") >= F.least(F.lit(LEAST_WORDS), F.col("item_words")))
        .withColumn("same_values", F.forall("pairs", lambda p: p["item_slots"] == p["slots"]))
    )


def find_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """One row per document and benchmark item found in it.

    Columns: the two ids, ``n_words`` (longest matching stretch), ``item_words``,
    ``place`` (word of the document at which it starts) and ``same_values``
    (false for a question with other numbers, names or units). In a match with
    other values a name of several words counts as one.

    Null and empty texts match nothing, and neither do items of one or two
    words. Items of up to seven words match where they stand alone. Rows that share an id are searched one
    by one and reported as one document.
    """
    return (
        _matches(_texts(docs, doc_id, text_column), _texts(items, item_id, text_column))
        .groupBy("doc", "item")
        .agg(F.max(F.struct("n_words", "item_words", "same_values", "place")).alias("best"))
        .select(F.col("doc").alias(doc_id), F.col("item").alias(item_id), "best.n_words", "best.item_words", "best.place", "best.same_values")
    )


def drop_leaks(
    docs: DataFrame, items: DataFrame, doc_id: str = "doc_id", item_id: str = "item_id", text_column: str = "text"
) -> DataFrame:
    """The rows of ``docs`` whose own text holds no benchmark item, whatever other rows with their id hold."""
    keyed = with_row(docs, doc_id, text_column)
    leaking = _matches(_texts(docs, doc_id, text_column), _texts(items, item_id, text_column)).select("doc", "digest").distinct()
    return unpack(keyed.join(leaking, same_text(keyed, leaking), "left_anti"), docs.columns)


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold which benchmark items, word for word or with other values."""
    return find_leaks(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
