"""Token ids in Parquet files that give back single documents or stretches of the token stream without reading the rest.

Rows lie in the order of their ids. Columns that rise from row to row are
delta-encoded, token ids are list columns with a dictionary, and small row
groups and pages carry their bounds in page indexes. A reader that asks for
some documents, or only for columns about them, thus skips the other pages.
Each file numbers its tokens from 0; a small table beside the files holds how
many tokens the files before each hold.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles, TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import executors, storage
from daybook.llm.arrays import column_function, flat_bytes, pieces, ranges

#: Text bytes encoded together.
TEXT_BYTES = 4 << 20
#: Memory for words whose tokens a worker remembers before it starts anew, and what each takes besides its letters.
REMEMBERED_BYTES, WORD_BYTES = 100 << 20, 120
#: Words given to the tokenizer at once.
AT_ONCE = 10_000
#: 1 for ASCII letters, 2 for punctuation that never shares a token with them, 0 for other bytes.
KINDS = np.zeros(256, np.int8)
KINDS[[*b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz"]] = 1
KINDS[[*b'.,;:!?()"']] = 2


class WordTokens:
    """The tokens of the words met so far, so that each word is encoded once.

    For vocabularies that drop white space and part letters from punctuation, so that a text's tokens are those of its words.
    """

    def __init__(self, tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        self._place: dict[str, int] = {}
        self._size = 0
        self.ids, self.bounds = np.zeros(0, np.int32), np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        ids, sizes = [self.ids], []
        for start in range(0, len(words), AT_ONCE):
            found = [e.ids for e in self._tokenizer.encode_batch_fast(words[start : start + AT_ONCE], add_special_tokens=False)]
            sizes += map(len, found)
            ids.append(np.fromiter(chain.from_iterable(found), np.int32))
        self.ids = np.concatenate(ids)
        self.bounds = np.append(self.bounds, self.bounds[-1] + np.cumsum(sizes))
        self._place.update(zip(words, range(len(self._place), len(self._place) + len(words))))
        self._size += sum(map(len, words)) + WORD_BYTES * len(words)

    def places(self, words: list[str]) -> np.ndarray:
        """Where the tokens of each of these different words lie: word k has ``ids[bounds[k]:bounds[k + 1]]``."""
        if self._size > REMEMBERED_BYTES:
            self._forget()
        new = [w for w in words if w not in self._place]
        if new:
            self._learn(new)
        return np.fromiter(map(self._place.__getitem__, words), np.int64, len(words))


def _parted(texts: pa.Array) -> pa.Array:
    """The texts with a space between letters and the punctuation beside them, so that fewer words differ."""
    data, bounds = flat_bytes(texts)
    kind = KINDS[data]
    cuts = np.flatnonzero((kind[:-1] > 0) & (kind[1:] > 0) & (kind[:-1] != kind[1:])) + 1
    data, bounds = np.insert(data, cuts, 0x20), bounds + np.searchsorted(cuts, bounds)
    return pa.Array.from_buffers(pa.large_string(), len(texts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])


def encode_texts(texts: pa.Array, known: WordTokens, end_id: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Token ids of all texts back to back, and the n + 1 bounds of the texts."""
    words = pc.ascii_split_whitespace(_parted(texts))
    coded = words.flatten().dictionary_encode()
    word = known.places(coded.dictionary.to_pylist())[coded.indices.to_numpy()]
    sizes = np.diff(known.bounds)[word]
    bounds = np.append(0, np.cumsum(sizes))[words.offsets.to_numpy() - words.offsets[0].as_py()]
    tokens = known.ids[ranges(known.bounds[word], sizes)]
    if end_id is not None:
        tokens = np.insert(tokens, bounds[1:], end_id)
        bounds = bounds + np.arange(len(bounds))
    return tokens, bounds


_loaded: dict[str, WordTokens] = {}


def _known(name: str) -> WordTokens:
    if name not in _loaded:
        # One task has one core; the library would otherwise start a thread for each core of the machine.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(SparkFiles.get(name))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        _loaded[name] = WordTokens(tokenizer)
    return _loaded[name]


def write_tokens(docs: DataFrame, root: str, vocabulary: str, *, id_column: str = "doc_id", text_column: str = "text",
                 about: Sequence[str] = (), end_id: int | None = None, group_bytes: int = 32 << 20, page_rows: int = 1000) -> None:
    """Encode all texts with the tokenizer file ``vocabulary`` and write them below ``root``, in the order of their ids.

    The vocabulary must drop white space and part letters from punctuation. ``end_id`` is added after each text.
    A null text is written like an empty one; rows with one id follow each
    other in no fixed order, and null ids come first. The files hold the id,
    the columns named in ``about`` and ``part``, ``start``, ``n_tokens`` and
    ``tokens``, whose names the others must not have. ``group_bytes`` and
    ``page_rows`` bound row groups and pages.
    """
    spark = docs.sparkSession
    executors.ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    name = os.path.basename(vocabulary)
    kept = [id_column, *about]
    clash = {"part", "start", "n_tokens", "tokens"}.intersection(kept)
    if clash:
        raise ValueError(f"the files have columns {sorted(clash)} of their own")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, written = TaskContext.get().partitionId(), 0
        for batch in batches:
            for piece in pieces(batch, "text", TEXT_BYTES):
                tokens, bounds = encode_texts(piece.column("text"), _known(name), end_id)
                yield pa.RecordBatch.from_arrays(
                    [
                        piece.column("row"), pa.array(np.full(piece.num_rows, part, np.int32)), pa.array(written + bounds[:-1]),
                        pa.array(np.diff(bounds)), pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(tokens)),
                    ],
                    ["row", "part", "start", "n_tokens", "tokens"],
                )
                written += len(tokens)

    rows = docs.select(
        F.col(f"`{id_column}`").alias("id"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"),
        F.col(f"`{text_column}`").cast("string").alias("text"), F.monotonically_increasing_id().alias("read"),
    )
    # The order of reading parts rows that share an id, so that many of them do not all come to one task.
    in_order = rows.repartitionByRange("id", "read").sortWithinPartitions("id", "read").select("row", "text")
    kind = in_order.schema["row"].dataType.simpleString()
    encoded = in_order.mapInArrow(encode, f"row {kind}, part int, start long, n_tokens long, tokens array<int>").select(
        "row.*", "part", "start", "n_tokens", "tokens"
    )
    files = storage.join(root, "tokens")
    writer = encoded.write.option("compression", "zstd").option("parquet.writer.version", "v2")
    writer = writer.option("parquet.block.size", group_bytes).option("parquet.page.row.count.limit", page_rows)
    # Without a dictionary, numbers are written as differences.
    for column in (id_column, "start", "n_tokens"):
        writer = writer.option(f"parquet.enable.dictionary#{column}", "false")
    writer.parquet(files)

    sizes = spark.read.parquet(files).groupBy("part").agg(F.sum("n_tokens").alias("n_tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sizes.select("part", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("before")).coalesce(1).write.parquet(
        storage.join(root, "parts")
    )


def read_tokens(spark: SparkSession, root: str, *, first: int | None = None, stop: int | None = None) -> DataFrame:
    """The rows below ``root`` with ``start`` counted over all files; select columns and filter ids to read only those.

    With ``first`` and ``stop``, only the documents that hold tokens of that
    stretch of the stream, found from the files' bounds.
    """
    rows, parts = spark.read.parquet(storage.join(root, "tokens")), spark.read.parquet(storage.join(root, "parts"))
    if first is not None or stop is not None:
        first, stop = first or 0, 1 << 62 if stop is None else stop
        # One row for each file: those that reach into the stretch, with its bounds counted in the file.
        wanted = parts.where((F.col("before") < stop) & (F.col("before") + F.col("n_tokens") > first)).orderBy("part")
        inside = F.lit(False)
        ends = wanted.agg(F.min(F.struct("part", "before")).alias("low"), F.max(F.struct("part", "before")).alias("high")).first()
        if ends["low"] is not None:
            low, high = ends["low"], ends["high"]
            inside = F.col("part").between(low["part"], high["part"])
            inside &= (F.col("part") > low["part"]) | (F.col("start") + F.col("n_tokens") > first - low["before"])
            inside &= (F.col("part") < high["part"]) | (F.col("start") < stop - high["before"])
        rows = rows.where(inside)
    return rows.join(parts.select("part", "before"), "part").withColumn("start", F.col("start") + F.col("before")).drop("part", "before")


def _checksum(tokens: pa.Array) -> pa.Array:
    values, bounds = tokens.values.to_numpy().astype("<u4"), tokens.offsets.to_numpy()
    return pa.array([zlib.crc32(values[a:b]) for a, b in zip(bounds[:-1], bounds[1:])], pa.int64())


def token_checksum(tokens: str) -> Column:
    """CRC-32 of a list column's numbers as little-endian unsigned 32-bit integers."""
    return column_function(_checksum, "long")(F.col(tokens))


def stored_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode all documents into token files and read back where each one's tokens lie, how many and which they are.

    The vocabulary lies in the folder named by the environment variable TOKENIZER_DIR; the id 1 ends a document.
    """
    root = storage.new_run_folder(spark, "token-files")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text", "lang", "source")
    write_tokens(docs, root, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), about=["lang", "source"], end_id=1)
    return read_tokens(spark, root).select("doc_id", "start", "n_tokens", token_checksum("tokens").alias("ids_crc32"))
