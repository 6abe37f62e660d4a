"""Byte-pair encoding by a tokenization automaton, and decoding by its arc labels.

The automaton's states say which token was read last; its arcs are tokens. It
starts with the single bytes, where every token may follow every other. Each
merge then adds a gadget: the pair it joins may no longer stand side by side,
and a new arc for the joined token enters where the pair's first token could
and leaves as its second did. Of all ways to cut a word into tokens exactly
one is a path of the final automaton, and it is what applying the merges one
by one would give.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.arrays import column_function, pieces
from daybook.llm.saved import saved

#: Split pattern of byte-level BPE vocabularies, over letters, numbers and white space.
SPLIT = "'(?:s|t|re|ve|m|ll|d)| ?[{L}]+| ?[{N}]+| ?[^{S}{L}{N}]+|[{S}]+(?![^{S}])|[{S}]+"
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
ANY_SCRIPT = regex.compile(SPLIT.format(L=r"\p{L}", N=r"\p{N}", S=SPACE))
#: The same up to U+024F, where the classes are short enough to write out; several times as fast.
LATIN = re.compile(SPLIT.format(L=r"A-Za-z\xaa\xb5\xba\xc0-\xd6\xd8-\xf6\xf8-\u024f", N=r"0-9\xb2\xb3\xb9\xbc-\xbe", S=r"\t-\r \x85\xa0"))
BEYOND_LATIN = re.compile(r"[^\x00-\u024f]")
#: Letters of the words whose tokens a worker remembers; each word counts WORD_LETTERS more.
REMEMBERED_LETTERS, WORD_LETTERS = 40 << 20, 150
#: Rows of the transition table that are filled before they are packed into bits.
ROWS_AT_ONCE = 1024
#: Decoded letters unpacked at once.
LETTERS_AT_ONCE = 1 << 18


def byte_letters() -> dict[str, int]:
    """The printable letter by which a vocabulary file writes each byte."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


def arc_labels(definition: dict) -> dict[int, bytes]:
    """The bytes that each token of a vocabulary spells."""
    letters = byte_letters()
    added = {t["id"]: t["content"].encode() for t in definition.get("added_tokens", [])}
    return {i: bytes(letters[c] for c in token) for token, i in definition["model"]["vocab"].items() if i not in added} | added


def spell(labels: dict[int, bytes], ids: list[int]) -> str:
    """The arc labels along ``ids``; bytes that are no UTF-8 become replacement characters."""
    return b"".join(map(labels.__getitem__, ids)).decode("utf-8", "replace")


class Transitions(NamedTuple):
    """One bit for each arc: set if the token may not follow the state. Tokens that behave alike share a row or column."""

    closed: bytes  #: the rows back to back
    row: list[int]  #: for each token, the first byte of its row as the last token read
    column: list[int]  #: for each token, its bit in a row as the next token


def compile_merges(merges: list[tuple[int, int, int]], n_tokens: int) -> Transitions:
    """The transition table after the gadgets of all ``merges`` (left, right, joined), in the order in which they apply.

    A joined token behaves as its right part once it was read, and as its left
    part before that, but only in arcs closed before it was made. So tokens are
    numbered as in two trees, below their right and below their left part, with
    later ones first: then those that a gadget concerns stand side by side.
    """
    made, gadgets = set(), []
    for left, right, joined in merges:
        gadgets.append((left, right, None if joined in made else joined))
        made.add(joined)
    # Backwards, a tree holds just the tokens made later than the current gadget.
    after, before = [1] * n_tokens, [1] * n_tokens
    row, column, blocks = [0] * n_tokens, [0] * n_tokens, []
    for left, right, joined in reversed(gadgets):
        height = after[left]
        if joined is not None:
            row[joined], column[joined] = after[right], before[left]
            after[right] += after[joined]
            before[left] += before[joined]
        blocks.append((left, right, height, before[right]))
    rows = columns = 0
    for token in range(n_tokens):
        if token not in made:
            row[token], column[token] = rows, columns
            rows, columns = rows + after[token], columns + before[token]
    for left, right, joined in gadgets:
        if joined is not None:
            row[joined] += row[right]
            column[joined] += column[left]
    blocks = np.array([(row[a], row[a] + high, column[b], column[b] + wide) for a, b, high, wide in blocks], np.int64).reshape(-1, 4)
    # Tokens between two neighbouring borders of blocks behave alike.
    tops, sides = np.unique(np.append(blocks[:, :2], 0)), np.unique(np.append(blocks[:, 2:], 0))
    blocks = np.hstack([np.searchsorted(tops, blocks[:, :2]), np.searchsorted(sides, blocks[:, 2:])])
    packed = []
    for top in range(0, len(tops), ROWS_AT_ONCE):
        part = np.zeros((min(ROWS_AT_ONCE, len(tops) - top), len(sides)), bool)
        for first, end, start, stop in blocks[(blocks[:, 0] < top + len(part)) & (blocks[:, 1] > top)].tolist():
            part[max(first - top, 0) : end - top, start:stop] = True
        packed.append(np.packbits(part, axis=1, bitorder="little").tobytes())
    stride = (len(sides) + 7) // 8
    return Transitions(
        b"".join(packed), ((np.searchsorted(tops, row, "right") - 1) * stride).tolist(), (np.searchsorted(sides, column, "right") - 1).tolist()
    )


class TokenAutomaton:
    """Encoder of one vocabulary: it reads a word by the arcs that the transition table leaves open."""

    def __init__(self, definition: dict):
        model, self.label = definition["model"], arc_labels(definition)
        added = {t["content"]: t["id"] for t in definition.get("added_tokens", [])}
        self.added = added
        self.token = {label: i for i, label in self.label.items() if i not in set(added.values())}
        #: The longest token that starts with each four bytes.
        self._reach: dict[bytes, int] = {}
        for label in self.token:
            self._reach[label[:4]] = max(self._reach.get(label[:4], 0), len(label))
        self._split_added = regex.compile("|".join(map(regex.escape, sorted(added, key=len, reverse=True)))) if added else None
        self._words: dict[str, tuple[int, ...]] = {}
        self._letters = 0
        vocab, merges = model["vocab"], (m if isinstance(m, list) else m.split(" ") for m in model["merges"])
        merges = [(vocab[left], vocab[right], vocab[left + right]) for left, right in merges]
        #: Tokens that a path can hold; one that no merge makes can only be spelled by its parts.
        self._reached = {joined for _, _, joined in merges}.union(i for label, i in self.token.items() if len(label) == 1)
        self._table = compile_merges(merges, max(self.label) + 1)

    def path(self, word: bytes) -> tuple[int, ...]:
        """The tokens along the one path that spells ``word``."""
        whole = self.token.get(word)
        if whole in self._reached:
            return (whole,)
        (closed, row, column), token_of, reach = self._table, self.token.get, self._reach.get
        ends, tokens, at, last, limit, dead = [], [], 0, None, len(word), ()
        while at < len(word):
            for end in range(min(limit, at + reach(word[at : at + 4], 3)), at, -1):
                token = token_of(word[at:end])
                if token is None or end in dead:
                    continue
                if last is None or not closed[row[last] + (column[token] >> 3)] >> (column[token] & 7) & 1:
                    tokens.append(token)
                    ends.append(at)
                    at, last, limit = end, token, len(word)
                    break
            else:
                # No arc leads on: no path of the word passes through here.
                dead = {*dead, at}
                limit, at = at - 1, ends.pop()
                tokens.pop()
                last = tokens[-1] if tokens else None
        return tuple(tokens)

    def encode(self, text: str) -> list[int]:
        """Token ids of a whole text; added tokens written out in it count as themselves."""
        if not self._split_added or not self._split_added.search(text):
            return self._encode_plain(text)
        ids, at = [], 0
        for found in self._split_added.finditer(text):
            ids += self._encode_plain(text[at : found.start()])
            ids.append(self.added[found[0]])
            at = found.end()
        return ids + self._encode_plain(text[at:])

    def _encode_plain(self, text: str) -> list[int]:
        known, words = self._words, (ANY_SCRIPT if BEYOND_LATIN.search(text) else LATIN).findall(text)
        if self._letters > REMEMBERED_LETTERS:
            known.clear()
            self._letters = 0
        for word in {*words}.difference(known):
            known[word] = self.path(word.encode())
            self._letters += len(word) + WORD_LETTERS
        return [*chain.from_iterable(map(known.__getitem__, words))]


#: What this worker has read, by file and kind; tasks that only decode need no automaton.
_loaded: dict[tuple, object] = {}


def _load(name: str, kind: Callable[[dict], object]):
    if (name, kind.__name__) not in _loaded:
        with open(SparkFiles.get(name), encoding="utf-8") as f:
            _loaded[name, kind.__name__] = kind(json.load(f))
    return _loaded[name, kind.__name__]


def _share(spark: SparkSession, vocabulary: str) -> str:
    executors.ship_package(spark)
    spark.sparkContext.addFile(vocabulary)
    return os.path.basename(vocabulary)


def encode(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """Add ``ids``, the tokens of each whole text, by the byte-level BPE file ``vocabulary`` (JSON).

    A null text counts as empty and has no tokens. An input column ``ids`` is replaced.
    """
    name = _share(docs.sparkSession, vocabulary)

    def run(texts: pa.Array) -> pa.Array:
        encoder = _load(name, TokenAutomaton)
        parts = []
        for piece in pieces(pa.RecordBatch.from_arrays([texts], ["text"]), "text"):
            found = [np.array(encoder.encode(t or ""), np.int32) for t in piece.column("text").to_pylist()]
            bounds = np.append(0, np.cumsum([len(x) for x in found])).astype(np.int32)
            parts.append(pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(found))))
        return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.int32()))

    return docs.withColumn("ids", column_function(run, "array<int>")(F.col(f"`{text_column}`").cast("string")))


def decode(encoded: DataFrame, vocabulary: str, ids_column: str = "ids") -> DataFrame:
    """Add ``decoded``, the text that the tokens spell; null ids give an empty text."""
    name = _share(encoded.sparkSession, vocabulary)

    def run(ids: pa.Array) -> pa.Array:
        labels = _load(name, arc_labels)
        parts, part, size = [], [], 0
        for x in ids:
            part.append(spell(labels, x.values.to_numpy().tolist()) if x.is_valid else "")
            size += len(part[-1])
            if size > LETTERS_AT_ONCE:
                parts.append(pa.array(part, pa.string()))
                part, size = [], 0
        return pa.concat_arrays([*parts, pa.array(part, pa.string())])

    return encoded.withColumn("decoded", column_function(run, "string")(F.col(f"`{ids_column}`")))


def round_trip(docs: DataFrame, vocabulary: str, text_column: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded``. The tokens are stored in between, so that no executor needs workers for both at once."""
    return decode(saved(encode(docs, vocabulary, text_column), "encoded"), vocabulary)


def token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Number and fingerprint of each document's tokens, and a fingerprint of the text they decode to.

    The vocabulary lies in the folder named by the environment variable TOKENIZER_DIR.
    """
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    encoded = saved(encode(docs, vocabulary).drop("text"), "encoded")
    return decode(encoded, vocabulary).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
