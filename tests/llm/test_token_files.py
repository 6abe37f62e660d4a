"""Stored tokens are compared with those the tokenizers library gives for whole texts."""

import glob
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from daybook.llm import token_files
from daybook.llm.token_files import WordTokens, encode_texts, read_tokens, stored_tokens, token_checksum, write_tokens


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def tokenizer(vocabulary):
    return Tokenizer.from_file(vocabulary)


def test_words_give_the_tokens_of_whole_texts(tokenizer, monkeypatch):
    rng = random.Random(2)
    letters = ".,;:!?()\" \t\n\r\x0b\x0c\x1c\x1f\x85\xa0 ́̈eİ'sIT'LLabcß中文३1½<|endoftext|>#é😀‍"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randint(0, 60))) for _ in range(2000)]
    texts += [None, "", " ", "a <|endoftext|> b<|startoftext|>", "it's 'll x" * 50]
    monkeypatch.setattr(token_files, "REMEMBERED_BYTES", 5000)
    known = WordTokens(tokenizer)
    for _ in range(3):
        rng.shuffle(texts)
        tokens, bounds = encode_texts(pa.array(texts), known, 1)
        for text, a, b in zip(texts, bounds[:-1], bounds[1:]):
            assert tokens[a:b].tolist() == tokenizer.encode(text or "", add_special_tokens=False).ids + [1], repr(text)


def stored(spark, tmp_path, vocabulary, rows, schema="doc_id long, text string, lang string", **options):
    root = str(tmp_path / "files")
    write_tokens(spark.createDataFrame(rows, schema), root, vocabulary, end_id=1, **options)
    return root


def made_up_rows():
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choice(["one", "Two", "three's", "vier", "5"]) for _ in range(rng.randint(0, 40))), "en") for i in range(3000)]
    rows += [(None, "no id", None), (7, rows[7][1], "en"), (8, "same id, other text", "de"), (9, None, "en"), (10, "long " * 300_000, "en")]
    rng.shuffle(rows)
    return rows


def test_reads_back_documents_in_order(spark, tmp_path, vocabulary, tokenizer):
    rows = made_up_rows()
    root = stored(spark, tmp_path, vocabulary, rows, about=["lang"])
    got = read_tokens(spark, root).orderBy("start").collect()
    assert [r["doc_id"] for r in got] == sorted([r[0] for r in rows], key=lambda i: -1 if i is None else i)
    position = 0
    for r in got:
        assert r["start"] == position and r["n_tokens"] == len(r["tokens"])
        position += r["n_tokens"]
    want = sorted((str(i), str(lang), tokenizer.encode(t or "", add_special_tokens=False).ids + [1]) for i, t, lang in rows)
    assert sorted((str(r["doc_id"]), str(r["lang"]), r["tokens"]) for r in got) == want

    # A stretch of the stream gives exactly the documents that reach into it.
    for first, stop in [(0, 1), (position // 3, position // 2), (position - 1, position), (500, 500), (position, None)]:
        some = {r["start"] for r in read_tokens(spark, root, first=first, stop=stop).collect()}
        assert some == {r["start"] for r in got if r["start"] < (stop or position) and r["start"] + r["n_tokens"] > first}


def test_files_are_encoded_by_column_and_have_page_indexes(spark, tmp_path, vocabulary):
    root = stored(spark, tmp_path, vocabulary, made_up_rows(), group_bytes=1 << 12, page_rows=100)
    groups = 0
    for path in glob.glob(f"{root}/tokens/*.parquet"):
        meta = pq.ParquetFile(path).metadata
        groups = max(groups, meta.num_row_groups)
        for column in map(meta.row_group(0).column, range(meta.num_columns)):
            assert column.has_column_index and column.has_offset_index
            wanted = "RLE_DICTIONARY" if column.path_in_schema.startswith("tokens") else "DELTA_BINARY_PACKED"
            assert column.path_in_schema == "part" or wanted in column.encodings, (column.path_in_schema, column.encodings)
    assert groups > 1
    plan = read_tokens(spark, root).where("doc_id = 5").select("n_tokens")._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(doc_id,5)" in plan and "tokens:array" not in plan


def test_empty_table_and_clashing_columns(spark, tmp_path, vocabulary):
    root = stored(spark, tmp_path, vocabulary, [], "doc_id string, text string, part int, row int, tokens int")
    assert read_tokens(spark, root).count() == 0
    with pytest.raises(ValueError):
        stored(spark, tmp_path, vocabulary, [], "doc_id string, text string, part int", about=["part"])


def test_given_documents(spark, small, tokenizer):
    rows = sorted((r["doc_id"], r["text"]) for r in spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text").collect())
    start, want = 0, []
    for doc, text in rows:
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [1], "<u4")
        want.append((doc, start, len(ids), zlib.crc32(ids.tobytes())))
        start += len(ids)
    assert sorted(tuple(r) for r in stored_tokens(spark, small).collect()) == want


def test_checksum_of_null_and_sliced_lists(spark):
    rows = spark.createDataFrame([([1, 2],), (None,), ([],)], "tokens array<int>")
    got = [r[0] for r in rows.select(token_checksum("tokens")).collect()]
    assert sorted(got) == sorted([zlib.crc32(np.array([1, 2], "<u4").tobytes()), 0, 0])
