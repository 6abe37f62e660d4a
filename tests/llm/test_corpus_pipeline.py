"""Every stage on odd rows, and all stages on the given documents."""

import corpus_pipeline
import pytest
from pyspark.sql import functions as F


@pytest.fixture(scope="module")
def odd_docs(spark):
    words = " ".join(f"word{i}" for i in range(80))
    rows = [(1, words), (1, words), (2, words), (None, words + " more"), (None, None), (3, ""), (4, None), (5, "short")]
    return spark.createDataFrame(rows, "doc_id long, text string").selectExpr(
        "doc_id", "text", "CAST(NULL AS string) AS lang", "CAST(NULL AS string) AS source", "CAST(NULL AS long) AS n_chars",
        "'x' AS digest", "'y' AS hash", "'z' AS component", "'k' AS n_words",
    )


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_odd_rows_and_empty_tables(spark, small, odd_docs, name, stage):
    result = stage(spark, odd_docs, small)
    assert result.count() <= odd_docs.count()
    assert stage(spark, odd_docs.where("doc_id > 99"), small).count() == 0
    if name != "tokens":
        assert result.columns == odd_docs.columns


def test_near_duplicates_leave_one_row_of_each_group(spark, small, odd_docs):
    kept = corpus_pipeline.drop_near_duplicates(spark, odd_docs, small).select("doc_id", "text").collect()
    assert sorted((r["doc_id"], len(r["text"] or "")) for r in kept) == [(1, 549), (3, 0), (5, 5)]


def test_a_leak_takes_no_other_text_with_its_id_along(spark, small):
    item = max((r["text"].split() for r in spark.read.parquet(f"{small}/benchmark.parquet").collect()), key=len)
    leak, clean = " ".join(item), "a clean text of its own"
    # Neither half holds enough of the item to count.
    halves = [" ".join(item[:10]), "x " * 8 + " ".join(item[8:18])]
    rows = [(None, leak), (None, clean), (7, leak), (7, clean), (8, halves[0]), (8, halves[1])]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), small)
    assert {tuple(r) for r in kept.collect()} == {(None, clean), (7, clean), (8, halves[0]), (8, halves[1])}


def test_given_documents(spark, small):
    docs = spark.read.parquet(f"{small}/documents.parquet")
    out = corpus_pipeline.run(spark, small)
    assert 0 < out.count() < docs.count() and out.where("NOT round_trip OR n_tokens = 0").isEmpty()
    assert out.join(docs, "doc_id", "left_anti").isEmpty() and out.groupBy("doc_id").count().where(F.col("count") > 1).isEmpty()
