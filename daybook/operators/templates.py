"""The message patterns of each topic: messages with their variable words masked."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.functions.text import decode_payload
from daybook.operators.joins import join_small, materialize

WORD, DIGIT = r"[\p{L}\p{Nd}]+", r"\p{Nd}"
MASK = "<*>"


def payload_templates(messages: DataFrame, charset: str = "UTF-8", common_percent: int = 1) -> DataFrame:
    """Topics with their templates and how many messages have each: topic, template, n_messages.

    A word stays if it has no digit and stands at the same place (counted in
    words) in at least ``common_percent`` of the topic's messages; any other
    becomes ``<*>``. So each place has at most ``100 / common_percent`` words
    that stay, and they fit in one row for each topic, whatever the number of messages.
    """
    content = decode_payload("value", charset)
    texts = messages.where("topic IS NOT NULL AND value IS NOT NULL").select("topic", content.alias("content"))
    split = materialize(
        texts.select("topic", F.regexp_extract_all("content", F.lit(WORD), F.lit(0)).alias("words"), F.split("content", WORD, -1).alias("gaps")),
        "message-words",
    )
    totals = split.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    placed = split.select("topic", F.posexplode("words").alias("place", "word")).where(~F.col("word").rlike(DIGIT))
    counts = placed.groupBy("topic", "place", "word").agg(F.count(F.lit(1)).alias("n"))
    common = join_small(counts, totals, "topic").where(F.col("n") * 100 >= F.col("total") * common_percent)
    places = common.groupBy("topic", "place").agg(F.collect_list("word").alias("words"))
    # Places without a common word have an empty list, so that the list at index k belongs to place k.
    known = places.groupBy("topic").agg(F.map_from_entries(F.collect_list(F.struct("place", "words"))).alias("at"), F.max("place").alias("last"))
    known = known.select("topic", F.transform(F.sequence(F.lit(0), F.col("last")), lambda k: F.coalesce(F.col("at")[k], F.array().cast("array<string>"))).alias("common"))
    masked = F.transform("words", lambda w, k: F.when(F.array_contains(F.coalesce(F.get("common", k), F.array().cast("array<string>")), w), w).otherwise(MASK))
    pieces = F.transform(F.arrays_zip(F.col("gaps"), masked.alias("kept")), lambda p: F.concat(p["gaps"], F.coalesce(p["kept"], F.lit(""))))
    rows = join_small(split, known, "topic", "left").select("topic", F.array_join(pieces, "").alias("template"))
    return rows.groupBy("topic", "template").agg(F.count(F.lit(1)).alias("n_messages"))
