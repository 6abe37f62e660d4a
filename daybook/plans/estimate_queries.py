"""Sizing reports answered with mergeable sketches in one pass over the message log.

Each sketch is built per task and merged, so memory per group stays fixed
however many messages or distinct keys a topic holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.text import decode_utf8
from daybook.operators.prepare import archivable
from daybook.functions.days import utc_day
from daybook.sources.tables import MESSAGES_TABLE, read_messages, table_path

# Relative standard deviation of the distinct-key estimate (HyperLogLog++).
DISTINCT_RSD = 0.01

# Rank accuracy of the size quantiles: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000

# Keys holding at least this share of a topic's rows are heavy hitters.
HEAVY_SHARE = 0.01
# Items the frequent-items sketch tracks per topic; its count error is about
# 3.5 / tracked of the topic's rows, well inside the reported share tolerance.
HEAVY_TRACKED = 16_384
# Reported keys per topic: every key at or above HEAVY_SHARE fits.
HEAVY_TOP = 256
# Estimated shares at or above this cut are reported. It sits halfway between
# the share that must appear and the share that must not, so the sketch error
# cannot move a key across it.
HEAVY_CUT = 0.0095


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_messages(spark, table_path(tables_dir, MESSAGES_TABLE))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct message keys per topic and UTC day, with exact message counts."""
    rows = _messages(spark, tables_dir).where(archivable())
    return rows.groupBy("topic", utc_day("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("n_messages"),
        F.approx_count_distinct("key", DISTINCT_RSD).cast("double").alias("est_keys"),
    )


def payload_size_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Median, 95th and 99th percentile payload sizes per topic, from a quantile sketch."""
    rows = _messages(spark, tables_dir).where(F.col("topic").isNotNull() & F.col("value").isNotNull())
    q = F.percentile_approx(F.octet_length("value"), [0.5, 0.95, 0.99], QUANTILE_ACCURACY)
    agg = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("n_messages"), q.alias("q"))
    return agg.select(
        "topic",
        "n_messages",
        F.col("q")[0].cast("int").alias("p50"),
        F.col("q")[1].cast("int").alias("p95"),
        F.col("q")[2].cast("int").alias("p99"),
    )


def key_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys holding at least one percent of each topic's rows, with estimated shares.

    A frequent-items sketch per topic (keys as hex text, so they compare as
    bytes) runs in the same aggregation as the topic's exact row count. Null
    keys count in the divisor only.
    """
    rows = _messages(spark, tables_dir).where(F.col("topic").isNotNull())
    sketch = F.expr(f"approx_top_k(hex(key), {HEAVY_TOP}, {HEAVY_TRACKED})")
    agg = rows.groupBy("topic").agg(F.count(F.lit(1)).alias("total"), sketch.alias("top"))
    items = agg.select("topic", "total", F.explode("top").alias("t"))
    share = F.col("t.count") / F.col("total")
    return items.where(F.col("t.item").isNotNull() & (share >= F.lit(HEAVY_CUT))).select(
        "topic",
        decode_utf8(F.unhex(F.col("t.item"))).alias("key_text"),
        share.alias("est_share"),
    )
