"""Comparing an archive with its copy, reading only the stretches that differ.

Each side keeps a summary beside its rows: for every stretch of offsets of a
topic partition the number of rows and two sums of their hashes, which do not
depend on their order. Where the summaries agree, no row is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import storage
from daybook.operators.joins import join_small, materialize
from daybook.schemas import ARCHIVE_ROW_SCHEMA

#: Offsets of one stretch.
STRETCH = 1000
KEY = ["topic", "msg_partition", "msg_offset"]
PLACE = ["topic", "msg_partition", "stretch"]


def _stretch() -> Column:
    return F.floor(F.col("msg_offset") / STRETCH).cast("long")


def _sums() -> list[Column]:
    """Rows and hash sums of a group: equal for equal rows in any order, copies counted."""
    columns = ARCHIVE_ROW_SCHEMA.fieldNames()
    hashes = (F.xxhash64(*columns), F.xxhash64(F.lit("again"), *columns))
    return [F.count(F.lit(1)).alias("n"), *[F.sum(h.cast("decimal(20,0)")).alias(f"sum{i}") for i, h in enumerate(hashes)]]


def store_with_summary(rows: DataFrame, root: str) -> None:
    """Write archive rows below ``root`` in the order of their messages, and a summary of their stretches."""
    spark = rows.sparkSession
    ordered = rows.select(*ARCHIVE_ROW_SCHEMA.fieldNames()).repartitionByRange(*KEY).sortWithinPartitions(*KEY)
    ordered.write.parquet(storage.join(root, "rows"))
    stored = spark.read.schema(ARCHIVE_ROW_SCHEMA).parquet(storage.join(root, "rows"))
    stored.withColumn("stretch", _stretch()).groupBy(*PLACE).agg(*_sums()).write.parquet(storage.join(root, "summary"))


def differing_stretches(spark: SparkSession, root: str, copy: str) -> DataFrame:
    """topic, msg_partition and stretch wherever the summaries of two archives differ; no row is read."""
    sides = [spark.read.parquet(storage.join(r, "summary")) for r in (root, copy)]
    mine, other = (s.select(*PLACE, F.struct("n", "sum0", "sum1").alias(name)) for s, name in zip(sides, ("mine", "other")))
    return mine.join(other, PLACE, "full").where(~F.col("mine").eqNullSafe(F.col("other"))).select(*PLACE)


def compare_replicas(spark: SparkSession, root: str, copy: str) -> DataFrame:
    """Every message that is ``missing`` from the copy, ``extra`` in it or ``changed``: topic, msg_partition, msg_offset, difference.

    Both archives must have been written by ``store_with_summary``. A message
    with several rows is unchanged if both sides hold the same ones equally often.
    """
    wanted = materialize(differing_stretches(spark, root, copy), "differing-stretches")
    # Bounds that the files' statistics can be held against.
    low, high = wanted.agg(F.min("stretch"), F.max("stretch")).first()
    sides = []
    for side, name in ((root, "mine"), (copy, "other")):
        rows = spark.read.schema(ARCHIVE_ROW_SCHEMA).parquet(storage.join(side, "rows"))
        if low is None:
            rows = rows.where("false")
        else:
            rows = rows.where(F.col("msg_offset").between(low * STRETCH, (high + 1) * STRETCH - 1))
        near = join_small(rows.withColumn("stretch", _stretch()), wanted, PLACE, "left_semi")
        sides.append(near.groupBy(*KEY).agg(*_sums()).select(*KEY, F.struct("n", "sum0", "sum1").alias(name)))
    both = sides[0].join(sides[1], KEY, "full").where(~F.col("mine").eqNullSafe(F.col("other")))
    difference = F.when(F.col("other").isNull(), "missing").when(F.col("mine").isNull(), "extra").otherwise("changed")
    return both.select(*KEY, difference.alias("difference"))
