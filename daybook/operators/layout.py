"""An archive laid out so that a look-up by key and one by time both open few of its files.

All rows are cut into ``SIDE`` equal slices by a hash of their key (a key that
fills more than a slice is cut by time), and every slice into ``SIDE`` equal
files by time. So the files have equal sizes, a key lies in the files of one or
two slices, and an hour in one to three files of each slice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import storage
from daybook.functions.days import wall_time
from daybook.operators.joins import join_small, materialize
from daybook.operators.prepare import archivable
from daybook.functions.text import decode_payload

SIDE = 8
#: Bits of a key's hash, and of a time, in the number that slices are cut by.
BITS = 26
ROWS = "topic string, msg_partition int, msg_offset bigint, arrival_ts timestamp_ntz, key binary, content string"


def _hash(key: Column) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(1 << BITS))


def _micros(time: str) -> Column:
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), F.col(time))


def _cuts(number: str) -> Column:
    """The numbers that part a group into SIDE equal portions."""
    return F.percentile_approx(number, [k / SIDE for k in range(1, SIDE)], 100_000).alias("cuts")


def _portion(number: str) -> Column:
    return F.size(F.filter("cuts", lambda c: c < F.col(number)))


def write_clustered(messages: DataFrame, root: str) -> None:
    """Write all archivable messages below ``root`` in SIDE x SIDE files, with a table of what each may hold."""
    rows = messages.where(archivable()).select(
        "topic", "msg_partition", "msg_offset", "arrival_ts", "key", decode_payload("value", "UTF-8").alias("content"),
        _hash(F.col("key")).alias("hash"), _micros("arrival_ts").alias("at"),
    )
    rows = materialize(rows, "rows-to-cluster")
    first, last = rows.agg(F.min("at"), F.max("at")).first()
    step = max(((last or 0) - (first or 0)) >> BITS, 1) + 1
    numbered = rows.withColumn("number", F.shiftleft("hash", BITS) + F.floor((F.col("at") - F.lit(first or 0)) / step))
    cuts = numbered.agg(_cuts("number")).first()["cuts"] or []
    sliced = numbered.withColumn("cuts", F.lit(cuts).cast("array<long>")).withColumn("slice", _portion("number")).drop("cuts")
    parted = join_small(sliced, sliced.groupBy("slice").agg(_cuts("at")), "slice")
    filed = parted.withColumn("file_no", F.col("slice") * SIDE + _portion("at")).drop("cuts", "slice", "number")
    kept = [c.split()[0] for c in ROWS.split(", ")]
    filed.repartition(SIDE * SIDE, "file_no").sortWithinPartitions("file_no", "key", "arrival_ts").select(*kept, "file_no").write.partitionBy("file_no").parquet(
        storage.join(root, "files")
    )
    bounds = filed.groupBy("file_no").agg(*[f(c).alias(f"{n}_{c}") for c in ("hash", "at") for n, f in (("min", F.min), ("max", F.max))])
    bounds.coalesce(1).write.parquet(storage.join(root, "bounds"))


def read_clustered(spark: SparkSession, root: str, *, key: bytes | None = None, first=None, last=None) -> DataFrame:
    """The rows below ``root`` with the name of their ``file``; with a key or times (inclusive), only the files that may hold them are opened."""
    rows = spark.read.schema(f"{ROWS}, file_no int").parquet(storage.join(root, "files"))
    bounds = spark.read.parquet(storage.join(root, "bounds"))
    wanted = bounds
    if key is not None:
        wanted = wanted.where(_hash(F.lit(bytearray(key))).between(F.col("min_hash"), F.col("max_hash")))
        rows = rows.where(F.col("key") == F.lit(bytearray(key)))
    for time, column, keep in ((first, "max_at", "__ge__"), (last, "min_at", "__le__")):
        if time is not None:
            at = F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), wall_time(time))
            wanted = wanted.where(getattr(F.col(column), keep)(at))
            rows = rows.where(getattr(F.col("arrival_ts"), keep)(wall_time(time)))
    if wanted is not bounds:
        # At most SIDE x SIDE numbers.
        rows = rows.where(F.col("file_no").isin([r["file_no"] for r in wanted.collect()]))
    name = F.concat(F.lit("file_no="), F.col("file_no"), F.lit("/"), F.col("_metadata.file_name"))
    return rows.select(*[c.split()[0] for c in ROWS.split(", ")], name.alias("file"))
