"""Dealing documents into shards of near-equal size while equal texts stay together.

Longest-processing-time scheduling: groups go in order of size, largest first,
to the shard with the least so far, which a heap names. To do so for any number
of groups, Spark deals them into cells; each cell packs its groups that way
into ``shards`` packs, and the packs of all cells, a bounded number, are then
scheduled in the same way.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook import executors
from daybook.llm.saved import saved

#: Cells of groups. More cells make smaller packs, which balance better.
CELLS = 256
#: Parts in which the rows of a shard are numbered.
PARTS = 256


def schedule(sizes: list[int], bins: int) -> list[int]:
    """The bin of each size, for sizes in falling order."""
    loads = [(0, b) for b in range(bins)]
    out = []
    for size in sizes:
        load, b = loads[0]
        heapq.heapreplace(loads, (load + size, b))
        out.append(b)
    return out


def _pack(bins: int):
    """Pack groups that arrive by cell and falling size; only the loads of one cell are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell, loads = None, []
        for batch in batches:
            packs = []
            for c, size in zip(batch.column("cell").to_pylist(), batch.column("bytes").to_pylist()):
                if c != cell:
                    cell, loads = c, [(0, b) for b in range(bins)]
                load, pack = loads[0]
                heapq.heapreplace(loads, (load + size, pack))
                packs.append(pack)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(packs, pa.int32())], [*batch.schema.names, "pack"])

    return run


def assign_shards(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shards: int = 16
) -> DataFrame:
    """Each document's id, ``size``, ``text_crc32``, ``shard`` and ``slot``.

    ``size`` is the UTF-8 length of the text plus one, for a separator; a null
    text is empty. Equal texts share a shard, so one text that makes up more
    than a shard's part of the corpus makes its shard larger. Slots number the
    rows of a shard from 0 without gaps. Repeated rows get a slot each.
    """
    text = F.coalesce(F.col(f"`{text_column}`").cast("string"), F.lit(""))
    sizes = saved(
        docs.select(
            F.col(f"`{id_column}`").alias("doc"), (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("crc"), F.xxhash64(text).alias("digest"),
        ),
        "sizes",
    )
    group = ["digest", "crc", "size"]
    groups = sizes.groupBy(*group).agg(F.sum("size").alias("bytes")).withColumn("cell", F.pmod("digest", F.lit(CELLS)).cast("int"))
    groups = groups.repartition("cell").sortWithinPartitions("cell", F.desc("bytes"), *group)
    executors.ship_package(docs.sparkSession)
    kind = "digest long, crc long, size long, bytes long, cell int, pack int"
    packed = saved(groups.mapInArrow(_pack(shards), kind), "packed")

    packs = packed.groupBy("cell", "pack").agg(F.sum("bytes").alias("bytes")).collect()
    packs.sort(key=lambda p: (-p["bytes"], p["cell"], p["pack"]))
    rows = [(p["cell"], p["pack"], s) for p, s in zip(packs, schedule([p["bytes"] for p in packs], shards))]
    table = docs.sparkSession.createDataFrame(rows, "cell int, pack int, shard int")
    named = packed.join(F.broadcast(table), ["cell", "pack"]).select(*group, "shard")

    part = F.pmod(F.xxhash64("doc", "digest"), F.lit(PARTS)).alias("part")
    placed = saved(sizes.join(named, group).select("*", part), "placed")
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = placed.groupBy("shard", "part").agg(F.count(F.lit(1)).alias("n"))
    firsts = firsts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    inside = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc", "digest")) - 1
    return (
        placed.withColumn("inside", inside)
        .join(F.broadcast(firsts), ["shard", "part"])
        .select(
            F.col("doc").alias(id_column), "size", F.col("crc").alias("text_crc32"), "shard",
            (F.col("first") + F.col("inside")).cast("long").alias("slot"),
        )
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 16 shards of near-equal bytes, equal texts together."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    return assign_shards(docs).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
