"""Exporting one ordered text file per day and topic, like the legacy per-day files.

The sort is distributed: rows are range-partitioned on (archive_name,
msg_partition, msg_offset), so even a day of one hot topic is cut into slices
of about the advisory partition size, sorted in parallel (with spilling), and
each slice is written as a part file of its file's folder. The part files of a
folder, in part-number order, hold that file's rows in order, and their count
follows data size rather than topics times partitions. Range partitioning
costs one sampling pass over the input, the price of a total order.

The files to build are then found by a Spark scan of file metadata (no
content is read), and a second job joins the parts of each file into the
single file ``dd-MM-yy_topic``, one task per file, which lists its own
folder, copies bytes in fixed-size chunks and computes the file's MD5 on the
way. That copy is the
only sequential step, and it is inherent in asking for one file.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator

import pandas as pd
from pyarrow import fs as pafs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook import storage
from daybook.executors import ship_package
from daybook.operators.joins import materialize

ORDER = ["archive_name", "msg_partition", "msg_offset"]

CHUNK_BYTES = 8 * 1024 * 1024


def _file_name(archive_name: str) -> str:
    return archive_name.replace("%", "%25").replace("/", "%2F")


def _part_order(path: str) -> tuple[int, int, str]:
    """Sort key of a part file: its task number, then its file counter."""
    name = path.rsplit("/", 1)[-1]
    task = re.match(r"part-(\d+)-", name)
    counter = re.search(r"\.c(\d+)", name)
    return (int(task.group(1)) if task else -1, int(counter.group(1)) if counter else -1, name)


def concat_parts(batches: Iterator[pd.DataFrame], out_dir: str, building: str) -> Iterator[pd.DataFrame]:
    """For each (archive_name, folder) row, join the folder's part files in order into one file and hash it.

    Each task lists its own folder, so no list of parts ever travels in a row.
    Each attempt writes a file of its own in the folder ``building`` and then
    renames it into place, so a retried or speculative task never interleaves
    with another and ``out_dir`` shows whole files only.
    """
    for pdf in batches:
        names, digests = [], []
        for name, folder in zip(pdf["archive_name"], pdf["folder"]):
            src_fs, src_dir = storage.pyarrow_location(folder)
            parts = sorted(
                (info.path for info in src_fs.get_file_info(pafs.FileSelector(src_dir))
                 if info.type == pafs.FileType.File and info.base_name.startswith("part-")),
                key=_part_order,
            )
            fs, target = storage.pyarrow_location(storage.join(out_dir, _file_name(name)))
            _, staged = storage.pyarrow_location(storage.join(building, uuid.uuid4().hex))
            md5 = hashlib.md5()
            with fs.open_output_stream(staged) as out:
                for part in parts:
                    with src_fs.open_input_stream(part) as src:
                        while True:
                            chunk = src.read(CHUNK_BYTES)
                            if not chunk:
                                break
                            md5.update(chunk)
                            out.write(chunk)
            fs.move(staged, target)
            names.append(name)
            digests.append(md5.hexdigest())
        yield pd.DataFrame({"archive_name": names, "file_md5": digests})


def slice_files(spark: SparkSession, slices_root: str) -> DataFrame:
    """(archive_name, folder): one row per file to build, from a scan of file metadata.

    No content is read. The folder value is unescaped the way Spark escapes
    partition values (``%XX``; a literal ``+`` is protected before URL
    decoding).
    """
    listing = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "part-*")
        .option("recursiveFileLookup", "true")
        .load(slices_root)
        .select("path")
    )
    folder = F.regexp_extract("path", r"^(.*/archive_name=[^/]*)/part-[^/]*$", 1)
    value = F.regexp_extract("path", r"/archive_name=([^/]*)/part-[^/]*$", 1)
    name = F.url_decode(F.replace(value, F.lit("+"), F.lit("%2B")))
    return listing.select(name.alias("archive_name"), folder.alias("folder")).distinct()


def export_ordered(rows: DataFrame, out_dir: str) -> DataFrame:
    """Write one file per archive_name into ``out_dir``: each row's content plus LF,
    ordered by msg_partition then msg_offset, copies adjacent.

    ``rows`` holds archive_name, msg_partition, msg_offset and content.
    Returns archive_name, n_messages and file_md5 (lowercase hex MD5 of the file).
    Slices and unfinished files lie in a hidden folder of this call, which is
    removed once every file is complete; an export that is cut off leaves nothing else.
    """
    spark = rows.sparkSession
    slices = storage.join(out_dir, f"_slices-{uuid.uuid4().hex}")
    ordered = rows.select(*ORDER, "content").repartitionByRange(*ORDER).sortWithinPartitions(*ORDER)
    ordered.select("content", "archive_name").write.option("lineSep", "\n").partitionBy("archive_name").text(slices)
    if not storage.has_data_files(spark, slices):
        return spark.createDataFrame([], "archive_name string, n_messages bigint, file_md5 string")
    ship_package(spark)
    building = storage.join(slices, "_whole")
    storage.make_folder(spark, building)
    # An explicit number of partitions: adaptive execution would join this short list into one task.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    digests = slice_files(spark, slices).repartition(tasks, "archive_name").mapInPandas(
        lambda it: concat_parts(it, out_dir, building), "archive_name string, file_md5 string"
    )
    counts = rows.groupBy("archive_name").agg(F.count(F.lit(1)).alias("n_messages"))
    result = materialize(counts.join(digests, "archive_name").select("archive_name", "n_messages", "file_md5"),
                         "ordered-export")
    storage.remove_own(spark, slices)
    return result
