"""Path checks and per-run folders on whatever file system Spark is configured for.

All file-system calls go through Hadoop's FileSystem API of the running
session, so the same code works on a local disk, HDFS or an object store.
Only metadata (existence, listings) is touched on the Spark driver; data always
moves through Spark jobs.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return hadoop_path.getFileSystem(conf), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists on the session's file system."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a file rather than a folder."""
    fs, p = _fs_and_path(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isFile())


def has_data_files(spark: SparkSession, path: str) -> bool:
    """True when the tree under ``path`` holds at least one visible data file.

    Hidden entries (``_spark_metadata``, ``_SUCCESS``, ``.crc`` files) do not
    count, so an archive root that only holds a sink log reads as empty.
    """
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return False
    it = fs.listFiles(p, True)
    while it.hasNext():
        status = it.next()
        rel = str(status.getPath().toUri().getPath())[len(str(p.toUri().getPath())):]
        parts = [x for x in rel.split("/") if x]
        if not any(x.startswith("_") or x.startswith(".") for x in parts):
            return True
    return False


def is_committed(spark: SparkSession, path: str) -> bool:
    """True when a batch write to ``path`` ended well; files alone may be those of a write that was cut off."""
    return path_exists(spark, join(path, "_SUCCESS"))


def has_sink_log(spark: SparkSession, root: str) -> bool:
    """True when ``root`` is the output folder of a streaming file sink."""
    return path_exists(spark, join(root, "_spark_metadata"))


def checkpoint_has_progress(spark: SparkSession, checkpoint: str) -> bool:
    """True when a streaming checkpoint has logged at least one batch."""
    fs, p = _fs_and_path(spark, join(checkpoint, "offsets"))
    if not fs.exists(p):
        return False
    return any(not str(s.getPath().getName()).startswith(".") for s in fs.listStatus(p))


def list_folders(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(name, full path) of the folders directly inside ``path``; empty when it does not exist."""
    fs, p = _fs_and_path(spark, path)
    if not fs.exists(p):
        return []
    return [
        (str(st.getPath().getName()), str(st.getPath().toString())) for st in fs.listStatus(p) if st.isDirectory()
    ]


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and those above it; one that exists is left as it is."""
    fs, p = _fs_and_path(spark, path)
    fs.mkdirs(p)


def move(spark: SparkSession, path: str, target: str) -> None:
    """Rename a file or folder to ``target``, which must not exist yet."""
    fs, p = _fs_and_path(spark, path)
    new = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
    if fs.exists(new) or not fs.rename(p, new):
        raise FileExistsError(f"{path} cannot be moved to {target}")


def from_uri(spark: SparkSession, uri: str) -> str:
    """The path of a file from the address that Spark's file metadata gives, in which special characters are escaped."""
    jvm = spark.sparkContext._jvm
    return str(jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri)).toString())


def only_file(spark: SparkSession, folder: str) -> str:
    """Path of the one data file in ``folder``."""
    fs, p = _fs_and_path(spark, folder)
    names = [str(s.getPath().toString()) for s in fs.listStatus(p) if str(s.getPath().getName())[0] not in "._"]
    if len(names) != 1:
        raise ValueError(f"{folder} holds {len(names)} data files")
    return names[0]


def replace_own(spark: SparkSession, new: str | None, old: str) -> None:
    """Put the file ``new`` in the place of ``old`` in one step; without ``new``, remove ``old``.

    Like ``remove_own``, only for files that the calling job made earlier in the same run.
    """
    if new is None:
        remove_own(spark, old)
        return
    _, source = _fs_and_path(spark, new)
    _, target = _fs_and_path(spark, old)
    sc = spark.sparkContext
    rename = sc._jvm.org.apache.hadoop.fs.Options.Rename
    how = sc._gateway.new_array(rename, 1)
    how[0] = rename.OVERWRITE
    sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), sc._jsc.hadoopConfiguration()).rename(source, target, how)


def join(*parts: str) -> str:
    """Join path parts with single slashes, keeping any scheme of the first part."""
    head, *rest = parts
    out = head.rstrip("/")
    for part in rest:
        out = f"{out}/{part.strip('/')}"
    return out


def work_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Jobs that must write intermediate or demonstration output put it here, so
    it survives the loss of any one executor. The setting is read from the
    session and never invented: a missing setting is an error.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by the cluster"
        )
    return root


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, never-used folder for one run of job ``name``."""
    return join(work_root(spark), "daybook-runs", f"{name}-{uuid.uuid4().hex}")


def pyarrow_location(path: str):
    """A pyarrow file system and in-file-system path for a Hadoop-style path.

    Used where Python code in tasks reads or writes files itself.
    """
    from pyarrow import fs as pafs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return pafs.LocalFileSystem(), local
    if "://" not in path:
        return pafs.LocalFileSystem(), path
    return pafs.FileSystem.from_uri(path)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling job created earlier in the same run.

    Only for the job's own intermediate folders (slices, staging); never call
    it on a path that came from an argument, a setting or the data.
    """
    fs, p = _fs_and_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
