"""Making this package importable by the Python workers of a running session.

Only steps that run Python on executors (``mapInPandas``) need it. On a
cluster the package is usually installed on every node or passed with
``--py-files``; ``ship_package`` does the latter from inside a session, writing
the zip to the shared checkpoint folder so every executor can fetch it.
"""

from __future__ import annotations

import io
import os
import zipfile

from pyspark.sql import SparkSession

from daybook import storage

_shipped: set[str] = set()


def package_zip() -> bytes:
    """This package's Python files as a zip archive, built in memory."""
    package_dir = os.path.dirname(os.path.abspath(__file__))
    parent = os.path.dirname(package_dir)
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as zf:
        for folder, _, files in os.walk(package_dir):
            for name in sorted(files):
                if name.endswith(".py"):
                    full = os.path.join(folder, name)
                    zf.write(full, os.path.relpath(full, parent))
    return buf.getvalue()


def ship_package(spark: SparkSession) -> None:
    """Add this package to the Python path of every executor, once per application."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    path = storage.join(storage.new_run_folder(spark, "py-files"), "daybook.zip")
    fs, target = storage.pyarrow_location(path)
    fs.create_dir(os.path.dirname(target), recursive=True)
    with fs.open_output_stream(target) as out:
        out.write(package_zip())
    spark.sparkContext.addPyFile(path)
    _shipped.add(app)
