"""Choosing the topics an archiver reads.

Both selections are plain filters on the ``topic`` column, so on a Parquet
message table they reach the scan as pushed filters, and on a stream they are
evaluated per micro-batch. Names compare exactly: case and white space count.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.sources.tables import read_messages


def subscribe(messages: DataFrame, topics: str | Iterable[str]) -> DataFrame:
    """Rows whose topic equals one of ``topics`` exactly; null topics never match."""
    names = [topics] if isinstance(topics, str) else list(topics)
    if len(names) == 1:
        return messages.where(F.col("topic") == F.lit(names[0]))
    return messages.where(F.col("topic").isin(names))


def subscribe_pattern(messages: DataFrame, pattern: str) -> DataFrame:
    """Rows whose topic matches the Java regular expression ``pattern`` as a whole.

    Topics created later match as soon as their rows arrive, as with a broker
    pattern subscription.
    """
    anchored = f"^(?:{pattern})\\z"
    return messages.where(F.col("topic").rlike(anchored))


def read_topic(spark: SparkSession, path: str, topics: str | Iterable[str], *, streaming: bool = True,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Messages of the named topics from a message table at ``path``, as a stream or a batch.

    The schema is explicit; streaming and batch reads give the same rows.
    """
    rows = read_messages(spark, path, streaming=streaming, max_files_per_trigger=max_files_per_trigger)
    return subscribe(rows, topics)
