"""Intermediate tables in the folder all executors share, so a lost executor never costs a restart."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import storage


class Saved:
    """A table written once and read by later steps; ``drop`` removes it when no later step needs it."""

    def __init__(self, df: DataFrame, name: str):
        self._spark = df.sparkSession
        self._path = storage.new_run_folder(self._spark, name)
        df.write.option("compression", "zstd").parquet(self._path)
        self.df = self._spark.read.schema(df.schema).parquet(self._path)

    def drop(self) -> None:
        storage.remove_own(self._spark, self._path)


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back."""
    return Saved(df, name).df


def with_row(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns ``row`` (all input columns), ``doc``, ``digest`` (of the text): safe from clashing names.

    ``doc`` and ``digest`` together name a text, also where ids repeat.
    """
    return docs.select(
        F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
        F.col(f"`{id_column}`").alias("doc"),
        F.xxhash64(F.col(f"`{text_column}`")).alias("digest"),
    )


def unpack(df: DataFrame, columns: list[str], **new) -> DataFrame:
    """The columns of ``row`` and the new ones; a new column takes the place of an input column of its name."""
    return df.select(
        *[F.col("row")[c].alias(c) for c in columns if c not in new], *[v.alias(k) for k, v in new.items()]
    )


def same_text(left: DataFrame, right: DataFrame):
    """Join condition on ``doc`` and ``digest``; null ids match each other."""
    return left["doc"].eqNullSafe(right["doc"]) & (left["digest"] == right["digest"])
