"""Joining the message log to small per-partition or per-topic tables.

A topic partition or a topic can hold a third of all messages, so a shuffle
join keyed by it would put that whole share in one task. The small side is
therefore written out first: the planner then knows its size in bytes and
broadcasts it below its own threshold; beyond it, adaptive execution splits
skewed partitions of the large side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from daybook import storage


def join_small(large: DataFrame, small: DataFrame, on, how: str = "inner") -> DataFrame:
    """Join ``large`` to ``small``, which is computed once into a table of known size."""
    if small.isStreaming:
        raise ValueError("the small side of a join must be static")
    return large.join(materialize(small, "small-side"), on, how)


def materialize(df: DataFrame, name: str = "table") -> DataFrame:
    """Compute ``df`` once into a Parquet table under the shared checkpoint folder and read it back.

    This cuts the lineage in one pass (an uncached ``checkpoint`` computes its
    input twice), survives the loss of executors, and gives the planner the
    table's real size for its join choices.
    """
    path = storage.new_run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
