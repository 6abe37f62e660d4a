"""Counting the pairs of messages whose times are out of order, over all pairs of a partition.

Messages are dealt twice into portions of equal size: by offset and by time.
Pairs within a portion are counted in one task. Any other pair is known from
its portions alone, so it is enough to know how many messages each two share.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook.executors import ship_package
from daybook.operators.joins import materialize
from daybook.sources.positions import PARTITION_KEY

COUNTED = "topic string, msg_partition int, n_disordered decimal(38,0)"


def inversions(ranks: np.ndarray, weights: np.ndarray | None = None) -> int:
    """Pairs in which the first has the higher rank; ranks are 0, 1, ... in some order. Pairs count the product of their weights."""
    weights = np.ones(len(ranks), np.int64) if weights is None else weights.astype(np.int64)
    total = 0
    # From the highest bit on: among numbers alike so far, a 1 before a 0 is out of order.
    for bit in range(int(len(ranks)).bit_length() - 1, -1, -1):
        group, one = ranks >> (bit + 1), (ranks >> bit) & 1 == 1
        ones = np.cumsum(np.where(one, weights, 0))
        start = np.append(True, group[1:] != group[:-1])[: len(group)]
        before = np.maximum.accumulate(np.where(start, ones - np.where(one, weights, 0), 0))
        total += sum(map(int, ((ones - before) * weights)[~one]))
        order = np.lexsort((one, group))
        ranks, weights = ranks[order], weights[order]
    return total


def _count(rows: pd.DataFrame, order: list[str], by: list[str], weights: str | None = None) -> int:
    rows = rows.sort_values(order)
    ranks = np.empty(len(rows), np.int64)
    ranks[np.lexsort([rows[c].to_numpy() for c in reversed(by)])] = np.arange(len(rows))
    return inversions(ranks, None if weights is None else rows[weights].to_numpy())


def _counter(count):
    """A function for groups of one topic partition that adds its count."""

    def run(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        from decimal import Decimal

        return pd.DataFrame({"topic": [key[0]], "msg_partition": [key[1]], "n_disordered": [Decimal(count(rows))]})

    return run


def _across(rows: pd.DataFrame) -> int:
    inside = sum(_count(part, ["msg_offset"], ["at", "msg_offset"]) for _, part in rows.groupby("by_offset"))
    return _count(rows, ["msg_offset"], ["at", "msg_offset"]) - inside


def arrival_disorder(messages: DataFrame) -> DataFrame:
    """Per topic partition: n_messages, n_disordered (pairs with the later time first) and their ``share`` of all pairs.

    Repeated deliveries count once, and equal times are in order. A portion has
    the rows of one shuffle partition: set ``spark.sql.shuffle.partitions`` so that they fit a task.
    """
    spark = messages.sparkSession
    ship_package(spark)
    timed = messages.where("topic IS NOT NULL AND arrival_ts IS NOT NULL").dropDuplicates([*PARTITION_KEY, "msg_offset"])
    rows = timed.select(*PARTITION_KEY, "msg_offset", F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), "arrival_ts").alias("at"))
    by_offset = rows.repartitionByRange(*PARTITION_KEY, "msg_offset").withColumn("by_offset", F.spark_partition_id())
    by_time = materialize(by_offset, "by-offset").repartitionByRange(*PARTITION_KEY, "at", "msg_offset")
    dealt = materialize(by_time.withColumn("by_time", F.spark_partition_id()), "by-time")

    cells = dealt.groupBy(*PARTITION_KEY, "by_offset", "by_time").agg(F.count(F.lit(1)).alias("n"))
    counts = [
        dealt.groupBy(*PARTITION_KEY, "by_offset").applyInPandas(_counter(lambda r: _count(r, ["msg_offset"], ["at", "msg_offset"])), COUNTED),
        dealt.groupBy(*PARTITION_KEY, "by_time").applyInPandas(_counter(_across), COUNTED),
        cells.groupBy(*PARTITION_KEY).applyInPandas(_counter(lambda r: _count(r, ["by_offset", "by_time"], ["by_time", "by_offset"], "n")), COUNTED),
    ]
    disordered = counts[0].unionByName(counts[1]).unionByName(counts[2]).groupBy(*PARTITION_KEY).agg(F.sum("n_disordered").cast("long").alias("n_disordered"))
    sizes = dealt.groupBy(*PARTITION_KEY).agg(F.count(F.lit(1)).alias("n_messages"))
    n = F.col("n_messages").cast("double")
    return sizes.join(disordered, PARTITION_KEY).select(
        *PARTITION_KEY, "n_messages", "n_disordered", F.when(n > 1, F.col("n_disordered") / (n * (n - 1) / 2)).alias("share")
    )
