"""Reading a live broker topic into the message schema.

``read_broker`` uses Spark's Kafka source, which needs the
``spark-sql-kafka-0-10`` package on the classpath and brokers of version 0.10
or later. ``from_broker_records`` is the column mapping on its own, so it can
be applied to any DataFrame with the Kafka source's record schema.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daybook.functions.days import instant_to_utc
from daybook.schemas import POSITION_SCHEMA


def from_broker_records(records: DataFrame) -> DataFrame:
    """Map broker record fields to the message schema.

    ``partition`` and ``offset`` become ``msg_partition`` and ``msg_offset``;
    the record timestamp (an instant) becomes UTC wall time in ``arrival_ts``;
    ``timestampType`` (0 create time, 1 log-append time) becomes ``ts_type``.
    """
    return records.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        instant_to_utc(F.col("timestamp")).alias("arrival_ts"),
        F.col("timestampType").cast("int").alias("ts_type"),
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
    )


def read_broker(
    spark: SparkSession,
    bootstrap_servers: str,
    *,
    topics: Iterable[str] | None = None,
    pattern: str | None = None,
    starting_offsets: str | None = None,
    ending_offsets: str = "latest",
    streaming: bool = True,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Messages of broker topics, by name list or by pattern, in the message schema.

    ``starting_offsets`` is ``"latest"`` (skip the backlog, as a new consumer
    group does; the default of a stream), ``"earliest"`` (the default of a
    batch, which cannot start at the end) or a JSON offset map; a batch reads up to
    ``ending_offsets``. Read positions of a stream live in its checkpoint, one
    checkpoint per consumer.
    """
    if (topics is None) == (pattern is None):
        raise ValueError("give exactly one of topics or pattern")
    reader = spark.readStream if streaming else spark.read
    reader = reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    if topics is not None:
        reader = reader.option("subscribe", ",".join(topics))
    else:
        reader = reader.option("subscribePattern", pattern)
    reader = reader.option("startingOffsets", starting_offsets or ("latest" if streaming else "earliest"))
    if not streaming:
        reader = reader.option("endingOffsets", ending_offsets)
    if streaming and max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    if min_partitions:
        reader = reader.option("minPartitions", str(min_partitions))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return from_broker_records(reader.load())


# Offset the broker source reads as "the partition's first record".
EARLIEST_OFFSET = -2


def starting_offsets_json(positions: DataFrame) -> str:
    """The ``startingOffsets`` JSON for a position table (topic, msg_partition, start_offset).

    One entry per topic partition; a null start becomes the partition's first
    record. Only the position table is brought to the Spark driver: it has one row
    per topic partition, the same size as the broker's own offset listing.
    """
    import json

    out: dict[str, dict[str, int]] = {}
    for row in positions.select("topic", "msg_partition", "start_offset").toLocalIterator():
        if row["topic"] is None:
            continue
        start = EARLIEST_OFFSET if row["start_offset"] is None else int(row["start_offset"])
        out.setdefault(row["topic"], {})[str(row["msg_partition"])] = start
    return json.dumps(out, sort_keys=True)


def broker_positions(spark: SparkSession, bootstrap_servers: str, *, topics: Iterable[str] | None = None,
                     pattern: str | None = None, start: str = "latest", options: dict[str, str] | None = None) -> DataFrame:
    """Where each partition of broker topics ends (``"latest"``) or begins now: topic, msg_partition, start_offset.

    Asked of the broker's own listing through the client that comes with the Kafka source; no message is read.
    """
    jvm = spark.sparkContext._jvm
    settings = jvm.java.util.HashMap()
    for name, value in (options or {}).items():
        if name.startswith("kafka."):
            settings.put(name[len("kafka."):], value)
    settings.put("bootstrap.servers", bootstrap_servers)
    deserializer = jvm.org.apache.kafka.common.serialization.ByteArrayDeserializer()
    consumer = jvm.org.apache.kafka.clients.consumer.KafkaConsumer(settings, deserializer, deserializer)
    try:
        wanted = jvm.java.util.ArrayList()
        for entry in consumer.listTopics().entrySet():
            name = entry.getKey()
            if name in topics if topics is not None else jvm.java.util.regex.Pattern.matches(pattern, name):
                for partition in entry.getValue():
                    wanted.add(jvm.org.apache.kafka.common.TopicPartition(name, partition.partition()))
        found = consumer.endOffsets(wanted) if start == "latest" else consumer.beginningOffsets(wanted)
        rows = [(e.getKey().topic(), e.getKey().partition(), e.getValue()) for e in found.entrySet()]
    finally:
        consumer.close()
    return spark.createDataFrame(rows, POSITION_SCHEMA)


@dataclass(frozen=True)
class BrokerTopics:
    """Topics of a broker, to be read in bounded stretches."""

    bootstrap_servers: str
    topics: tuple[str, ...]
    options: dict[str, str] = field(default_factory=dict)

    def log_ends(self, spark: SparkSession) -> DataFrame:
        """topic, msg_partition and log_end (one past the last offset) of every partition."""
        ends = broker_positions(spark, self.bootstrap_servers, topics=self.topics, options=self.options)
        return ends.withColumnRenamed("start_offset", "log_end")

    def between(self, ranges: DataFrame) -> DataFrame:
        """Messages from each partition's ``start_offset`` up to before its ``commit_offset``."""
        stops = ranges.drop("start_offset").withColumnRenamed("commit_offset", "start_offset")
        return read_broker(ranges.sparkSession, self.bootstrap_servers, topics=self.topics, streaming=False, options=self.options,
                           starting_offsets=starting_offsets_json(ranges), ending_offsets=starting_offsets_json(stops))
