"""Deployable entry point of the archiver: topics, paths, checkpoint and trigger as arguments.

Run with ``spark-submit -m daybook.streaming.run`` (or ``python -m``) or call
``start_archiver`` from a driver program. Messages come from a broker
(``--bootstrap-servers``) or from a folder of message files (``--messages``).
"""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from daybook.sources.kafka import broker_positions, read_broker, starting_offsets_json
from daybook.sources.positions import committed_positions, group_start_positions, pinned_positions, start_from
from daybook.sources.subscribe import subscribe, subscribe_pattern
from daybook.sources.tables import read_commits, read_messages, read_topics
from daybook.streaming.archiver import AVAILABLE_NOW, ArchiveRun, archive_stream


def start_archiver(
    spark: SparkSession,
    *,
    archive: str,
    checkpoint: str,
    topics: Sequence[str] | None = None,
    pattern: str | None = None,
    messages: str | None = None,
    bootstrap_servers: str | None = None,
    exact_archive: str | None = None,
    rejects: str | None = None,
    trigger: str = "1 minute",
    clock: str | None = "arrival_ts",
    zone: str = "UTC",
    charset: str = "UTF-8",
    catalog: str | None = None,
    commits: str | None = None,
    group_id: str | None = None,
    starting_offsets: str = "latest",
    max_files_per_trigger: int | None = None,
    max_offsets_per_trigger: int | None = None,
    min_partitions: int | None = None,
    broker_options: dict[str, str] | None = None,
) -> ArchiveRun:
    """Start the archiver for the named topics (or a pattern) and return its running queries.

    ``commits`` and ``group_id`` make the first start resume from the group's
    committed positions; those positions are pinned beside the checkpoint and
    reused on every restart and by every output. A broker wants a position for
    each partition of the named topics, so it refuses a group that lacks one.
    Without a group, ``starting_offsets`` ``"latest"`` or ``"earliest"`` is
    looked up once and pinned in the same way, so all outputs of a broker hold
    the same messages.
    """
    if (messages is None) == (bootstrap_servers is None):
        raise ValueError("give exactly one of messages or bootstrap_servers")
    if (commits is None) != (group_id is None):
        raise ValueError("give both commits and group_id, or neither")
    if bootstrap_servers is not None:
        if commits is not None or starting_offsets in ("latest", "earliest"):
            def start() -> DataFrame:
                if commits is None:
                    return broker_positions(spark, bootstrap_servers, topics=topics, pattern=pattern, start=starting_offsets,
                                            options=broker_options)
                positions = committed_positions(read_commits(spark, commits), group_id)
                return positions.withColumnRenamed("next_offset", "start_offset")

            positions = pinned_positions(spark, checkpoint, start)
            positions = subscribe(positions, topics) if topics else subscribe_pattern(positions, pattern)
            starting_offsets = starting_offsets_json(positions)
        stream = read_broker(spark, bootstrap_servers, topics=topics, pattern=pattern, starting_offsets=starting_offsets,
                             max_offsets_per_trigger=max_offsets_per_trigger, min_partitions=min_partitions,
                             options=broker_options)
    else:
        stream = read_messages(spark, messages, streaming=True, max_files_per_trigger=max_files_per_trigger)
        if topics:
            stream = subscribe(stream, topics)
        elif pattern:
            stream = subscribe_pattern(stream, pattern)
        if commits is not None:
            batch = read_messages(spark, messages)
            positions = pinned_positions(
                spark, checkpoint,
                lambda: group_start_positions(batch, read_commits(spark, commits), group_id),
            )
            stream = start_from(stream, positions, unknown="earliest")
    archives = {"text": archive}
    if exact_archive:
        archives["parquet"] = exact_archive
    topic_catalog = read_topics(spark, catalog) if catalog else None
    return archive_stream(stream, archives, checkpoint, clock=clock, zone=zone, charset=charset,
                          rejects_path=rejects, trigger=trigger, catalog=topic_catalog)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command line, start the archiver and wait for it; prints per-batch counts."""
    p = argparse.ArgumentParser(description="Archive message topics by day and topic.")
    p.add_argument("--archive", required=True, help="root of the text archive")
    p.add_argument("--checkpoint", required=True, help="checkpoint folder; one per consumer group")
    p.add_argument("--topics", help="comma-separated topic names")
    p.add_argument("--pattern", help="regular expression matching whole topic names")
    p.add_argument("--messages", help="folder of message files in the message schema")
    p.add_argument("--bootstrap-servers", help="broker addresses")
    p.add_argument("--exact-archive", help="root of an exact Parquet archive written beside the text one")
    p.add_argument("--rejects", help="folder for rows that cannot be archived")
    p.add_argument("--trigger", default="1 minute", help=f"processing-time interval, or {AVAILABLE_NOW}")
    p.add_argument("--wall-clock", action="store_true", help="date messages by processing time")
    p.add_argument("--zone", default="UTC")
    p.add_argument("--charset", default="UTF-8")
    p.add_argument("--catalog", help="topic catalog table giving per-topic zone and charset")
    p.add_argument("--commits", help="consumer-group commit table, to resume a group")
    p.add_argument("--group-id", help="consumer group whose committed positions to resume from")
    p.add_argument("--starting-offsets", default="latest", help="broker start: latest, earliest or JSON")
    p.add_argument("--max-files-per-trigger", type=int, help="message files read per batch")
    p.add_argument("--max-offsets-per-trigger", type=int, help="broker records read per batch")
    p.add_argument("--min-partitions", type=int, help="tasks that read the broker, at least")
    p.add_argument("--broker-option", action="append", default=[], metavar="NAME=VALUE",
                   help="option of the broker source, such as kafka.security.protocol=SSL")
    args = p.parse_args(argv)
    spark = SparkSession.builder.appName("daybook-archiver").getOrCreate()
    run = start_archiver(
        spark,
        archive=args.archive,
        checkpoint=args.checkpoint,
        topics=args.topics.split(",") if args.topics else None,
        pattern=args.pattern,
        messages=args.messages,
        bootstrap_servers=args.bootstrap_servers,
        exact_archive=args.exact_archive,
        rejects=args.rejects,
        trigger=args.trigger,
        clock=None if args.wall_clock else "arrival_ts",
        zone=args.zone,
        charset=args.charset,
        catalog=args.catalog,
        commits=args.commits,
        group_id=args.group_id,
        starting_offsets=args.starting_offsets,
        max_files_per_trigger=args.max_files_per_trigger,
        max_offsets_per_trigger=args.max_offsets_per_trigger,
        min_partitions=args.min_partitions,
        broker_options=dict(o.split("=", 1) for o in args.broker_option),
    )
    run.await_termination(on_batch=lambda counts: print(counts, flush=True))


if __name__ == "__main__":
    main()
