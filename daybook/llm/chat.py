"""Training dialogues from every participant's point of view.

In a conversation of several people each of them can be the one a model learns
to speak for. The dialogue is rendered once for each participant: their turns
become the assistant's, all others are users with a name, and only the
assistant's turns are to be learnt.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.saved import saved

#: Turn numbers in one part, and most turns in one row; a longer conversation continues in the next.
PART_TURNS = 64
#: Characters by which texts with one turn number and role are ordered; those that agree so far follow by hash.
ORDERED_BY = 64


def _render(turn: Column, speaker: Column, narrator: str) -> Column:
    """One turn as ``head`` (who speaks) and ``body`` (what is said, with its end mark), and whether to learn the body."""
    # Marks written out in a text must not open or close turns.
    said = F.regexp_replace(F.coalesce(turn["text"], F.lit("")), r"<\|(im_start|im_end)\|>", "<| $1 |>")
    name = F.regexp_replace(turn["role"], r"[\s<>|]+", "_")
    own = F.coalesce(turn["role"] == speaker, F.lit(False))
    who = (
        F.when(own, "assistant")
        .when(turn["role"] == narrator, "system")
        .when(turn["role"].isNull(), "user")
        .otherwise(F.concat(F.lit("user name="), name))
    )
    return F.struct(
        F.concat(F.lit("<|im_start|>"), who, F.lit("\n")).alias("head"), F.concat(said, F.lit("<|im_end|>\n")).alias("body"), own.alias("own")
    )


def _learnt(pieces: Column) -> Column:
    """Start and length, in characters of the joined text, of every body to learn."""
    none = F.array().cast("array<struct<start:int,length:int>>")

    def step(state: Column, piece: Column) -> Column:
        start, length = state["at"] + F.length(piece["head"]), F.length(piece["body"])
        span = F.array(F.struct(start.alias("start"), length.alias("length")))
        return F.struct((start + length).alias("at"), F.when(piece["own"], F.concat(state["spans"], span)).otherwise(state["spans"]).alias("spans"))

    return F.aggregate(pieces, F.struct(F.lit(0).alias("at"), none.alias("spans")), step, lambda state: state["spans"])


def _numbered(turns: DataFrame) -> DataFrame:
    """Add ``at``, the place of each turn in its part, also where one part holds much of the table.

    The turns are dealt out by ranges of their order and numbered in each range.
    Only a part that began in an earlier range has turns before it there, so
    there are fewer of these offsets than ranges.
    """
    # Samples of these columns go to the driver, so they hold no whole texts.
    order = ["turn", "role", F.substring("text", 1, ORDERED_BY), F.xxhash64("text")]
    dealt = turns.repartitionByRange("conv_id", "part", *order, "copy").withColumn("range", F.spark_partition_id())
    dealt = saved(dealt, "turn-ranges")  # read twice, and ranges drawn anew could differ
    counts = dealt.groupBy("conv_id", "part", "range").agg(F.count("*").alias("n"))
    # A part that lies in several ranges is the last of one and the first of the next.
    edges = counts.groupBy("range").agg(*[f(F.struct("conv_id", "part", "n")).alias(name) for name, f in (("first", F.min), ("last", F.max))])
    edges = edges.select("range", F.explode(F.array_distinct(F.array("first", "last"))).alias("edge")).select("range", "edge.*")
    earlier = Window.partitionBy("conv_id", "part").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = edges.withColumn("before", F.sum("n").over(earlier)).where("before > 0")
    offsets = offsets.select(F.col("range").alias("in_range"), F.col("conv_id").alias("conv"), F.col("part").alias("in_part"), "before")
    inside = F.row_number().over(Window.partitionBy("conv_id", "part", "range").orderBy(*order)) - 1
    same = (F.col("range") == F.col("in_range")) & F.col("conv_id").eqNullSafe(F.col("conv")) & F.col("part").eqNullSafe(F.col("in_part"))
    return (
        dealt.withColumn("inside", inside)
        .join(F.broadcast(offsets), same, "left")
        .select("conv_id", "part", "turn", "role", "text", (F.col("inside") + F.coalesce("before", F.lit(0))).alias("at"))
    )


def rotate_perspectives(turns: DataFrame, narrator: str = "system", part_turns: int = PART_TURNS) -> DataFrame:
    """The dialogue of each conversation with each participant as assistant, in parts and pieces.

    ``turns`` has the columns ``conv_id``, ``turn``, ``role`` (who speaks) and
    ``text``; others are ignored. Returns ``conv_id``, ``speaker``, ``part``,
    ``piece``, ``n_turns``, ``text`` and ``learn``, the stretches of ``text`` to train on.

    ``narrator`` sets the scene and takes no part. A turn without a role is an
    unnamed user's, a null text is empty. Different rows with one turn number
    follow each other by role and start of text. Repeated rows count once, except where
    the turn number or the conversation's id is null: those may be turns of
    their own. Parts hold ``part_turns`` turn numbers each; turns without a
    number come last, with a null part. A part of more than ``part_turns`` turns
    goes on in the next piece, so no conversation must fit into one row. All
    turns without a conversation's id are one conversation.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.col("role").cast("string").alias("role"), F.col("text").cast("string").alias("text"))
    speakers = turns.where(F.col("role").isNotNull() & (F.col("role") != narrator)).select(F.col("conv_id").alias("conv"), F.col("role").alias("speaker")).distinct()
    copy = F.when(F.col("conv_id").isNull() | F.col("turn").isNull(), F.monotonically_increasing_id())
    turns = turns.withColumn("part", F.floor(F.col("turn") / part_turns)).withColumn("copy", copy).distinct()
    parts = (
        _numbered(turns)
        .groupBy("conv_id", "part", F.floor(F.col("at") / part_turns).alias("piece"))
        .agg(F.array_sort(F.collect_list(F.struct("at", "turn", "role", "text"))).alias("turns"))
    )
    pieces = F.transform("turns", lambda t: _render(t, F.col("speaker"), narrator))
    return (
        parts.join(speakers, F.col("conv_id").eqNullSafe(F.col("conv")))
        .withColumn("pieces", pieces)
        .select(
            "conv_id", "speaker", "part", "piece", F.size("turns").alias("n_turns"),
            F.array_join(F.transform("pieces", lambda p: F.concat(p["head"], p["body"])), "").alias("text"), _learnt(F.col("pieces")).alias("learn"),
        )
    )


def conversation_perspectives(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every conversation as seen by each of its participants."""
    return rotate_perspectives(spark.read.parquet(f"{sf_dir}/conversations.parquet"))
