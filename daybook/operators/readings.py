"""Typed readings from the JSON messages of sensors.

Spark's JSON functions accept trailing text, numbers as strings and other
lenient forms, so whether a message is one well-formed object with the right
types is decided by an Arrow function.
"""

from __future__ import annotations

import json
import math
import re
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daybook import executors
from daybook.functions.text import decode_payload
from daybook.operators.joins import materialize

READING = "struct<device: string, seq: long, temp_c: double, site: string, measured_ts: timestamp_ntz>"
TYPES = {"device": pa.string(), "seq": pa.int64(), "temp_c": pa.float64(), "site": pa.string(), "measured_ts": pa.timestamp("us")}
TIME = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{6}Z")


class Whole(str):
    """A JSON number without fraction or exponent, as written."""


class Real(str):
    """Any other JSON number, as written."""


def _no_constant(name: str):
    raise ValueError(f"{name} is not JSON")


_DECODER = json.JSONDecoder(parse_int=Whole, parse_float=Real, parse_constant=_no_constant)


def parse_reading(text: str) -> dict | None:
    """The reading in a JSON object, or None if the text is not one or a member has another type."""
    try:
        found = _DECODER.decode(text)
        if type(found) is not dict:
            return None
        device, site, at, seq, temp = map(found.get, ("device", "site", "at", "seq", "temp_c"))
        if any(type(v) is not str for v in (device, site, at)) or type(seq) is not Whole or type(temp) not in (Whole, Real):
            return None
        if len(seq) > 20 or not -(1 << 63) <= int(seq) < 1 << 63 or not math.isfinite(float(temp)) or not TIME.fullmatch(at):
            return None
        for name in (device, site):
            name.encode()  # half a surrogate pair is no text that can be stored
        return {"device": device, "seq": int(seq), "temp_c": float(temp), "site": site, "measured_ts": datetime.fromisoformat(at[:-1])}
    except (ValueError, RecursionError):
        return None


def parse_readings(texts: pa.Array) -> pa.Array:
    return pa.array([parse_reading(t) for t in texts.to_pylist()], pa.struct(TYPES))


def load_readings(messages: DataFrame, readings_path: str, quarantine_path: str) -> None:
    """Write the readings in ``messages`` as a typed table, and messages without one to a quarantine.

    Each message counts once, however often it was delivered. A leading
    byte-order mark is no part of the JSON text.
    """
    executors.ship_package(messages.sparkSession)
    once = messages.where("value IS NOT NULL").dropDuplicates(["topic", "msg_partition", "msg_offset"])
    text = F.regexp_replace(decode_payload("value", "UTF-8"), "^\ufeff", "")
    parsed = materialize(once.withColumn("_reading", F.arrow_udf(parse_readings, READING)(text)), "parsed-readings")
    parsed.where("_reading IS NOT NULL").select("topic", "msg_partition", "msg_offset", "_reading.*").write.parquet(readings_path)
    parsed.where("_reading IS NULL").drop("_reading").write.parquet(quarantine_path)
