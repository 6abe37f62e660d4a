"""Column functions: payload decoding, byte checks, archive days and names."""

from daybook.functions.days import (
    DAY_LABEL_FORMAT,
    archive_name,
    day_label,
    instant_to_utc,
    local_day,
    on_utc_day,
    processing_clock,
    utc_day,
    wall_time,
)
from daybook.functions.text import (
    SUPPORTED_CHARSETS,
    canonical_charset,
    contains_byte,
    count_char,
    decode_ascii,
    decode_latin1,
    decode_payload,
    decode_utf8,
    is_well_formed_utf8,
    starts_with_bom,
    utf8_bytes,
)

__all__ = [
    "DAY_LABEL_FORMAT",
    "SUPPORTED_CHARSETS",
    "archive_name",
    "canonical_charset",
    "contains_byte",
    "count_char",
    "day_label",
    "decode_ascii",
    "decode_latin1",
    "decode_payload",
    "decode_utf8",
    "instant_to_utc",
    "is_well_formed_utf8",
    "local_day",
    "on_utc_day",
    "processing_clock",
    "starts_with_bom",
    "utc_day",
    "utf8_bytes",
    "wall_time",
]
