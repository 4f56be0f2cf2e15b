"""Column expressions: JSON codec, tokens, binary encodings and UTC time math."""

from tidemark.functions.binary import bytes_to_long, long_to_bytes
from tidemark.functions.events import (
    EVENT_FIELDS,
    REASONS,
    decode_events,
    encode_event,
    is_good,
    is_valid,
)
from tidemark.functions.timecols import (
    epoch_ms,
    floor_to,
    format_utc_seconds,
    from_epoch_ms,
    parse_utc_seconds,
    utc_date,
    utc_hour,
)

__all__ = [
    "EVENT_FIELDS",
    "REASONS",
    "bytes_to_long",
    "decode_events",
    "encode_event",
    "epoch_ms",
    "floor_to",
    "format_utc_seconds",
    "from_epoch_ms",
    "is_good",
    "is_valid",
    "long_to_bytes",
    "parse_utc_seconds",
    "utc_date",
    "utc_hour",
]
