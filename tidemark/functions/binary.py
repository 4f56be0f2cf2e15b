"""Fixed-width binary encodings used on the wire."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecols import col_of


def long_to_bytes(n: str | Column) -> Column:
    """A 64-bit integer as exactly 8 bytes, big-endian two's complement.

    ``hex`` of a negative long already yields its 16 two's complement digits.
    """
    return F.unhex(F.lpad(F.hex(col_of(n).cast("long")), 16, "0"))


def bytes_to_long(b: str | Column) -> Column:
    """Decode 8 big-endian bytes as a signed 64-bit integer (null otherwise)."""
    raw = col_of(b)
    signed = F.conv(F.hex(raw), 16, -10)
    return F.when(F.octet_length(raw) == 8, signed.try_cast("long"))
