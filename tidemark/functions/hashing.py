"""The hash by which keyed producers choose a topic partition."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.functions.timecols import col_of

# Constants of 32-bit MurmurHash2: the multiplier, and the seed that producers use.
_FACTOR, _SEED = 0x5BD1E995, 0x9747B28C
_MASK = 0xFFFFFFFF


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often ``use`` names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _times(x: Column) -> Column:
    """x times the factor modulo 2**32, in halves so that no product leaves 64 bits."""
    return _with(x, lambda n: ((n * (_FACTOR >> 16)).bitwiseAND(0xFFFF) * 65_536 + n * (_FACTOR & 0xFFFF)).bitwiseAND(_MASK))


def _mixed(x: Column, shift: int) -> Column:
    return _with(x, lambda n: n.bitwiseXOR(F.shiftrightunsigned(n, shift)))


def _number(digits: Column) -> Column:
    """Up to four bytes, given as hexadecimal digits, read with the lowest byte first."""
    turned = F.concat(*(F.substring(digits, i, 2) for i in (7, 5, 3, 1)))
    return F.conv(turned, 16, 10).cast("long")


def murmur2(text: str | Column) -> Column:
    """32-bit MurmurHash2 of a text's UTF-8 bytes, as an unsigned number."""
    raw = F.encode(col_of(text), "UTF-8")
    size, digits = F.octet_length(raw).cast("long"), F.hex(raw)
    whole = F.regexp_extract_all(digits, F.lit("(.{8})"), F.lit(1))
    start = F.lit(_SEED).bitwiseXOR(size)
    h = F.aggregate(whole, start, lambda h, word: _times(h).bitwiseXOR(_times(_mixed(_times(_number(word)), 24))))
    rest = F.substring(digits, F.size(whole) * 8 + 1, F.lit(6))
    h = _with(h, lambda h: F.when(rest == "", h).otherwise(_times(h.bitwiseXOR(_number(rest)))))
    return _mixed(_times(_mixed(h, 13)), 15)


def keyed_partition(key: str | Column, partitions: int) -> Column:
    """The partition, out of ``partitions``, that keyed producers send this key to."""
    if partitions < 1:
        raise ValueError("a topic has at least one partition")
    return (murmur2(key).bitwiseAND(0x7FFFFFFF) % partitions).cast("int")
