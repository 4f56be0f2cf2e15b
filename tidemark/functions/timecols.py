"""Time expressions that do not depend on the session time zone.

Topic timestamps are instants. Jobs compare them in epoch milliseconds and
cut hours and days on UTC boundaries with plain arithmetic, so a session set
to another zone gets the same answers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MS_PER_SECOND = 1_000
MS_PER_HOUR = 3_600_000
MS_PER_DAY = 86_400_000

# Wire form of the payload's time field: UTC wall clock, whole seconds.
PAYLOAD_TIME_REGEX = r"^([0-9]{4})-([0-9]{2})-([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})\z"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: str | Column) -> Column:
    """Milliseconds since the epoch (truncating sub-millisecond digits)."""
    return F.unix_millis(col_of(ts))


def from_epoch_ms(ms: str | Column) -> Column:
    return F.timestamp_millis(col_of(ms))


def floor_to(ts: str | Column, unit_ms: int) -> Column:
    """Instant truncated to a multiple of ``unit_ms`` since the epoch (UTC)."""
    ms = epoch_ms(ts)
    return F.timestamp_millis(F.floor(ms / F.lit(unit_ms)).cast("long") * F.lit(unit_ms))


def utc_hour(ts: str | Column) -> Column:
    return floor_to(ts, MS_PER_HOUR)


def utc_date(ts: str | Column) -> Column:
    """Calendar date of the instant in UTC."""
    days = F.floor(epoch_ms(ts) / F.lit(MS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def parse_utc_seconds(text: str | Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as a UTC instant; null unless exact and real.

    The pattern check fixes every field's position, so the fields are cut
    out with substrings instead of a second regular expression.
    """
    s = col_of(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(s, pos, length).cast("int")

    year = field(1, 4)
    made = F.try_make_timestamp(
        year, field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2), F.lit("UTC")
    )
    return F.when(s.rlike(PAYLOAD_TIME_REGEX) & (year >= 1) & (field(18, 2) < 60), made)


def format_utc_seconds(ts: str | Column) -> Column:
    """Render an instant as ``yyyy-MM-dd HH:mm:ss`` in UTC, dropping fractions."""
    ms = epoch_ms(ts)
    days = F.floor(ms / F.lit(MS_PER_DAY)).cast("long")
    second_of_day = F.floor((ms - days * F.lit(MS_PER_DAY)) / F.lit(MS_PER_SECOND)).cast("int")
    date_text = F.date_format(F.date_from_unix_date(days.cast("int")), "yyyy-MM-dd")
    return F.when(
        ms.isNotNull(),
        F.format_string(
            "%s %02d:%02d:%02d",
            date_text,
            F.floor(second_of_day / 3600).cast("int"),
            F.floor((second_of_day % 3600) / 60).cast("int"),
            second_of_day % 60,
        ),
    )
