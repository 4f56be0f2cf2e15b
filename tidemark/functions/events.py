"""JSON codec of the event payload ``{"id": long, "text": string, "time": string}``.

Decoding is strict, because a bad payload must be set aside with a reason
instead of failing a whole job: a value is valid only when it is one JSON
object whose field names are all among ``id``, ``text`` and ``time``; the id
is null, an integer, a string holding a signed decimal integer, or a number
with a fraction (its integer part is the id), within 64-bit range; the time
is null or a real ``yyyy-MM-dd HH:mm:ss`` UTC instant. Any JSON value is
accepted as text; non-strings are kept as their compact JSON text.

Everything runs as Spark expressions: ``from_json`` parses the fields (the
id as VARIANT, which keeps the JSON token type) and ``json_object_keys``
lists the field names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.timecols import col_of, format_utc_seconds, parse_utc_seconds

# Field names of the event payload, in wire order.
EVENT_FIELDS = ("id", "text", "time")

# Quarantine reasons, in the order they are tested; the first that applies wins.
REASONS = (
    "null_value",
    "blank",
    "malformed",
    "unknown_field",
    "bad_id",
    "bad_time",
    "null_id",
)

_PARSE_SCHEMA = "id VARIANT, text STRING, time STRING, _malformed STRING"
_PARSE_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": "_malformed",
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowNumericLeadingZeros": "false",
    "allowComments": "false",
}
_SIGNED_INTEGER = r"^[+-]?[0-9]+\z"
# The parser rounds numbers with very long fractions. With a short fraction in
# its place, an id keeps its integer part.
_FRACTION = r"(-?[0-9]+)\.[0-9]+(?![0-9eE])"
# A number as written in the payload; the parser drops closing zeros.
_TEXT_NUMBER = r'(?<!\\)"text"\s*:\s*(-?[0-9][0-9.eE+-]*)\s*[,}]'
_ISO_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"
# Seconds since 1970 from the year 1 to the end of 9999.
_SECONDS = (-62_135_596_800, 253_402_300_799)
# White space around a payload: space, tab, newline, vertical tab, form feed, return.
_WHITESPACE = " \t\n\x0b\x0c\r"


def _once(df: DataFrame, fields: dict[str, Column]) -> DataFrame:
    """Add ``fields`` through a generator, so each is evaluated exactly once
    per row: the optimizer neither inlines them into later expressions nor
    pushes filters on them below the step."""
    return df.select(*df.columns, F.inline(F.array(F.struct(*[c.alias(n) for n, c in fields.items()]))))


def _integer_part_of_long_id(v: Column) -> Column:
    """The integer part of an id with more digits than a decimal holds (null for numbers with an exponent)."""
    short = F.from_json(F.regexp_replace(v, _FRACTION, F.lit("$1.5")), "id VARIANT", _PARSE_OPTIONS)["id"]
    text = F.when(F.schema_of_variant(short).startswith("DECIMAL"), F.try_variant_get(short, "$", "string"))
    return F.substring_index(text, ".", 1).try_cast("bigint")


def _read_fields(df: DataFrame, v: Column) -> DataFrame:
    """Add the payload's fields as they stand: ``_id``, ``_text``, ``_time``, whether
    they can be used, and ``_malformed`` if the value is no JSON object."""
    parsed = _once(
        df,
        {
            "_parsed": F.from_json(v, _PARSE_SCHEMA, _PARSE_OPTIONS),
            "_keys": F.json_object_keys(v),
        },
    )
    idv = F.col("_parsed.id")
    time_text, text = F.col("_parsed.time"), F.col("_parsed.text")
    kind = F.schema_of_variant(idv)
    id_text = F.try_variant_get(idv, "$", "string")
    # Only the getter for the id's JSON type runs: an integer, a string
    # holding one, or a number with a fraction, whose integer part is cut from
    # its text.
    id_value = (
        F.when(kind == "BIGINT", F.try_variant_get(idv, "$", "bigint"))
        .when(kind == "STRING", F.when(id_text.rlike(_SIGNED_INTEGER), id_text.try_cast("bigint")))
        .when(kind.startswith("DECIMAL"), F.substring_index(id_text, ".", 1).try_cast("bigint"))
        .when(kind == "DOUBLE", _integer_part_of_long_id(v))
    )
    staged = _once(
        parsed,
        {
            "_id_kind": kind,
            "_id": id_value,
            "_time": parse_utc_seconds(time_text),
            "_trimmed": F.rtrim(v, F.lit(_WHITESPACE)),
            "_text": F.when(text.rlike("^-?[0-9]"), F.coalesce(F.nullif(F.regexp_extract(v, _TEXT_NUMBER, 1), F.lit("")), text)).otherwise(text),
        },
    )
    malformed = (
        F.col("_parsed._malformed").isNotNull()
        | F.col("_keys").isNull()
        | ~F.col("_trimmed").endswith("}")
        # As the only member of a list, the object can have nothing behind it.
        | ~F.coalesce(F.json_array_length(F.concat(F.lit("["), v, F.lit("]"))) == 1, F.lit(False))
    )
    id_ok = F.col("_parsed.id").isNull() | (F.col("_id_kind") == "VOID") | F.col("_id").isNotNull()
    return staged.select("*", malformed.alias("_malformed"), id_ok.alias("_id_ok"), (time_text.isNull() | F.col("_time").isNotNull()).alias("_time_ok"))


def decode_events(df: DataFrame, value: str | Column = "value", on_error: str = "flag") -> DataFrame:
    """Add ``id``, ``text``, ``time`` and ``reason`` decoded from a JSON value column.

    ``reason`` is null for a valid payload with an id, ``'null_id'`` for a
    valid payload without one, and otherwise the first failing rule of
    ``REASONS``. Decoded fields are null unless the payload is valid.

    ``on_error="fail"`` stops the job at the first invalid payload instead
    (a null id is not an error).
    """
    if on_error not in ("flag", "fail"):
        raise ValueError("on_error must be 'flag' or 'fail'")
    v = col_of(value)
    reason = (
        F.when(v.isNull(), F.lit("null_value"))
        .when(F.col("_trimmed") == "", F.lit("blank"))
        .when(F.col("_malformed"), F.lit("malformed"))
        .when(F.exists("_keys", lambda k: ~k.isin(*EVENT_FIELDS)), F.lit("unknown_field"))
        .when(~F.col("_id_ok"), F.lit("bad_id"))
        .when(~F.col("_time_ok"), F.lit("bad_time"))
        .when(F.col("_id").isNull(), F.lit("null_id"))
    )
    staged = _read_fields(df, v).withColumn("reason", reason)
    valid = F.col("reason").isNull() | (F.col("reason") == "null_id")
    if on_error == "fail":
        failure = F.raise_error(F.concat(F.lit("invalid event payload: "), F.col("reason")))
        staged = staged.withColumn("reason", F.when(valid, F.col("reason")).otherwise(failure.cast("string")))
    return staged.select(
        *[c for c in df.columns if c not in ("id", "text", "time", "reason")],
        F.when(valid, F.col("_id")).alias("id"),
        F.when(valid, F.col("_text")).alias("text"),
        F.when(valid, F.col("_time")).alias("time"),
        "reason",
    )


def repair_events(df: DataFrame, value: str = "value") -> DataFrame:
    """Add ``repaired``: the payload as a valid event, or null where it is not clear what it should be.

    Two things are put right. Fields other than id, text and time are dropped;
    and a time written as ``yyyy-MM-ddTHH:mm:ssZ`` or as whole seconds since
    1970 is written the usual way. An event without a usable id, or with
    any other time, is left for a person to look at.
    """
    v = F.col(value)
    raw = F.from_json(v, "time VARIANT", _PARSE_OPTIONS)["time"]
    staged = _once(_read_fields(df, v), {"_time_kind": F.schema_of_variant(raw), "_time_text": F.try_variant_get(raw, "$", "string")})
    text = F.col("_time_text")
    iso = F.when(text.rlike(_ISO_TIME), parse_utc_seconds(F.concat_ws(" ", F.substring(text, 1, 10), F.substring(text, 12, 8))))
    seconds = text.try_cast("bigint")
    time = (
        F.when(F.col("_time_kind") == "STRING", F.coalesce("_time", iso))
        .when((F.col("_time_kind") == "BIGINT") & seconds.between(*_SECONDS), F.timestamp_seconds(F.when(seconds.between(*_SECONDS), seconds)))
    )
    no_time = F.col("_time_kind").isNull() | (F.col("_time_kind") == "VOID")
    clear = ~F.col("_malformed") & F.col("_id").isNotNull() & (no_time | time.isNotNull())
    return staged.select(*df.columns, F.when(clear, encode_event("_id", "_text", time)).alias("repaired"))


# How the types of JSON values are called, by the beginning of Spark's name for them.
_JSON_TYPES = {"VOID": "null", "BOOLEAN": "boolean", "STRING": "string", "OBJECT": "object", "ARRAY": "array"}


def json_shape(value: str | Column) -> Column:
    """Names and types of a JSON object's fields by name, such as ``{id:number,text:string}``.

    A name that occurs twice counts with its last value.
    """
    fields = F.reverse(F.map_entries(F.from_json(col_of(value), "MAP<STRING, VARIANT>", _PARSE_OPTIONS)))
    names = F.transform(fields, lambda f: f["key"])
    last = F.filter(fields, lambda f, i: F.array_position(names, f["key"]) == i + 1)

    def described(field: Column) -> Column:
        kind, name = F.schema_of_variant(field["value"]), F.lit("number")
        for start, called in _JSON_TYPES.items():
            name = F.when(kind.startswith(start), called).otherwise(name)
        return F.concat(field["key"], F.lit(":"), F.when(kind.isNull(), "null").otherwise(name))

    # Sorted as (name, text), since a colon would sort among the characters of longer names.
    parts = F.array_sort(F.transform(last, lambda f: F.struct(f["key"], described(f))))
    return F.concat(F.lit("{"), F.array_join(F.transform(parts, lambda p: p["col2"]), ","), F.lit("}"))


def is_valid(reason: str | Column = "reason") -> Column:
    """The payload decodes (its id may still be null)."""
    r = col_of(reason)
    return r.isNull() | (r == "null_id")


def is_good(reason: str | Column = "reason") -> Column:
    """The payload decodes and carries an id: it may enter the event jobs."""
    return col_of(reason).isNull()


def encode_event(id_col: str | Column, text: str | Column, time: str | Column) -> Column:
    """JSON text of an event: fields id, text, time; nulls written as null.

    Time is written as ``yyyy-MM-dd HH:mm:ss`` in UTC without fractions; text
    escapes only quote, backslash and control characters.
    """
    payload = F.struct(
        col_of(id_col).cast("long").alias("id"),
        col_of(text).cast("string").alias("text"),
        format_utc_seconds(time).alias("time"),
    )
    return F.to_json(payload, {"ignoreNullFields": "false"})


def rekey(df: DataFrame, key: str | Column = "id") -> DataFrame:
    """Replace the record key with ``key`` as text (the value is kept)."""
    return df.withColumn("key", col_of(key).cast("string"))
