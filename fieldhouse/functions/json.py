"""JSON helpers for feed payloads kept as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 texts accepted as envelope times: 'T' or a space between date and
# time, an optional fraction and an optional trailing 'Z'; read as UTC.
ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?Z?$"


def is_object(text: Column) -> Column:
    """True when ``text`` is a JSON object, false for arrays, scalars, malformed text and null.

    As the only element of an array, the text has to be strict JSON from end to end.
    """
    alone = F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))), "$", "array<variant>")
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & (F.size(alone) == 1), F.lit(False))


def is_array(text: Column) -> Column:
    return F.json_array_length(text).isNotNull()


def payload_size(text: Column) -> Column:
    """Array length or object member count; 0 for absent, null, scalar or malformed payloads."""
    return F.coalesce(F.json_array_length(text), F.size(F.json_object_keys(text)), F.lit(0))


# Text in which a member named data may hold a string; the second part stands for escaped letters of its name.
MAYBE_TEXT_DATA = r'"data"\s*:\s*"|\\u00(61|64|74)'


def payload_text(value: Column, data: Column) -> Column:
    """``data``, the member of that name in the JSON object ``value``, as JSON text.

    JSON readers return a text member without its quotes; here it gets them back. Only messages that may have such a
    member are parsed for it.
    """
    kind = F.schema_of_variant(F.try_variant_get(F.try_parse_json(value), "$.data", "variant"))
    quoted = F.regexp_extract(F.to_json(F.struct(data.alias("v"))), r'(?s)^\{"v":(.*)\}$', 1)
    return F.when(value.rlike(MAYBE_TEXT_DATA) & (kind == "STRING"), quoted).otherwise(data)


def iso_timestamp(text: Column) -> Column:
    """Parse an ISO-8601 text as a UTC timestamp; anything else gives null.

    The text is given an explicit ``+00:00`` offset, so the result does not
    depend on the session time zone.
    """
    normalized = F.concat(F.regexp_replace(F.regexp_replace(text, "T", " "), "Z$", ""), F.lit("+00:00"))
    return F.when(text.rlike(ISO_TIMESTAMP), normalized.try_cast("timestamp"))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def json_elements(doc: Column, member: str) -> Column:
    """``doc`` itself when it is an array, else its ``member`` array (empty when absent), as array<variant>."""
    v = F.try_parse_json(doc)
    inner = F.try_variant_get(v, f"$.{member}", "array<variant>")
    return (F.when(is_array(doc), F.try_variant_get(v, "$", "array<variant>"))
            .when(is_object(doc), F.coalesce(inner, F.array().cast("array<variant>"))))
