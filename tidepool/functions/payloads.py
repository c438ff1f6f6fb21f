"""Expressions over record payloads: bytes -> UTF-8 text -> one JSON object.

A payload is accepted as JSON only when its text, ignoring surrounding white
space, is exactly one JSON object.  Spark's JSON parsers stop after the first
value and ignore whatever follows, so ``{"a":1}{"b":2}`` would pass a plain
``try_parse_json``.  The check below parses the text as the first element of a
two-element array closed by a sentinel: trailing text either breaks the array
or changes its length, so only a single complete value gives exactly
``[value, sentinel]``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SENTINEL = '"\\u0001end-of-payload\\u0001"'
_JSON_SPACE = "[ \\t\\n\\r]*"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(data) -> Column:
    """The payload as a string when its bytes are valid UTF-8, else NULL."""
    return F.try_validate_utf8(_col(data).cast("string"))


def json_value(text) -> Column:
    """A VARIANT holding the text's single JSON value (any type), else NULL."""
    text = _col(text)
    wrapped = F.try_parse_json(F.concat(F.lit("["), text, F.lit("\n," + _SENTINEL + "]")))
    element0 = F.try_variant_get(wrapped, "$[0]", "variant")
    closing = F.try_variant_get(wrapped, "$[1]", "string")
    one_value = (
        F.try_variant_get(wrapped, "$[2]", "variant").isNull()
        & (closing == F.lit("\u0001end-of-payload\u0001"))
    )
    return F.when(one_value, element0)


def json_object(text) -> Column:
    """A VARIANT holding the text's single JSON object, else NULL."""
    text = _col(text)
    starts_object = F.regexp_like(text, F.lit("^" + _JSON_SPACE + "\\{"))
    return F.when(starts_object, json_value(text))


def payload_status(data) -> tuple[Column, Column, Column]:
    """(text, object, status) for a binary payload.

    status is ``bad_utf8`` for invalid bytes, ``bad_json`` when the text is
    not exactly one JSON object, else ``ok``.
    """
    text = utf8_text(data)
    obj = json_object(text)
    status = (
        F.when(text.isNull(), F.lit("bad_utf8"))
        .when(obj.isNull(), F.lit("bad_json"))
        .otherwise(F.lit("ok"))
    )
    return text, obj, status


def has_key(v, path: str) -> Column:
    """True when the JSON path exists, even if its value is JSON null."""
    return F.try_variant_get(_col(v), path, "variant").isNotNull()


def get(v, path: str, to_type: str) -> Column:
    return F.try_variant_get(_col(v), path, to_type)


def n_top_level_keys(v) -> Column:
    return F.size(F.try_variant_get(_col(v), "$", "map<string,variant>"))
