"""Items of long JSON documents, found one at a time.

A VARIANT holds a limited number of bytes, so a document above that cannot be
parsed whole.  Its items can: they are located one after another, and only one
item at a time exists as a parsed value.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = re.compile(r"[ \t\n\r]*")


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


_value_end = json.JSONDecoder(parse_constant=_refuse, parse_float=str, parse_int=str).raw_decode


def _next(text: str, at: int, allowed: str) -> tuple[str, int]:
    """The next character after white space, one of ``allowed``, and the place after it."""
    at = _SPACE.match(text, at).end()
    if text[at : at + 1] not in tuple(allowed):
        raise ValueError(f"expected one of {allowed} at {at}")
    return text[at], at + 1


def _values(text: str, at: int, end: str) -> Iterator[tuple[int, int]]:
    """Start of each value in a list or object that opened before ``at``, then ``(-1, place after it)``.

    The receiver sends back where the value ends.
    """
    if text[(start := _SPACE.match(text, at).end()) : start + 1] == end:
        yield -1, start + 1
        return
    mark = ","
    while mark == ",":
        start = _SPACE.match(text, at).end()
        at = yield start, start
        mark, at = _next(text, at, "," + end)
    yield -1, at


def _spans(text: str, at: int) -> tuple[list[tuple[int, int]], int]:
    """Where each item of a list lies that opened before ``at``, and the place after the list."""
    found, values = [], _values(text, at, "]")
    start, after = next(values)
    while start >= 0:
        found.append((start, _value_end(text, start)[1]))
        start, after = values.send(found[-1][1])
    return found, after


def split_items(text: str, root: str) -> list[str] | None:
    """JSON text of every item, or None unless ``text`` is one whole document.

    A document is a list of items, or an object that holds one under ``root``;
    the last such key counts.
    """
    try:
        opened, at = _next(text, 0, "[{")
        spans = None
        if opened == "[":
            spans, at = _spans(text, at)
        else:
            members = _values(text, at, "}")
            start, at = next(members)
            while start >= 0:
                if text[start : start + 1] != '"':
                    raise ValueError(f"expected a key at {start}")
                key, at = _value_end(text, start)
                at = _SPACE.match(text, _next(text, at, ":")[1]).end()
                if key == root:
                    spans = None
                if key == root and text[at : at + 1] == "[":
                    spans, at = _spans(text, at + 1)
                else:
                    at = _value_end(text, at)[1]
                start, at = members.send(at)
        if spans is None or _SPACE.match(text, at).end() < len(text):
            return None
        return [text[a:b] for a, b in spans]
    except (ValueError, RecursionError):
        return None


def item_texts(body: Column, root: str) -> Column:
    """Array of each document's items as JSON text; NULL where it is not one whole document."""

    @F.arrow_udf("array<string>")
    def split(bodies: pa.Array) -> pa.Array:
        texts = (body.as_py() for body in bodies)
        return pa.array([None if text is None else split_items(text, root) for text in texts], pa.list_(pa.string()))

    return split(body)
