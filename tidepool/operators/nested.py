"""Nested JSON documents: lift items out of whole-file bodies and flatten them.

A body is a JSON array of items, or an object whose root key holds that
array.  The body is parsed once into a VARIANT; item fields are read with
``try_variant_get``, which tells an absent key (SQL NULL) from a key that is
present with a JSON null, so defaults apply only to absent keys.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.json_items import item_texts
from tidepool.functions.numbers import decimal_type, exact_decimals
from tidepool.functions.payloads import get, has_key, json_value
from tidepool.operators.transforms import evaluate_once

# Keys a movie must have, in the order they are checked, with the reason
# recorded when one is absent.
MOVIE_REQUIRED = [
    ("$.year", "missing_year"),
    ("$.title", "missing_title"),
    ("$.info", "missing_info"),
    ("$.info.genres", "missing_genres"),
    ("$.info.directors", "missing_directors"),
    ("$.info.actors", "missing_actors"),
    ("$.info.rank", "missing_rank"),
]
MOVIE_COLUMNS = ["year", "title", "genres", "directors", "actors", "rank", "running_time_secs", "plot"]


#: Bodies of more bytes are split into items before these are parsed.
WHOLE_BODY_BYTES = 8 * 1024 * 1024


def document_items(docs: DataFrame, body: str = "body", root: str = "movies") -> DataFrame:
    """Add ``_items``: the body's item array as VARIANTs, or NULL when unparseable.

    The body must be exactly one JSON value (cut-off or trailing text fails):
    an array, or an object whose ``root`` key holds an array.  A long body is
    read item by item, so only an item has to fit a VARIANT.
    """
    text = F.col(body)
    long = F.octet_length(text) > WHOLE_BODY_BYTES
    v = json_value(F.when(~long, text))
    split = F.transform(item_texts(F.when(long, text), root), F.try_parse_json)
    items = F.coalesce(get(v, "$", "array<variant>"), get(v, f"$.{root}", "array<variant>"), split)
    return evaluate_once(docs, "_items", items)


def rejection_reason(item: Column) -> Column:
    """The first failing check of an item, or NULL for a valid item."""
    reason = F.when(
        get(item, "$.year", "variant").isNotNull()
        & get(item, "$.title", "variant").isNotNull()
        & (F.is_variant_null(get(item, "$.year", "variant")) | F.is_variant_null(get(item, "$.title", "variant"))),
        F.lit("null_key"),
    )
    for path, why in reversed(MOVIE_REQUIRED):
        reason = F.when(~has_key(item, path), F.lit(why)).otherwise(reason)
    return reason


def is_valid(item: Column) -> Column:
    return rejection_reason(item).isNull()


def flatten_movie(item: Column) -> dict[str, Column]:
    """The flat movie fields, with -1 and 'Unknown' for absent running time and plot."""
    return {
        "year": get(item, "$.year", "int"),
        "title": get(item, "$.title", "string"),
        "genres": get(item, "$.info.genres", "array<string>"),
        "directors": get(item, "$.info.directors", "array<string>"),
        "actors": get(item, "$.info.actors", "array<string>"),
        "rank": get(item, "$.info.rank", "int"),
        "running_time_secs": F.when(
            has_key(item, "$.info.running_time_secs"), get(item, "$.info.running_time_secs", "int")
        ).otherwise(F.lit(-1)),
        "plot": F.when(has_key(item, "$.info.plot"), get(item, "$.info.plot", "string")).otherwise(F.lit("Unknown")),
    }


def explode_items(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per item of every parseable body: ``keep`` columns, ``position``, ``_item``."""
    return docs.where(F.col("_items").isNotNull()).select(
        *keep, F.posexplode("_items").alias("position", "_item")
    ).withColumn("position", F.col("position").cast("int"))


def flat_items(docs: DataFrame, keep: Sequence[str]) -> DataFrame:
    """One row per item: ``keep`` columns, ``position``, ``reason`` and the flat movie fields with ``rating``.

    ``reason`` is NULL for a valid item.  An unparseable document gives one row
    without position, whose reason is ``bad_file``.
    """
    items = docs.select(*keep, F.col("_items").isNotNull().alias("_parsed"), F.posexplode_outer("_items").alias("position", "_item"))
    reason = F.when(~F.col("_parsed"), F.lit("bad_file")).otherwise(rejection_reason(F.col("_item")))
    rating = get(F.col("_item"), "$.info.rating", "decimal(38,18)")
    fields = flatten_movie(F.col("_item")) | {"rating": rating}
    return items.where("position IS NOT NULL OR NOT _parsed").select(
        *keep, F.col("position").cast("int").alias("position"), reason.alias("reason"), *[v.alias(k) for k, v in fields.items()]
    )


def valid_flat_items(items: Column) -> Column:
    """Array of flat valid movies (with ``position``), computed per document."""
    indexed = F.transform(items, lambda x, i: F.struct(i.cast("int").alias("position"), x.alias("item")))
    valid = F.filter(indexed, lambda s: is_valid(s["item"]))
    return F.transform(
        valid, lambda s: F.struct(s["position"].alias("position"), *[v.alias(k) for k, v in flatten_movie(s["item"]).items()])
    )


def floats_to_decimal(df: DataFrame) -> DataFrame:
    """Turn every float and double, at any depth, into the decimal that its shortest text stands for.

    Nothing is rounded; see ``exact_decimal`` for the numbers that become NULL.
    """
    fields = ((f.name, F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields)
    return df.select(*((c if decimal_type(kind) == kind else exact_decimals(c, kind)).alias(name) for name, c, kind in fields))
