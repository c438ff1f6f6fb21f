"""Social-post projections over sharded stream records.

A record's ``data`` is bytes that should hold one UTF-8 JSON message.  The
message is parsed once into a VARIANT; key presence is tested on the
variant, so a key that is absent is told apart from one that is present with
a JSON null (absent keys skip the message, present nulls are kept).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.payloads import get, has_key, json_object, utf8_text
from tidepool.functions.text import contains_token
from tidepool.operators.transforms import evaluate_once

# Keys a message must have to be projected (JSON paths).
REQUIRED_KEYS = [
    "$.truncated",
    "$.created_at",
    "$.retweet_count",
    "$.retweeted",
    "$.user",
    "$.user.screen_name",
    "$.user.favourites_count",
    "$.user.followers_count",
    "$.user.friends_count",
    "$.user.location",
    "$.user.lang",
]
REALTIME_COLUMNS = [
    "shard_id", "sequence_number", "created_at", "handle", "text", "favourite_count", "retweet_count",
    "retweeted", "followers_count", "friends_count", "location", "lang",
]
SEARCH_COLUMNS = [
    "shard_id", "sequence_number", "handle", "text", "favourite_count", "retweet_count", "retweeted",
    "followers_count", "friends_count", "location", "lang", "day", "month", "year", "time",
]
# created_at layout: weekday name, then "MMM dd HH:mm:ss +0000 yyyy".
CREATED_AT_FORMAT = "MMM dd HH:mm:ss '+0000' yyyy"


def with_message(records: DataFrame, data: str = "data") -> DataFrame:
    """Add ``_msg``: the payload as a VARIANT when it is one JSON object, else NULL."""
    return evaluate_once(records, "_msg", json_object(utf8_text(data)))


def _resolved_text(v: Column) -> tuple[Column, Column]:
    truncated = get(v, "$.truncated", "boolean").eqNullSafe(F.lit(True))
    present = F.when(truncated, has_key(v, "$.extended_tweet.full_text")).otherwise(has_key(v, "$.text"))
    text = F.when(truncated, get(v, "$.extended_tweet.full_text", "string")).otherwise(get(v, "$.text", "string"))
    return present, text


def drop_reposts(df: DataFrame, text: str = "text") -> DataFrame:
    """Drop posts whose text starts with ``RT`` (case-sensitive, so ``RTX`` goes too)."""
    return df.where(~F.col(text).startswith("RT"))


def _flat_message(records: DataFrame, extra: Sequence[str | Column] = ()) -> DataFrame:
    msgs = with_message(records)
    v = F.col("_msg")
    complete = v.isNotNull()
    for path in REQUIRED_KEYS:
        complete = complete & has_key(v, path)
    present, text = _resolved_text(v)
    flat = msgs.where(complete & present).select(
        "shard_id",
        "sequence_number",
        *extra,
        get(v, "$.created_at", "string").alias("created_at"),
        get(v, "$.user.screen_name", "string").alias("handle"),
        text.alias("text"),
        get(v, "$.user.favourites_count", "bigint").alias("favourite_count"),
        get(v, "$.retweet_count", "bigint").alias("retweet_count"),
        get(v, "$.retweeted", "boolean").alias("retweeted"),
        get(v, "$.user.followers_count", "bigint").alias("followers_count"),
        get(v, "$.user.friends_count", "bigint").alias("friends_count"),
        get(v, "$.user.location", "string").alias("location"),
        get(v, "$.user.lang", "string").alias("lang"),
    )
    return drop_reposts(flat.where(F.col("text").isNotNull()))


def project_realtime_posts(records: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Ten post fields per complete message (plus its shard and sequence number).

    Truncated posts take ``extended_tweet.full_text``.  Messages missing a
    needed key, with NULL text, or reposts are skipped; present NULLs stay.
    """
    return _flat_message(records, extra).select(*REALTIME_COLUMNS, *extra)


def project_keyed_posts(records: DataFrame) -> DataFrame:
    """The realtime fields of each message that has an ``id_str``, with it, ``arrival_ts`` and ``created_day``."""
    posts = _flat_message(records, ["arrival_ts", get(F.col("_msg"), "$.id_str", "string").alias("id_str")])
    return posts.where("id_str IS NOT NULL").withColumn("created_day", F.to_date(created_time(F.col("created_at"))))


def created_time(created_at: Column) -> Column:
    """UTC time of a message's ``created_at``, NULL when it can't be read."""
    ts = F.try_to_timestamp(F.substring(created_at, 5, F.length(created_at)), F.lit(CREATED_AT_FORMAT))
    # The weekday must be the one of the date.
    return F.when(F.concat(F.date_format(ts, "EEE"), F.lit(" ")) == F.substring(created_at, 1, 4), ts)


def split_created_at(created_at: Column) -> dict[str, Column]:
    ts = created_time(created_at)
    return {
        "day": F.dayofmonth(ts),
        "month": F.month(ts),
        "year": F.year(ts),
        "time": F.date_format(ts, "HH:mm:ss"),
    }


def project_search_posts(records: DataFrame) -> DataFrame:
    """The search-mode fields: creation time split into day, month, year and time."""
    flat = _flat_message(records)
    return flat.withColumns(split_created_at(F.col("created_at"))).select(*SEARCH_COLUMNS)


def filter_keyword(df: DataFrame, keyword: str, text: str = "text") -> DataFrame:
    """Keep rows whose text has ``keyword`` as a whole token, ignoring case.

    The keyword is a literal (``c++`` or ``#finals`` carry no regex meaning);
    the characters around a match must not be letters, digits or underscore.
    """
    return df.where(contains_token(F.col(text), keyword))
