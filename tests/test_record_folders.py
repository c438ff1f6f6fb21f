"""Streaming jobs over a record table that is stored as a folder of files."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from tidepool.plans import streams

START = dt.datetime(2024, 3, 3, 12)


def message(i: int, text: str) -> bytes:
    user = {"screen_name": f"h{i % 5}", "favourites_count": 1, "followers_count": 2, "friends_count": 3, "location": None, "lang": None}
    post = {"created_at": "Sun Mar 03 12:00:00 +0000 2024", "id_str": str(i), "truncated": False, "text": text, "retweet_count": i, "retweeted": False}
    return json.dumps(post | {"user": user}).encode()


#: Made-up posts, one a minute, a re-sent one, and one that is no JSON.
ROWS = [(i % 3, str(100 + i), f"h{i % 5}", START + dt.timedelta(minutes=i), message(i, f"words {i} c++" if i % 2 else f"words\n{i}")) for i in range(30)]
ROWS += [(0, "900", ROWS[0][2], START + dt.timedelta(hours=1), ROWS[0][4]), (1, "901", "h1", START + dt.timedelta(hours=1), b"no object")]


@pytest.fixture()
def tables(spark, tmp_out) -> str:
    schema = "shard_id int, sequence_number string, partition_key string, arrival_ts timestamp, data binary"
    spark.createDataFrame(ROWS, schema).repartition(3).write.parquet(f"{tmp_out}/post_records.parquet")
    return tmp_out


def test_capture(spark, tables):
    got = sorted(r.sequence_number for r in streams.bounded_capture(spark, tables).collect())
    assert got == [str(100 + i) for i in range(11)]


def test_buffered_delivery(spark, tables):
    got = sorted(tuple(r) for r in streams.buffered_delivery(spark, tables).select("sequence_number", "line").collect())
    assert got == sorted((r[1], r[4].decode()) for r in ROWS)


def test_delivery_with_backup(spark, tables):
    got = sorted(tuple(r) for r in streams.delivery_with_backup(spark, tables).collect())
    assert got == sorted((r[1], "error", "bad_json") if r[1] == "901" else (r[1], "output", None) for r in ROWS)


def test_redelivered_records_are_dropped(spark, tables):
    got = sorted(r.sequence_number for r in streams.redelivery_dedup(spark, tables).collect())
    assert got == sorted(r[1] for r in ROWS if r[1] != "900")


def test_post_pipeline(spark, tables):
    """The vocabularies are made up too, and empty but for one polarity."""
    vocabularies = {
        "lang_profiles": "lang string, token string, weight double", "trans_memory": "lang string, text string, translation string",
        "glossary": "lang string, token string, translation string", "lexicon": "token string, polarity int", "gazetteer": "phrase string, type string",
    }
    for name, schema in vocabularies.items():
        rows = [("words", 1)] if name == "lexicon" else []
        spark.createDataFrame(rows, schema).write.parquet(f"{tables}/{name}.parquet")
    got = sorted(json.loads(r.data)["text"] for r in streams.post_stream_end_to_end(spark, tables).collect())
    assert got == sorted(f"words {i} c++" for i in range(1, 30, 2))


def test_latest_posts(spark, tables):
    got = {r.id_str: r.deliveries for r in streams.latest_posts(spark, tables).collect()}
    assert got == {str(i): 2 if i == 0 else 1 for i in range(30)}
