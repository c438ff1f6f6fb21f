"""Post jobs against plain-Python statements of the same rules, row by row."""

from __future__ import annotations

import datetime as dt
import json
import random
from collections import Counter

import pytest

from tests import post_rules as ref
from tests.conftest import data_dir, normalise, rows_of, sql_rows
from tidepool.plans import posts


def bag(rows, cols):
    return Counter(tuple(normalise(r[c]) for c in cols) for r in rows)


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """The jobs are checked on the regular tables and on the copy with nulls and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="module")
def expected(sf001):
    rows = ref.projected(sf001)
    profiles, memory, glossary, lexicon, gazetteer = ref.resources(sf001)
    for r in rows:
        r["SourceLanguageCode"], r["score"] = ref.detect(r["text"], profiles)
        r["TranslatedText"] = ref.translate(r["text"], r["SourceLanguageCode"], memory, glossary)
        r["sentiment"] = ref.sentiment(r["TranslatedText"], lexicon)
        r["entities"] = ref.entities(r["TranslatedText"], gazetteer)
    return rows


def test_realtime_projection(spark, sf001, expected):
    cols = posts.REALTIME_COLUMNS
    got = [r.asDict() for r in posts.realtime_projection(spark, sf001).collect()]
    assert bag(got, cols) == bag(expected, cols)


def test_decode_statuses(spark, sf001):
    want = Counter()
    for r in ref.load(sf001, "post_records"):
        status, obj = ref.decode(r["data"])
        want[(r["shard_id"], r["sequence_number"], status, len(obj) if obj is not None else None)] += 1
    got = Counter(tuple(r) for r in posts.decode(spark, sf001).collect())
    assert got == want


def test_keyword_filter(spark, sf001, expected):
    cols = posts.REALTIME_COLUMNS
    want = [r for r in expected if ref.has_token(r["text"], "c++")]
    got = [r.asDict() for r in posts.keyword_filter(spark, sf001).collect()]
    assert bag(got, cols) == bag(want, cols)


def test_language_detection(spark, sf001, expected):
    cols = ["shard_id", "sequence_number", "SourceLanguageCode", "score"]
    got = [r.asDict() for r in posts.language_detect(spark, sf001).collect()]
    assert bag(got, cols) == bag(expected, cols)


def test_translation(spark, sf001, expected):
    cols = ["shard_id", "sequence_number", "SourceLanguageCode", "TranslatedText"]
    got = [r.asDict() for r in posts.translate_posts(spark, sf001).collect()]
    assert bag(got, cols) == bag(expected, cols)
    assert {r["TargetLanguageCode"] for r in got} == {"en"}


def test_sentiment(spark, sf001, expected):
    got = Counter(
        (r.shard_id, r.sequence_number, r.Sentiment) + tuple(round(x, 9) for x in (r.Positive, r.Negative, r.Neutral, r.Mixed))
        for r in posts.sentiment(spark, sf001).collect()
    )
    want = Counter(
        (r["shard_id"], r["sequence_number"], r["sentiment"][0]) + tuple(round(x, 9) for x in r["sentiment"][1:])
        for r in expected
    )
    assert got == want


def test_entities(spark, sf001, expected):
    got = Counter(tuple(r) for r in posts.entities(spark, sf001).collect())
    want = Counter(
        (r["shard_id"], r["sequence_number"], i, text, typ)
        for r in expected
        for i, (text, typ) in enumerate(r["entities"])
    )
    assert got == want


def test_counts_agree_with_rows(spark, sf001, expected):
    langs = Counter(r["SourceLanguageCode"] for r in expected)
    assert {r[0]: r[1] for r in posts.language_counts(spark, sf001).collect()} == dict(langs)
    labels = Counter(r["sentiment"][0] for r in expected)
    got = {r.Sentiment: (r.posts, r.share) for r in posts.sentiment_counts(spark, sf001).collect()}
    assert {k: v[0] for k, v in got.items()} == dict(labels)
    assert abs(sum(v[1] for v in got.values()) - 1.0) < 1e-9
    mentions, with_type = Counter(), Counter()
    for r in expected:
        types = [t for _, t in r["entities"]]
        mentions.update(types)
        with_type.update(set(types))
    got_types = {r.type: (r.mentions, r.posts) for r in posts.entity_type_counts(spark, sf001).collect()}
    assert got_types == {t: (mentions[t], with_type[t]) for t in mentions}


def test_top_handles(spark, sf001, expected):
    counts = Counter(r["handle"] for r in expected if r["handle"] is not None)
    want = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    got = [(r.handle, r.posts) for r in posts.top_handles(spark, sf001).orderBy("rank").collect()]
    assert got == want


def test_search_projection_splits_time(spark, sf001, expected):
    import datetime as dt

    want = Counter()
    for r in expected:
        try:
            ts = dt.datetime.strptime(r["created_at"][4:], "%b %d %H:%M:%S +0000 %Y")
            parts = (ts.day, ts.month, ts.year, ts.strftime("%H:%M:%S"))
        except (TypeError, ValueError):
            parts = (None, None, None, None)
        want[(r["shard_id"], r["sequence_number"], r["text"]) + parts] += 1
    got = Counter(
        (r.shard_id, r.sequence_number, r.text, r.day, r.month, r.year, r.time)
        for r in posts.search_projection(spark, sf001).collect()
    )
    assert got == want


def test_publish_numbers_each_shard_densely(spark, sf001, tmp_out, expected):
    import hashlib
    import json

    out = posts.stream_publish(spark, sf001, table_path=f"{tmp_out}/stream").collect()
    assert len(out) == sum(1 for r in expected if r["handle"] is not None)
    by_shard: dict[int, list[int]] = {}
    for r in out:
        assert r.shard_id == int(hashlib.md5(r.partition_key.encode()).hexdigest()[:8], 16) % 3
        by_shard.setdefault(r.shard_id, []).append(r.sequence_number)
        assert json.loads(r.data)["handle"] == r.partition_key
    for numbers in by_shard.values():
        assert sorted(numbers) == list(range(1, len(numbers) + 1))
    again = posts.stream_publish(spark, sf001, table_path=f"{tmp_out}/stream").collect()
    first_max = {s: max(v) for s, v in by_shard.items()}
    for s, v in first_max.items():
        assert min(r.sequence_number for r in again if r.shard_id == s) == v + 1


def test_hashtag_counts(spark, sf001, expected):
    import re

    mentions, with_tag = Counter(), Counter()
    for r in expected:
        tags = re.findall(r"(?<!\w)#\w+", r["text"].lower())
        mentions.update(tags)
        with_tag.update(set(tags))
    got = {r.hashtag: (r.mentions, r.posts) for r in posts.hashtag_counts(spark, sf001).collect()}
    assert got == {t: (mentions[t], with_tag[t]) for t in mentions}


def test_merged_records_hold_fields_and_enrichment(spark, sf001, expected):
    fields = [c for c in posts.REALTIME_COLUMNS if c not in ("shard_id", "sequence_number")]
    want, got = Counter(), Counter()
    for r in expected:
        record = {f: r[f] for f in fields} | {"SourceLanguageCode": r["SourceLanguageCode"], "TargetLanguageCode": "en", "TranslatedText": r["TranslatedText"]}
        record |= {"Sentiment": r["sentiment"][0], "Entities": [{text: kind} for text, kind in r["entities"]]}
        want[r["shard_id"], r["sequence_number"], json.dumps(record, sort_keys=True)] += 1
    for r in posts.enrich_merge(spark, sf001).collect():
        record = json.loads(r.data)
        assert abs(sum(record.pop("SentimentScore").values()) - 1) < 1e-9
        got[r.shard_id, r.sequence_number, json.dumps(record, sort_keys=True)] += 1
    assert got == want


def test_shards_are_listed_and_replayed(spark, sf001):
    assert rows_of(posts.shard_listing(spark, sf001)) == sql_rows(sf001, posts.STREAM_SHARD_LISTING_SQL)
    # Exact repeats of a record are interchangeable, so numbers and rows are compared by themselves.
    got, want = posts.shard_replay(spark, sf001).collect(), sql_rows(sf001, posts.SHARD_REPLAY_SQL)
    assert sorted(r.ordinal for r in got) == sorted(r[0] for r in want)
    assert sorted((r.ordinal, r.sequence_number) for r in got) == sorted(r[:2] for r in want)
    assert bag([r.asDict() for r in got], ["sequence_number", "data"]) == Counter((r[1], bytes(r[4])) for r in want)


def test_search_capture_takes_its_window(spark, sf001, expected):
    first, last = posts.SEARCH_WINDOW
    arrived = {(r["shard_id"], r["sequence_number"]) for r in ref.load(sf001, "post_records") if first <= r["arrival_ts"] <= last}
    want = [r for r in expected if ref.has_token(r["text"], "#finals") and (r["shard_id"], r["sequence_number"]) in arrived]
    got = [r.asDict() for r in posts.search_capture(spark, sf001).collect()]
    assert bag(got, ["shard_id", "sequence_number", "handle", "text"]) == bag(want, ["shard_id", "sequence_number", "handle", "text"])


def test_surging_entities_equal_counting_by_hand(spark):
    rng = random.Random(9)
    start = dt.datetime(2024, 3, 1)
    said = [(rng.choice([0, 1, 2, 24, 25, 26, 49]), f"name {int(rng.paretovariate(0.7)) % 15:02d}") for _ in range(800)]
    df = spark.createDataFrame([(start + dt.timedelta(hours=h), name, "PERSON") for h, name in said], "hour timestamp, text string, type string")
    want = []
    for hour in sorted({h for h, _ in said}):
        found = []
        for name in {n for h, n in said if h == hour}:
            now, before = said.count((hour, name)), sum(n == name and hour - 24 <= h < hour for h, n in said)
            if 24 * now > before:
                found.append((before - 24 * now, name, now, before))
        want += [(start + dt.timedelta(hours=hour), i, name, "PERSON", now, before) for i, (_, name, now, before) in enumerate(sorted(found)[:10], 1)]
    assert [tuple(r) for r in posts.surging(df).orderBy("hour", "rank").collect()] == want


def test_trending_entities_count_posts_per_arrival_hour(spark, sf001):
    rows = posts.trending_entities(spark, sf001).collect()
    mentions = {(r.text, r.type) for r in posts.entities(spark, sf001).select("text", "type").distinct().collect()}
    assert rows and all((r.text, r.type) in mentions and 24 * r.posts > r.prior_posts and r["rank"] <= 10 for r in rows)
