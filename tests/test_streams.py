"""Streaming jobs: restart from the checkpoint without loss or repeats,
idempotent batch commits, bounded capture and redelivery removal."""

from __future__ import annotations

import datetime as dt
import os
import threading
import time
import uuid
from collections import Counter

from pyspark.sql import functions as F

from tests import post_rules as ref
from tests.conftest import rows_of
from tidepool.plans import streams
from tidepool.streaming.delivery import (
    commit_batch,
    deliver_buffered,
    deliver_with_backup,
    read_delivered_records,
    read_delivered_lines,
    record_stream,
)


def land_in_two_parts(spark, sf_dir, landing):
    records = spark.read.parquet(f"{sf_dir}/post_records.parquet")
    first = records.where(F.col("arrival_ts") < F.lit(dt.datetime(2024, 3, 4)))
    second = records.where(F.col("arrival_ts") >= F.lit(dt.datetime(2024, 3, 4)))
    first.coalesce(1).write.parquet(f"{landing}/part=1")
    return records, second


def test_buffered_delivery_survives_restart(spark, sf001, tmp_out):
    landing, out, ckpt = f"{tmp_out}/landing", f"{tmp_out}/out", f"{tmp_out}/ckpt"
    records, second = land_in_two_parts(spark, sf001, landing)
    deliver_buffered(spark, record_stream(spark, landing), out, ckpt, target_bytes=4096)
    second.coalesce(1).write.parquet(f"{landing}/part=2")
    deliver_buffered(spark, record_stream(spark, landing), out, ckpt, target_bytes=4096)
    deliver_buffered(spark, record_stream(spark, landing), out, ckpt, target_bytes=4096)
    want = Counter()
    for r in ref.load(sf001, "post_records"):
        try:
            want[(r["sequence_number"], r["data"].decode("utf-8"))] += 1
        except UnicodeDecodeError:
            pass
    got = Counter(tuple(r) for r in read_delivered_records(spark, out).collect())
    assert got == want
    lines = Counter(r.value for r in read_delivered_lines(spark, out).collect())
    assert sum(lines.values()) >= sum(want.values())
    import glob

    sizes = [os.path.getsize(p) for p in glob.glob(f"{out}/batch=*/file=*/*.txt")]
    assert sizes and max(sizes) <= 4096 or max(len(k[1].encode()) + 1 for k in want) > 4096


def test_backup_delivery_routes_every_record_once(spark, sf001, tmp_out):
    landing, out, ckpt = f"{tmp_out}/landing", f"{tmp_out}/out", f"{tmp_out}/ckpt"
    records, second = land_in_two_parts(spark, sf001, landing)
    deliver_with_backup(spark, record_stream(spark, landing), out, ckpt)
    second.coalesce(1).write.parquet(f"{landing}/part=2")
    deliver_with_backup(spark, record_stream(spark, landing), out, ckpt)
    want = Counter()
    for r in ref.load(sf001, "post_records"):
        status, _ = ref.decode(r["data"])
        want[(r["sequence_number"], "output" if status == "ok" else "error", None if status == "ok" else status)] += 1
    got = Counter(tuple(r) for r in streams.read_delivery_results(spark, out).collect())
    assert got == want
    backup = spark.read.parquet(f"{out}/backup/batch=*")
    assert backup.count() == records.count()


def test_commit_batch_is_idempotent(spark, tmp_out):
    df = spark.range(5)
    assert commit_batch(spark, f"{tmp_out}/sink", 7, lambda p: df.write.parquet(p))
    assert not commit_batch(spark, f"{tmp_out}/sink", 7, lambda p: df.write.parquet(p))
    assert spark.read.parquet(f"{tmp_out}/sink/batch=*").count() == 5


def test_bounded_capture_window(spark, sf001):
    start = dt.datetime(2024, 3, 2, 12, 0, 0)
    got = streams.bounded_capture(spark, sf001, start=start, duration_s=3600).collect()
    end = start + dt.timedelta(seconds=3600)
    want = [r for r in ref.load(sf001, "post_records") if start <= r["arrival_ts"] <= end]
    assert Counter(r.sequence_number for r in got) == Counter(r["sequence_number"] for r in want)


def test_redelivery_dedup_keeps_smallest_sequence(spark, sf001):
    best = {}
    for r in ref.load(sf001, "post_records"):
        key = (r["partition_key"], r["data"])
        if key not in best or int(r["sequence_number"]) < int(best[key]["sequence_number"]):
            best[key] = r
    got = streams.redelivery_dedup(spark, sf001).collect()
    assert sorted(r.sequence_number for r in got) == sorted(r["sequence_number"] for r in best.values())


def test_end_to_end_rejects_unknown_mode(spark, sf001):
    import pytest

    with pytest.raises(ValueError):
        streams.post_stream_end_to_end(spark, sf001, mode="batch")


def test_replay_reads_one_shard_from_a_start(spark, tmp_out):
    from tidepool.streaming.records import publish_records, replay_records

    # Made-up records keyed by invented handles.
    rows = [(f"user{i % 7}", f'{{"n": {i}}}', i) for i in range(200)]
    df = spark.createDataFrame(rows, "key string, payload string, ord int")
    published = publish_records(spark, df, f"{tmp_out}/stream", "key", "payload", [F.col("ord")]).collect()
    shard = published[0].shard_id
    mine = sorted(r.sequence_number for r in published if r.shard_id == shard)
    start = mine[len(mine) // 2]
    query = (
        replay_records(spark, f"{tmp_out}/stream", shard, str(start))
        .writeStream.format("memory").queryName("replayed").trigger(availableNow=True).start()
    )
    query.awaitTermination()
    got = sorted(r.sequence_number for r in spark.table("replayed").collect())
    assert got == [n for n in mine if n >= start]
    latest = (
        replay_records(spark, f"{tmp_out}/stream", shard, None)
        .writeStream.format("memory").queryName("latest").trigger(availableNow=True).start()
    )
    latest.awaitTermination()
    assert spark.table("latest").count() == 0


def test_end_to_end_search_mode_delivers_enriched_posts(spark, sf001):
    import json

    out = streams.post_stream_end_to_end(spark, sf001, mode="search", keyword=None).collect()
    want = [p for p in ref.projected(sf001) if p["handle"] is not None]
    assert len(out) == len(want)
    record = json.loads(out[0].data)
    assert {"handle", "text", "day", "SourceLanguageCode", "TranslatedText", "Sentiment", "Entities"} <= set(record)


def test_redelivery_dedup_restarts_on_its_run(spark, sf0001, tmp_out):
    first = rows_of(streams.redelivery_dedup(spark, sf0001, run=tmp_out))
    assert first and rows_of(streams.redelivery_dedup(spark, sf0001, run=tmp_out)) == first


def test_a_batch_is_published_once(spark, tmp_out):
    from tidepool.streaming.records import publish_records

    path = f"{tmp_out}/stream"
    rows = spark.createDataFrame([("ann", "a", 1), ("bob", "b", 2)], "key string, payload string, ord int")
    publish = lambda batch: rows_of(publish_records(spark, rows, path, "key", "payload", [F.col("ord")], shards=1, batch=batch))
    first = publish("0")
    assert [r[1] for r in first] == [1, 2]
    assert publish("0") == first and spark.read.parquet(path).count() == 2
    assert [r[1] for r in publish("1")] == [3, 4]


def test_full_buffer_is_delivered_before_its_interval(spark, tmp_out):
    """Made-up records: a live delivery that would otherwise wait for an hour."""
    landing, out, ckpt = f"{tmp_out}/in", f"{tmp_out}/out", f"{tmp_out}/ckpt"

    def land(first, lines):
        rows = [(str(first + i), bytearray(t.encode())) for i, t in enumerate(lines)]
        spark.createDataFrame(rows, "sequence_number string, data binary").coalesce(1).write.mode("append").parquet(landing)

    def live(then):
        def run():
            deliver_buffered(spark, record_stream(spark, landing), out, ckpt, 3600, 1000, available_now=False, poll_s=1)

        thread = threading.Thread(target=run)
        thread.start()
        try:
            then()
        finally:
            for query in spark.streams.active:
                query.stop()
            thread.join(60)

    def wait_for(count):
        deadline = time.monotonic() + 60
        while read_delivered_records(spark, out).count() < count and time.monotonic() < deadline:
            time.sleep(1)
        return read_delivered_records(spark, out).count()

    long = ["x" * 400, "two\nlines", "", "é" * 300]
    land(0, long)

    def first_run():
        assert wait_for(4) == 4  # over 1000 bytes
        land(4, ["short"])
        for query in spark.streams.active:
            query.processAllAvailable()
        assert wait_for(4) == 4

    live(first_run)  # what waits is delivered when the stream stops
    assert wait_for(5) == 5
    land(5, ["later"])
    live(lambda: [q.processAllAvailable() for q in spark.streams.active])
    deliver_buffered(spark, record_stream(spark, landing), out, ckpt)
    got = {r.sequence_number: r.line for r in read_delivered_records(spark, out).collect()}
    assert got == {str(i): t for i, t in enumerate([*long, "short", "later"])} and read_delivered_records(spark, out).count() == 6


def test_landed_records_are_delivered_after_a_stop(spark, tmp_out):
    from tidepool.streaming.delivery import _Buffer

    lines = lambda n: spark.createDataFrame([(str(n), f"line {n}")], "sequence_number string, line string")
    buffer = _Buffer(spark, f"{tmp_out}/out", f"{tmp_out}/ckpt", 1000)
    buffer.land(lines(0), 0)
    buffer.deliver()
    buffer.land(lines(1), 1)  # the run stops here
    again = _Buffer(spark, f"{tmp_out}/out", f"{tmp_out}/ckpt", 1000)
    again.land(lines(0), 0)
    again.land(lines(1), 1)
    assert again.due(3600)
    again.deliver()
    again.deliver()
    assert sorted(r.line for r in read_delivered_records(spark, f"{tmp_out}/out").collect()) == ["line 0", "line 1"]


def test_post_pipeline_keeps_its_window_over_a_restart(spark, sf0001, tmp_out):
    records = ref.load(sf0001, "post_records")
    start = min(r["arrival_ts"] for r in records) + dt.timedelta(days=2)
    end = start + dt.timedelta(days=2)
    sequence = {r["sequence_number"] for r in records if start <= r["arrival_ts"] <= end}
    want = [p for p in ref.projected(sf0001) if p["handle"] is not None and p["sequence_number"] in sequence]
    run = lambda **window: streams.post_stream_end_to_end(spark, sf0001, keyword=None, run=tmp_out, **window)
    first = rows_of(run(start=start, duration_s=2 * 86_400))
    assert len(first) == len(want) > 0
    assert rows_of(run()) == first and rows_of(run(duration_s=1)) == first
    assert spark.read.parquet(f"{tmp_out}/captured").count() == sum(start <= r["arrival_ts"] <= end for r in records)


def test_live_post_pipeline_ends_with_its_window(spark, sf0001, tmp_out):
    first = min(r["arrival_ts"] for r in ref.load(sf0001, "post_records"))
    live = streams.post_stream_end_to_end(spark, sf0001, keyword=None, duration_s=86_400, run=tmp_out, available_now=False)
    replayed = streams.post_stream_end_to_end(spark, sf0001, keyword=None, start=first, duration_s=86_400)
    assert rows_of(live) == rows_of(replayed)


def test_appends_read_the_last_numbers_only(spark, tmp_out):
    from tidepool.streaming.records import publish_records, shard_of

    path = f"{tmp_out}/stream"
    shards = {r.h: r.s for r in spark.createDataFrame([(f"h{i}",) for i in range(20)], "h string").select("h", shard_of(F.col("h"), 3).alias("s")).collect()}
    first, second = (next(h for h, s in shards.items() if s == n) for n in (0, 1))

    def publish(*handles):
        rows = spark.createDataFrame([(h, str(i), i) for i, h in enumerate(handles)], "key string, payload string, ord int")
        return {(r.shard_id, r.sequence_number) for r in publish_records(spark, rows, path, "key", "payload", [F.col("ord")]).collect()}

    assert publish(first, first, second) == {(0, 1), (0, 2), (1, 1)}
    assert publish(first) == {(0, 3)}
    for record in spark.read.parquet(path).select(F.input_file_name()).distinct().collect():
        os.rename(record[0].removeprefix("file://"), f"{tmp_out}/{uuid.uuid4()}")  # the records themselves are not needed
    assert publish(second, first) == {(1, 2), (0, 4)}


def test_latest_posts_survive_late_and_repeated_messages(spark, tmp_out):
    """Made-up messages: updates out of order, re-sends, exact repeats, a repost and one without an id."""
    import datetime as dt
    import json
    import random

    from tidepool.plans.streams import keep_latest_posts
    from tidepool.streaming.delivery import record_stream

    rng = random.Random(10)
    start, rows = dt.datetime(2024, 3, 1), []
    for i in range(400):
        day = rng.choice(["Fri Mar 01", "Sat Mar 02", "Sun Mar 01"])  # the last is no date
        text = "RT again" if rng.random() < 0.1 else f"words {i}"
        user = {"screen_name": "a", "favourites_count": 1, "followers_count": 2, "friends_count": 3, "location": None, "lang": None}
        post = {"created_at": f"{day} 00:00:00 +0000 2024", "id_str": rng.choice([None, *map(str, range(40))]), "truncated": False,
                "text": text, "retweet_count": i, "retweeted": False, "user": user}
        rows.append((0, str(rng.choice([7, 99, 100, 1000 + i])), "a", start + dt.timedelta(seconds=rng.randrange(60)), json.dumps(post).encode()))
    rows = rng.sample(rows + rows[:50], 450)
    want = {}
    for _, seq, _, at, data in rows:
        post = json.loads(data)
        if post["id_str"] and not post["text"].startswith("RT"):
            day = {"Fri": dt.date(2024, 3, 1), "Sat": dt.date(2024, 3, 2)}.get(post["created_at"][:3])
            want.setdefault(post["id_str"], []).append((at, int(seq), day or dt.date.min, post["created_at"], post["text"], day))
    want = {k: (max(v)[4], max(v)[5], len({x[1] for x in v})) for k, v in want.items()}
    schema = "shard_id int, sequence_number string, partition_key string, arrival_ts timestamp, data binary"

    def run():
        table = keep_latest_posts(spark, record_stream(spark, f"{tmp_out}/in", max_files_per_trigger=2), "posts.latest_test", f"{tmp_out}/run")
        found = table.collect()
        assert len({r.id_str for r in found}) == len(found)
        return {r.id_str: (r.text, r.created_day, r.deliveries) for r in found}

    spark.createDataFrame(rows[:200], schema).repartition(3).write.parquet(f"{tmp_out}/in")
    assert run() != want
    spark.createDataFrame(rows[200:], schema).write.mode("append").parquet(f"{tmp_out}/in")
    assert run() == want == run()
