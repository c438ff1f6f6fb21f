"""Streaming jobs over the post record stream.

The record table is read as a file stream (``readStream`` over its folder, or
over the folder holding its only file), so the same code runs unchanged when
new record files keep landing.  Each job writes under a fresh run folder of
the work area and returns what it delivered, read back from its sinks.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tidepool.operators.enrich import EnrichmentResources, enrich, merge_into_record
from tidepool.operators.posts import REALTIME_COLUMNS, filter_keyword, project_keyed_posts, project_realtime_posts, project_search_posts
from tidepool.session import dataset_tag, new_run_dir, work_dir
from tidepool.sinks.tables import latest_per_key, write_partitioned_table
from tidepool.sources import files as fs
from tidepool.sources.tables import read_table
from tidepool.streaming.delivery import (
    batch_name,
    capture_bounded,
    commit_batch,
    deliver_buffered,
    deliver_with_backup,
    read_committed,
    read_delivered_records,
    record_stream,
)
from tidepool.streaming.records import publish_records, sequence_order

RECORDS_TABLE = "post_records.parquet"
CAPTURE_START = dt.datetime(2024, 3, 3, 12, 0, 0)
CAPTURE_SECONDS = 600


def post_stream(spark: SparkSession, sf_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The post record table as a stream, whether it is stored as one file or as a folder of files."""
    if fs.is_folder(spark, f"{sf_dir}/{RECORDS_TABLE}"):
        return record_stream(spark, f"{sf_dir}/{RECORDS_TABLE}", max_files_per_trigger=max_files_per_trigger)
    return record_stream(spark, sf_dir, glob=RECORDS_TABLE, max_files_per_trigger=max_files_per_trigger)


def bounded_capture(
    spark: SparkSession, sf_dir: str, start: dt.datetime = CAPTURE_START, duration_s: int = CAPTURE_SECONDS
) -> DataFrame:
    """Records arriving within ``duration_s`` seconds from ``start``."""
    run = new_run_dir(spark, "streams", "capture")
    capture_bounded(post_stream(spark, sf_dir), f"{run}/out", f"{run}/checkpoint", start, duration_s)
    return spark.read.parquet(f"{run}/out")


def buffered_delivery(spark: SparkSession, sf_dir: str, run: str | None = None) -> DataFrame:
    """Deliver decoded payload lines to text files; returns ``(sequence_number, line)``."""
    run = run or new_run_dir(spark, "streams", "delivery")
    deliver_buffered(spark, post_stream(spark, sf_dir), f"{run}/out", f"{run}/checkpoint")
    return read_delivered_records(spark, f"{run}/out")


def delivery_with_backup(spark: SparkSession, sf_dir: str, run: str | None = None) -> DataFrame:
    """Every record backed up raw; JSON objects to output, the rest to errors by type."""
    run = run or new_run_dir(spark, "streams", "backup_delivery")
    deliver_with_backup(spark, post_stream(spark, sf_dir), f"{run}/out", f"{run}/checkpoint")
    return read_delivery_results(spark, f"{run}/out")


def read_delivery_results(spark: SparkSession, out: str) -> DataFrame:
    output = read_committed(spark, f"{out}/output/batch=*", "sequence_number string").select(
        "sequence_number", F.lit("output").alias("destination"), F.lit(None).cast("string").alias("error_type")
    )
    errors = read_committed(
        spark, f"{out}/errors/batch=*", "sequence_number string, error_type string", base=f"{out}/errors"
    ).select("sequence_number", F.lit("error").alias("destination"), F.col("error_type").cast("string"))
    return output.unionByName(errors)


def seq_key(c: str = "sequence_number"):
    return sequence_order(F.col(c))


def redelivery_dedup(spark: SparkSession, sf_dir: str, run: str | None = None) -> DataFrame:
    """Keep one record per (partition_key, data): the smallest sequence number.

    Each micro-batch commits its own first records once and rewrites nothing;
    reading them compares the batches.  A restart on the same ``run`` goes on
    after the last committed batch.
    """
    run = run or new_run_dir(spark, "streams", "dedup")
    stream = post_stream(spark, sf_dir).withColumn("_seq", seq_key())
    first = lambda rows: latest_per_key(
        rows, ["partition_key", "data"], ["_seq", "shard_id", "arrival_ts"], keep="first"
    )

    def process(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(f"{run}/checkpoint", batch_id)
        commit_batch(spark, f"{run}/first", name, lambda p: first(batch).write.parquet(p))

    run_batches(stream, process, f"{run}/checkpoint")
    committed = read_committed(spark, f"{run}/first/batch=*", stream.schema)
    return first(committed).select("shard_id", "sequence_number", "partition_key", "arrival_ts", "data")


def run_batches(stream: DataFrame, process: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Process all available input in micro-batches, then stop."""
    writer = stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint)
    writer.trigger(availableNow=True).start().awaitTermination()


def capture_window(
    spark: SparkSession, records: DataFrame, run: str, start: dt.datetime | None, duration_s: int | None
) -> tuple[dt.datetime | None, int | None]:
    """Start and duration of a run's capture; a restart gets those that the run began with.

    Without a start, a capture of limited duration begins with the earliest
    record there is when the run first starts.
    """
    if start is None and duration_s is not None:
        start = records.agg(F.min("arrival_ts")).first()[0]
    schema = "start timestamp, duration_s int"
    window = spark.createDataFrame([(start, duration_s)], schema)
    commit_batch(spark, f"{run}/window", 0, lambda path: window.coalesce(1).write.parquet(path))
    return tuple(read_committed(spark, f"{run}/window/batch=0", schema).first())


def post_stream_end_to_end(
    spark: SparkSession,
    sf_dir: str,
    mode: str = "realtime",
    keyword: str | None = "c++",
    start: dt.datetime | None = None,
    duration_s: int | None = None,
    run: str | None = None,
    available_now: bool = True,
) -> DataFrame:
    """Capture, flatten, filter, publish, enrich and deliver posts; returns the delivered records.

    One stream captures the records that arrive within ``duration_s`` seconds
    from ``start`` (all, if neither is given).  A second one follows it.  Per
    micro-batch it projects the captured posts (``realtime`` or ``search``
    fields), keeps those mentioning ``keyword`` (all posts when None), publishes
    them to a three-shard stream table keyed by handle, enriches the published
    records and delivers them as JSON lines.  It ends when the capture has
    ended and all that was captured is delivered.  A restart on the same
    ``run`` goes on with the window that the run began with.
    """
    if mode not in ("realtime", "search"):
        raise ValueError(f"mode must be 'realtime' or 'search', got {mode!r}")
    run = run or new_run_dir(spark, "streams", "posts_e2e")
    resources = EnrichmentResources.from_dir(spark, sf_dir)
    project = project_realtime_posts if mode == "realtime" else project_search_posts
    records = read_table(spark, sf_dir, "post_records")
    start, duration_s = capture_window(spark, records, run, start, duration_s)

    def process(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(f"{run}/checkpoint", batch_id)
        posts = project(batch)
        if keyword:
            posts = filter_keyword(posts, keyword)
        fields = [c for c in posts.columns if c not in ("shard_id", "sequence_number")]
        posts = posts.where(F.col("handle").isNotNull()).select(
            F.col("handle").alias("key"),
            F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("payload"),
            F.col("text"),
            seq_key().alias("source_sequence"),
        )
        published = publish_records(
            spark, posts, f"{run}/stream", key="key", payload="payload",
            order=[F.col("source_sequence"), F.col("payload")], batch=name,
        )
        texts = published.withColumn("text", F.get_json_object("data", "$.text"))
        enriched = enrich(texts, "text", resources).select(
            "shard_id", "sequence_number", merge_into_record(F.col("data")).alias("data")
        )
        commit_batch(spark, f"{run}/delivered", name, lambda p: enriched.write.json(p))

    def follow() -> StreamingQuery:
        captured = spark.readStream.schema(records.schema).parquet(f"{run}/captured")
        writer = captured.writeStream.foreachBatch(process).option("checkpointLocation", f"{run}/checkpoint")
        return (writer.trigger(availableNow=True) if available_now else writer).start()

    def capture() -> None:
        capture_bounded(
            post_stream(spark, sf_dir), f"{run}/captured", f"{run}/capture", start, duration_s, available_now=available_now
        )

    if available_now:
        capture()
        follow().awaitTermination()
    else:
        fs.mkdirs(spark, f"{run}/captured")
        following = follow()
        try:
            capture()
            following.processAllAvailable()
        finally:
            following.stop()
    schema = "shard_id int, sequence_number bigint, data string"
    return read_committed(spark, f"{run}/delivered/batch=*", schema, fmt="json")


BOUNDED_CAPTURE_SQL = """
SELECT shard_id, sequence_number, partition_key, arrival_ts, data FROM post_records
WHERE arrival_ts BETWEEN TIMESTAMP '2024-03-03 12:00:00' AND TIMESTAMP '2024-03-03 12:10:00'
"""

REDELIVERY_DEDUP_SQL = """
SELECT shard_id, sequence_number, partition_key, arrival_ts, data FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY partition_key, data ORDER BY sequence_number) AS rn FROM post_records)
WHERE rn = 1
"""


def keep_latest_posts(spark: SparkSession, stream: DataFrame, table: str, run: str) -> DataFrame:
    """Keep ``table`` at one row for each post of a record stream, filed by creation day.

    A post's row is its latest message (by arrival, then sequence number),
    however late the others arrive; ``deliveries`` counts its distinct sequence
    numbers.  Each micro-batch commits one row per post and sequence number
    under ``run``; a restart on the same ``run`` goes on after the last
    committed batch.
    """
    fields = ["created_day", *(c for c in REALTIME_COLUMNS if c not in ("shard_id", "sequence_number"))]

    def latest(records: DataFrame) -> DataFrame:
        posts = project_keyed_posts(records).withColumn("seq", sequence_order(F.col("sequence_number")))
        return posts.groupBy("id_str", "sequence_number").agg(F.max(F.struct("arrival_ts", "seq", *fields)).alias("row"))

    def process(batch: DataFrame, batch_id: int) -> None:
        name = batch_name(f"{run}/checkpoint", batch_id)
        commit_batch(spark, f"{run}/posts", name, lambda p: latest(batch).write.parquet(p))

    run_batches(stream, process, f"{run}/checkpoint")
    schema = latest(spark.createDataFrame([], stream.schema)).schema
    delivered = read_committed(spark, f"{run}/posts/batch=*", schema).groupBy("id_str", "sequence_number").agg(F.max("row").alias("row"))
    posts = delivered.groupBy("id_str").agg(F.max("row").alias("row"), F.count(F.lit(1)).alias("deliveries"))
    rows = posts.select("id_str", *(f"row.{c}" for c in fields), "deliveries")
    write_partitioned_table(spark, rows, table, f"{run}/table", ["created_day"], compression="snappy")
    return spark.table(table).select(*rows.columns)


def latest_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The current state of every post in a dataset's record stream; later runs go on where the last one stopped."""
    tag = dataset_tag(sf_dir)
    return keep_latest_posts(spark, post_stream(spark, sf_dir), f"posts.latest_{tag}", work_dir(spark, "streams", "latest_posts", tag))
