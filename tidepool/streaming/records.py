"""Record-stream operations: publish to shards, decode, transform envelopes.

A stream table holds ``(shard_id, sequence_number, partition_key, data)``
rows in plain Parquet; publishing appends to it.  These functions work on
batch DataFrames and on each micro-batch of a streaming query alike.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.payloads import json_object, utf8_text
from tidepool.operators.numbering import number_within_groups
from tidepool.sources import files as fs
from tidepool.streaming.delivery import batch_folder, commit_batch, read_committed


def shard_of(key: Column, shards: int) -> Column:
    """Shard of a partition key: first 8 hex digits of MD5(UTF-8 key) modulo ``shards``."""
    head = F.conv(F.substring(F.md5(F.encode(key, "UTF-8")), 1, 8), 16, 10).cast("bigint")
    return F.pmod(head, F.lit(shards)).cast("int")


def publish_records(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    key: str,
    payload: str,
    order: Sequence[Column],
    shards: int = 3,
    batch: str | None = None,
) -> DataFrame:
    """Append ``df`` to the stream table at ``path`` as sharded, numbered records.

    The shard is derived from the key; within each shard records are numbered
    1, 2, 3... in ``order``, continuing after the shard's last number already
    in the table.  Every batch keeps the last number of each shard beside its
    records, so an append reads that of the newest batch only.  The table is
    partitioned by shard, so replaying one shard reads only that shard's files.

    A ``batch`` is published once: when it comes again after a restart,
    nothing is appended.  Returns the records of this batch as published.
    """
    batch = batch or f"once-{uuid.uuid4().hex}"
    # Folders are named after the batches and the order in which these came.
    earlier = sorted(name.removeprefix("batch=") for name in fs.list_names(spark, path) if name.startswith("batch="))
    folder = next((name for name in earlier if name.split("-", 1)[1] == batch), None)
    schema = f"sequence_number bigint, partition_key {dict(df.dtypes)[key]}, data {dict(df.dtypes)[payload]}, shard_id int"
    if folder is None:
        folder = f"{int(earlier[-1].split('-')[0]) + 1 if earlier else 0:010d}-{batch}"
        routed = df.withColumn("shard_id", shard_of(F.col(key), shards))
        before = "shard_id int, _start bigint"
        offsets = read_committed(spark, f"{batch_folder(path, earlier[-1])}/_last", before) if earlier else None
        numbered = number_within_groups(routed, "shard_id", order, "sequence_number", offsets)
        out = numbered.select("sequence_number", F.col(key).alias("partition_key"), F.col(payload).alias("data"), "shard_id")

        def write(attempt: str) -> None:
            out.write.partitionBy("shard_id").parquet(attempt)
            last = read_committed(spark, attempt, schema).select("shard_id", F.col("sequence_number").alias("_start"))
            last = last.union(offsets) if offsets is not None else last
            last.groupBy("shard_id").agg(F.max("_start").alias("_start")).coalesce(1).write.parquet(f"{attempt}/_last")

        commit_batch(spark, path, folder, write)
    published = read_committed(spark, batch_folder(path, folder), schema)
    return published.select("shard_id", "sequence_number", "partition_key", "data")


def decode_records(df: DataFrame, data: str = "data") -> DataFrame:
    """Add ``payload_text`` (valid UTF-8 or NULL) and ``payload`` (one JSON object or NULL)."""
    text = utf8_text(F.col(data))
    return df.withColumn("payload_text", text).withColumn("payload", json_object(F.col("payload_text")))


def _strip_line_breaks(c: Column) -> Column:
    return F.regexp_replace(c, "[\\r\\n]", "")


def transform_records(
    envelopes: DataFrame,
    fn: Callable[[Column], Column] | None = None,
    record_id: str = "recordId",
    data: str = "data",
) -> DataFrame:
    """Transform delivery envelopes one for one.

    ``data`` is base64 of UTF-8 JSON.  A record that decodes to one JSON
    object is passed through ``fn`` (a VARIANT -> VARIANT column function,
    identity by default), serialised with a trailing newline, re-encoded and
    marked ``Ok``; any other record is marked ``Failed`` and keeps its
    original data, so one bad record never fails the others.
    """
    fn = fn or (lambda v: v)
    raw = F.try_to_binary(F.col(data), F.lit("base64"))
    obj = json_object(utf8_text(raw))
    out_text = F.concat(F.to_json(fn(obj)), F.lit("\n"))
    encoded = _strip_line_breaks(F.base64(F.encode(out_text, "UTF-8")))
    ok = obj.isNotNull()
    return envelopes.select(
        F.col(record_id).alias("recordId"),
        F.when(ok, F.lit("Ok")).otherwise(F.lit("Failed")).alias("result"),
        F.when(ok, encoded).otherwise(F.col(data)).alias("data"),
    )


def to_envelopes(records: DataFrame, record_id: str = "sequence_number", data: str = "data") -> DataFrame:
    """Wrap stream records as delivery envelopes ``(recordId, data=base64)``."""
    return records.select(
        F.col(record_id).alias("recordId"), _strip_line_breaks(F.base64(F.col(data))).alias("data")
    )


def sequence_order(number) -> Column:
    """Text that orders sequence numbers, digit strings of any length, as integers."""
    digits = F.regexp_replace(number, r"^0+(?=[0-9])", "")
    return F.concat(F.lpad(F.length(digits).cast("string"), 10, "0"), digits)


def replay_records(
    spark: SparkSession, path: str, shard: int, start: str | None = None
) -> DataFrame:
    """A stream of one shard's records from sequence number ``start`` (inclusive).

    ``start=None`` means LATEST: only records numbered above the shard's
    highest sequence number when the replay begins.  Sequence numbers are
    compared as integers.
    """
    static = spark.read.parquet(path)
    key = sequence_order(F.col("sequence_number").cast("string"))
    if start is None:
        top = static.where(F.col("shard_id") == shard).agg(F.max(key).alias("m")).first()["m"]
        bound = key > F.lit(top) if top is not None else F.lit(True)
    else:
        bound = key >= sequence_order(F.lit(str(start)))
    stream = spark.readStream.schema(static.schema).parquet(path)
    return stream.where((F.col("shard_id") == shard) & bound).drop("batch")
