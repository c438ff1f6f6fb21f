"""Structured Streaming jobs over record streams: capture, buffered delivery,
delivery with a raw backup and an error sink, and redelivery removal.

Every job keeps its offsets in a checkpoint folder, so a stopped or failed
query resumes where it left off.  Sinks that ``foreachBatch`` writes are made
idempotent per micro-batch: a batch is written to a fresh attempt folder and
then moved to ``batch=<id>`` only if that folder does not exist yet.  A batch
replayed after a failure therefore lands exactly once, and nothing already
delivered is ever deleted.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tidepool.functions.payloads import json_object, utf8_text
from tidepool.sources import files as fs

CAPTURE_INTERVAL_S = 10
DELIVERY_INTERVAL_S = 300
DELIVERY_TARGET_BYTES = 5 * 1024 * 1024


def record_stream(
    spark: SparkSession, path: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A streaming DataFrame over Parquet record files landing under ``path``."""
    static = spark.read.option("pathGlobFilter", glob).parquet(path) if glob else spark.read.parquet(path)
    reader = spark.readStream.schema(static.schema)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def _trigger(writer, available_now: bool, interval_s: int):
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{int(interval_s)} seconds")


def batch_name(checkpoint: str, batch_id: int) -> str:
    """Names a micro-batch by its number and its query's checkpoint.

    A query with a new checkpoint numbers its batches from 0 again; these must
    not be taken for the ones that an earlier query has delivered.
    """
    return f"{hashlib.sha1(checkpoint.rstrip('/').encode()).hexdigest()[:12]}-{int(batch_id)}"


def batch_folder(out: str, batch_id: int | str) -> str:
    return f"{out.rstrip('/')}/batch={batch_id}"


def commit_batch(spark: SparkSession, out: str, batch_id: int | str, write: Callable[[str], None]) -> bool:
    """Write one micro-batch's output exactly once under ``out/batch=<id>``.

    ``write(path)`` writes the batch to a new attempt folder (hidden from
    readers by its leading underscore); the attempt is then renamed into
    place.  Returns False when the batch had already been committed.
    """
    final = batch_folder(out, batch_id)
    if fs.exists(spark, final):
        return False
    attempt = f"{out.rstrip('/')}/_attempts/{batch_id}-{uuid.uuid4().hex[:12]}"
    write(attempt)
    if fs.exists(spark, final):
        fs.remove_own_folder(spark, attempt)
        return False
    fs.rename(spark, attempt, final)
    return True


def capture_bounded(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    start: dt.datetime | None,
    duration_s: int | None,
    ts: str = "arrival_ts",
    available_now: bool = True,
) -> StreamingQuery:
    """Keep the records with ``start <= ts <= start + duration``, then stop.

    The window is one of arrival times, not of running time: a replay
    (``available_now``) reads all available input however long that takes,
    and a live capture stops once a committed batch holds a record from after
    the window.  Without a start all records up to the end count, and without
    a duration the window has no end.
    """
    end = None if start is None or duration_s is None else start + dt.timedelta(seconds=duration_s)
    over = F.lit(False) if end is None else F.col(ts) > F.lit(end)
    seen = stream if available_now else stream.observe("arrivals", F.max(over).alias("over"))
    kept = seen if start is None else seen.where(F.col(ts) >= F.lit(start))
    kept = kept if end is None else kept.where(F.col(ts) <= F.lit(end))
    query = _trigger(
        kept.writeStream.format("parquet").option("path", out).option("checkpointLocation", checkpoint),
        available_now,
        min(duration_s or CAPTURE_INTERVAL_S, CAPTURE_INTERVAL_S),
    ).start()
    if available_now:
        query.awaitTermination()
        return query
    while not query.awaitTermination(timeout=1):
        if any(p.observedMetrics["arrivals"]["over"] for p in query.recentProgress if "arrivals" in p.observedMetrics):
            query.stop()
    return query


INDEX_SCHEMA = "file string, records array<struct<sequence_number: string, start: bigint, bytes: bigint>>"


def _fill_files(folder: str, target_bytes: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each file to deliver: its folder, its text, and where each record lies in it."""
    task, number, size = TaskContext.get().partitionId(), 0, 0
    texts: list[str] = []
    records: list[dict] = []

    def filled() -> pa.RecordBatch:
        places = pa.list_(pa.struct({"sequence_number": pa.string(), "start": pa.int64(), "bytes": pa.int64()}))
        name = f"f{task}-{number}"
        return pa.RecordBatch.from_pydict({
            "file": pa.array([f"{folder}/file={name}"]), "records": pa.array([records], places), "name": pa.array([name]),
            "text": pa.array(["\n".join(texts)]),
        })

    for batch in batches:
        for sequence, line, length in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), pc.binary_length(batch.column(1)).to_pylist()):
            if texts and size + length + 1 > target_bytes:
                yield filled()
                texts, records, number, size = [], [], number + 1, 0
            texts.append(line)
            records.append({"sequence_number": sequence, "start": size, "bytes": length})
            size += length + 1
    if texts:
        yield filled()


def write_delivery(lines: DataFrame, out: str, batch: str, target_bytes: int) -> bool:
    """Deliver ``(sequence_number, line)`` once as text files of up to ``target_bytes``, with an index beside them."""
    fill = partial(_fill_files, batch_folder("", batch).lstrip("/"), target_bytes)
    packed = lines.select("sequence_number", "line").mapInArrow(fill, f"{INDEX_SCHEMA}, name string, text string")

    def write(path: str) -> None:
        held = packed.persist()
        held.select(F.col("name").alias("file"), "text").write.partitionBy("file").text(path)
        held.select("file", "records").write.parquet(f"{path}/_index")
        held.unpersist()

    return commit_batch(lines.sparkSession, out, batch, write)


class _Buffer:
    """Records that micro-batches have landed and that wait for delivery.

    Batches wait as Parquet folders beside the checkpoint.  A delivery is named
    after the last batch that it holds, so after any stop it is plain which
    batches have been delivered.
    """

    def __init__(self, spark: SparkSession, out: str, checkpoint: str, target_bytes: int) -> None:
        self.spark, self.out, self.checkpoint, self.target_bytes = spark, out, checkpoint, target_bytes
        self.folder = f"{checkpoint.rstrip('/')}_waiting"
        self.delivered = max(self._batches(out), default=-1)
        self.waiting = {i: None for i in self._batches(self.folder) if i > self.delivered}
        self.since = time.monotonic()

    def _batches(self, folder: str) -> list[int]:
        own = "batch=" + batch_name(self.checkpoint, 0)[:-1]
        return [int(name[len(own) :]) for name in fs.list_names(self.spark, folder) if name.startswith(own)]

    def land(self, lines: DataFrame, batch_id: int) -> None:
        """Keep a micro-batch until it is delivered; one that has been before is passed over."""
        if batch_id <= self.delivered or batch_id in self.waiting:
            return
        size = Observation()
        lines = lines.observe(size, F.coalesce(F.sum(F.octet_length("line") + 1), F.lit(0)).alias("bytes"))
        commit_batch(self.spark, self.folder, batch_name(self.checkpoint, batch_id), lines.write.parquet)
        if not self.waiting:
            self.since = time.monotonic()
        self.waiting[batch_id] = size.get["bytes"]

    def due(self, interval_s: int) -> bool:
        """Whether enough waits, or something has waited long enough or since before a restart."""
        sizes = list(self.waiting.values())
        old = None in sizes or time.monotonic() - self.since >= interval_s
        return bool(sizes) and (old or sum(sizes) >= self.target_bytes)

    def deliver(self) -> None:
        batches = sorted(self.waiting)
        if not batches:
            return
        folders = [batch_folder(self.folder, batch_name(self.checkpoint, i)) for i in batches]
        lines = self.spark.read.schema("sequence_number string, line string").parquet(*folders)
        write_delivery(lines, self.out, batch_name(self.checkpoint, batches[-1]), self.target_bytes)
        self.delivered = batches[-1]
        self.since = time.monotonic()
        for i, folder in zip(batches, folders):
            if self.waiting.pop(i) is not None:  # landed by this run
                fs.remove_own_folder(self.spark, folder)


def deliver_buffered(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    interval_s: int = DELIVERY_INTERVAL_S,
    target_bytes: int = DELIVERY_TARGET_BYTES,
    available_now: bool = True,
    poll_s: int = CAPTURE_INTERVAL_S,
) -> StreamingQuery:
    """Deliver valid-UTF-8 payloads as newline-terminated text files.

    A live stream is read every ``poll_s`` seconds.  What has arrived is
    delivered as soon as it comes to ``target_bytes``, or ``interval_s`` seconds
    after its first record, whichever is earlier, and when the query stops.  A
    replay (``available_now``) delivers all available input at once.

    Every task fills one file after another up to ``target_bytes``; only a
    single longer record makes a larger file.  An index beside the files tells
    where each record lies (see ``read_delivered_records``).  A restart from the
    checkpoint neither loses nor repeats a record.
    """
    buffer = _Buffer(spark, out, checkpoint, target_bytes)
    buffer.deliver()  # what an earlier run has landed only

    def process(batch: DataFrame, batch_id: int) -> None:
        lines = batch.select("sequence_number", utf8_text(F.col("data")).alias("line")).where(F.col("line").isNotNull())
        if not available_now:
            buffer.land(lines, batch_id)
        elif batch_id > buffer.delivered:
            write_delivery(lines, out, batch_name(checkpoint, batch_id), target_bytes)

    query = _trigger(
        stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), available_now, poll_s
    ).start()
    if available_now:
        query.awaitTermination()
        return query
    try:
        while not query.awaitTermination(timeout=1):
            if buffer.due(interval_s):
                buffer.deliver()
    finally:
        buffer.deliver()
    return query


def read_committed(
    spark: SparkSession, pattern: str, schema: str | StructType, fmt: str = "parquet", base: str | None = None
) -> DataFrame:
    """Read committed batch outputs matching ``pattern`` with a known schema.

    A sink that received no rows yet (no committed batch, or batches with no
    files) reads as an empty DataFrame instead of failing schema inference.
    """
    from pyspark.errors import AnalysisException

    reader = spark.read.schema(schema)
    if base:
        reader = reader.option("basePath", base)
    try:
        return reader.format(fmt).load(pattern)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_delivered_records(spark: SparkSession, out: str) -> DataFrame:
    """``(sequence_number, line)`` of everything delivered so far, each text read back from its file."""
    index = read_committed(spark, f"{out.rstrip('/')}/batch=*/_index", INDEX_SCHEMA)
    schema = "path string, modificationTime timestamp, length bigint, content binary"
    files = read_committed(spark, f"{out.rstrip('/')}/batch=*/file=*/*.txt", schema, "binaryFile")
    folder = F.regexp_extract("path", "(batch=[^/]+/file=[^/]+)/[^/]+$", 1)
    # A column of bytes is copied whole each time it is read: the outer lambda reads it once for all records of a file.
    line = "cast(substring(bytes, cast(r.start + 1 as int), cast(r.bytes as int)) as string) as line"
    records = f"transform(records, r -> struct(r.sequence_number as sequence_number, {line}))"
    texts = F.expr(f"inline(transform(array(content), bytes -> {records})[0])")
    return files.withColumn("file", folder).join(index, "file").select(texts)


def read_delivered_lines(spark: SparkSession, out: str) -> DataFrame:
    """The delivered text lines themselves."""
    return spark.read.text(f"{out.rstrip('/')}/batch=*/file=*/*.txt")


def classify_payload(data: Column) -> tuple[Column, Column]:
    """(destination, error_type) of a payload: output, or error by type."""
    text = utf8_text(data)
    obj = json_object(text)
    error = F.when(text.isNull(), F.lit("bad_utf8")).when(obj.isNull(), F.lit("bad_json"))
    destination = F.when(error.isNull(), F.lit("output")).otherwise(F.lit("error"))
    return destination, error


def deliver_with_backup(
    spark: SparkSession,
    stream: DataFrame,
    out: str,
    checkpoint: str,
    transform: Callable[[DataFrame], DataFrame] | None = None,
    retries: int = 3,
    interval_s: int = 60,
    available_now: bool = True,
) -> StreamingQuery:
    """Raw backup of every record, transformed output, and errors by type.

    Three sinks per micro-batch under ``out``: ``backup`` (records as read),
    ``output`` (records whose payload is one JSON object, passed through
    ``transform``) and ``errors`` (partitioned by ``error_type``).  Each sink
    commits the batch exactly once, so a failure between the writes is
    repaired by the replay of the batch.  The transform is retried up to
    ``retries`` times before the batch fails.
    """
    transform = transform or (lambda df: df)

    def deliver(batch: DataFrame, batch_id: int) -> None:
        batch, name = batch.persist(), batch_name(checkpoint, batch_id)
        commit_batch(spark, f"{out}/backup", name, lambda p: batch.write.parquet(p))
        destination, error = classify_payload(F.col("data"))
        routed = batch.withColumns({"destination": destination, "error_type": error})
        last_error = None
        for _ in range(max(1, retries)):
            try:
                good = transform(routed.where(F.col("destination") == "output"))
                commit_batch(spark, f"{out}/output", name, lambda p: good.write.parquet(p))
                last_error = None
                break
            except Exception as exc:
                last_error = exc
        if last_error is not None:
            raise last_error
        bad = routed.where(F.col("destination") == "error")
        commit_batch(spark, f"{out}/errors", name, lambda p: bad.write.partitionBy("error_type").parquet(p))
        batch.unpersist()

    query = _trigger(
        stream.writeStream.foreachBatch(deliver).option("checkpointLocation", checkpoint), available_now, interval_s
    ).start()
    query.awaitTermination()
    return query


def ingest_new_files(
    spark: SparkSession,
    source: str,
    process: Callable[[DataFrame, int], None],
    checkpoint: str,
    fmt: str = "text",
    whole_files: bool = True,
    available_now: bool = True,
    interval_s: int = 60,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process every file as it lands under ``source``, exactly once per file.

    Files already processed are recorded in the checkpoint, so a rerun with
    no new files does nothing and a restart resumes with the next file.
    ``process(batch, batch_id)`` receives the new files' rows (for text,
    one row per whole file with its path) and must be idempotent per batch.
    """
    reader = spark.readStream.format(fmt)
    if fmt == "text" and whole_files:
        reader = reader.option("wholetext", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(source).withColumn("file_name", F.col("_metadata.file_path"))
    query = _trigger(
        stream.writeStream.foreachBatch(process).option("checkpointLocation", checkpoint), available_now, interval_s
    ).start()
    query.awaitTermination()
    return query
