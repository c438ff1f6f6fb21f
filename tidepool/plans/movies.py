"""Movie document jobs: landed JSON files -> flat items -> keyed table.

Input ``movie_files`` holds one row per landed file: ``file_name``,
``landed_at`` and ``body`` (the whole file: a JSON array of movies, or
``{"movies": [...]}``).  The keyed table holds the latest valid item per
``(year, title)``: the greatest ``(landed_at, file_name, position)`` wins and
replaces earlier items whole.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.nested import (
    MOVIE_COLUMNS,
    document_items,
    flat_items,
    is_valid,
    valid_flat_items,
)
from tidepool.operators.numbering import number_within_groups
from tidepool.sources.tables import read_table
from tidepool.session import dataset_tag, new_run_dir, work_dir
from tidepool.sinks.files import copy_bodies, write_json_documents
from tidepool.sinks.tables import table_exists, upsert_keyed_table

log = logging.getLogger(__name__)

MOVIES_TABLE = "movies.items"
ORDER_COLUMNS = ["_landed_at", "_file_name", "_position"]


def read_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "movie_files")


def parsed_files(files: DataFrame) -> DataFrame:
    return document_items(files.select("file_name", "landed_at", "body"))


def rejected_items(docs: DataFrame) -> DataFrame:
    """Unparseable files (position NULL, ``bad_file``) and invalid items with their reason."""
    return flat_items(docs, ["file_name"]).where("reason IS NOT NULL").select("file_name", "position", "reason")


def load_keyed(spark: SparkSession, docs: DataFrame, table: str, location: str, quarantine: str | None = None) -> DataFrame:
    """Upsert the valid items of parsed files into the keyed table; returns the table.

    Items are flattened once and staged.  Invalid items and unparseable files
    go to ``quarantine``; the upsert logs the number of items put.
    """
    staging = new_run_dir(spark, "movies", "staging")
    items = flat_items(docs, ["file_name", "landed_at"])
    items.write.parquet(staging)
    items = spark.read.schema(items.schema).parquet(staging)
    if quarantine:
        items.where("reason IS NOT NULL").select("file_name", "position", "reason").write.parquet(quarantine)
    ok = items.where("reason IS NULL").withColumnsRenamed({"landed_at": "_landed_at", "file_name": "_file_name", "position": "_position"})
    return upsert_keyed_table(
        spark, ok.select(*MOVIE_COLUMNS, "rating", *ORDER_COLUMNS), table, location,
        keys=["year", "title"], order_by=ORDER_COLUMNS, partition_by=["year"],
    )


def _table_of(sf_dir: str) -> str:
    return f"{MOVIES_TABLE}_{dataset_tag(sf_dir)}"


def keyed_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flatten every landed file and upsert its items by (year, title).

    The keyed table belongs to the landed files' dataset
    (``movies.items_<dataset>``): it is created on the first run and later
    runs upsert into it.
    """
    table = load_keyed(
        spark, parsed_files(read_files(spark, sf_dir)), _table_of(sf_dir), work_dir(spark, "movies", "items", dataset_tag(sf_dir)),
        quarantine=new_run_dir(spark, "movies", "quarantine"),
    )
    return table.select(*MOVIE_COLUMNS)


def stored_items(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The keyed table of a dataset, which is loaded first if it never has been."""
    if not table_exists(spark, _table_of(sf_dir)):
        keyed_load(spark, sf_dir)
    return spark.table(_table_of(sf_dir))


def items_rejected(spark: SparkSession, sf_dir: str) -> DataFrame:
    return rejected_items(parsed_files(read_files(spark, sf_dir)))


def items_per_file(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per file: parsed or not, item count and valid item count (no explode)."""
    return per_file_report(parsed_files(read_files(spark, sf_dir)))


def transformed_documents(spark: SparkSession, sf_dir: str, out: str | None = None) -> DataFrame:
    """Rewrite each parseable file as ``{"movies": [...]}`` of its valid flat items.

    One document per input file under ``out``; returns the written documents
    read back, one row per movie.
    """
    out = out or new_run_dir(spark, "movies", "transformed")
    write_transformed(parsed_files(read_files(spark, sf_dir)), out)
    return read_transformed(spark, out)


def write_transformed(docs: DataFrame, out: str) -> None:
    flat = docs.where(F.col("_items").isNotNull()).select("file_name", valid_flat_items(F.col("_items")).alias("movies"))
    write_json_documents(flat, out, "file_name", "movies", root="movies")


TRANSFORMED_SCHEMA = (
    "movies array<struct<position int, year int, title string, genres array<string>, directors array<string>, "
    "actors array<string>, rank int, running_time_secs int, plot string>>, doc_name string"
)


def read_transformed(spark: SparkSession, out: str) -> DataFrame:
    docs = spark.read.schema(TRANSFORMED_SCHEMA).json(out)
    return docs.select(F.col("doc_name").alias("file_name"), F.explode("movies").alias("m")).select(
        "file_name", "m.position", *[f"m.{c}" for c in MOVIE_COLUMNS]
    )


def scan_filter_items(table: DataFrame, predicate: Column) -> DataFrame:
    """Scan the keyed table with a composed condition (prefix, comparison, AND)."""
    return table.where(predicate)


def prefix_scan(spark: SparkSession, sf_dir: str, prefix: str = "The ", min_year: int = 2000) -> DataFrame:
    """Keyed items whose title starts with ``prefix`` and whose year is at least ``min_year``."""
    cond = F.col("title").startswith(prefix) & (F.col("year") >= min_year)
    return scan_filter_items(stored_items(spark, sf_dir), cond).select(*MOVIE_COLUMNS)


def rating_scan(spark: SparkSession, sf_dir: str, prefix: str = "R", min_rating: str = "7") -> DataFrame:
    """Latest items with a title starting with ``prefix`` and an exact rating above ``min_rating``."""
    cond = F.col("title").startswith(prefix) & (F.col("rating") > F.lit(min_rating).cast("decimal(38,18)"))
    return scan_filter_items(stored_items(spark, sf_dir), cond).select("year", "title", F.col("rating").cast("decimal(38,6)").alias("rating"))


def copy_manifest(spark: SparkSession, sf_dir: str, destination: str | None = None) -> DataFrame:
    """Copy every landed file byte for byte; returns ``(file_name, bytes, sha256)``."""
    dest = destination or new_run_dir(spark, "movies", "copy")
    manifest = copy_bodies(read_files(spark, sf_dir), "file_name", "body", f"{dest}/files")
    manifest.write.parquet(f"{dest}/manifest")
    return spark.read.parquet(f"{dest}/manifest")


COPY_MANIFEST_SQL = """
SELECT file_name, octet_length(encode(body)) AS bytes, sha256(body) AS sha256 FROM movie_files
"""


def per_file_report(docs: DataFrame) -> DataFrame:
    items = F.col("_items")
    return docs.select(
        "file_name",
        items.isNotNull().alias("parsed"),
        F.size(items).cast("int").alias("items"),
        F.size(F.filter(items, is_valid)).cast("int").alias("valid"),
    ).withColumns({"items": F.when(F.col("parsed"), F.col("items")), "valid": F.when(F.col("parsed"), F.col("valid"))})


def ingest_landed_files(spark: SparkSession, landing: str, run: str, table: str = "movies.ingested") -> DataFrame:
    """Process landed movie files as a stream: raw -> transformed -> keyed table.

    ``landing`` receives Parquet files of landed rows ``(file_name, landed_at,
    body)``.  Each micro-batch writes its transformed documents and a per-file
    item report (both committed once per batch) and upserts its valid items
    into ``table``.  Offsets live in ``run/checkpoint``: a rerun with no new
    files does nothing and a restart resumes after the last committed batch;
    a replayed batch changes nothing because the upsert is idempotent.
    """
    from tidepool.streaming.delivery import commit_batch, record_stream

    def process(batch: DataFrame, batch_id: int) -> None:
        docs = parsed_files(batch).persist()
        commit_batch(spark, f"{run}/transformed", batch_id, lambda p: write_transformed(docs, p))
        commit_batch(spark, f"{run}/items_per_file", batch_id, lambda p: per_file_report(docs).write.parquet(p))
        load_keyed(spark, docs, table, f"{run}/table")
        docs.unpersist()

    query = (
        record_stream(spark, landing)
        .writeStream.foreachBatch(process)
        .option("checkpointLocation", f"{run}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.table(table).select(*MOVIE_COLUMNS) if spark.catalog.tableExists(table) else None


def genre_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per genre of the keyed movie table: items, distinct release years and mean rank.

    Each item counts once per distinct genre it lists.
    """
    rows = stored_items(spark, sf_dir).select(
        F.explode(F.array_distinct("genres")).alias("genre"), "year", "rank"
    )
    return rows.where(F.col("genre").isNotNull()).groupBy("genre").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_distinct("year").alias("years"),
        F.avg("rank").alias("mean_rank"),
    )


def rank_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Items and mean rank of the keyed movie table per release decade."""
    decade = (F.floor(F.col("year") / 10) * 10).cast("int")
    return stored_items(spark, sf_dir).groupBy(decade.alias("decade")).agg(
        F.count(F.lit(1)).alias("items"), F.avg("rank").alias("mean_rank")
    )


def changes(puts: DataFrame, keys: list[str], order: list[str], item: list[str]) -> DataFrame:
    """What each put changed in an empty table keyed by ``keys``: ``change``, ``old_item`` and ``new_item``.

    The stored item is always the one put before, so a put is compared with
    its predecessor of the same key, found by number: a key that is put
    millions of times is spread over many tasks.  Puts that equal the stored
    item, nulls included, give no row.
    """
    rows = puts.select(*order, *keys, F.struct(*keys).alias("_key"), F.struct(*item).alias("new_item"))
    numbered = number_within_groups(rows, "_key", [F.col(c) for c in order], "_n").drop("_key")
    before = numbered.select(*[F.col(k).alias(f"_{k}") for k in keys], (F.col("_n") + 1).alias("_next"), F.col("new_item").alias("old_item"))
    same_key = F.col("_n") == F.col("_next")
    for k in keys:
        same_key &= F.col(k).eqNullSafe(F.col(f"_{k}"))
    joined = numbered.join(before, same_key, "left").where((F.col("_n") == 1) | ~F.col("old_item").eqNullSafe(F.col("new_item")))
    change = F.when(F.col("_n") == 1, "INSERT").otherwise("MODIFY")
    return joined.select(*order, *keys, change.alias("change"), "old_item", "new_item")


def change_feed(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every change that the landed files made to the keyed table, with the item before and after."""
    items = flat_items(parsed_files(read_files(spark, sf_dir)), ["landed_at", "file_name"]).where("reason IS NULL")
    return changes(items, ["year", "title"], ["landed_at", "file_name", "position"], MOVIE_COLUMNS[2:])
