"""Catalog sources: read by name, crawl a folder, recrawl with schema drift,
expose written Parquet as an external typed table."""

from __future__ import annotations

import csv
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.transforms import q
from tidepool.session import new_run_dir
from tidepool.sinks.tables import ensure_namespace, quoted, register_external, table_exists
from tidepool.sources import files as fs
from tidepool.sources.csv import csv_reader_options, infer_text_schema, sql_options, sql_string


def scan_catalog_table(spark: SparkSession, database: str, table: str) -> DataFrame:
    """Read a table by its catalog name."""
    return spark.table(f"{q(database)}.{q(table)}")


def catalog_name(prefix: str, folder: str) -> str:
    """Crawler table name: prefix plus folder name, hyphens and dots as underscores."""
    base = folder.rstrip("/").rsplit("/", 1)[-1]
    base = re.sub(r"\.(parquet|csv|json)$", "", base)
    return re.sub(r"[^0-9A-Za-z_]", "_", prefix + base).lower()


def crawl_to_catalog(
    spark: SparkSession, path: str, database: str, prefix: str = "", fmt: str = "parquet"
) -> tuple[str, list[tuple[int, str, str]]]:
    """Infer one schema over every file under ``path`` and register it.

    Text columns are typed bigint, double or string by one aggregation pass
    over all rows (no sampling).  The table is named ``prefix`` + folder name
    in ``database``: for CSV it is an external CSV table with the inferred
    types; for Parquet text it is the external table plus a view that casts.
    Returns the table name and the inferred ``(position, name, type)`` list.
    """
    name = catalog_name(prefix, path)
    ensure_namespace(spark, f"{database}.{name}")
    full = f"{database}.{name}"
    if fmt == "csv":
        raw = spark.read.options(**csv_reader_options(True)).csv(path)
    else:
        raw = spark.read.parquet(path)
    schema = infer_text_schema(raw)
    spark.sql(f"DROP VIEW IF EXISTS {quoted(full)}")
    spark.sql(f"DROP TABLE IF EXISTS {quoted(full)}")
    if fmt == "csv":
        cols = ", ".join(f"{q(n)} {t}" for _, n, t in schema)
        opts_sql = sql_options(csv_reader_options(True))
        spark.sql(f"CREATE TABLE {quoted(full)} ({cols}) USING csv OPTIONS ({opts_sql}) LOCATION '{path}'")
    else:
        raw_name = f"{database}.{name}_files"
        spark.sql(f"DROP TABLE IF EXISTS {quoted(raw_name)}")
        spark.sql(f"CREATE TABLE {quoted(raw_name)} USING parquet LOCATION '{path}'")
        casts = ", ".join(f"TRY_CAST({q(n)} AS {t}) AS {q(n)}" for _, n, t in schema)
        spark.sql(f"CREATE VIEW {quoted(full)} AS SELECT {casts} FROM {quoted(raw_name)}")
    return full, schema


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """``path``, ``file`` (as ``_metadata.file_path`` gives it), ``bytes`` and ``modified`` of all files; none is opened."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    return files.select(
        "path", F.col("_metadata.file_path").alias("file"), F.col("length").alias("bytes"), F.unix_micros("modificationTime").alias("modified")
    )


def with_first_line(files: DataFrame) -> DataFrame:
    """``files`` with ``header``, their first line, in place of ``path``.

    Executors read only the head of each file, up to the first line break,
    through the pyarrow file system of the path's scheme.
    """

    def first_lines(batches):
        import pyarrow as pa

        for batch in batches:
            heads = []
            for uri in batch.column(0).to_pylist():
                filesystem, local = fs.arrow_file(uri)
                buf = b""
                with filesystem.open_input_stream(local) as stream:
                    while b"\n" not in buf:
                        chunk = stream.read(65536)
                        if not chunk:
                            break
                        buf += chunk
                heads.append(buf.split(b"\n", 1)[0].rstrip(b"\r").decode("utf-8-sig", "replace"))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(heads, pa.string())], names=["file", "bytes", "modified", "header"])

    spread = files.select("path", "file", "bytes", "modified").repartition(files.sparkSession.sparkContext.defaultParallelism)
    return spread.mapInArrow(first_lines, "file string, bytes bigint, modified bigint, header string")


def header_names(header: str) -> list[str]:
    """Column names of a CSV header line; empty and repeated ones get their position appended."""
    names: list[str] = []
    for i, name in enumerate(next(csv.reader([header]), [])):
        names.append(name if name and name.lower() not in {n.lower() for n in names} else f"{name or '_c'}{i}")
    return names


def _crawl_manifest(spark: SparkSession, path: str, manifest: str) -> DataFrame:
    """Bring the table ``manifest`` of crawled files up to date and return it.

    Only files that are new or changed since the last crawl are opened; those
    that have vanished leave the table.
    """
    found = list_data_files(spark, path)
    known, keys = table_exists(spark, manifest), ["file", "bytes", "modified"]
    fresh = found.join(spark.table(manifest), keys, "left_anti") if known else found
    crawled = with_first_line(fresh).withColumn("layout", F.xxhash64("header"))
    if known:
        crawled = crawled.union(spark.table(manifest).join(found.select(keys), keys, "left_semi").select(crawled.columns))
    version = new_run_dir(spark, "crawls", manifest)
    crawled.write.parquet(version)
    if known:
        spark.sql(f"ALTER TABLE {quoted(manifest)} SET LOCATION {sql_string(version)}")
        spark.catalog.refreshTable(quoted(manifest))
    else:
        register_external(spark, manifest, version)
    return spark.table(manifest)


def recrawl_evolve_schema(
    spark: SparkSession,
    path: str,
    table: str,
    policy: str = "add_new_columns",
) -> DataFrame:
    """Rescan a CSV folder whose files may have different headers.

    The crawled files are kept in the table ``<table>__crawled``, so that a
    crawl opens only new and changed ones.  ``table`` becomes a view that reads
    every file once and merges them **by column name**, letter case aside,
    never by position.  With ``policy='add_new_columns'`` columns of the
    earlier crawl are kept (NULL when no file has them) and new columns are
    appended; with ``policy='replace'`` the schema is what the files hold now.
    Files that land later join with the next crawl.  Returns the merged view.
    """
    if policy not in ("add_new_columns", "replace"):
        raise ValueError(f"unknown schema policy {policy!r}")
    ensure_namespace(spark, table)
    merged: dict[str, str] = {}
    if policy == "add_new_columns" and table_exists(spark, table):
        merged = {c.lower(): c for c in spark.table(table).columns}
    crawled, lines = f"{table}__crawled", f"{table}__lines"
    # One row for each different header, however many files there are.
    layouts = _crawl_manifest(spark, path, crawled).select("layout", "header").distinct().orderBy("header").collect()
    places: dict[str, dict[int, list[int]]] = {}
    width = 1
    for layout, header in layouts:
        names = header_names(header)
        width = max(width, len(names))
        for i, name in enumerate(names):
            merged.setdefault(name.lower(), name)
            places.setdefault(name.lower(), {}).setdefault(i, []).append(layout)

    def value(key: str) -> str:
        cases = " ".join(f"WHEN f.layout IN ({', '.join(map(str, own))}) THEN l._c{i}" for i, own in places.get(key, {}).items())
        return f"CASE {cases} END" if cases else "CAST(NULL AS STRING)"

    options = sql_options(csv_reader_options(True) | {"recursiveFileLookup": "true"})
    spark.sql(f"DROP TABLE IF EXISTS {quoted(lines)}")
    spark.sql(
        f"CREATE TABLE {quoted(lines)} ({', '.join(f'_c{i} string' for i in range(width))}) USING csv OPTIONS ({options}) LOCATION {sql_string(path)}"
    )
    columns = ", ".join(f"{value(key)} AS {q(name)}" for key, name in merged.items())
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(table)} AS SELECT {columns} "
        f"FROM (SELECT *, _metadata.file_path AS file FROM {quoted(lines)}) l JOIN {quoted(crawled)} f ON l.file = f.file"
    )
    return spark.table(table)


def column_fill_counts(df: DataFrame) -> DataFrame:
    """``(column_name, non_null)`` for every column, from one aggregation pass."""
    counts = df.agg(*[F.count(F.col(q(c))).alias(f"c{i}") for i, c in enumerate(df.columns)])
    pairs = ", ".join(f"'{c.replace(chr(39), chr(39) * 2)}', c{i}" for i, c in enumerate(df.columns))
    return counts.selectExpr(f"stack({len(df.columns)}, {pairs}) as (column_name, non_null)")


def scan_external_parquet(
    spark: SparkSession,
    table: str,
    location: str,
    declared: Sequence[tuple[str, str]],
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Expose existing Parquet files as a typed table.

    Creates the namespace if absent, registers the files with their physical
    types and partitions (every partition folder is recovered), and puts a
    view named ``table`` on top that casts to the declared types.  Declaring
    narrower types directly over the files would fail when a bigint column is
    read as int.
    """
    ensure_namespace(spark, table)
    files_table = f"{table}_files"
    spark.sql(f"DROP VIEW IF EXISTS {quoted(table)}")
    spark.sql(f"DROP TABLE IF EXISTS {quoted(files_table)}")
    register_external(spark, files_table, location, partition_by)
    casts = ", ".join(f"TRY_CAST({q(n)} AS {t}) AS {q(n)}" for n, t in declared)
    spark.sql(f"CREATE VIEW {quoted(table)} AS SELECT {casts} FROM {quoted(files_table)}")
    return spark.table(table)
