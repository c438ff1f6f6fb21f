"""Catalog table sinks: rebuild, keyed upsert, merge by key, truncate and load.

Tables written here are external Parquet tables whose data lives in
*version folders* under the table location.  A rewrite goes to a new version
folder and then the catalog entry (or a partition's location) is pointed at
it, so

* a job never overwrites files it is reading,
* readers see the old table or the new one, never a half-written folder,
* nothing is deleted: old versions stay for a retention job to expire.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.transforms import q
from tidepool.session import new_run_dir

log = logging.getLogger(__name__)


def new_version_dir(location: str) -> str:
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{location.rstrip('/')}/v-{stamp}-{uuid.uuid4().hex[:8]}"


def split_name(table: str) -> tuple[str | None, str]:
    parts = table.split(".")
    return (parts[0], parts[1]) if len(parts) == 2 else (None, parts[0])


def ensure_namespace(spark: SparkSession, table: str) -> None:
    db, _ = split_name(table)
    if db:
        spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {q(db)}")


def quoted(table: str) -> str:
    return ".".join(q(p) for p in table.split("."))


def table_exists(spark: SparkSession, table: str) -> bool:
    return spark.catalog.tableExists(table)


def register_external(
    spark: SparkSession, table: str, path: str, partition_by: Sequence[str] = ()
) -> None:
    """Point ``table`` at Parquet files under ``path`` (schema from the files)."""
    ensure_namespace(spark, table)
    spark.sql(f"DROP TABLE IF EXISTS {quoted(table)}")
    if not partition_by:
        spark.sql(f"CREATE TABLE {quoted(table)} USING parquet LOCATION '{path}'")
        return
    schema = spark.read.parquet(path).schema
    cols = ", ".join(f"{q(f.name)} {f.dataType.simpleString()}" for f in schema.fields)
    parts = f"PARTITIONED BY ({', '.join(q(c) for c in partition_by)})"
    spark.sql(f"CREATE TABLE {quoted(table)} ({cols}) USING parquet {parts} LOCATION '{path}'")
    if partition_by:
        spark.sql(f"ALTER TABLE {quoted(table)} RECOVER PARTITIONS")


def write_partitioned_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    partition_by: Sequence[str] = (),
    compression: str = "gzip",
    sort_by: Sequence[str] = (),
) -> str:
    """Write ``df`` as Parquet partitioned by ``partition_by`` and (re)register it.

    Files are sorted by ``sort_by``, so that a lookup skips most of a file.

    The data goes to a new version folder first; only then is the old catalog
    entry dropped and recreated over the new folder.  A rerun therefore
    replaces the table's contents and never appends copies.  Returns the
    version folder.
    """
    version = new_version_dir(location)
    if partition_by:
        # Group rows by partition value so each folder gets few, well-sized
        # files; AQE splits a value that holds a large share of the rows.
        df = df.hint("rebalance", *partition_by)
    if sort_by:
        df = df.sortWithinPartitions(*partition_by, *(c for c in sort_by if c not in partition_by))
    writer = df.write.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(version)
    register_external(spark, table, version, partition_by)
    return version


def rebuild_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    partition_by: Sequence[str] = (),
    compression: str = "gzip",
    preview: int = 10,
    preview_order: Sequence[Column] | None = None,
) -> DataFrame:
    """Drop-and-rewrite a table, then return its first ``preview`` rows."""
    write_partitioned_table(spark, df, table, location, partition_by, compression)
    out = spark.table(table)
    if preview_order:
        out = out.orderBy(*preview_order)
    return out.limit(preview)


def preview_table(spark: SparkSession, table: str, n: int = 10, order_by: Sequence[Column] | None = None) -> DataFrame:
    """The first ``n`` rows of a table; in a fixed order when ``order_by`` is given."""
    out = spark.table(table)
    if order_by:
        out = out.orderBy(*order_by)
    return out.limit(n)


def describe_table(spark: SparkSession, table: str) -> DataFrame:
    """Columns of a catalog table, as ``DESCRIBE TABLE`` reports them."""
    return spark.sql(f"DESCRIBE TABLE {quoted(table)}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], keep: str = "last"
) -> DataFrame:
    """One row per key: the one with the greatest (``keep='last'``) or least order.

    ``max_by`` over a struct of the whole row is an aggregate with a map-side
    partial step, so a key that holds a large share of the rows is reduced in
    every input partition before the shuffle.
    """
    payload = [c for c in df.columns if c not in keys]
    order = F.struct(*[F.col(q(c)) for c in order_by])
    row = F.struct(*[F.col(q(c)) for c in payload])
    pick = F.max_by if keep == "last" else F.min_by
    grouped = df.groupBy(*[F.col(q(k)) for k in keys]).agg(pick(row, order).alias("_row"))
    return grouped.select(*[F.col(q(k)) for k in keys], *[F.col("_row." + q(c)).alias(c) for c in payload]).select(
        *df.columns
    )


def _partition_literal(value) -> str:
    if value is None:
        return "NULL"
    if isinstance(value, (bool, int, float)):
        return str(value)
    return "'" + str(value).replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(row: Row, columns: Sequence[str]) -> str:
    return ", ".join(f"{q(c)}={_partition_literal(row[c])}" for c in columns)


def written_partitions(spark: SparkSession, path: str, schema, partition_by: Sequence[str]) -> Iterator[tuple[str, str, str]]:
    """Spec, name and folder of every partition written under ``path``.

    Folder names are read back, since Spark escapes special characters in them.
    """
    file = F.regexp_replace(F.col("_metadata.file_path"), "/[^/]*$", "").alias("_folder")
    found = spark.read.schema(schema).parquet(path).select(*[F.col(q(c)) for c in partition_by], file).distinct()
    for row in found.toLocalIterator():
        folder = unquote(row["_folder"])
        name = "/".join(folder.rsplit("/", len(partition_by))[1:])
        yield _partition_spec(row, partition_by), name, folder.replace("\\", "\\\\").replace("'", "\\'")


def _partition_names(spark: SparkSession, table: str) -> set[str]:
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {quoted(table)}").toLocalIterator()}


def _point_at(spark: SparkSession, table: str, version: str, schema, partition_by: Sequence[str]) -> set[str]:
    """Point an existing table at a version folder; returns the names of its partitions.

    The table is never dropped, so a run that stops at any moment leaves every
    row readable.  A partitioned table keeps the partitions that the folder
    does not hold.
    """
    if not partition_by:
        spark.sql(f"ALTER TABLE {quoted(table)} SET LOCATION '{version}'")
        spark.catalog.refreshTable(table)
        return set()
    known, written, added = _partition_names(spark, table), set(), []
    for spec, name, folder in written_partitions(spark, version, schema, partition_by):
        written.add(name)
        if name in known:
            spark.sql(f"ALTER TABLE {quoted(table)} PARTITION ({spec}) SET LOCATION '{folder}'")
        else:
            added.append(f"PARTITION ({spec}) LOCATION '{folder}'")
    if added:
        spark.sql(f"ALTER TABLE {quoted(table)} ADD {' '.join(added)}")
    spark.catalog.refreshTable(table)
    return written


def _drop_partitions(spark: SparkSession, table: str, rows: DataFrame, kept: set[str]) -> None:
    """Take the partitions of ``rows`` that are not ``kept`` out of the catalog; their files stay."""
    for row in rows.distinct().toLocalIterator():
        spec = _partition_spec(row, rows.columns)
        names = {r[0] for r in spark.sql(f"SHOW PARTITIONS {quoted(table)} PARTITION ({spec})").toLocalIterator()}
        if names and not names & kept:
            spark.sql(f"ALTER TABLE {quoted(table)} DROP PARTITION ({spec})")
    spark.catalog.refreshTable(table)


def _merge_into(
    spark: SparkSession, new: DataFrame, table: str, location: str, keys: Sequence[str], partition_by: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Replace the parts of ``table`` that hold keys of ``new``, or would, by what ``merge`` makes of them.

    ``new`` can be read twice and gives the same rows.
    """
    existing = spark.table(table).select(*new.columns)
    version = new_version_dir(location)
    if not partition_by:
        merge(existing).write.parquet(version)
        _point_at(spark, table, version, new.schema, ())
        return spark.table(table)
    columns = [F.col(q(c)) for c in partition_by]
    touched = new.select(*columns)
    if not set(partition_by) <= set(keys):
        # A row whose partition has changed leaves an older one elsewhere.
        moved = [existing[q(k)].eqNullSafe(F.col(f"_new.{q(k)}")) for k in keys]
        touched = touched.union(existing.join(new.select(*keys).alias("_new"), moved, "left_semi").select(*columns))
    touched = touched.distinct().checkpoint()
    if touched.isEmpty():
        return spark.table(table)
    same = [existing[q(c)].eqNullSafe(touched[q(c)]) for c in partition_by]
    merged = merge(existing.join(touched, same, "left_semi"))
    order = [*partition_by, *(k for k in keys if k not in partition_by)]
    merged.hint("rebalance", *partition_by).sortWithinPartitions(*order).write.partitionBy(*partition_by).parquet(version)
    written = _point_at(spark, table, version, merged.schema, partition_by)
    if not set(partition_by) <= set(keys):
        _drop_partitions(spark, table, touched, written)
    return spark.table(table)


def upsert_keyed_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    keys: Sequence[str],
    order_by: Sequence[str],
    partition_by: Sequence[str] = (),
    keep: str = "last",
) -> DataFrame:
    """Put rows by key: per key the row with the greatest ``order_by`` wins whole.

    Creates the table if absent.  Otherwise only the partitions the new rows
    touch are read, merged with the new rows, written to a new version folder
    and swapped in partition by partition; untouched partitions are neither
    read nor rewritten.  Where partition columns are not part of the key, a
    row may move to another partition and is taken out of its old one.
    Applying the same input twice leaves the table as it was, so a retried
    batch is harmless.  Returns the table.
    """
    staging = new_run_dir(spark, "upsert")
    latest_per_key(df, keys, order_by, keep).write.parquet(staging)
    new = spark.read.schema(df.schema).parquet(staging)
    log.info("%s: %s items put", table, new.count())
    if not table_exists(spark, table):
        write_partitioned_table(spark, new, table, location, partition_by, "snappy", keys)
        return spark.table(table)
    return _merge_into(
        spark, new, table, location, keys, partition_by,
        lambda affected: latest_per_key(affected.unionByName(new), keys, order_by, keep),
    )


def merge_by_key(
    spark: SparkSession,
    batch: DataFrame,
    table: str,
    location: str,
    keys: Sequence[str],
    staging: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Replace target rows whose key occurs in ``batch`` and add the rest.

    The batch is staged (written and read back) before anything changes, then
    ``target LEFT ANTI JOIN batch UNION batch`` is written to a new version
    folder and swapped in, for the partitions that the batch touches.
    Rerunning with the same batch changes nothing.
    """
    batch.write.parquet(staging)
    staged = spark.read.schema(batch.schema).parquet(staging)
    if not table_exists(spark, table):
        write_partitioned_table(spark, staged, table, location, partition_by, "snappy", keys)
        return spark.table(table)
    return _merge_into(
        spark, staged, table, location, keys, partition_by,
        lambda affected: affected.join(staged.select(*keys), list(keys), "left_anti").select(*batch.columns).unionByName(staged),
    )


def create_table_if_absent(spark: SparkSession, table: str, ddl: str, location: str) -> None:
    """Create a Parquet catalog table with declared columns unless it exists."""
    if table_exists(spark, table):
        return
    ensure_namespace(spark, table)
    spark.sql(f"CREATE TABLE {quoted(table)} ({ddl}) USING parquet LOCATION '{location}'")


def truncate_and_load(spark: SparkSession, df: DataFrame, table: str) -> int:
    """Replace all rows of ``table`` by those of ``df``; returns rows loaded.

    The rows are written to a new version folder with the table's declared
    types, then the table is pointed at it.  A source that fails, or a run that
    stops, leaves the old rows readable; partitions without new rows go.
    """
    fresh = f"{table}__load_{uuid.uuid4().hex[:8]}"
    version = new_version_dir(new_run_dir(spark, "truncate_load"))
    spark.sql(f"CREATE TABLE {quoted(fresh)} LIKE {quoted(table)} LOCATION '{version}'")
    try:
        df.write.insertInto(fresh, overwrite=True)
        loaded = spark.table(fresh)
        partition_by = [c.name for c in spark.catalog.listColumns(table) if c.isPartition]
        before = spark.table(table).select(*partition_by).distinct().checkpoint() if partition_by else None
        written = _point_at(spark, table, version, loaded.schema, partition_by)
        if before is not None:
            _drop_partitions(spark, table, before, written)
        return loaded.count()
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {quoted(fresh)}")


def truncate_load_jdbc(
    df: DataFrame, url: str, table: str, properties: dict | None = None, batch_size: int = 10_000
) -> None:
    """Truncate a relational table and bulk-load it over JDBC.

    ``truncate=true`` keeps the table definition (keys, column sizes) instead of
    dropping and recreating it.  Validate the rows first (see
    ``tidepool.operators.constraints``): the truncate is not undone when the
    load fails.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .jdbc(url, table, properties=properties or {})
    )


def load_warehouse_table(
    spark: SparkSession,
    df: DataFrame,
    table: str,
    location: str,
    mode: str = "OVERWRITE_EXISTING",
    primary_keys: Sequence[str] | None = None,
    staging: str | None = None,
) -> DataFrame:
    """Bulk load with an insert mode: ``TRUNCATE`` or ``OVERWRITE_EXISTING``.

    ``TRUNCATE`` empties the table and loads ``df``; ``OVERWRITE_EXISTING``
    merges on ``primary_keys`` (new rows replace old ones with the same key).
    """
    mode = mode.upper()
    if mode == "TRUNCATE":
        truncate_and_load(spark, df, table)
        return spark.table(table)
    if mode == "OVERWRITE_EXISTING":
        if not primary_keys:
            raise ValueError("OVERWRITE_EXISTING needs primary keys")
        return merge_by_key(spark, df, table, location, primary_keys, staging or new_version_dir(location) + "-staging")
    raise ValueError(f"unknown insert mode {mode!r}")
