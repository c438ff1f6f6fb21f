"""Crawl a landing zone: one catalog table for each folder of raw exports.

Folder names like ``year=2020`` are partitions.  CSV columns are typed over all
rows; a classifier from the caller gives their names and delimiter.  Nested
JSON documents are merged into one schema by an aggregation over all items.
Crawling again keeps a table whose schema is the same, replaces one whose
schema has changed, and takes vanished partitions out of the catalog.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.operators.nested import document_items, explode_items
from tidepool.operators.transforms import q
from tidepool.sinks.tables import ensure_namespace, quoted, table_exists
from tidepool.sources import files as fs
from tidepool.sources.catalog import catalog_name
from tidepool.sources.csv import csv_reader_options, infer_text_schema, sql_options

CRAWLED_SCHEMA = "table_name string, column_path string, data_type string, is_partition boolean"


@dataclass(frozen=True)
class CsvClassifier:
    """What a crawler is told of CSV files: their column names, if not those of the header, and their delimiter."""

    columns: Sequence[str] | None = None
    delimiter: str = ","
    header: bool = True


def partition_keys(spark: SparkSession, path: str) -> list[str]:
    """Keys of the ``key=value`` folders below ``path``, outermost first."""
    keys = []
    while folders := sorted(n for n in fs.list_names(spark, path) if "=" in n and not n.startswith(("_", "."))):
        keys.append(folders[0].split("=", 1)[0])
        path = f"{path.rstrip('/')}/{folders[0]}"
    return keys


def _register(spark: SparkSession, table: str, columns: Sequence[tuple[str, str]], keys: Sequence[str], source: str, path: str) -> None:
    """Create ``table`` over the files of ``path``, unless it is the same already, and match its partitions to the folders."""
    ensure_namespace(spark, table)
    wanted = [(n, t) for n, t in [*columns, *((k, "string") for k in keys)]]
    if table_exists(spark, table) and spark.table(table).dtypes != wanted:
        spark.sql(f"DROP TABLE {quoted(table)}")
    ddl = ", ".join(f"{q(n)} {t}" for n, t in wanted)
    parts = f"PARTITIONED BY ({', '.join(map(q, keys))})" if keys else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {quoted(table)} ({ddl}) USING {source} {parts} LOCATION '{path}'")
    if keys:
        spark.sql(f"MSCK REPAIR TABLE {quoted(table)} SYNC PARTITIONS")
    spark.catalog.refreshTable(table)


def _report(spark: SparkSession, table: str, paths: Sequence[tuple[str, str]], keys: Sequence[str]) -> DataFrame:
    name = table.split(".")[-1]
    return spark.createDataFrame([(name, p, t, False) for p, t in paths] + [(name, k, "string", True) for k in keys], CRAWLED_SCHEMA)


def crawl_csv(spark: SparkSession, path: str, database: str, prefix: str = "", classifier: CsvClassifier = CsvClassifier()) -> DataFrame:
    """Register the CSV files below ``path`` as ``prefix`` plus folder name; returns what the table holds.

    A column is bigint or double if all its values are, else string.
    """
    table, keys = f"{database}.{catalog_name(prefix, path)}", partition_keys(spark, path)
    options = csv_reader_options(classifier.header, sep=classifier.delimiter)
    raw = spark.read.options(**options).csv(path).drop(*keys)
    if classifier.columns:
        raw = raw.toDF(*classifier.columns)
    columns = [(name, kind) for _, name, kind in infer_text_schema(raw)]
    _register(spark, table, columns, keys, f"csv OPTIONS ({sql_options(options)})", path)
    return _report(spark, table, columns, keys)


def _kind(found: T.DataType) -> str:
    """Name of a merged JSON type.  Values of several kinds, and nulls alone, are text."""
    if isinstance(found, T.LongType):
        return "bigint"
    if isinstance(found, (T.DecimalType, T.DoubleType, T.FloatType)):
        return "double"
    if isinstance(found, (T.BooleanType, T.ArrayType, T.StructType)):
        return found.typeName()
    return "string"


def _column_type(found: T.DataType) -> str:
    if isinstance(found, T.StructType):
        return f"struct<{', '.join(f'{q(f.name)}: {_column_type(f.dataType)}' for f in found.fields)}>"
    return f"array<{_column_type(found.elementType)}>" if isinstance(found, T.ArrayType) else _kind(found)


def json_paths(found: T.DataType, path: str = "") -> Iterator[tuple[str, str]]:
    """Path and type of everything below a merged type; a list's elements have its path plus ``[]``."""
    below = [(f"{path}[]", found.elementType)] if isinstance(found, T.ArrayType) else []
    if isinstance(found, T.StructType):
        below = [(f"{path}.{f.name}".lstrip("."), f.dataType) for f in found.fields]
    for name, kind in below:
        yield name, _kind(kind)
        yield from json_paths(kind, name)


def merged_schema(items: DataFrame, item: str = "_item") -> T.StructType:
    """One schema over all JSON objects in a VARIANT column; other values add nothing."""
    objects = items.where(F.try_variant_get(item, "$", "map<string,variant>").isNotNull())
    text = objects.agg(F.schema_of_variant_agg(item)).first()[0]
    found = T._parse_datatype_string(text.replace("OBJECT<", "STRUCT<")) if text else None
    return found if isinstance(found, T.StructType) else T.StructType()


def crawl_json(spark: SparkSession, path: str, database: str, prefix: str = "", root: str = "items") -> DataFrame:
    """Register the JSON documents below ``path`` as ``prefix`` plus folder name; returns what the table holds.

    A document is a list of items, bare or under the key ``root``; others add
    nothing.  The table is a view with a row for each item, over a table
    ``..._files`` of whole documents that has the partitions.
    """
    table, keys = f"{database}.{catalog_name(prefix, path)}", partition_keys(spark, path)
    _register(spark, f"{table}_files", [("value", "string")], keys, "text OPTIONS ('wholetext' 'true')", path)
    files = spark.table(f"{table}_files").select("value")
    found = merged_schema(explode_items(document_items(files, "value", root), []))
    fields = [f"try_variant_get(item, '$[\"{f.name}\"]', '{_column_type(f.dataType)}') AS {q(f.name)}" for f in found.fields]
    columns = ", ".join([*fields, *(q(k) for k in keys if k not in found.names)]) or "item"
    lists = f"coalesce(try_variant_get(document, '$', 'array<variant>'), try_variant_get(document, '$.{root}', 'array<variant>'))"
    spark.sql(
        f"CREATE OR REPLACE VIEW {quoted(table)} AS SELECT {columns} FROM (SELECT *, explode({lists}) AS item "
        f"FROM (SELECT *, try_parse_json(value) AS document FROM {quoted(table + '_files')}))"
    )
    return _report(spark, table, list(json_paths(found)), keys)
