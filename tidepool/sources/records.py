"""Reading delivered record files back into rows.

Delivery writes JSON objects either one per line or back to back with nothing
between them (``{...}{...}``).  Spark's JSON reader returns only the first
object of a back-to-back file, so files are read whole and split by a JSON
decoder on the executors (``mapInArrow``); braces inside strings never split
an object.  Each file is one task's work, bounded by the delivery buffer size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def split_json_objects(files: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Whole-file rows ``(value, *keep)`` -> one row per JSON object, in file order.

    Output: the ``keep`` columns, ``position`` and ``object`` (the object's
    JSON text; NULL for text that does not parse, after which reading goes on
    at the next object that follows a line break or a closing brace).
    """
    keep = list(keep or [])
    kept_fields = [files.schema[c] for c in keep]
    schema = T.StructType(
        kept_fields
        + [T.StructField("position", T.IntegerType()), T.StructField("object", T.StringType())]
    )

    def split(batches):
        import json
        import re

        import pyarrow as pa

        decoder = json.JSONDecoder()
        next_object = re.compile(r"[\n}]\s*(?={)")
        space = " \t\n\r"
        for batch in batches:
            texts = batch.column(0).to_pylist()
            carried = [batch.column(i + 1).to_pylist() for i in range(len(keep))]
            rows, positions, objects = [], [], []
            for r, text in enumerate(texts):
                text = text or ""
                i, n, pos = 0, len(text), 0
                while True:
                    while i < n and text[i] in space:
                        i += 1
                    if i >= n:
                        break
                    try:
                        _, end = decoder.raw_decode(text, i)
                    except json.JSONDecodeError:
                        rows.append(r)
                        positions.append(pos)
                        objects.append(None)
                        pos += 1
                        following = next_object.search(text, i)
                        if following is None:
                            break
                        i = following.end()
                        continue
                    rows.append(r)
                    positions.append(pos)
                    objects.append(text[i:end])
                    pos += 1
                    i = end
            arrays = [pa.array([col[r] for r in rows], type=out_schema.field(k).type) for k, col in enumerate(carried)]
            arrays += [pa.array(positions, pa.int32()), pa.array(objects, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, schema=out_schema)

    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = to_arrow_schema(schema)
    return files.select("value", *keep).mapInArrow(split, schema)


def scan_json_records(spark: SparkSession, path: str, fields: list[str] | None = None) -> DataFrame:
    """Objects of delivered files under ``path``: one row per object.

    Returns ``file`` (its path), the partition columns of the folder layout
    (if any), ``position`` (0-based within its file), ``object`` (its JSON
    text) and one string column per requested top-level field (NULL when
    absent or null).
    """
    files = spark.read.text(path, wholetext=True).withColumn("file", F.col("_metadata.file_path"))
    keep = [c for c in files.columns if c != "value"]
    out = split_json_objects(files, keep)
    for f in fields or []:
        out = out.withColumn(f, F.get_json_object(F.col("object"), f"$.{f}"))
    return out


def scan_json_document(spark: SparkSession, path: str, root: str | None = None) -> DataFrame:
    """Rows of whole-file JSON documents: a bare array, or an array under ``root``.

    Each file is read whole (``wholetext``) and parsed once into a VARIANT;
    its items are exploded with their position, so the order inside a file is
    kept for later "last one wins" decisions.  Returns ``file_name``,
    ``landed_at`` (the file's modification time), ``position`` and ``item``
    (a VARIANT).  Files that are not such a document yield no rows; use
    ``tidepool.operators.nested.document_items`` on the raw rows to report them.
    """
    from tidepool.operators.nested import document_items, explode_items

    files = spark.read.text(path, wholetext=True).select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_modification_time").alias("landed_at"),
        F.col("value").alias("body"),
    )
    docs = document_items(files, "body", root or "movies")
    return explode_items(docs, ["file_name", "landed_at"]).withColumnRenamed("_item", "item")
