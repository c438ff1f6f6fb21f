"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tidepool.session import new_run_dir

#: Texts handed to a Python scorer at once; bounds a worker's memory.
SLICE_ROWS = 256


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in the shared checkpoint folder and read it back.

    Cuts the lineage, survives lost executors, and gives Spark the true size
    of the table, so that it broadcasts the table only below its threshold.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, "llm", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fold(id_column: str, folds: int) -> Column:
    """Fold of a document: CRC-32 of its id, written as text, modulo ``folds``."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows of ``df`` (all, if fewer), chosen by a hash of ``key``."""
    total = df.count()
    if total <= max_rows:
        return df
    steps = 1 << 30
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit("sample")), F.lit(steps)) < int(steps * max_rows / total))


def free_name(columns: Sequence[str], name: str) -> str:
    """``name``, with as many underscores appended as it takes to differ from all ``columns``."""
    taken = {c.lower() for c in columns}
    while name.lower() in taken:
        name += "_"
    return name


def without(columns: Sequence[str], taken: Sequence[str]) -> list[str]:
    """The ``columns`` that have none of the ``taken`` names; an operator's own columns replace those."""
    names = {c.lower() for c in taken}
    return [c for c in columns if c.lower() not in names]


def map_texts(
    docs: DataFrame, keep: Sequence[str], text: str | Column, fields: str, scorer: Callable[[list], Sequence[Sequence]]
) -> DataFrame:
    """Columns ``keep`` of every row, and ``fields`` that a Python scorer finds for its text.

    ``fields`` is a DDL string.  ``scorer`` takes a list of texts, a few
    hundred at a time, and returns one sequence for each field.  Columns not
    kept never reach Python.  A field replaces a kept column of the same name.
    """
    keep = without(keep, [f.name for f in _parse_datatype_string(fields).fields])
    text = F.col(f"`{text}`") if isinstance(text, str) else text
    read_from = docs.select(*(F.col(f"`{c}`") for c in keep), text.alias(free_name(keep, "text")))
    schema = StructType(
        [StructField(f.name, f.dataType) for f in read_from.schema.fields[:-1]] + _parse_datatype_string(fields).fields
    )
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, SLICE_ROWS):
                part = batch.slice(start, SLICE_ROWS)
                arrays = [part.column(i).cast(arrow.field(i).type) for i in range(len(keep))]
                scores = scorer(part.column(len(keep)).to_pylist())
                arrays += [pa.array(v, arrow.field(len(keep) + i).type) for i, v in enumerate(scores)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return read_from.mapInArrow(run, schema)
