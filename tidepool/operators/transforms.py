"""Record-shaping operators: drop, map, rename, add, recode, filter, split.

Each function takes and returns a DataFrame, so steps chain with
``df.transform(...)`` and Catalyst collapses them into one projection that
reaches the scan (column pruning, predicate pushdown).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidepool.functions.parsing import integer_text

# Type names accepted in mappings, case-insensitive, with their Spark SQL type.
TYPE_NAMES = {
    "tinyint": "tinyint",
    "byte": "tinyint",
    "short": "smallint",
    "smallint": "smallint",
    "int": "int",
    "integer": "int",
    "long": "bigint",
    "bigint": "bigint",
    "float": "float",
    "double": "double",
    "string": "string",
    "boolean": "boolean",
    "date": "date",
    "timestamp": "timestamp",
    "binary": "binary",
}


def q(name: str) -> str:
    """Backtick-quote an identifier (column names may hold quotes or dots)."""
    return "`" + name.replace("`", "``") + "`"


def evaluate_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add column ``name`` = ``expr``, computed once per row.

    Catalyst pushes filters below projections by substituting column
    definitions, which would repeat an expensive expression (such as parsing
    a JSON document) in every predicate that reads the column.  Passing the
    value through a one-element ``explode`` keeps later filters above it.
    """
    staged = df.withColumn("_once", expr)
    return staged.select(*[F.col(q(c)) for c in df.columns], F.explode(F.array(F.col("_once"))).alias(name))


def drop_fields(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove the named top-level fields; names that are absent are ignored."""
    return df.drop(*[n for n in names if n in df.columns])


def normalise_type(name: str) -> str:
    key = name.strip().lower()
    if key.startswith(("decimal", "varchar", "char")):
        return key
    if key not in TYPE_NAMES:
        raise ValueError(f"unknown type name {name!r}")
    return TYPE_NAMES[key]


def convert(c: Column, src_type: str, dst_type: str, fmt: str | None = None) -> Column:
    """Convert a column between mapping types without ever failing a row.

    Text to an integer type accepts integer text and zero-fraction decimals;
    text to a timestamp or date uses ``fmt`` when given.  Anything that does
    not convert is NULL.  Impossible pairs (e.g. a number to binary) raise.
    """
    src = normalise_type(src_type)
    dst = normalise_type(dst_type)
    if dst == "binary" and src not in ("string", "binary"):
        raise TypeError(f"cannot map {src_type} to {dst_type}")
    if src == dst:
        return c
    if src == "string" and dst in ("tinyint", "smallint", "int", "bigint"):
        return integer_text(c, dst)
    if src == "string" and dst == "timestamp" and fmt:
        return F.try_to_timestamp(c, F.lit(fmt))
    if src == "string" and dst == "date" and fmt:
        return F.to_date(F.try_to_timestamp(c, F.lit(fmt)))
    return c.try_cast(dst)


def apply_mapping(
    df: DataFrame,
    mapping: Sequence[tuple],
    formats: dict[str, str] | None = None,
    strict: bool = False,
) -> DataFrame:
    """Select, rename and cast in one projection.

    ``mapping`` holds ``(source, source_type, target, target_type)`` tuples;
    output follows the mapping order and fields not listed are dropped.  A
    missing source column gives NULL; with ``strict=True`` it raises instead.
    """
    formats = formats or {}
    cols = []
    for src, src_type, dst, dst_type in mapping:
        if src not in df.columns:
            if strict:
                raise KeyError(f"mapping source {src!r} is not a column")
            cols.append(F.lit(None).cast(normalise_type(dst_type)).alias(dst))
            continue
        cols.append(convert(F.col(q(src)), src_type, dst_type, formats.get(dst)).alias(dst))
    return df.select(*cols)


def rename_fields(df: DataFrame, mapping: dict[str, str]) -> DataFrame:
    """Rename fields and keep the rest."""
    return df.withColumnsRenamed({k: v for k, v in mapping.items() if k in df.columns})


def add_fields(
    df: DataFrame, constants: dict[str, object] | None = None, copies: dict[str, str] | None = None
) -> DataFrame:
    """Add constant columns and copies of existing columns."""
    new = {name: F.lit(value) for name, value in (constants or {}).items()}
    new.update({name: F.col(q(src)) for name, src in (copies or {}).items()})
    return df.withColumns(new)


def recode_values(df: DataFrame, column: str, mapping: dict, target: str | None = None) -> DataFrame:
    """Map values through ``mapping``; anything unlisted (and NULL) becomes NULL."""
    expr = None
    for key, value in mapping.items():
        expr = (F.when if expr is None else expr.when)(F.col(q(column)) == F.lit(key), F.lit(value))
    return df.withColumn(target or column, expr)


def _year_start(year: int) -> dt.datetime:
    return dt.datetime(year, 1, 1)


def filter_year_between(df: DataFrame, ts: str, year_range: Sequence[int]) -> DataFrame:
    """Keep rows whose year lies strictly between the two bounds.

    Expressed as a timestamp range (``>= Jan 1 of lo+1 AND < Jan 1 of hi``) so
    the predicate can reach a Parquet scan, unlike ``year(ts) > lo``.
    """
    bounds = list(year_range)
    if len(bounds) != 2:
        raise ValueError(f"year range needs exactly two values, got {bounds!r}")
    lo, hi = int(bounds[0]), int(bounds[1])
    if hi <= lo + 1:
        return df.where(F.lit(False))
    return df.where(
        (F.col(ts) >= F.lit(_year_start(lo + 1))) & (F.col(ts) < F.lit(_year_start(hi)))
    )


def filter_year_from(df: DataFrame, ts: str, year: int) -> DataFrame:
    """Keep rows whose date or timestamp falls in ``year`` or later."""
    bound = F.lit(_year_start(int(year)))
    return df.where(F.col(ts) >= bound)


def split_by_time(df: DataFrame, ts: str, train_max, test_min) -> tuple[DataFrame, DataFrame]:
    """Train is ``ts < train_max``, test is ``ts > test_min``; the gap and NULLs go nowhere."""
    if train_max > test_min:
        raise ValueError(f"train_max {train_max} is after test_min {test_min}")
    train = df.where(F.col(ts) < F.lit(train_max))
    test = df.where(F.col(ts) > F.lit(test_min))
    return train, test


def drop_duplicates(df: DataFrame) -> DataFrame:
    """Whole-row distinct; NULLs compare equal.  Partial then final hash aggregate."""
    return df.dropDuplicates()


def duplicate_report(df: DataFrame) -> DataFrame:
    """Rows before, distinct rows after and their difference, in one pass."""
    groups = df.groupBy(*[F.col(q(c)) for c in df.columns]).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("rows_before"),
        F.count(F.lit(1)).cast("bigint").alias("rows_after"),
    ).withColumn("duplicates_dropped", F.col("rows_before") - F.col("rows_after"))


def stage_row_counts(spark: SparkSession, stages: dict[str, Column], df: DataFrame) -> DataFrame:
    """Row counts of several stages of one input, computed in a single scan.

    ``stages`` maps a stage name to the boolean condition a row meets to be
    counted in it.  Returns ``(stage, rows)``.
    """
    aggs = [F.count_if(cond).cast("bigint").alias(f"s{i}") for i, cond in enumerate(stages.values())]
    counts = df.agg(*aggs)
    pairs = ", ".join(f"'{name}', s{i}" for i, name in enumerate(stages))
    return counts.selectExpr(f"stack({len(stages)}, {pairs}) as (stage, rows)")


def latest_rows(df: DataFrame, order: Sequence[Column], n: int = 20) -> DataFrame:
    """The first ``n`` rows by ``order``, numbered ``rank`` 1..n.

    ``orderBy(...).limit(n)`` plans as a per-partition top-n followed by a
    merge of at most n rows per partition (TakeOrderedAndProject).
    """
    top = df.orderBy(*order).limit(n)
    from pyspark.sql import Window

    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


#: Leading bits of the row hash by which a sample finds where to cut a class.
SAMPLE_BITS = 20


def stratified_sample(
    df: DataFrame,
    label: str,
    sizes: dict[str, int],
    seed: int,
    order_cols: Sequence[str] | None = None,
) -> DataFrame:
    """A fixed number of rows per class, drawn without replacement.

    Rows are ranked within their class by a seeded hash of their content, so
    the same seed picks the same rows however the data is partitioned.
    Classes not in ``sizes`` (and NULL) give nothing; a short class gives all
    of its rows.

    Counts per range of hashes tell in which range each class reaches its
    size.  Only rows up to there are shuffled, and each range is ranked on its
    own, so that even a sample of many millions is never sorted in one task.
    """
    from pyspark.sql import Window

    sizes = {k: int(v) for k, v in sizes.items() if v > 0}
    if not sizes:
        return df.limit(0)
    cols, name = list(order_cols or df.columns), F.col(q(label))
    key = F.xxhash64(F.lit(int(seed)), *[F.col(q(c)) for c in cols])
    rows = df.where(name.isin(list(sizes))).withColumn("_key", key).withColumn("_range", F.shiftright("_key", 64 - SAMPLE_BITS))
    by_class = lambda values: F.element_at(F.create_map(*[F.lit(x) for pair in values.items() for x in pair]), name)
    counts = rows.groupBy(name.alias("_class"), "_range").agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(Window.partitionBy("_class").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = F.element_at(F.create_map(*[F.lit(x) for pair in sizes.items() for x in pair]), F.col("_class"))
    cuts = counts.withColumn("_left", wanted - before).where("_left > 0 AND _left <= _n").collect()  # at most one a class
    end = 1 << SAMPLE_BITS
    last = by_class({k: end for k in sizes} | {r["_class"]: r["_range"] for r in cuts})
    left = by_class({k: 0 for k in sizes} | {r["_class"]: r["_left"] for r in cuts})
    rank = F.row_number().over(Window.partitionBy(name, "_range").orderBy("_key", *[F.col(q(c)) for c in cols]))
    ranked = rows.where(F.col("_range") <= last).withColumn("_rank", rank)
    return ranked.where((F.col("_range") < last) | (F.col("_rank") <= left)).drop("_key", "_range", "_rank")


def union_frames(a: DataFrame, b: DataFrame, distinct: bool = False) -> DataFrame:
    """Union by position; ``distinct=True`` removes repeated rows."""
    out = a.union(b)
    return out.distinct() if distinct else out


def map_records(df: DataFrame, fn: Callable[[dict], dict], schema: T.StructType | str) -> DataFrame:
    """Apply a user's ``dict -> dict`` function to every record.

    Runs in Python on Arrow batches (``mapInArrow``); prefer column
    expressions whenever the change can be written as one.
    """
    from pyspark.sql.pandas.types import to_arrow_schema

    out_schema = schema if isinstance(schema, T.StructType) else T._parse_datatype_string(schema)
    names = [f.name for f in out_schema.fields]
    arrow_schema = to_arrow_schema(out_schema)

    def run(batches):
        import pyarrow as pa

        for batch in batches:
            rows = [fn(r) for r in batch.to_pylist()]
            yield pa.RecordBatch.from_pylist([{n: r.get(n) for n in names} for r in rows], schema=arrow_schema)

    return df.mapInArrow(run, out_schema)


def sql_over_frames(
    spark: SparkSession, query: str, frames: dict[str, DataFrame], params: dict | None = None
) -> DataFrame:
    """Run Spark SQL over DataFrames bound to aliases.

    Uses the DataFrame-argument form of ``spark.sql`` so no temporary view is
    left behind in the session.
    """
    return spark.sql(query, args=params, **frames)
