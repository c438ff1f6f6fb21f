"""Shards along a Hilbert curve through several metadata dimensions.

Each dimension is quantised to a few bits.  Rows sorted by their cell's place
on the curve and cut into runs give shards that each cover a compact region,
so that filters on any of the dimensions skip most shards.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.llm.common import read, staged
from tidepool.operators.numbering import number_within_groups
from tidepool.session import new_run_dir


def hilbert_cells(spark: SparkSession, dimensions: int, bits: int) -> DataFrame:
    """``cell`` and its ``place`` on the curve, for a grid of ``2 ** bits`` steps a side.

    ``cell`` holds the coordinates one after another, the first in the highest
    bits.  The place comes from Skilling's transform of the coordinates.
    """
    names = [f"x{i}" for i in range(dimensions)]
    coordinate = lambda i: F.shiftright("cell", bits * (dimensions - 1 - i)).bitwiseAND((1 << bits) - 1)
    grid = spark.range(1 << (bits * dimensions), numPartitions=1).withColumnRenamed("id", "cell")
    grid = grid.select("cell", *(coordinate(i).alias(names[i]) for i in range(dimensions)))
    for level in range(bits - 1, 0, -1):
        step, low = 1 << level, (1 << level) - 1
        for i in range(dimensions):
            here, first = F.col(names[i]), F.col("x0")
            swapped = first.bitwiseXOR(here).bitwiseAND(low)
            flip = here.bitwiseAND(step) != 0
            changed = {"x0": F.when(flip, first.bitwiseXOR(F.lit(low))).otherwise(first.bitwiseXOR(swapped))}
            if i:
                changed[names[i]] = F.when(flip, here).otherwise(here.bitwiseXOR(swapped))
            grid = grid.withColumns(changed)
    for i in range(1, dimensions):
        grid = grid.withColumn(names[i], F.col(names[i]).bitwiseXOR(F.col(names[i - 1])))
    turned = F.lit(0).cast("long")
    for level in range(bits - 1, 0, -1):
        turned = turned.bitwiseXOR(F.when(F.col(names[-1]).bitwiseAND(1 << level) != 0, (1 << level) - 1).otherwise(0))
    grid = grid.withColumn("turned", turned)
    place = F.lit(0).cast("long")
    for level in range(bits - 1, -1, -1):
        for name in names:
            bit = F.shiftright(F.col(name).bitwiseXOR(F.col("turned")), level).bitwiseAND(1)
            place = place * 2 + bit
    return grid.select("cell", place.alias("place"))


def bucket(value: Column, bits: int) -> Column:
    """A category's step: a hash, so that equal values share a step; null is a value too."""
    return F.pmod(F.xxhash64(value), F.lit(1 << bits))


def magnitude(value: Column, bits: int) -> Column:
    """A size's step: half powers of two; null counts as 0."""
    return F.least(F.lit((1 << bits) - 1), F.floor(2 * F.log2(1 + F.coalesce(value, F.lit(0)) / 64))).cast("long")


def _placed(rows: DataFrame, steps: Sequence[Column], order: Sequence[str], bits: int) -> DataFrame:
    """Each row as ``row``, with its ``place`` on the curve and ``order`` as ``key0``, ``key1`` and so on."""
    cell = F.lit(0).cast("long")
    for step in steps:
        cell = cell * (1 << bits) + step
    # The grid has 2 ** (bits * dimensions) rows, whatever the data.
    grid = hilbert_cells(rows.sparkSession, len(steps), bits)
    kept = [F.col(f"`{c}`") for c in rows.columns if c.lower() not in ("shard", "slot")]
    keys = [F.col(f"`{c}`").alias(f"key{i}") for i, c in enumerate(order)]
    placed = rows.select(cell.alias("cell"), *keys, F.struct(*kept).alias("row"), F.lit(0).alias("all"))
    return placed.join(F.broadcast(grid), "cell")


def assign_shards(
    rows: DataFrame, steps: Sequence[Column], order: Sequence[str], shards: int, bits: int = 5
) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (from 0, without gaps).

    ``steps`` are the quantised dimensions, ``order`` the columns that order
    rows within a cell.  Row counts of the shards differ by one at most, and
    a shard covers a run of the curve.  Rows equal in all of ``order`` may
    swap places.  Columns named ``shard`` or ``slot`` are replaced.
    """
    placed = staged(_placed(rows, steps, order, bits), "curve")
    total = placed.count()
    numbered = number_within_groups(placed, "all", [F.col(c) for c in ("place", *(f"key{i}" for i in range(len(order))))])
    numbered = numbered.withColumn("shard", F.expr(f"int(((n - 1) * {shards}) div {max(total, 1)})"))
    first = F.expr(f"(bigint(shard) * {total} + {shards - 1}) div {shards}")
    return numbered.select("row.*", "shard", (F.col("n") - 1 - first).alias("slot"))


def write_shards(
    rows: DataFrame, path: str, steps: Sequence[Column], order: Sequence[str], shards: int, bits: int = 5
) -> DataFrame:
    """Write whole ``rows`` to ``path``, a folder ``shard=N`` for each shard, and return them as read from there.

    Files follow the curve, so that filters on a dimension skip most of them.
    Shards are those of ``assign_shards``, but rows equal in all of ``order``
    stay in one shard.  Only the sort columns are numbered; whole rows move
    once.  Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = rows.sparkSession
    placed = _placed(rows, steps, order, bits)
    keys = ["place", *(f"key{i}" for i in range(len(order)))]
    thin = staged(placed.select("all", *keys), "curve_keys")
    number = F.expr(f"int(((n - 1) * {shards}) div {max(thin.count(), 1)})")
    starts = number_within_groups(thin, "all", [F.col(c) for c in keys]).groupBy(number.alias("shard"))
    starts = starts.agg(F.min(F.struct(*keys)).alias("first")).agg(F.collect_list(F.struct("first", "shard")).alias("starts"))
    begun = F.filter("starts", lambda start: start["first"] <= F.struct(*keys))
    dealt = placed.crossJoin(F.broadcast(staged(starts, "curve_starts")))
    dealt = dealt.select("row", *keys, F.array_max(F.transform(begun, lambda start: start["shard"])).alias("shard"))
    dealt = dealt.repartitionByRange("shard", *keys).sortWithinPartitions("shard", *keys).select("row.*", "shard")
    dealt.write.partitionBy("shard").parquet(path)
    return spark.read.schema(dealt.schema).parquet(path)


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 24) -> DataFrame:
    """All documents written in shards along a curve through source, language and size; a digest stands for each text."""
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size")
    digest = F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).alias("text_crc32")
    docs = read(spark, tables_dir, "documents").select("*", size, digest)
    steps = [bucket(F.col("source"), 5), bucket(F.col("lang"), 5), magnitude(F.col("size"), 5)]
    order = ["text_crc32", "doc_id"]
    written = write_shards(docs, new_run_dir(spark, "llm", "shards"), steps, order, shards)
    found = _placed(written.select("doc_id", "source", "lang", size, digest, F.col("shard").alias("in_shard")), steps, order, 5)
    found = found.select("row.*", "place")
    placed = number_within_groups(found, "in_shard", [F.col(c) for c in ("place", *order)])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("in_shard").alias("shard"),
        (F.col("n") - 1).alias("slot"), F.lit(None).cast("int").alias("grown_shard"),
    )
