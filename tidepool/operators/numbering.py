"""Dense numbering (1, 2, 3, ...) within groups, without a single-task sort.

``row_number()`` over a window partitioned by a low-cardinality group (three
shards, or one shard) sorts each group in one task.  Here the rows are range
partitioned over all tasks by (group, order), numbered inside each task, and
shifted by the counts of the earlier tasks.  The only data that meets in one
place is one count per (task, group) pair.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_LOW_BITS = (1 << 33) - 1


def number_within_groups(
    df: DataFrame, group: str, order: Sequence[Column], name: str = "n", offsets: DataFrame | None = None
) -> DataFrame:
    """Add column ``name`` = position of the row within its ``group`` in ``order``.

    ``order`` must be a total order for reproducible numbers (rows that tie
    completely are interchangeable).  ``offsets`` may hold ``(group,
    _start)`` to continue numbering after ``_start``.  The tagged rows are
    checkpointed to the shared checkpoint folder so that the numbering and
    the counts read the same rows even if a task is recomputed.
    """
    ordered = df.repartitionByRange(F.col(group), *order).sortWithinPartitions(F.col(group), *order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_pid", F.shiftrightunsigned(F.col("_mid"), 33))
    runs = tagged.groupBy("_pid", group).agg(F.count(F.lit(1)).alias("_cnt"), F.min("_mid").alias("_first"))
    earlier = Window.partitionBy(group).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("_before", F.coalesce(F.sum("_cnt").over(earlier), F.lit(0)))
    if offsets is not None:
        runs = runs.join(offsets, runs[group].eqNullSafe(offsets[group]), "left").drop(offsets[group]).withColumn(
            "_before", F.col("_before") + F.coalesce(F.col("_start"), F.lit(0))
        )
    runs = runs.select(F.col("_pid").alias("_run"), F.col(group).alias("_group"), "_before", "_first")
    numbered = tagged.join(runs, (F.col("_pid") == F.col("_run")) & F.col(group).eqNullSafe(F.col("_group")))
    pos = F.col("_before") + (F.col("_mid") - F.col("_first")) + F.lit(1)
    return numbered.withColumn(name, pos.cast("bigint")).drop("_pid", "_mid", "_run", "_group", "_before", "_first")
