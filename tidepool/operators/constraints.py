"""Check rows against what a target table's definition demands.

``enforce_constraints`` splits a DataFrame into rows the target accepts and
rows it would refuse, each refused row carrying every reason.  Nothing is
dropped: accepted plus refused equals the input.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.operators.transforms import q

INT32_MIN, INT32_MAX = -(2**31), 2**31 - 1


@dataclass
class ColumnRule:
    """Constraints of one target column."""

    name: str
    max_length: int | None = None
    int32_text: bool = False
    int32: bool = False
    not_null: bool = False
    reasons: dict[str, str] = field(default_factory=dict)


def _reason(rule: ColumnRule, kind: str, default: str) -> str:
    return rule.reasons.get(kind, default)


def constraint_reasons(rules: Sequence[ColumnRule], duplicate: Column | None = None) -> Column:
    """A sorted array of distinct reasons why a row is refused (empty if none)."""
    checks: list[Column] = []
    for rule in rules:
        c = F.col(q(rule.name))
        if rule.not_null:
            checks.append(F.when(c.isNull(), F.lit(_reason(rule, "null", f"null_{rule.name}"))))
        if rule.int32:
            checks.append(
                F.when(c.isNotNull() & ((c < INT32_MIN) | (c > INT32_MAX)), F.lit(_reason(rule, "range", f"{rule.name}_out_of_range")))
            )
        if rule.int32_text:
            ok = (c == F.lit("")) | (c.rlike(r"^[0-9]+\z") & c.try_cast("int").isNotNull())
            checks.append(F.when(c.isNotNull() & ~ok, F.lit(_reason(rule, "int", f"{rule.name}_not_integer"))))
        if rule.max_length is not None:
            checks.append(
                F.when(F.length(c) > rule.max_length, F.lit(_reason(rule, "length", f"{rule.name}_too_long")))
            )
    if duplicate is not None:
        checks.append(F.when(duplicate, F.lit("duplicate_id")))
    return F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))


def with_key_counts(df: DataFrame, key: str) -> DataFrame:
    """Add ``_key_rows``: how many rows share this row's non-null key.

    Counts come from an aggregate with a map-side partial step, joined back
    on the key; AQE splits the partition of a key that holds a large share of
    the rows.  Rows with a NULL key skip the join (they would otherwise all
    meet in one task) and get NULL.
    """
    k = F.col(q(key))
    counts = df.where(k.isNotNull()).groupBy(k.alias("_key")).agg(F.count(F.lit(1)).alias("_key_rows"))
    keyed = df.where(k.isNotNull()).join(counts, k == F.col("_key"), "left").drop("_key")
    unkeyed = df.where(k.isNull()).withColumn("_key_rows", F.lit(None).cast("bigint"))
    return keyed.unionByName(unkeyed)


def enforce_constraints(
    df: DataFrame, rules: Sequence[ColumnRule], primary_key: str | None = None
) -> tuple[DataFrame, DataFrame]:
    """(accepted, refused); refused rows carry a ``reasons`` array.

    With a ``primary_key``, a key held by more than one row refuses all of
    its rows.
    """
    if primary_key:
        counted = with_key_counts(df, primary_key)
        checked = counted.withColumn("reasons", constraint_reasons(rules, F.col("_key_rows") > 1)).drop("_key_rows")
    else:
        checked = df.withColumn("reasons", constraint_reasons(rules))
    accepted = checked.where(F.size("reasons") == 0).drop("reasons")
    refused = checked.where(F.size("reasons") > 0)
    return accepted, refused
