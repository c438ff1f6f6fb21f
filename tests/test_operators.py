"""Record operators on small invented rows."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import pytest
from pyspark.sql import functions as F

from tidepool.operators.nested import floats_to_decimal
from tidepool.operators.numbering import number_within_groups
from tidepool.operators.transforms import (
    add_fields,
    apply_mapping,
    drop_duplicates,
    drop_fields,
    duplicate_report,
    filter_year_between,
    latest_rows,
    map_records,
    recode_values,
    rename_fields,
    sql_over_frames,
    stratified_sample,
    union_frames,
)
from tidepool.sinks.tables import latest_per_key, preview_table, upsert_keyed_table


@pytest.fixture()
def people(spark):
    # Made-up rows with a duplicate, a NULL and quoted column names.
    return spark.createDataFrame(
        [(1, "a", 0, "2020-01-01 10:00:00"), (1, "a", 0, "2020-01-01 10:00:00"), (2, None, 1, "bad"), (3, "c", 5, None)],
        "`'id'` int, name string, flag bigint, ts string",
    )


def test_mapping_drop_rename_add(spark, people):
    mapped = apply_mapping(
        people,
        [("'id'", "int", "id", "long"), ("ts", "string", "ts", "timestamp"), ("missing", "string", "m", "string")],
        formats={"ts": "yyyy-MM-dd HH:mm:ss"},
    )
    assert mapped.columns == ["id", "ts", "m"]
    assert [r.ts for r in mapped.collect()] == [dt.datetime(2020, 1, 1, 10), dt.datetime(2020, 1, 1, 10), None, None]
    with pytest.raises(KeyError):
        apply_mapping(people, [("missing", "string", "m", "string")], strict=True)
    with pytest.raises(TypeError):
        apply_mapping(people, [("flag", "bigint", "flag", "binary")])
    assert drop_fields(people, ["name", "absent"]).columns == ["'id'", "flag", "ts"]
    assert rename_fields(people, {"name": "who", "absent": "x"}).columns == ["'id'", "who", "flag", "ts"]
    added = add_fields(people, constants={"ENTITY_TYPE": "customer"}, copies={"EVENT_ID": "name"})
    assert {(r.ENTITY_TYPE, r.EVENT_ID) for r in added.collect()} == {("customer", "a"), ("customer", None), ("customer", "c")}


def test_recode_and_dedup(spark, people):
    coded = recode_values(people, "flag", {0: "legit", 1: "fraud"}, target="label")
    assert [r.label for r in coded.orderBy("`'id'`", "flag").collect()] == ["legit", "legit", "fraud", None]
    assert drop_duplicates(people).count() == 3
    assert tuple(duplicate_report(people).first()) == (4, 3, 1)


def test_year_filter_bounds(spark):
    df = spark.createDataFrame([(dt.datetime(y, 6, 1),) for y in range(2009, 2016)], "ts timestamp")
    assert sorted(r.ts.year for r in filter_year_between(df, "ts", [2010, 2014]).collect()) == [2011, 2012, 2013]
    assert filter_year_between(df, "ts", [2012, 2013]).count() == 0
    with pytest.raises(ValueError):
        filter_year_between(df, "ts", [2012])


def test_union_map_and_sql(spark, people):
    a = people.select("name")
    assert union_frames(a, a).count() == 8
    assert union_frames(a, a, distinct=True).count() == 3
    out = map_records(people, lambda r: {"id": r["'id'"] * 10, "name": (r["name"] or "?").upper()}, "id int, name string")
    assert sorted(tuple(r) for r in out.collect()) == [(10, "A"), (10, "A"), (20, "?"), (30, "C")]
    got = sql_over_frames(spark, "SELECT name, COUNT(*) AS n FROM {t} WHERE flag >= :lo GROUP BY name", {"t": people}, {"lo": 0})
    assert sorted((r.name or "", r.n) for r in got.collect()) == [("", 1), ("a", 2), ("c", 1)]


def test_latest_rows_and_sample_stability(spark):
    df = spark.range(1000).select((F.col("id") % 3).cast("string").alias("label"), F.col("id"))
    top = latest_rows(df, [F.col("id").desc()], 5).collect()
    assert [(r.rank, r.id) for r in top] == [(1, 999), (2, 998), (3, 997), (4, 996), (5, 995)]
    sizes = {"0": 4, "1": 1000, "9": 3}
    a = sorted(r.id for r in stratified_sample(df, "label", sizes, 7).collect())
    b = sorted(r.id for r in stratified_sample(df.repartition(5), "label", sizes, 7).collect())
    assert a == b and len(a) == 4 + 333
    assert sorted(r.id for r in stratified_sample(df, "label", sizes, 8).collect()) != a


def test_number_within_groups_is_dense(spark):
    df = spark.range(5000).select((F.col("id") % 3).alias("g"), (F.col("id") * 7 % 5000).alias("k"))
    out = number_within_groups(df.repartition(6), "g", [F.col("k")], "n").collect()
    by_group = {}
    for r in out:
        by_group.setdefault(r.g, []).append((r.k, r.n))
    for rows in by_group.values():
        rows.sort()
        assert [n for _, n in rows] == list(range(1, len(rows) + 1))


def test_keyed_upsert_replaces_whole_items(spark, tmp_out):
    first = spark.createDataFrame([(2000, "A", "x", 1), (2000, "B", "y", 1), (2001, "C", "z", 1)], "year int, title string, v string, o int")
    upsert_keyed_table(spark, first, "kv.items", f"{tmp_out}/t", ["year", "title"], ["o"], ["year"])
    second = spark.createDataFrame([(2000, "A", None, 2), (2002, "D", "w", 1), (2000, "B", "old", 0)], "year int, title string, v string, o int")
    upsert_keyed_table(spark, second, "kv.items", f"{tmp_out}/t", ["year", "title"], ["o"], ["year"])
    upsert_keyed_table(spark, second, "kv.items", f"{tmp_out}/t", ["year", "title"], ["o"], ["year"])
    got = sorted(tuple(r) for r in spark.table("kv.items").select("year", "title", "v", "o").collect())
    assert got == [(2000, "A", None, 2), (2000, "B", "y", 1), (2001, "C", "z", 1), (2002, "D", "w", 1)]
    assert preview_table(spark, "kv.items", 2, [F.col("title")]).count() == 2


def test_latest_per_key_with_hot_key(spark):
    df = spark.range(20000).select(F.when(F.col("id") % 3 == 0, F.lit(0)).otherwise(F.col("id")).alias("k"), F.col("id").alias("o"))
    out = {r.k: r.o for r in latest_per_key(df, ["k"], ["o"]).collect()}
    assert out[0] == 19998 and len(out) == 20000 - 6667 + 1


def test_floats_become_exact_decimals_at_every_depth(spark):
    schema = "x double, xs array<float>, m map<string,struct<y: double, n: int>>, s string"
    df = spark.createDataFrame([(1.25, [0.1, None, float("inf")], {"a": (0.1 + 0.2, 7)}, "0.5"), (None, None, None, None), (1e-19, [], {}, "")], schema)
    out = floats_to_decimal(df)
    assert out.dtypes[:2] == [("x", "decimal(38,18)"), ("xs", "array<decimal(38,18)>")]
    first, empty, small = out.collect()
    assert first.x == decimal.Decimal("1.25") and first.xs == [decimal.Decimal("0.1"), None, None]
    assert (first.m["a"].y, first.m["a"].n, first.s) == (decimal.Decimal("0.30000000000000004"), 7, "0.5")
    assert tuple(empty) == (None,) * 4 and tuple(small) == (None, [], {}, "")


def test_keyed_upsert_with_empty_batch_changes_nothing(spark, tmp_out):
    first = spark.createDataFrame([(2000, "A", "x", 1)], "year int, title string, v string, o int")
    upsert_keyed_table(spark, first, "kv.empty_batch", f"{tmp_out}/t", ["year", "title"], ["o"], ["year"])
    upsert_keyed_table(spark, first.where(F.lit(False)), "kv.empty_batch", f"{tmp_out}/t", ["year", "title"], ["o"], ["year"])
    assert [tuple(r) for r in spark.table("kv.empty_batch").select("year", "title", "v", "o").collect()] == [(2000, "A", "x", 1)]


def test_sample_takes_the_rows_with_the_smallest_hashes(spark):
    df = spark.range(5000).select("id", F.when(F.col("id") % 50 == 0, "rare").when(F.col("id") % 7 > 0, "common").alias("label"), (F.col("id") % 900).alias("v"))
    sizes = {"rare": 300, "common": 1234, "absent": 5}
    rows = df.select("*", F.xxhash64(F.lit(3), "v").alias("key")).collect()
    want = []
    for label, size in sizes.items():
        want += sorted((r.key, r.v) for r in rows if r.label == label)[:size]
    got = stratified_sample(df, "label", sizes, 3, ["v"])
    assert got.columns == df.columns and sorted(r.v for r in got.collect()) == sorted(v for _, v in want)
    assert got.select("id").distinct().count() == len(want)
    assert stratified_sample(df, "label", {"rare": 0}, 3).count() == 0
