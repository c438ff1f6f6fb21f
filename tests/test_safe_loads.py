"""Loads and streams that are interrupted, repeated or fed unusual values."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from tidepool.functions.parsing import integer_text
from tidepool.operators.numbering import number_within_groups
from tidepool.operators.posts import split_created_at
from tidepool.sinks.tables import create_table_if_absent, merge_by_key, truncate_and_load, upsert_keyed_table
from tidepool.streaming.delivery import capture_bounded, deliver_buffered, read_delivered_records, read_delivered_lines, record_stream
from tidepool.streaming.records import sequence_order


@pytest.fixture()
def name():
    return f"t_{uuid.uuid4().hex[:8]}"


def put(spark, table, out, rows):
    df = spark.createDataFrame(rows, "part string, k int, v int")
    return upsert_keyed_table(spark, df, table, out, ["part", "k"], ["v"], ["part"])


def test_upsert_keeps_rows_of_unusual_partitions(spark, tmp_out, name):
    put(spark, name, tmp_out, [("a:b", 1, 1), (None, 1, 1), ("x y", 1, 1), ("it's", 1, 1), ("c", 9, 9)])
    got = put(spark, name, tmp_out, [("a:b", 2, 2), (None, 2, 2), ("x y", 1, 5), ("it's", 2, 2), ("new", 1, 1)])
    want = {("a:b", 1, 1), ("a:b", 2, 2), (None, 1, 1), (None, 2, 2), ("x y", 1, 5), ("it's", 1, 1), ("it's", 2, 2), ("c", 9, 9), ("new", 1, 1)}
    assert {(r.part, r.k, r.v) for r in got.collect()} == want and got.count() == len(want)


def test_upsert_stopped_between_catalog_calls_loses_nothing(spark, tmp_out, name, monkeypatch):
    put(spark, name, tmp_out, [("a", 1, 1), ("b", 1, 1)])
    run, seen = type(spark).sql, []

    def stop(self, query, *args, **kwargs):
        if "SET LOCATION" in query:
            seen.append(query)
            if len(seen) == 2:
                raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stop)
    with pytest.raises(RuntimeError):
        put(spark, name, tmp_out, [("a", 2, 2), ("b", 2, 2)])
    monkeypatch.undo()
    spark.catalog.refreshTable(name)
    assert {(r.part, r.k) for r in spark.table(name).collect()} >= {("a", 1), ("b", 1)}
    assert put(spark, name, tmp_out, [("a", 2, 2), ("b", 2, 2)]).count() == 4


def test_unpartitioned_merge_never_drops_the_table(spark, tmp_out, name, monkeypatch):
    rows = lambda ids, v: spark.createDataFrame([(i, v) for i in ids], "k int, v int")
    load = lambda ids, v, turn: merge_by_key(spark, rows(ids, v), name, tmp_out, ["k"], f"{tmp_out}/staging{turn}")
    load(range(10), 0, 0)
    run = type(spark).sql

    def stop(self, query, *args, **kwargs):
        assert "DROP TABLE" not in query
        if "LOCATION" in query:
            raise RuntimeError("stopped")
        return run(self, query, *args, **kwargs)

    monkeypatch.setattr(type(spark), "sql", stop)
    with pytest.raises(RuntimeError):
        load([3], 1, 1)
    with pytest.raises(RuntimeError):
        upsert_keyed_table(spark, rows([3], 1), name, tmp_out, ["k"], ["v"])
    monkeypatch.undo()
    assert spark.table(name).count() == 10
    assert {tuple(r) for r in load([3, 10], 1, 2).collect()} == {(i, int(i in (3, 10))) for i in range(11)}
    assert upsert_keyed_table(spark, rows([4], 5), name, tmp_out, ["k"], ["v"]).where("v = 5").count() == 1


def test_row_that_changes_partition_is_held_once(spark, tmp_out, name):
    def put_days(rows):
        df = spark.createDataFrame([(dt.date(2024, 1, d) if d else None, k, v) for d, k, v in rows], "day date, k int, v int")
        return {tuple(r)[1:] + (r.day and r.day.day,) for r in upsert_keyed_table(spark, df, name, tmp_out, ["k"], ["v"], ["day"]).select("day", "k", "v").collect()}

    put_days([(1, 1, 1), (2, 2, 1), (2, 3, 1), (None, 4, 1)])
    assert put_days([(5, 1, 2), (3, 2, 2), (3, 4, 2), (9, 3, 0)]) == {(1, 2, 5), (2, 2, 3), (3, 1, 2), (4, 2, 3)}
    assert put_days([(5, 1, 2)]) == {(1, 2, 5), (2, 2, 3), (3, 1, 2), (4, 2, 3)}
    assert {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()} == {"day=2024-01-02", "day=2024-01-03", "day=2024-01-05"}


def test_truncate_load_of_a_partitioned_table_leaves_only_new_rows(spark, tmp_out, name):
    spark.sql(f"CREATE TABLE {name} (x INT, p STRING) USING parquet PARTITIONED BY (p) LOCATION '{tmp_out}/t'")
    for rows in ([(1, "a"), (2, "b:c"), (3, None)], [(4, "b:c"), (5, "d")], []):
        assert truncate_and_load(spark, spark.createDataFrame(rows, "x long, p string"), name) == len(rows)
        assert {tuple(r) for r in spark.table(name).collect()} == set(rows)


def test_failed_truncate_load_leaves_the_table(spark, tmp_out, name):
    create_table_if_absent(spark, name, "x int", f"{tmp_out}/t")
    assert truncate_and_load(spark, spark.range(5).select(F.col("id").cast("int").alias("x")), name) == 5
    with pytest.raises(Exception):
        truncate_and_load(spark, spark.range(9).select(F.raise_error(F.lit("broken")).cast("int").alias("x")), name)
    assert spark.table(name).count() == 5


def records(spark, path, lines, first=0):
    rows = [(f"{first + i}", bytearray(line.encode()), dt.datetime(2024, 1, 1) + dt.timedelta(seconds=i)) for i, line in enumerate(lines)]
    spark.createDataFrame(rows, "sequence_number string, data binary, arrival_ts timestamp").coalesce(1).write.mode("append").parquet(path)


def test_one_long_record_does_not_split_the_rest(spark, tmp_out):
    lines = ["x" * 5000] + [f"line {i}" for i in range(60)]
    records(spark, f"{tmp_out}/in", lines)
    deliver_buffered(spark, record_stream(spark, f"{tmp_out}/in"), f"{tmp_out}/out", f"{tmp_out}/c", target_bytes=4000)
    delivered = read_delivered_lines(spark, f"{tmp_out}/out")
    assert sorted(r.value for r in delivered.collect()) == sorted(lines)
    assert delivered.select(F.input_file_name()).distinct().count() <= 3


def test_new_checkpoint_over_an_old_output_delivers(spark, tmp_out):
    for turn in range(2):
        records(spark, f"{tmp_out}/in{turn}", ["a", "b"], first=10 * turn)
        deliver_buffered(spark, record_stream(spark, f"{tmp_out}/in{turn}"), f"{tmp_out}/out", f"{tmp_out}/c{turn}")
    assert sorted(r.sequence_number for r in read_delivered_records(spark, f"{tmp_out}/out").collect()) == ["0", "1", "10", "11"]


def test_capture_takes_the_whole_window_however_short(spark, tmp_out):
    records(spark, f"{tmp_out}/in", list("abcdef"))
    capture_bounded(record_stream(spark, f"{tmp_out}/in"), f"{tmp_out}/out", f"{tmp_out}/c", dt.datetime(2024, 1, 1, 0, 0, 1), 1)
    assert spark.read.parquet(f"{tmp_out}/out").count() == 2


def test_values_at_the_edges(spark):
    numbers = ["9" * 70, "1" + "0" * 70, "0012", "7", "13"]
    ordered = spark.createDataFrame([(n,) for n in numbers], "n string").orderBy(sequence_order(F.col("n")))
    assert [r.n for r in ordered.collect()] == sorted(numbers, key=int)
    row = spark.createDataFrame([("12\n", "Foo Mar 06 20:13:05 +0000 2024", "Wed Mar 06 20:13:05 +0000 2024")], "i string, a string, b string")
    got = row.select(integer_text("i"), split_created_at(F.col("a"))["day"], split_created_at(F.col("b"))["day"]).first()
    assert tuple(got) == (None, None, 6)


def test_rows_without_a_group_are_numbered_too(spark):
    rows = spark.createDataFrame([("a", 2), ("a", 1), (None, 5), (None, 4)], "g string, o int")
    for offsets in (None, spark.createDataFrame([("a", 10), (None, 20)], "g string, _start long")):
        got = {(r.g, r.o): r.n for r in number_within_groups(rows, "g", [F.col("o")], offsets=offsets).collect()}
        more = offsets is not None
        assert got == {("a", 1): 1 + 10 * more, ("a", 2): 2 + 10 * more, (None, 4): 1 + 20 * more, (None, 5): 2 + 20 * more}
