"""Crawling folders of CSV and nested JSON exports into the catalog."""

from __future__ import annotations

import json
import os
import uuid

import pytest

from tidepool.sources.crawler import CsvClassifier, crawl_csv, crawl_json


@pytest.fixture()
def database():
    return f"zone_{uuid.uuid4().hex[:8]}"


def put(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as file:
        file.write(text)


def found(rows):
    return {(r.column_path, r.data_type, r.is_partition) for r in rows.collect()}


def test_csv_names_come_from_the_classifier(spark, tmp_out, database):
    put(f"{tmp_out}/sales/year=2020/a.csv", 'c0|c1|c2\n1|2.5|\n-2|3|"x|y"\n')
    put(f"{tmp_out}/sales/year=2021/b.csv", "c0|c1|c2\n3||z\n")
    told = CsvClassifier(["id", "amount", "note"], "|")
    crawl = lambda: crawl_csv(spark, f"{tmp_out}/sales", database, "raw_", told)
    assert found(crawl()) == {("id", "bigint", False), ("amount", "double", False), ("note", "string", False), ("year", "string", True)}
    table = lambda: {tuple(r) for r in spark.table(f"{database}.raw_sales").collect()}
    assert table() == {(1, 2.5, None, "2020"), (-2, 3.0, "x|y", "2020"), (3, None, "z", "2021")}
    # Another year has come, one has gone, and a column holds text now.
    put(f"{tmp_out}/sales/year=2022/c.csv", "c0|c1|c2\nx4|1|\n")
    os.rename(f"{tmp_out}/sales/year=2020", f"{tmp_out}/gone")
    assert ("id", "string", False) in found(crawl())
    assert table() == {("3", None, "z", "2021"), ("x4", 1.0, None, "2022")}
    os.rename(f"{tmp_out}/sales/year=2021", f"{tmp_out}/gone_too")
    crawl()
    assert [r[0] for r in spark.sql(f"SHOW PARTITIONS {database}.raw_sales").collect()] == ["year=2022"]


def test_nested_json_is_merged_into_one_schema(spark, tmp_out, database):
    # Made-up items: missing keys, mixed types, lists of objects, and a cut-off file.
    first = [{"id": 1, "big": 2**70, "info": {"tags": ["a", None], "size": 1}}, {"id": 2, "mixed": 1, "none": None, "ok": True}]
    second = [{"id": None, "info": {"size": 1.5, "parts": [{"n": 1}, {"m": "x"}]}, "mixed": {"deep": 1}}, "not an object"]
    put(f"{tmp_out}/docs/day=2024-01-01/a.json", json.dumps(first))
    put(f"{tmp_out}/docs/day=2024-01-02/b.json", json.dumps({"items": second}, indent=2))
    put(f"{tmp_out}/docs/day=2024-01-02/c.json", '[{"cut": 1')
    got = found(crawl_json(spark, f"{tmp_out}/docs", database))
    assert got == {(p, t, False) for p, t in {
        "id": "bigint", "big": "double", "info": "struct", "info.tags": "array", "info.tags[]": "string", "info.size": "double",
        "info.parts": "array", "info.parts[]": "struct", "info.parts[].n": "bigint", "info.parts[].m": "string",
        "mixed": "string", "none": "string", "ok": "boolean",
    }.items()} | {("day", "string", True)}
    rows = spark.table(f"{database}.docs").where("id = 1").select("id", "info.tags", "day").collect()
    assert [tuple(r) for r in rows] == [(1, ["a", None], "2024-01-01")]
    assert spark.table(f"{database}.docs").count() == 4
    empty = f"{tmp_out}/none"
    put(f"{empty}/a.json", "{}")
    assert found(crawl_json(spark, empty, database)) == set()
