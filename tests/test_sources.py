"""Sources: CSV round trips with invented odd rows, delivered-file splitting,
schema drift by name, and the strict JSON payload check."""

from __future__ import annotations

import csv
import json

from pyspark.sql import functions as F

from tidepool.functions.payloads import json_object, payload_status
from tidepool.sources.catalog import recrawl_evolve_schema
from tidepool.sources.records import scan_json_records

ODD_TEXT = [
    ("a,b", "", None, " lead", "trail "),
    ('q"x', "NA", "'Q'", "line\nbreak", "12.0"),
    ("", "  ", "x", None, ""),
]


def test_delivered_files_split_back_to_back_objects(spark, tmp_out):
    import os

    # Made-up payloads, including braces and "}{" inside strings.
    objs = [{"id_str": "1", "text": "a}{b"}, {"id_str": "2", "text": "{x}"}, {"id_str": "3"}, {"text": None, "id_str": "4"}]
    os.makedirs(f"{tmp_out}/files/file_no=0")
    os.makedirs(f"{tmp_out}/files/file_no=1")
    with open(f"{tmp_out}/files/file_no=0/part.txt", "w") as fh:
        fh.write("".join(json.dumps(o) for o in objs))
    with open(f"{tmp_out}/files/file_no=1/part.txt", "w") as fh:
        fh.write("\n".join(json.dumps(o) for o in objs) + "\n")
    got = sorted(
        (r.file_no, r.position, r.id_str, r.text)
        for r in scan_json_records(spark, f"{tmp_out}/files", ["id_str", "text"]).collect()
    )
    want = sorted((f, i, o["id_str"], o.get("text")) for f in (0, 1) for i, o in enumerate(objs))
    assert got == want


def test_strict_payload_status(spark):
    # Made-up payload bytes: valid, trailing text, arrays, cut-off and invalid UTF-8.
    payloads = [b'{"a":1}', b' {"a":1}\n', b'{"a":1}{"b":2}', b'{"a":1} x', b"[1]", b"3", b'{"a":', b"\xff\xfe", b"{}", b'{"a":1},0]']
    df = spark.createDataFrame([(p,) for p in payloads], "data binary")
    _, _, status = payload_status(F.col("data"))
    got = [r[0] for r in df.select(status).collect()]
    assert got == ["ok", "ok", "bad_json", "bad_json", "bad_json", "bad_json", "bad_json", "bad_utf8", "ok", "bad_json"]
    assert df.select(json_object(F.lit('{"k": [1, {"z": null}]}')).isNotNull()).first()[0]


def test_recrawl_tells_files_of_the_same_name_apart(spark, tmp_out):
    from pathlib import Path

    from tidepool.sources.catalog import recrawl_evolve_schema

    for folder, text in {"a": "x,y\n1,2\n", "b b": "y,x\n3,4\n", "c": "x,y\n5,6\n"}.items():
        Path(tmp_out, folder).mkdir()
        Path(tmp_out, folder, "data.csv").write_text(text)
    merged = recrawl_evolve_schema(spark, tmp_out, "crawl_test.same_names")
    assert sorted((r.x, r.y) for r in merged.collect()) == [("1", "2"), ("4", "3"), ("5", "6")]


def test_objects_after_a_broken_one_are_read(spark):
    from tidepool.sources.records import split_json_objects

    # The texts are broken on purpose.
    files = spark.createDataFrame([('{"a":1}{"a":oops}{"a":2}',), ('{"a":1}\n{"a":\n{"a":3}\n',)], "value string")
    got = [(r.position, r.object) for r in split_json_objects(files.coalesce(1)).collect()]
    assert got == [(0, '{"a":1}'), (1, None), (2, '{"a":2}'), (0, '{"a":1}'), (1, None), (2, '{"a":3}')]


def test_recrawl_opens_only_new_and_changed_files(spark, tmp_out, monkeypatch):
    from pathlib import Path

    from tidepool.sources import catalog

    opened, first_line = [], catalog.with_first_line
    monkeypatch.setattr(catalog, "with_first_line", lambda files: opened.append({r.path.rsplit("/", 1)[1] for r in files.collect()}) or first_line(files))
    crawl = lambda **more: catalog.recrawl_evolve_schema(spark, f"{tmp_out}/in", "crawl_test.manifest", **more)
    rows = lambda df: sorted((tuple(r) for r in df.select("x", "y", "`z,z`", *(["w"] if "w" in df.columns else [])).collect()), key=repr)
    folder = Path(tmp_out, "in")
    folder.mkdir()
    folder.joinpath("a.csv").write_text("x,y\n1,2\n")
    folder.joinpath("it's b.csv").write_text('Y,"z,z"\n3,4\n')
    assert rows(crawl()) == [("1", "2", None), (None, "3", "4")]
    folder.joinpath("a.csv").write_text("y,x\n20,10\n5,\n")
    folder.joinpath("c.csv").write_text("w\n7\n")
    folder.joinpath("it's b.csv").rename(Path(tmp_out, "taken away.csv"))
    merged = crawl()
    assert merged.columns == ["Y", "z,z", "x", "w"]
    assert rows(merged) == sorted([("10", "20", None, None), (None, "5", None, None), (None, None, None, "7")], key=repr)
    assert sorted(crawl(policy="replace").columns) == ["w", "x", "y"]
    assert opened == [{"a.csv", "it's b.csv"}, {"a.csv", "c.csv"}, set()]
    assert "a.csv" not in spark.sql("SHOW CREATE TABLE crawl_test.manifest").first()[0]
