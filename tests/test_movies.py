"""Movie document jobs against a plain-Python statement of the rules."""

from __future__ import annotations

import datetime
import decimal
import hashlib
import json
import random
from collections import Counter

import pytest

from tests.conftest import data_dir

from tests.post_rules import load
from tidepool.functions.json_items import split_items
from tidepool.operators import nested
from tidepool.plans import movies

CHECKS = [("year", None), ("title", None), ("info", None), ("genres", "info"), ("directors", "info"), ("actors", "info"), ("rank", "info")]
REASONS = ["missing_year", "missing_title", "missing_info", "missing_genres", "missing_directors", "missing_actors", "missing_rank"]


def items_of(body: str):
    try:
        doc = json.loads(body, parse_float=decimal.Decimal)
    except ValueError:
        return None
    if isinstance(doc, list):
        return doc
    if isinstance(doc, dict) and isinstance(doc.get("movies"), list):
        return doc["movies"]
    return None


def reason(item) -> str | None:
    if not isinstance(item, dict):
        return "missing_year"
    for (key, parent), why in zip(CHECKS, REASONS):
        holder = item if parent is None else item.get("info")
        if not isinstance(holder, dict) or key not in holder:
            return why
    if item["year"] is None or item["title"] is None:
        return "null_key"
    return None


def flat(item) -> tuple:
    info = item["info"]
    return (
        item["year"],
        item["title"],
        tuple(info["genres"]) if info["genres"] is not None else None,
        tuple(info["directors"]) if info["directors"] is not None else None,
        tuple(info["actors"]) if info["actors"] is not None else None,
        info["rank"],
        info.get("running_time_secs", -1),
        info.get("plot", "Unknown"),
    )


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def sf001(request):
    """The jobs are checked on the regular tables and on the copy with nulls and repeated keys."""
    return data_dir(request.param)


@pytest.fixture(scope="module")
def files(sf001):
    return load(sf001, "movie_files")


def test_rejected_items(spark, sf001, files):
    want = Counter()
    for f in files:
        items = items_of(f["body"])
        if items is None:
            want[(f["file_name"], None, "bad_file")] += 1
            continue
        for pos, item in enumerate(items):
            why = reason(item)
            if why:
                want[(f["file_name"], pos, why)] += 1
    got = Counter(tuple(r) for r in movies.items_rejected(spark, sf001).collect())
    assert got == want


def test_items_per_file(spark, sf001, files):
    want = {}
    for f in files:
        items = items_of(f["body"])
        if items is None:
            want[f["file_name"]] = (False, None, None)
        else:
            want[f["file_name"]] = (True, len(items), sum(1 for i in items if reason(i) is None))
    got = {r.file_name: (r.parsed, r["items"], r.valid) for r in movies.items_per_file(spark, sf001).collect()}
    assert got == want


def latest_items(files):
    best = {}
    for f in files:
        items = items_of(f["body"]) or []
        for pos, item in enumerate(items):
            if reason(item) is None:
                key = (item["year"], item["title"])
                order = (f["landed_at"], f["file_name"], pos)
                if key not in best or order > best[key][0]:
                    best[key] = (order, item)
    return {k: v[1] for k, v in best.items()}


def test_keyed_load_keeps_latest_and_reruns_unchanged(spark, sf001, files):
    want = Counter(flat(i) for i in latest_items(files).values())

    def got():
        return Counter(
            (r.year, r.title, tuple(r.genres) if r.genres is not None else None,
             tuple(r.directors) if r.directors is not None else None,
             tuple(r.actors) if r.actors is not None else None, r.rank, r.running_time_secs, r.plot)
            for r in movies.keyed_load(spark, sf001).collect()
        )

    assert got() == want
    assert got() == want


def test_scans_on_keyed_rows(spark, sf001, files):
    latest = latest_items(files)
    want_prefix = {k for k, i in latest.items() if k[1].startswith("The ") and k[0] >= 2000}
    assert {(r.year, r.title) for r in movies.prefix_scan(spark, sf001).collect()} == want_prefix
    want_rating = {
        (k[0], k[1], i["info"]["rating"])
        for k, i in latest.items()
        if k[1].startswith("R") and i["info"].get("rating") is not None and i["info"]["rating"] > 7
    }
    got = {(r.year, r.title, r.rating) for r in movies.rating_scan(spark, sf001).collect()}
    assert got == want_rating


def test_transformed_documents(spark, sf001, files, tmp_out):
    want = Counter()
    for f in files:
        for pos, item in enumerate(items_of(f["body"]) or []):
            if reason(item) is None:
                want[(f["file_name"], pos) + flat(item)] += 1
    got = Counter(
        (r.file_name, r.position, r.year, r.title, tuple(r.genres) if r.genres is not None else None,
         tuple(r.directors) if r.directors is not None else None,
         tuple(r.actors) if r.actors is not None else None, r.rank, r.running_time_secs, r.plot)
        for r in movies.transformed_documents(spark, sf001, out=f"{tmp_out}/docs").collect()
    )
    assert got == want


def test_copy_manifest_and_bytes(spark, sf001, files, tmp_out):
    manifest = {r.file_name: (r.bytes, r.sha256) for r in movies.copy_manifest(spark, sf001, destination=tmp_out).collect()}
    for f in files:
        data = f["body"].encode("utf-8")
        assert manifest[f["file_name"]] == (len(data), hashlib.sha256(data).hexdigest())
        with open(f"{tmp_out}/files/{f['file_name']}", "rb") as fh:
            assert fh.read() == data


def test_genre_summary(spark, sf001, files):
    per_genre: dict = {}
    for item in latest_items(files).values():
        for g in set(item["info"]["genres"] or []):
            if g is None:
                continue
            items, years, ranks = per_genre.setdefault(g, [0, set(), []])
            per_genre[g][0] += 1
            years.add(item["year"])
            if item["info"]["rank"] is not None:
                ranks.append(item["info"]["rank"])
    want = {g: (n, len(ys), round(sum(rs) / len(rs), 9) if rs else None) for g, (n, ys, rs) in per_genre.items()}
    got = {r.genre: (r["items"], r.years, round(r.mean_rank, 9) if r.mean_rank is not None else None) for r in movies.genre_summary(spark, sf001).collect()}
    assert got == want


def test_long_bodies_are_read_item_by_item(spark, sf001, files, monkeypatch):
    want = sorted(map(repr, movies.items_rejected(spark, sf001).collect())), sorted(map(repr, movies.items_per_file(spark, sf001).collect()))
    monkeypatch.setattr(nested, "WHOLE_BODY_BYTES", 10_000)
    assert sum(len(f["body"].encode()) > 10_000 for f in files) > 3
    assert want == (sorted(map(repr, movies.items_rejected(spark, sf001).collect())), sorted(map(repr, movies.items_per_file(spark, sf001).collect())))


def test_items_of_odd_documents():
    texts = ["[]", " [ ] ", '[1,{"a":[1,2]} , "x]"]\n', '{"a":1,"movies": [ {"q":"\\u00e9"} ], "b":[3]}', '{"movies":1}', "{}", "[1,2", "[1,]", "[1] x"]
    texts += ['{"a":1,}', '{"movies":[1],"movies":[2,3]}', '{"movies":[1],"movies":5}', "{a:1}", "", '"x"', "[1 2]", '{"a" 1}', "{1:2}", ",", "[,1]", "[" * 100_000]
    for text in texts:
        found = split_items(text, "movies")
        assert (None if found is None else list(map(json.loads, found))) == (None if len(text) > 999 else items_of(text))
    assert split_items("[NaN]", "movies") is None


def test_body_larger_than_a_variant(spark):
    movie = lambda i: json.dumps({"year": i, "title": f"t{i}", "info": {"genres": [], "directors": [], "actors": [], "rank": i, "plot": "x" * 1_000}})
    body = "[" + ",".join(map(movie, range(20_000))) + "]"
    docs = nested.document_items(spark.createDataFrame([("big", body)], "file_name string, body string"))
    found = nested.flat_items(docs, ["file_name"]).where("reason IS NULL").selectExpr("count(*)", "sum(rank)", "sum(length(plot))").first()
    assert tuple(found) == (20_000, sum(range(20_000)), 20_000_000)


def test_ratings_are_compared_before_they_are_rounded(spark, tmp_out):
    info = '{"genres": [], "directors": [], "actors": [], "rank": 1, "rating": %s}'
    movie = lambda title, rating: f'{{"year": 1990, "title": "{title}", "info": {info % rating}}}'
    body = "[" + ",".join([movie("Ra", "7.0000001"), movie("Rb", "7.0"), movie("Rc", "7.25"), movie("Rd", "null")]) + "]"
    rows = [("f", datetime.datetime(2024, 1, 1), body)]
    spark.createDataFrame(rows, "file_name string, landed_at timestamp, body string").write.parquet(f"{tmp_out}/movie_files.parquet")
    got = movies.rating_scan(spark, tmp_out).collect()
    assert sorted((r.title, str(r.rating)) for r in got) == [("Ra", "7.000000"), ("Rc", "7.250000")]


def test_scans_read_the_stored_table_by_year(spark, sf001, capsys):
    movies.prefix_scan(spark, sf001, min_year=2010).explain()
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(year" in plan and "StringStartsWith(title,The )" in plan and "parse_json" not in plan


def test_changes_replay_the_puts(spark):
    """Made-up puts: repeats, nulls, and lists that differ in order only."""
    rng = random.Random(8)
    items = [(None, 1), (["a", "b"], 1), (["b", "a"], 1), (["a", "b"], None), ([None], 2)]
    puts = [(i // 7, i, rng.choice([2000, None]), rng.choice(["T", "t"]), *rng.choice(items)) for i in range(300)]
    df = spark.createDataFrame(puts, "at int, position int, year int, title string, genres array<string>, rank int")
    stored, want = {}, []
    for at, position, year, title, *item in puts:
        old = stored.get((year, title))
        if old != item:
            want.append((at, position, year, title, "MODIFY" if old else "INSERT", old and tuple(old), tuple(item)))
        stored[year, title] = item
    got = movies.changes(df, ["year", "title"], ["at", "position"], ["genres", "rank"]).orderBy("position").collect()
    assert [(*r[:5], r[5] and tuple(r[5]), tuple(r[6])) for r in got] == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_change_feed_ends_in_the_keyed_table(spark, scale):
    tables = data_dir(scale)
    feed = movies.change_feed(spark, tables).orderBy("landed_at", "file_name", "position").collect()
    last = {}
    for r in feed:
        assert (r.change == "INSERT") == ((r.year, r.title) not in last)
        assert r.old_item == last.get((r.year, r.title))
        last[r.year, r.title] = r.new_item
    table = {(r.year, r.title): tuple(r[2:]) for r in movies.keyed_load(spark, tables).collect()}
    assert table == {k: tuple(v) for k, v in last.items()}
