"""Jobs on distinct card transactions, and the forecast, hourly and decade reports."""

from __future__ import annotations

import datetime as dt
import math
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, duck, rows_of, sql_rows
from tidepool.functions.numbers import exact_decimal
from tidepool.plans import cards, forecast, movies, posts
from tidepool.plans.fraud import read_txns


def rounded(rows):
    return sorted((tuple(round(v, 6) + 0.0 if isinstance(v, float) else v for v in r) for r in rows), key=repr)


@pytest.mark.parametrize(
    "query, sql",
    [
        (lambda spark, tables: cards.latest_transactions(read_txns(spark, tables)), cards.LATEST_TRANSACTIONS_SQL),
        (cards.demand_series, cards.DEMAND_SERIES_SQL),
        (cards.split_drift, cards.SPLIT_DRIFT_SQL),
        (cards.velocity_features, cards.VELOCITY_FEATURES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert rounded(rows_of(query(spark, tables))) == rounded(sql_rows(tables, sql))


def test_exact_decimals(spark):
    values = [0.1234567, 2.0e-3, 1e19, 1e20, 1e-18, 1e-19, 2.0**-44, float("nan"), float("inf"), None, -0.0, 0.1 + 0.2]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, x double")
    got = {r.i: r.d for r in df.select("i", exact_decimal("x").alias("d")).collect()}
    fits = [0, 1, 2, 4, 10, 11]
    assert {i for i, d in got.items() if d is not None} == set(fits)
    assert all(got[i] == Decimal(repr(values[i])) for i in fits)


def test_keyed_load_twice_and_quarantine(spark, sf0001, tmp_out):
    first = rows_of(cards.keyed_load(spark, sf0001))
    assert rows_of(cards.keyed_load(spark, sf0001)) == first
    txns = read_txns(spark, sf0001)
    assert len(first) == txns.select("trans_num").distinct().count()
    broken = txns.selectExpr(*(f"double('inf') AS {c}" if c == "amt" else c for c in txns.columns))
    items, refused = cards.keyed_items(broken)
    assert items.isEmpty() and refused.count() == len(first)


def test_lookup_returns_all_items_of_the_requested_cards(spark, sf0001, capsys):
    stored = rows_of(cards.keyed_load(spark, sf0001))
    rows = read_txns(spark, sf0001).collect()

    def late(text):
        try:
            return dt.datetime.strptime(text or "", "%Y-%m-%d %H:%M:%S") > dt.datetime(2020, 8, 30)
        except ValueError:
            return False

    reported = {r.cc_num for r in rows if r.is_fraud == 1 and late(r.trans_date_trans_time)}
    assert rows_of(cards.reported_cards_lookup(spark, sf0001)) == [r for r in stored if r[0] in reported]
    card = stored[0][0]
    asked = spark.createDataFrame([(card,), (card,), (None,), (-1,)], "cc_num long")
    found = cards.reported_cards_lookup(spark, sf0001, asked.where(F.col("cc_num").isNull() | (F.col("cc_num") == card)))
    assert rows_of(found) == [r for r in stored if r[0] == card]
    found.explain()
    assert re.search(r"PartitionFilters: \[[^\]]*\(bucket#\d+ = \d+\)", capsys.readouterr().out)  # one bucket is read
    assert rows_of(cards.reported_cards_lookup(spark, sf0001, asked)) == rows_of(found)
    assert cards.reported_cards_lookup(spark, sf0001, asked.limit(0)).count() == 0


def test_fraud_scores_rank_frauds_first(spark):
    tables = data_dir("sf0.1")
    scores = {r.trans_num: r.fraud_score for r in cards.model_scoring(spark, tables).collect()}
    assert all(0 <= s <= 1 for s in scores.values())
    labels = duck(tables).execute(f"SELECT trans_num, is_fraud FROM ({cards.LATEST_TRANSACTIONS_SQL})").fetchall()
    fraud = [scores[t] for t, y in labels if t in scores and y == 1]
    legit = [scores[t] for t, y in labels if t in scores and y == 0]
    wins = sum((f > g) + 0.5 * (f == g) for f in fraud for g in legit)
    assert wins / (len(fraud) * len(legit)) >= 0.8
    with pytest.raises(ValueError):
        cards.model_scoring(spark, tables, dt.datetime(2021, 1, 1), dt.datetime(2020, 1, 1))


def test_forecast_of_a_held_out_year(spark):
    tables = data_dir("sf0.1")
    days = {r.timestamp: r.target_value for r in forecast.series_forecast(spark, tables).collect()}
    assert sorted(days) == [dt.date(2024, 1, 1) + dt.timedelta(i) for i in range(366)]
    points = duck(tables).execute(
        "SELECT CAST(ds AS DATE), y FROM series_points WHERE regexp_full_match(ds, '2024-[0-9]{2}-[0-9]{2}') AND isfinite(y)"
    ).fetchall()
    near = sum(abs(y - days[d]) <= 0.05 * abs(days[d]) for d, y in points)
    assert near >= 0.8 * len(points)


def test_forecast_without_history(spark, sf0001):
    rows = forecast.series_forecast(spark, sf0001, start=dt.date(1900, 1, 1), horizon=3).collect()
    assert len(rows) == 3 and all(math.isfinite(r.target_value) for r in rows)


def test_rank_trend_covers_the_keyed_table(spark, sf0001):
    keyed = movies.stored_items(spark, sf0001).collect()
    expected = {}
    for r in keyed:
        expected.setdefault(r.year // 10 * 10, []).append(r["rank"])
    got = {r.decade: (r["items"], r.mean_rank) for r in movies.rank_trend(spark, sf0001).collect()}
    assert got.keys() == expected.keys()
    for decade, ranks in expected.items():
        known = [x for x in ranks if x is not None]
        assert got[decade] == (len(ranks), pytest.approx(sum(known) / len(known)) if known else None)


def test_hourly_volume_adds_up(spark, sf0001):
    tables = sf0001
    arrivals = {(r.shard_id, r.sequence_number): r.arrival_ts for r in posts.read_records(spark, tables).collect()}
    expected = {}
    for r in posts.realtime_projection(spark, tables).collect():
        hour = arrivals[r.shard_id, r.sequence_number].replace(minute=0, second=0, microsecond=0)
        expected.setdefault((hour, r.shard_id), []).append(r.handle)
    got = {(r.hour, r.shard_id): (r.posts, r.handles) for r in posts.hourly_volume(spark, tables).collect()}
    assert got == {k: (len(v), len(set(v) - {None})) for k, v in expected.items()}


def test_entity_sentiment_counts_each_post_once(spark, sf0001):
    mentions = {(r.shard_id, r.sequence_number, r.text) for r in posts.entities(spark, sf0001).collect()}
    labels = [((r.shard_id, r.sequence_number), r.Sentiment) for r in posts.sentiment(spark, sf0001).collect()]
    expected = {}
    for text in {m[2] for m in mentions}:
        found = [label for key, label in labels if (*key, text) in mentions]
        expected[text] = (len(found), *(found.count(s) for s in ("POSITIVE", "NEGATIVE", "NEUTRAL", "MIXED")))
    got = {r.text: (r.posts, r.positive, r.negative, r.neutral, r.mixed) for r in posts.entity_sentiment(spark, sf0001).collect()}
    assert got == expected
