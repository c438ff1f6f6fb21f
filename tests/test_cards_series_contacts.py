"""Card, series and contacts jobs against DuckDB statements, plus properties
of the scoring sample and the contact checks."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.conftest import data_dir, rows_of, sql_rows
from tidepool.operators.transforms import split_by_time
from tidepool.plans import forecast, fraud


@pytest.mark.parametrize(
    "query, sql",
    [
        (fraud.training_export, fraud.TRAINING_EXPORT_SQL),
        (fraud.stage_counts, fraud.STAGE_COUNTS_SQL),
        (fraud.latest_train_rows, fraud.LATEST_TRAIN_ROWS_SQL),
        (fraud.typed_scan, fraud.TYPED_SCAN_SQL),
        (fraud.fraud_rate_by_category, fraud.FRAUD_RATE_BY_CATEGORY_SQL),
        (fraud.card_daily_spend, fraud.CARD_DAILY_SPEND_SQL),
        (fraud.category_hour_profile, fraud.CATEGORY_HOUR_PROFILE_SQL),
        (forecast.series_prep, forecast.SERIES_PREP_SQL),
        (forecast.series_since_year, forecast.SERIES_SINCE_YEAR_SQL),
        (forecast.bad_dates, forecast.BAD_DATES_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert rows_of(query(spark, tables)) == sql_rows(tables, sql)


def test_scoring_sample_sizes_and_stability(spark, sf001):
    pool = fraud.scoring_pool(fraud.read_txns(spark, sf001))
    sizes = {r.EVENT_LABEL: r["count"] for r in pool.groupBy("EVENT_LABEL").count().collect()}
    a = fraud.sample_for_scoring(pool)
    b = fraud.sample_for_scoring(fraud.scoring_pool(fraud.read_txns(spark, sf001).repartition(7)))
    assert rows_of(a) == rows_of(b)
    assert a.count() == min(12, sizes.get("fraud", 0)) + min(130, sizes.get("legit", 0))
    assert "EVENT_LABEL" not in a.columns
    assert {r.ENTITY_TYPE for r in a.collect()} == {"customer"}
    pool_keys = {r.trans_num for r in pool.collect()}
    assert {r.EVENT_ID for r in a.collect()} <= pool_keys


def test_cutoffs_must_not_overlap(spark, sf001):
    with pytest.raises(ValueError):
        split_by_time(fraud.labelled(fraud.read_txns(spark, sf001)), "EVENT_TIMESTAMP", dt.datetime(2021, 1, 1), dt.datetime(2020, 1, 1))


def test_training_export_writes_one_named_csv(spark, sf001, tmp_out):
    rows = fraud.training_export(spark, sf001, out_dir=tmp_out)
    assert sorted(f for f in os.listdir(tmp_out) if not f.startswith(".")) == ["fraud_training.csv"]
    with open(f"{tmp_out}/fraud_training.csv") as fh:
        lines = fh.read().splitlines()
    assert lines[0].split(",")[:3] == ["cc_num", "merchant", "category"]
    assert "T" in lines[1] and "Z" in lines[1]
    assert len(lines) - 1 >= rows.count()


def test_year_range_needs_two_bounds(spark, sf001):
    with pytest.raises(ValueError):
        forecast.series_rows(forecast.read_series(spark, sf001), (2010, 2012, 2014))
    assert forecast.series_rows(forecast.read_series(spark, sf001), (2011, 2012)).count() == 0
