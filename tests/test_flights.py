"""Flight-leg jobs against DuckDB statements of what they return, plus
invented edge rows for the typed reads."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir, rows_of, sql_rows
from tidepool.functions.parsing import integer_text, strip_wrapping_quotes
from tidepool.plans import flights


@pytest.mark.parametrize(
    "query, sql",
    [
        (flights.delay_table_load, flights.DELAY_TABLE_SQL),
        (flights.load_duplicate_report, flights.DUPLICATE_REPORT_SQL),
        (flights.external_table, flights.EXTERNAL_TABLE_SQL),
        (flights.warehouse_load, flights.WAREHOUSE_LOAD_SQL),
        (flights.monthly_carrier_summary, flights.MONTHLY_CARRIER_SUMMARY_SQL),
        (flights.busiest_routes_topk, flights.BUSIEST_ROUTES_SQL),
        (flights.delay_cause_totals, flights.DELAY_CAUSE_TOTALS_SQL),
        (flights.table_preview, flights.TABLE_PREVIEW_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_matches_sql(spark, scale, query, sql):
    tables = data_dir(scale)
    assert rows_of(query(spark, tables)) == sql_rows(tables, sql)


def test_reruns_replace_tables(spark, sf0001):
    first = flights.delay_table_load(spark, sf0001).count()
    again = flights.delay_table_load(spark, sf0001).count()
    assert first == again
    loaded = flights.warehouse_load(spark, sf0001).count()
    assert flights.warehouse_load(spark, sf0001).count() == loaded == flights.read_legs(spark, sf0001).count()


def test_integer_text_edge_rows(spark):
    values = ["12", "-3", "12.0", "12.00", "12.5", "NA", "", None, " 7", "1e3", "99999999999999999999", "0"]
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r[0] for r in df.select(integer_text("v")).collect()]
    assert got == [12, -3, 12, 12, None, None, None, None, None, None, None, 0]


def test_strip_wrapping_quotes(spark):
    df = spark.createDataFrame([("'XYZ'",), ("'",), ("''",), ("A'B",), ("'A",), (None,)], "v string")
    got = [r[0] for r in df.select(strip_wrapping_quotes(F.col("v"))).collect()]
    assert got == ["XYZ", "'", "", "A'B", "'A", None]


def test_quantiles_within_rank_tolerance(spark, sf001):
    got = {r.origin: r for r in flights.delay_quantiles_approx(spark, sf001).collect()}
    con_rows = sql_rows(
        sf001,
        f"""SELECT {flights._UNQUOTE.format(c='origin')} AS origin,
                   list_sort(list({flights._int('arrdelay')})) AS d
            FROM flight_legs WHERE {flights._int('arrdelay')} IS NOT NULL GROUP BY 1""",
    )
    import math

    for origin, delays in con_rows:
        r = got[origin]
        n = len(delays)
        assert r.legs == n
        for q, value in ((0.5, r.p50), (0.9, r.p90)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, d in enumerate(delays) if d == value]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_distinct_tails_within_five_percent(spark, sf001):
    exact = {r[0]: r for r in sql_rows(sf001, flights.DISTINCT_TAILS_EXACT_SQL)}
    for r in flights.distinct_tails_approx(spark, sf001).collect():
        carrier, tails, legs = exact[r.carrier]
        assert r.legs == legs
        assert abs(r.tails - tails) <= 0.05 * tails


def test_carrier_delay_causes(spark, sf001):
    assert rows_of(flights.carrier_delay_causes(spark, sf001)) == sql_rows(sf001, flights.CARRIER_DELAY_CAUSES_SQL)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_schema_crawl_matches_python(spark, scale):
    import re

    import pyarrow.parquet as pq

    from tests.conftest import data_dir

    tables = data_dir(scale)
    table = pq.read_table(f"{tables}/flight_legs.parquet")
    want = []
    for position, name in enumerate(table.column_names, start=1):
        values = [v for v in table.column(name).to_pylist() if v is not None]
        if not values:
            kind = "string"
        elif all(re.fullmatch(r"-?[0-9]+", v) and -(2**63) <= int(v) < 2**63 for v in values):
            kind = "bigint"
        elif all(re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", v) for v in values):
            kind = "double"
        else:
            kind = "string"
        want.append((position, name, kind))
    assert [tuple(r) for r in flights.schema_crawl(spark, tables).collect()] == want
    assert spark.catalog.tableExists("crawl_db.raw_flight_legs")


def test_arrival_predictions_are_close_and_know_nothing_of_the_landing(spark, sf001, tmp_out):
    rows = flights.arrival_prediction(spark, sf001)
    judged = rows.where("arrdelay IS NOT NULL")
    assert judged.where("abs(arrdelay - predicted_arrdelay) <= 15").count() >= 0.9 * judged.count() > 0
    assert rows.where("predicted_arrdelay IS NULL OR isnan(predicted_arrdelay)").count() == 0
    legs = flights.read_legs(spark, sf001)
    after = integer_text("year") * 100 + integer_text("month") >= 200810
    landing = ["arrtime", "actualelapsedtime", "airtime", "arrdelay", "taxiin", "diverted", *flights.CAUSE_COLUMNS]
    legs.withColumns({c: F.when(~after, F.col(c)) for c in landing}).write.parquet(f"{tmp_out}/flight_legs.parquet")
    known = ["flight_date", "flightnum", "tailnum", "origin"]
    ordered = lambda df: sorted((*map(str, r[:4]), r[4]) for r in df.select(*known, "predicted_arrdelay").collect())
    pairs = list(zip(ordered(flights.arrival_prediction(spark, tmp_out)), ordered(rows), strict=True))
    assert all(a[:4] == b[:4] and abs(a[4] - b[4]) < 1e-6 for a, b in pairs)
    few = flights.arrival_prediction(spark, sf001, cut=dt.date(1900, 1, 1))
    assert few.count() > rows.count()
