"""Time-series preparation for a forecasting service.

Input ``series_points`` is a univariate series exported to CSV: ``index``,
``ds`` (``yyyy-MM-dd`` text, sometimes dirty) and ``y``.  The forecast
service takes ``(timestamp, target_value, item_id)`` rows.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import exact_date, exact_date_timestamp
from tidepool.operators.transforms import add_fields, drop_fields, filter_year_between, filter_year_from
from tidepool.session import new_run_dir
from tidepool.sinks.files import write_named_csv

YEAR_RANGE = (2010, 2014)


def read_series(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/series_points.parquet")


def series_rows(series: DataFrame, year_range=YEAR_RANGE, item_id: str = "1") -> DataFrame:
    """``(timestamp, target_value, item_id)`` for years strictly inside ``year_range``."""
    if len(list(year_range)) != 2:
        raise ValueError(f"year range needs exactly two values, got {list(year_range)!r}")
    shaped = series.transform(drop_fields, ["index"]).select(
        exact_date_timestamp("ds").alias("timestamp"), F.col("y").alias("target_value")
    )
    shaped = add_fields(shaped, constants={"item_id": str(item_id)})
    return filter_year_between(shaped, "timestamp", year_range)


def series_prep(
    spark: SparkSession, sf_dir: str, year_range=YEAR_RANGE, item_id: str = "1", out_dir: str | None = None
) -> DataFrame:
    """Write the forecast input as one CSV file with a header and return its rows."""
    rows = series_rows(read_series(spark, sf_dir), year_range, item_id)
    out = out_dir or new_run_dir(spark, "forecast", "series")
    write_named_csv(spark, rows, f"{out}/target_time_series.csv", timestamp_format="yyyy-MM-dd HH:mm:ss")
    return rows


def series_since_year(spark: SparkSession, sf_dir: str, year: int = 2015, out_dir: str | None = None) -> DataFrame:
    """Points from ``year`` on, as (date, target_value, '1'), written as one CSV file."""
    series = read_series(spark, sf_dir)
    rows = series.select(exact_date("ds").alias("timestamp"), F.col("y").alias("target_value"))
    rows = filter_year_from(rows.where(F.col("timestamp").isNotNull()), "timestamp", year)
    rows = add_fields(rows, constants={"item_id": "1"})
    out = out_dir or new_run_dir(spark, "forecast", "since_year")
    write_named_csv(spark, rows, f"{out}/series_since_{int(year)}.csv")
    return rows


def bad_dates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rows whose ``ds`` is not an exact calendar date, with the reason."""
    series = read_series(spark, sf_dir)
    ds = F.col("ds")
    reason = (
        F.when(ds.isNull(), F.lit("null")).when(ds == F.lit(""), F.lit("empty")).otherwise(F.lit("bad_format"))
    )
    return series.where(exact_date_timestamp(ds).isNull()).select("index", "ds", reason.alias("reason"))


def season_and_trend(days: DataFrame) -> DataFrame:
    """``features`` of every ``timestamp``: years since 2000 and two yearly waves."""
    years = F.datediff("timestamp", F.lit(dt.date(2000, 1, 1))) / F.lit(365.2425)
    waves = [wave(2 * math.pi * k * years) for k in (1, 2) for wave in (F.sin, F.cos)]
    names = ["trend", "sin1", "cos1", "sin2", "cos2"]
    shaped = days.select("*", *(c.alias(n) for n, c in zip(names, [years, *waves])))
    return VectorAssembler(inputCols=names, outputCol="features").transform(shaped).drop(*names)


def series_forecast(
    spark: SparkSession, sf_dir: str, start: dt.date = dt.date(2024, 1, 1), horizon: int = 366, item_id: str = "1"
) -> DataFrame:
    """Forecast the series for ``horizon`` days from ``start``, learning from earlier days only.

    Trend and yearly season are fitted to the median of each day with a loss
    that outliers hardly move.  A series without history is forecast as 0.
    """
    points = read_series(spark, sf_dir).select(exact_date("ds").alias("timestamp"), "y")
    finite = F.col("y").isNotNull() & ~F.isnan("y") & (F.abs("y") < float("inf"))
    history = points.where((F.col("timestamp") < F.lit(start)) & finite).groupBy("timestamp").agg(F.median("y").alias("y"))
    history = history.checkpoint()
    days = spark.range(horizon).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("timestamp"))
    if history.isEmpty():
        forecast = days.withColumn("target_value", F.lit(0.0))
    else:
        fit = LinearRegression(labelCol="y", predictionCol="target_value", loss="huber", regParam=1e-4)
        forecast = fit.fit(season_and_trend(history)).transform(season_and_trend(days))
    return forecast.select("timestamp", "target_value", F.lit(item_id).alias("item_id"))


_EXACT = "CASE WHEN regexp_full_match(ds, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN try_strptime(ds, '%Y-%m-%d') END"

SERIES_PREP_SQL = f"""
SELECT {_EXACT} AS timestamp, y AS target_value, '1' AS item_id FROM series_points
WHERE year({_EXACT}) > 2010 AND year({_EXACT}) < 2014
"""

SERIES_SINCE_YEAR_SQL = f"""
SELECT CAST({_EXACT} AS DATE) AS timestamp, y AS target_value, '1' AS item_id FROM series_points
WHERE year({_EXACT}) >= 2015
"""

BAD_DATES_SQL = f"""
SELECT index, ds, CASE WHEN ds IS NULL THEN 'null' WHEN ds = '' THEN 'empty' ELSE 'bad_format' END AS reason
FROM series_points WHERE ({_EXACT}) IS NULL
"""
