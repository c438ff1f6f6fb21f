"""Card-transaction jobs: the fraud model's training export and scoring sample,
plus transaction reports.

Input ``card_txns`` stacks two export files; times are text
``yyyy-MM-dd HH:mm:ss`` (some null or impossible), ``is_fraud`` is 0 or 1 with
a few dirty values, and some transactions appear more than once.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.parsing import parse_timestamp
from tidepool.operators.transforms import (
    add_fields,
    apply_mapping,
    drop_fields,
    latest_rows,
    recode_values,
    split_by_time,
    stratified_sample,
)
from tidepool.sources.tables import read_table
from tidepool.session import new_run_dir
from tidepool.sinks.files import write_named_csv

log = logging.getLogger(__name__)

TRAIN_MAX = dt.datetime(2020, 4, 30)
TEST_MIN = dt.datetime(2020, 8, 30)
SAMPLE_SIZES = {"fraud": 12, "legit": 130}
SAMPLE_SEED = 20200830
TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

# The declared mapping of the export: (source, source type, target, target type).
TYPED_MAPPING = [
    ("trans_date_trans_time", "string", "trans_date_trans_time", "timestamp"),
    ("cc_num", "bigint", "cc_num", "bigint"),
    ("merchant", "string", "merchant", "string"),
    ("category", "string", "category", "string"),
    ("amt", "double", "amt", "double"),
    ("first", "string", "first", "string"),
    ("last", "string", "last", "string"),
    ("gender", "string", "gender", "string"),
    ("street", "string", "street", "string"),
    ("city", "string", "city", "string"),
    ("state", "string", "state", "string"),
    ("zip", "bigint", "zip", "bigint"),
    ("lat", "double", "lat", "double"),
    ("long", "double", "long", "double"),
    ("city_pop", "bigint", "city_pop", "int"),
    ("job", "string", "job", "string"),
    ("dob", "string", "dob", "date"),
    ("trans_num", "string", "trans_num", "string"),
    ("unix_time", "bigint", "unix_time", "int"),
    ("merch_lat", "double", "merch_lat", "double"),
    ("merch_long", "double", "merch_long", "double"),
    ("is_fraud", "bigint", "is_fraud", "smallint"),
]
TYPED_FORMATS = {"trans_date_trans_time": TIME_FORMAT, "dob": "yyyy-MM-dd"}

# Columns the fraud model does not take.
UNUSED_FOR_MODEL = ["lat", "long", "dob", "unix_time", "merch_lat", "merch_long"]
MODEL_COLUMNS = [
    "cc_num", "merchant", "category", "amt", "first", "last", "gender", "street", "city", "state",
    "zip", "city_pop", "job", "trans_num", "EVENT_TIMESTAMP",
]


def read_txns(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "card_txns")


def typed_txns(txns: DataFrame) -> DataFrame:
    """Apply the declared names and types; values that do not convert are NULL."""
    return apply_mapping(txns, TYPED_MAPPING, TYPED_FORMATS)


def labelled(txns: DataFrame) -> DataFrame:
    """Typed rows in the model's columns with ``EVENT_LABEL`` (legit/fraud/NULL)."""
    typed = typed_txns(txns).transform(drop_fields, UNUSED_FOR_MODEL)
    typed = typed.withColumnRenamed("trans_date_trans_time", "EVENT_TIMESTAMP")
    out = recode_values(typed, "is_fraud", {0: "legit", 1: "fraud"}, target="EVENT_LABEL")
    return out.select(*MODEL_COLUMNS, "EVENT_LABEL")


def training_rows(txns: DataFrame, train_max=TRAIN_MAX, test_min=TEST_MIN) -> DataFrame:
    train, _ = split_by_time(labelled(txns), "EVENT_TIMESTAMP", train_max, test_min)
    return train


def scoring_pool(txns: DataFrame, train_max=TRAIN_MAX, test_min=TEST_MIN) -> DataFrame:
    _, test = split_by_time(labelled(txns), "EVENT_TIMESTAMP", train_max, test_min)
    return test


def training_export(
    spark: SparkSession, sf_dir: str, train_max=TRAIN_MAX, test_min=TEST_MIN, out_dir: str | None = None
) -> DataFrame:
    """Write the labelled training set as one CSV file and return its rows.

    Timestamps are written as ISO 8601 UTC.  The row count is observed during
    the write itself and logged.
    """
    rows = training_rows(read_txns(spark, sf_dir), train_max, test_min)
    out = out_dir or new_run_dir(spark, "fraud", "training")
    obs = Observation("training_rows")
    write_named_csv(spark, rows.observe(obs, F.count(F.lit(1)).alias("rows")), f"{out}/fraud_training.csv")
    log.info("fraud training export: %s rows written to %s", obs.get["rows"], out)
    return rows


def sample_for_scoring(pool: DataFrame, sizes=None, seed: int = SAMPLE_SEED, entity_type: str = "customer") -> DataFrame:
    """Class-stratified fixed-size sample, label dropped only after sampling."""
    sample = stratified_sample(pool, "EVENT_LABEL", sizes or SAMPLE_SIZES, seed, MODEL_COLUMNS)
    sample = sample.transform(drop_fields, ["EVENT_LABEL"])
    return add_fields(
        sample, constants={"ENTITY_TYPE": entity_type, "ENTITY_ID": "unknown"}, copies={"EVENT_ID": "trans_num"}
    )


def scoring_sample(
    spark: SparkSession, sf_dir: str, train_max=TRAIN_MAX, test_min=TEST_MIN, seed: int = SAMPLE_SEED,
    out_dir: str | None = None,
) -> DataFrame:
    """Write the unlabelled scoring sample as one CSV file and return it."""
    pool = scoring_pool(read_txns(spark, sf_dir), train_max, test_min)
    sample = sample_for_scoring(pool, seed=seed)
    out = out_dir or new_run_dir(spark, "fraud", "scoring")
    write_named_csv(spark, sample, f"{out}/fraud_scoring.csv")
    return sample


def stage_counts(spark: SparkSession, sf_dir: str, train_max=TRAIN_MAX, test_min=TEST_MIN, sizes=None) -> DataFrame:
    """Rows at each stage of the preparation job, from one scan of the input."""
    sizes = sizes or SAMPLE_SIZES
    if train_max > test_min:
        raise ValueError(f"train_max {train_max} is after test_min {test_min}")
    txns = read_txns(spark, sf_dir).select(
        parse_timestamp("trans_date_trans_time", TIME_FORMAT).alias("ts"), F.col("is_fraud")
    )
    ts, fraud = F.col("ts"), F.col("is_fraud")
    pool = ts > F.lit(test_min)
    counts = txns.agg(
        F.count(F.lit(1)).alias("input"),
        F.count_if(ts < F.lit(train_max)).alias("train"),
        F.count_if(pool).alias("test_pool"),
        F.count_if(pool & (fraud == 1)).alias("test_fraud"),
        F.count_if(pool & (fraud == 0)).alias("test_legit"),
    )
    sample = f"least(test_fraud, {int(sizes['fraud'])}) + least(test_legit, {int(sizes['legit'])})"
    return counts.selectExpr(
        "stack(6, 'input', input, 'train', train, 'test_pool', test_pool, 'test_fraud', test_fraud, "
        f"'test_legit', test_legit, 'sample', {sample}) as (stage, rows)"
    )


def latest_train_rows(spark: SparkSession, sf_dir: str, n: int = 20) -> DataFrame:
    """The newest labelled training rows, ties by trans_num then the rest of the row."""
    rows = training_rows(read_txns(spark, sf_dir))
    rest = [c for c in rows.columns if c not in ("EVENT_TIMESTAMP", "trans_num")]
    order = [F.col("EVENT_TIMESTAMP").desc(), F.col("trans_num").asc()] + [F.col(c).asc() for c in rest]
    return latest_rows(rows, order, n).select("rank", "EVENT_TIMESTAMP", "trans_num", "EVENT_LABEL")


def typed_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The export with its declared names and types, one row per input row."""
    return typed_txns(read_txns(spark, sf_dir))


def distinct_transactions(txns: DataFrame, cols: list[str]) -> DataFrame:
    """One row per ``trans_num`` (its repeated rows agree on ``cols``)."""
    return txns.groupBy("trans_num").agg(*[F.any_value(c).alias(c) for c in cols])


def fraud_rate_by_category(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per merchant category."""
    txns = distinct_transactions(read_txns(spark, sf_dir).where(F.col("is_fraud").isin(0, 1)), ["category", "is_fraud"])
    return (
        txns.where(F.col("category").isNotNull())
        .groupBy("category")
        .agg(F.count(F.lit(1)).alias("txns"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("txns"))
    )


def card_daily_spend(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions and spend per card per calendar day.

    Repeats are removed per (card, day, transaction) first; the second
    aggregate then has a map-side partial step, so a busy card is summed in
    every partition before its rows meet.
    """
    txns = read_txns(spark, sf_dir).select(
        "cc_num",
        F.to_date(parse_timestamp("trans_date_trans_time", TIME_FORMAT)).alias("day"),
        "trans_num",
        "amt",
    )
    once = txns.where(F.col("day").isNotNull()).groupBy("cc_num", "day", "trans_num").agg(F.any_value("amt").alias("amt"))
    return once.groupBy("cc_num", "day").agg(F.count(F.lit(1)).alias("txns"), F.sum("amt").alias("spend"))


# DuckDB statements stating what the reports return.
_TS = "try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')"

TRAINING_EXPORT_SQL = f"""
SELECT cc_num, merchant, category, amt, first, last, gender, street, city, state, zip,
       TRY_CAST(city_pop AS INT) AS city_pop, job, trans_num, {_TS} AS EVENT_TIMESTAMP,
       CASE is_fraud WHEN 0 THEN 'legit' WHEN 1 THEN 'fraud' END AS EVENT_LABEL
FROM card_txns WHERE {_TS} < TIMESTAMP '2020-04-30 00:00:00'
"""

STAGE_COUNTS_SQL = f"""
WITH t AS (SELECT {_TS} AS ts, is_fraud FROM card_txns),
c AS (SELECT COUNT(*) AS input,
             COUNT(*) FILTER (WHERE ts < TIMESTAMP '2020-04-30') AS train,
             COUNT(*) FILTER (WHERE ts > TIMESTAMP '2020-08-30') AS test_pool,
             COUNT(*) FILTER (WHERE ts > TIMESTAMP '2020-08-30' AND is_fraud = 1) AS test_fraud,
             COUNT(*) FILTER (WHERE ts > TIMESTAMP '2020-08-30' AND is_fraud = 0) AS test_legit FROM t)
SELECT 'input' AS stage, input AS rows FROM c UNION ALL SELECT 'train', train FROM c
UNION ALL SELECT 'test_pool', test_pool FROM c UNION ALL SELECT 'test_fraud', test_fraud FROM c
UNION ALL SELECT 'test_legit', test_legit FROM c
UNION ALL SELECT 'sample', LEAST(test_fraud, 12) + LEAST(test_legit, 130) FROM c
"""

LATEST_TRAIN_ROWS_SQL = f"""
WITH t AS ({TRAINING_EXPORT_SQL})
SELECT CAST(ROW_NUMBER() OVER (ORDER BY EVENT_TIMESTAMP DESC, trans_num, {", ".join(
    c + " NULLS FIRST" for c in MODEL_COLUMNS + ["EVENT_LABEL"] if c not in ("EVENT_TIMESTAMP", "trans_num"))}) AS INT) AS rank,
       EVENT_TIMESTAMP, trans_num, EVENT_LABEL
FROM t ORDER BY rank LIMIT 20
"""

TYPED_SCAN_SQL = f"""
SELECT {_TS} AS trans_date_trans_time, cc_num, merchant, category, amt, first, last, gender, street, city,
       state, zip, lat, long, TRY_CAST(city_pop AS INT) AS city_pop, job,
       CAST(try_strptime(dob, '%Y-%m-%d') AS DATE) AS dob, trans_num, TRY_CAST(unix_time AS INT) AS unix_time,
       merch_lat, merch_long, TRY_CAST(is_fraud AS SMALLINT) AS is_fraud
FROM card_txns
"""

FRAUD_RATE_BY_CATEGORY_SQL = """
WITH t AS (SELECT trans_num, ANY_VALUE(category) AS category, ANY_VALUE(is_fraud) AS is_fraud
           FROM card_txns WHERE is_fraud IN (0, 1) GROUP BY trans_num)
SELECT category, COUNT(*) AS txns, COUNT(*) FILTER (WHERE is_fraud = 1) AS frauds,
       COUNT(*) FILTER (WHERE is_fraud = 1) / COUNT(*) AS fraud_rate
FROM t WHERE category IS NOT NULL GROUP BY category
"""

CARD_DAILY_SPEND_SQL = f"""
WITH t AS (SELECT trans_num, ANY_VALUE(cc_num) AS cc_num, ANY_VALUE(CAST({_TS} AS DATE)) AS day,
                  ANY_VALUE(amt) AS amt
           FROM card_txns WHERE {_TS} IS NOT NULL GROUP BY trans_num)
SELECT cc_num, day, COUNT(*) AS txns, SUM(amt) AS spend FROM t GROUP BY cc_num, day
"""


def category_hour_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Transactions, frauds and fraud rate per merchant category and hour of day.

    Each distinct transaction counts once; transactions with an unreadable
    time, a NULL category or a label other than 0/1 are left out.
    """
    txns = read_txns(spark, sf_dir).where(F.col("is_fraud").isin(0, 1)).select(
        "trans_num", "category", F.hour(parse_timestamp("trans_date_trans_time", TIME_FORMAT)).alias("hour"), "is_fraud"
    )
    once = txns.where(F.col("hour").isNotNull() & F.col("category").isNotNull()).groupBy(
        "category", "hour", "trans_num"
    ).agg(F.max("is_fraud").alias("is_fraud"))
    return (
        once.groupBy("category", "hour")
        .agg(F.count(F.lit(1)).alias("txns"), F.count_if(F.col("is_fraud") == 1).alias("frauds"))
        .withColumn("fraud_rate", F.col("frauds") / F.col("txns"))
    )


CATEGORY_HOUR_PROFILE_SQL = f"""
WITH t AS (SELECT DISTINCT trans_num, category, hour({_TS}) AS hour, is_fraud FROM card_txns
           WHERE is_fraud IN (0, 1) AND {_TS} IS NOT NULL AND category IS NOT NULL)
SELECT category, hour, COUNT(*) AS txns, COUNT(*) FILTER (WHERE is_fraud = 1) AS frauds,
       COUNT(*) FILTER (WHERE is_fraud = 1) / COUNT(*) AS fraud_rate
FROM t GROUP BY category, hour
"""
