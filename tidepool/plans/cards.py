"""Jobs on distinct card transactions: one table from overlapping exports, and
the keyed items, demand series, fraud scores and features built on it.

Exports repeat transactions.  The latest row of each ``trans_num`` counts:
greatest ``unix_time``, then ``index``, then the other columns in table order.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tidepool.functions.numbers import exact_decimal
from tidepool.functions.parsing import parse_timestamp
from tidepool.operators.transforms import map_records, split_by_time, sql_over_frames, union_frames
from tidepool.plans.fraud import TEST_MIN, TIME_FORMAT, TRAIN_MAX, read_txns
from tidepool.session import dataset_tag, new_run_dir, work_dir
from tidepool.sinks.files import write_named_csv
from tidepool.sinks.tables import merge_by_key, table_exists, write_partitioned_table

log = logging.getLogger(__name__)


def latest_transactions(txns: DataFrame) -> DataFrame:
    """The latest row of every ``trans_num``, whole, without ``index``.

    The maximum of a struct is combined before the shuffle, so repeats of one
    transaction never meet in one task.
    """
    order = ["unix_time", "index"] + [c for c in txns.columns if c not in ("unix_time", "index", "trans_num")]
    rows = txns.groupBy("trans_num").agg(F.max(F.struct(*order)).alias("row"))
    return rows.select(*("trans_num" if c == "trans_num" else f"row.{c}" for c in txns.columns if c != "index"))


def consolidate_exports(spark: SparkSession, exports: Sequence[DataFrame], table: str, location: str) -> DataFrame:
    """Combine exports by column position and write each transaction once.

    Column names come from the first export.  A rerun replaces the table.
    """
    combined = exports[0]
    for export in exports[1:]:
        combined = union_frames(combined, export)
    write_partitioned_table(spark, latest_transactions(combined), table, location, compression="snappy")
    return spark.table(table)


def keyed_items(txns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Transactions as nested items with exact decimals, and those whose numbers do not fit."""
    numbers = ["amt", "lat", "long", "merch_lat", "merch_long"]
    exact = latest_transactions(txns).withColumns({f"{c}_exact": exact_decimal(c) for c in numbers})
    fits = F.lit(True)
    for c in numbers:
        fits &= F.col(c).isNull() | F.col(f"{c}_exact").isNotNull()
    items = exact.where(fits).select(
        "cc_num",
        "trans_num",
        F.col("amt_exact").alias("amt"),
        F.struct(F.col("lat_exact").alias("latitude"), F.col("long_exact").alias("longitude")).alias("home"),
        F.struct(
            F.col("merchant").alias("name"),
            "category",
            F.col("merch_lat_exact").alias("latitude"),
            F.col("merch_long_exact").alias("longitude"),
        ).alias("merchant"),
    )
    return items, exact.where(~fits).select("cc_num", "trans_num", *numbers)


#: Folders into which the keyed table is parted by card.
CARD_BUCKETS = 64
ITEM_COLUMNS = ["cc_num", "trans_num", "amt", "home", "merchant"]


def with_bucket(df: DataFrame) -> DataFrame:
    """Add the ``bucket`` that holds all items of the row's card."""
    return df.withColumn("bucket", F.pmod(F.xxhash64("cc_num"), F.lit(CARD_BUCKETS)).cast("int"))


def load_items(spark: SparkSession, txns: DataFrame, table: str, location: str, quarantine: str) -> DataFrame:
    """Put the items of ``txns`` into a table keyed by card and transaction.

    An item loaded again replaces the earlier one whole; only the buckets of
    the loaded cards are rewritten.  Items with numbers that do not fit are
    written to ``quarantine``.
    """
    items, refused = keyed_items(txns)
    refused.write.parquet(quarantine)
    written = Observation()
    batch = with_bucket(items).observe(written, F.count(F.lit(1)).alias("items"))
    keys, staging = ["bucket", "cc_num", "trans_num"], new_run_dir(spark, "cards", "staging")
    out = merge_by_key(spark, batch, table, location, keys, staging, ["bucket"])
    log.info("%s: %s items written", table, written.get["items"])
    return out.select(*ITEM_COLUMNS)


def _items_table(tables_dir: str) -> str:
    return f"cards.items_{dataset_tag(tables_dir)}"


def keyed_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the transactions into their dataset's keyed table, for lookup by card."""
    return load_items(
        spark, read_txns(spark, tables_dir), _items_table(tables_dir), work_dir(spark, "cards", "items", dataset_tag(tables_dir)),
        new_run_dir(spark, "cards", "quarantine"),
    )


def items_of_cards(table: DataFrame, requested: DataFrame) -> DataFrame:
    """All stored items of the ``requested`` cards (a column ``cc_num``), each once.

    Only the buckets of these cards are read.
    """
    cards = with_bucket(requested.where("cc_num IS NOT NULL").select("cc_num").distinct()).checkpoint()
    # At most one row for each bucket.
    buckets = [r.bucket for r in cards.select("bucket").distinct().collect()]
    return table.where(F.col("bucket").isin(buckets)).join(cards, ["bucket", "cc_num"], "left_semi").select(*ITEM_COLUMNS)


def newly_reported(txns: DataFrame, since: dt.datetime = TEST_MIN) -> DataFrame:
    """Cards with a transaction after ``since`` that is labelled a fraud."""
    time = parse_timestamp("trans_date_trans_time", TIME_FORMAT)
    return txns.where((F.col("is_fraud") == 1) & (time > F.lit(since))).select("cc_num")


def reported_cards_lookup(spark: SparkSession, tables_dir: str, requested: DataFrame | None = None) -> DataFrame:
    """The whole stored activity of the requested cards, by default of those newly reported for fraud."""
    if not table_exists(spark, _items_table(tables_dir)):
        keyed_load(spark, tables_dir)
    if requested is None:
        requested = newly_reported(read_txns(spark, tables_dir))
    return items_of_cards(spark.table(_items_table(tables_dir)), requested)


def by_category_and_state(txn: dict) -> dict:
    """The default series of a transaction: its merchant category in its holder's state."""
    return {"item_id": txn["category"], "location": txn["state"]}


def demand_series(
    spark: SparkSession, tables_dir: str, series_of: Callable[[dict], dict] = by_category_and_state, out_dir: str | None = None
) -> DataFrame:
    """Daily spend per item and location, written as one CSV file with a header.

    ``series_of`` takes a transaction and names its ``item_id`` and
    ``location``.  Transactions without a readable time are left out.
    """
    day = F.to_date(parse_timestamp("trans_date_trans_time", TIME_FORMAT))
    txns = latest_transactions(read_txns(spark, tables_dir)).withColumn("timestamp", day).where("timestamp IS NOT NULL")
    named = map_records(
        txns,
        lambda txn: {"timestamp": txn["timestamp"], "amt": txn["amt"], **series_of(txn)},
        "timestamp date, item_id string, location string, amt double",
    )
    series = named.groupBy("timestamp", "item_id", "location").agg(F.sum("amt").alias("target_value")).checkpoint()
    write_named_csv(spark, series, f"{out_dir or new_run_dir(spark, 'cards', 'demand')}/demand.csv")
    return series


def fraud_features(txns: DataFrame) -> DataFrame:
    """What the fraud model sees of a transaction: amount, category, hour and the holder's age."""
    years = F.year("time") - F.year(F.col("dob").try_cast("date"))
    return txns.select(
        "trans_num",
        "time",
        "is_fraud",
        F.log1p(F.greatest(F.col("amt"), F.lit(0.0))).alias("log_amount"),
        F.floor(2 * F.log1p(F.greatest(F.col("amt"), F.lit(0.0)))).cast("string").alias("amount_band"),
        F.coalesce("category", F.lit("")).alias("category"),
        F.hour("time").cast("string").alias("hour"),
        F.coalesce(years, F.lit(0)).cast("double").alias("age"),
    )


def timed(txns: DataFrame) -> DataFrame:
    return latest_transactions(txns).withColumn("time", parse_timestamp("trans_date_trans_time", TIME_FORMAT))


def model_scoring(
    spark: SparkSession, tables_dir: str, train_max: dt.datetime = TRAIN_MAX, test_min: dt.datetime = TEST_MIN,
    model_dir: str | None = None,
) -> DataFrame:
    """Learn fraud from labelled transactions before ``train_max``; score all after ``test_min``.

    The fitted model is saved under ``model_dir``.  Without any labelled
    transaction to learn from there is no model, and every score is 0.
    """
    rows = fraud_features(timed(read_txns(spark, tables_dir))).checkpoint()
    past, later = split_by_time(rows, "time", train_max, test_min)
    past = past.where(F.col("is_fraud").isin(0, 1))
    if past.isEmpty():
        return later.select("trans_num", F.lit(0.0).alias("fraud_score"))
    hashed = FeatureHasher(
        inputCols=["log_amount", "amount_band", "category", "hour", "age"], outputCol="features", numFeatures=1024
    )
    saved = model_dir or new_run_dir(spark, "cards", "fraud_model")
    Pipeline(stages=[hashed, LogisticRegression(labelCol="is_fraud", regParam=0.001)]).fit(past).save(saved)
    # The saved model scores, as the fitted one holds a training summary that can't be sent to executors.
    return PipelineModel.load(saved).transform(later).select("trans_num", vector_to_array("probability")[1].alias("fraud_score"))


SPLIT_DRIFT = """
WITH rows AS (SELECT 1 AS train, * FROM {train} UNION ALL SELECT 0, * FROM {test}),
sizes AS (SELECT count_if(train = 1) AS train_size, count_if(train = 0) AS test_size FROM rows),
items AS (SELECT train, stack(6, 'merchant', merchant, 'category', category, 'gender', gender, 'state', state,
                              'job', job, 'EVENT_LABEL', EVENT_LABEL) AS (feature, value) FROM rows),
counts AS (SELECT feature, value, count_if(train = 1) AS train_txns, count_if(train = 0) AS test_txns
           FROM items GROUP BY feature, value)
SELECT feature, value, train_txns, test_txns,
       train_txns / nullif(train_size, 0) AS train_share, test_txns / nullif(test_size, 0) AS test_share
FROM counts CROSS JOIN sizes
"""


def split_drift(spark: SparkSession, tables_dir: str, query: str = SPLIT_DRIFT) -> DataFrame:
    """Run ``query`` over the frames ``{train}`` and ``{test}``.

    By default it compares how often each value of a feature occurs in the two
    periods.
    """
    label = F.when(F.col("is_fraud") == 0, "legit").when(F.col("is_fraud") == 1, "fraud")
    txns = timed(read_txns(spark, tables_dir)).select(
        "time", "merchant", "category", "gender", "state", "job", label.alias("EVENT_LABEL")
    )
    train, test = split_by_time(txns.checkpoint(), "time", TRAIN_MAX, TEST_MIN)
    return sql_over_frames(spark, query, {"train": train, "test": test})


def velocity_features(spark: SparkSession, tables_dir: str, window: int = 86_400) -> DataFrame:
    """Each transaction with the same card's earlier activity.

    ``prior_txns`` and ``prior_spend`` cover the ``window`` seconds before it,
    ``seconds_since_prior`` reaches back to the card's latest earlier one.

    A card's history is cut into spans of ``window`` seconds, so that a busy
    card is spread over many tasks.  A transaction enters the running totals of
    its own span and the next, and leaves those once ``window`` has passed.
    """
    txns = latest_transactions(read_txns(spark, tables_dir)).select(
        "trans_num", "cc_num", F.col("unix_time").alias("at"), exact_decimal("amt").alias("amt"),
        F.floor(F.col("unix_time") / window).alias("span"),
    )
    txns = txns.checkpoint()
    event = lambda span, at, sign, own: F.struct(
        span.alias("span"), at.alias("at"), F.lit(sign).alias("sign"), F.lit(own).alias("own")
    )
    at, span = F.col("at"), F.col("span")
    events = txns.select(
        "trans_num", "cc_num", "amt",
        F.explode(F.array(event(span, at, 1, True), event(span + 1, at, 1, False), event(span + 1, at + window, -1, False))).alias("e"),
    ).select("trans_num", "cc_num", "amt", "e.*")
    before = "OVER (PARTITION BY cc_num, span ORDER BY at RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    counted = events.select(
        "trans_num", "cc_num", "span", "at", "own",
        F.expr(f"coalesce(sum(sign) {before}, 0)").alias("prior_txns"),
        F.expr(f"coalesce(sum(sign * amt) {before}, 0)").cast("double").alias("prior_spend"),
        F.expr(f"max(if(sign = 1, at, NULL)) {before}").alias("near"),
    ).where("own")
    # One row per card and span: the latest transaction before the span.
    earlier = txns.groupBy("cc_num", "span").agg(F.max("at").alias("last")).select(
        "cc_num", "span", F.expr("lag(last) OVER (PARTITION BY cc_num ORDER BY span)").alias("far")
    )
    return counted.join(earlier, ["cc_num", "span"]).select(
        "trans_num", "cc_num", "prior_txns", "prior_spend", (at - F.coalesce("near", "far")).alias("seconds_since_prior")
    )


# DuckDB statements stating what the reports return.
_TIME = "try_strptime(trans_date_trans_time, '%Y-%m-%d %H:%M:%S')"

LATEST_TRANSACTIONS_SQL = """
SELECT * EXCLUDE (index) FROM card_txns
QUALIFY row_number() OVER (PARTITION BY trans_num ORDER BY unix_time DESC, index DESC, {}) = 1
""".format(", ".join(f"{c} DESC NULLS LAST" for c in (
    "trans_date_trans_time cc_num merchant category amt first last gender street city state zip lat long city_pop job dob "
    "merch_lat merch_long is_fraud"
).split()))

DEMAND_SERIES_SQL = f"""
SELECT CAST({_TIME} AS DATE) AS timestamp, category AS item_id, state AS location, SUM(amt) AS target_value
FROM ({LATEST_TRANSACTIONS_SQL}) WHERE {_TIME} IS NOT NULL GROUP BY ALL
"""

SPLIT_DRIFT_SQL = f"""
WITH t AS (SELECT *, {_TIME} < TIMESTAMP '2020-04-30' AS train,
                  CASE is_fraud WHEN 0 THEN 'legit' WHEN 1 THEN 'fraud' END AS label
           FROM ({LATEST_TRANSACTIONS_SQL}) WHERE {_TIME} < TIMESTAMP '2020-04-30' OR {_TIME} > TIMESTAMP '2020-08-30'),
v AS ({" UNION ALL ".join(f"SELECT train, '{name}' AS feature, {c} AS value FROM t" for name, c in (
    ("merchant", "merchant"), ("category", "category"), ("gender", "gender"), ("state", "state"), ("job", "job"),
    ("EVENT_LABEL", "label")))})
SELECT feature, value, COUNT(*) FILTER (WHERE train) AS train_txns, COUNT(*) FILTER (WHERE NOT train) AS test_txns,
       COUNT(*) FILTER (WHERE train) / NULLIF((SELECT COUNT(*) FROM t WHERE train), 0) AS train_share,
       COUNT(*) FILTER (WHERE NOT train) / NULLIF((SELECT COUNT(*) FROM t WHERE NOT train), 0) AS test_share
FROM v GROUP BY feature, value
"""

VELOCITY_FEATURES_SQL = f"""
SELECT trans_num, cc_num, COUNT(*) OVER near AS prior_txns, COALESCE(SUM(amt) OVER near, 0) AS prior_spend,
       unix_time - MAX(unix_time) OVER (PARTITION BY cc_num ORDER BY unix_time
                                        RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seconds_since_prior
FROM ({LATEST_TRANSACTIONS_SQL})
WINDOW near AS (PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING)
"""
