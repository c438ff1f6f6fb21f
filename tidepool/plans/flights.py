"""Flight-leg jobs: the delay-table load and the reports built on flight legs.

Input ``flight_legs`` is one row per leg as a header-read CSV export gives it:
29 text columns, ``NA`` for missing numbers, integers sometimes written as
``12.0`` and codes sometimes wrapped in single quotes.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.parsing import integer_text, strip_wrapping_quotes
from tidepool.operators.transforms import apply_mapping, drop_fields, drop_duplicates, duplicate_report, q
from tidepool.session import new_run_dir, work_dir
from tidepool.sinks.tables import (
    create_table_if_absent,
    describe_table,
    truncate_and_load,
    write_partitioned_table,
)
from tidepool.sources.catalog import crawl_to_catalog, scan_external_parquet
from tidepool.sources.tables import read_table

log = logging.getLogger(__name__)

FLIGHT_COLUMNS = [
    "year", "month", "dayofmonth", "dayofweek", "deptime", "crsdeptime", "arrtime", "crsarrtime",
    "uniquecarrier", "flightnum", "tailnum", "actualelapsedtime", "crselapsedtime", "airtime",
    "arrdelay", "depdelay", "origin", "dest", "distance", "taxiin", "taxiout", "cancelled",
    "cancellationcode", "diverted", "carrierdelay", "weatherdelay", "nasdelay", "securitydelay",
    "lateaircraftdelay",
]
STRING_COLUMNS = {"uniquecarrier", "tailnum", "origin", "dest", "cancellationcode"}
CAUSE_COLUMNS = ["carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay"]

# The 16 columns the delay table does not keep.
DROPPED_FOR_DELAY_TABLE = [
    "year", "dayofweek", "deptime", "crsdeptime", "arrtime", "crsarrtime", "flightnum", "tailnum",
    "crselapsedtime", "airtime", "arrdelay", "depdelay", "taxiin", "taxiout", "cancelled",
    "cancellationcode",
]
# The delay table's 13 columns: (source, source type, target, target type).
DELAY_TABLE_MAPPING = [
    ("month", "string", "month", "bigint"),
    ("dayofmonth", "string", "dayofmonth", "bigint"),
    ("uniquecarrier", "string", "uniquecarrier", "string"),
    ("actualelapsedtime", "string", "actualelapsedtime", "bigint"),
    ("origin", "string", "origin", "string"),
    ("dest", "string", "dest", "string"),
    ("distance", "string", "distance", "bigint"),
    ("diverted", "string", "diverted", "bigint"),
    ("carrierdelay", "string", "carrierdelay", "bigint"),
    ("weatherdelay", "string", "weatherdelay", "bigint"),
    ("nasdelay", "string", "nasdelay", "bigint"),
    ("securitydelay", "string", "securitydelay", "bigint"),
    ("lateaircraftdelay", "string", "lateaircraftdelay", "bigint"),
]
DELAY_COLUMNS = [m[2] for m in DELAY_TABLE_MAPPING]
PREVIEW_ORDER = [
    "month", "dayofmonth", "uniquecarrier", "origin", "dest", "actualelapsedtime", "distance",
    "diverted", "carrierdelay", "weatherdelay", "nasdelay", "securitydelay", "lateaircraftdelay",
]
DELAY_TABLE = "flights_db.flight_delays"
WAREHOUSE_TABLE = "warehouse.flight_legs"


def read_legs(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "flight_legs")


def delay_frame(legs: DataFrame) -> DataFrame:
    """Drop the 16 unused columns, then map the other 13 to their types."""
    return legs.transform(drop_fields, DROPPED_FOR_DELAY_TABLE).transform(apply_mapping, DELAY_TABLE_MAPPING)


def load_delay_table(spark: SparkSession, legs: DataFrame, location: str, table: str = DELAY_TABLE) -> str:
    """Deduplicate the typed delay rows and (re)write them partitioned by month.

    The catalog entry is dropped and recreated over a new gzip Parquet version
    folder, so a rerun replaces the table.  Returns the version folder.
    """
    rows = delay_frame(legs).transform(drop_duplicates)
    return write_partitioned_table(spark, rows, table, location, ["month"], compression="gzip")


def delay_table_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Build the monthly delay table, preview it, and return it read back."""
    load_delay_table(spark, read_legs(spark, sf_dir), work_dir(spark, "flights", "delay_table"))
    spark.table(DELAY_TABLE).limit(10).collect()
    return spark.table(DELAY_TABLE).select(*DELAY_COLUMNS)


def load_duplicate_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many rows the delay load's deduplication removes."""
    return delay_frame(read_legs(spark, sf_dir)).transform(duplicate_report)


def table_preview(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild the delay table, list and describe it, return its first ten rows."""
    load_delay_table(spark, read_legs(spark, sf_dir), work_dir(spark, "flights", "delay_table"))
    listed = {t.name for t in spark.catalog.listTables("flights_db")}
    if DELAY_TABLE.split(".")[1] not in listed:
        raise RuntimeError("delay table missing from the catalog")
    describe_table(spark, DELAY_TABLE).collect()
    order = [F.col(c).asc_nulls_first() for c in PREVIEW_ORDER]
    top = spark.table(DELAY_TABLE).orderBy(*order).limit(10)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("rank", *DELAY_COLUMNS)


def schema_crawl(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Infer a schema over all flight rows and register it as ``crawl_db.raw_flight_legs``."""
    _, schema = crawl_to_catalog(spark, f"{sf_dir}/flight_legs.parquet", "crawl_db", prefix="raw_")
    return spark.createDataFrame(schema, "position int, column_name string, data_type string")


def external_table(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Expose the written monthly Parquet as an int-typed external table; rows per month."""
    version = load_delay_table(spark, read_legs(spark, sf_dir), work_dir(spark, "flights", "delay_table"))
    declared = [(c, "int") if c not in STRING_COLUMNS else (c, "string") for c in DELAY_COLUMNS]
    typed = scan_external_parquet(spark, "flights_ext.flight_delays", version, declared, ["month"])
    return typed.groupBy("month").agg(F.count(F.lit(1)).alias("rows"))


WAREHOUSE_DDL = ", ".join(
    f"{q(c)} {'string' if c in STRING_COLUMNS else 'bigint'}" for c in FLIGHT_COLUMNS
)


def typed_legs(legs: DataFrame) -> DataFrame:
    """All 29 columns: five codes as text, the other 24 as bigint."""
    return legs.select(
        *[F.col(q(c)) if c in STRING_COLUMNS else integer_text(F.col(q(c))).alias(c) for c in FLIGHT_COLUMNS]
    )


def warehouse_load(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Truncate-and-load every leg into the typed 29-column warehouse table."""
    rows = typed_legs(read_legs(spark, sf_dir))
    create_table_if_absent(spark, WAREHOUSE_TABLE, WAREHOUSE_DDL, work_dir(spark, "warehouse", "flight_legs"))
    declared = [(f.name, f.dataType) for f in spark.table(WAREHOUSE_TABLE).schema.fields]
    if declared != [(f.name, f.dataType) for f in rows.schema.fields]:
        raise ValueError("rows do not match the declared warehouse table")
    loaded = truncate_and_load(spark, rows, WAREHOUSE_TABLE)
    log.info("warehouse load: %s rows loaded into %s", loaded, WAREHOUSE_TABLE)
    return spark.table(WAREHOUSE_TABLE)


def carrier(c: str = "uniquecarrier"):
    return strip_wrapping_quotes(F.col(c))


def monthly_carrier_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Legs, cancellations, mean arrival delay and 15-minute delays per month and carrier."""
    legs = read_legs(spark, sf_dir).select(
        integer_text("month", "int").alias("month"),
        carrier().alias("carrier"),
        integer_text("cancelled").alias("cancelled"),
        integer_text("arrdelay").alias("arrdelay"),
    )
    return (
        legs.where(F.col("month").isNotNull() & F.col("carrier").isNotNull())
        .groupBy("month", "carrier")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count_if(F.col("cancelled") == 1).alias("cancelled"),
            F.avg("arrdelay").alias("mean_arrdelay"),
            F.count_if(F.col("arrdelay") >= 15).alias("delayed_15"),
        )
    )


def delay_quantiles_approx(spark: SparkSession, sf_dir: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of arrival delay per origin.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hub that
    holds a large share of all legs is summarised in every partition before
    the shuffle; relative rank error is at most 1/accuracy.
    """
    legs = read_legs(spark, sf_dir).select(
        strip_wrapping_quotes(F.col("origin")).alias("origin"), integer_text("arrdelay").alias("d")
    )
    q50_90 = F.percentile_approx("d", [0.5, 0.9], accuracy)
    return (
        legs.where(F.col("d").isNotNull())
        .groupBy("origin")
        .agg(F.count(F.lit(1)).alias("legs"), q50_90.alias("qs"))
        .select("origin", "legs", F.col("qs")[0].alias("p50"), F.col("qs")[1].alias("p90"))
    )


def busiest_routes_topk(spark: SparkSession, sf_dir: str, k: int = 20) -> DataFrame:
    """The ``k`` busiest ordered (origin, dest) routes."""
    legs = read_legs(spark, sf_dir).select(
        strip_wrapping_quotes(F.col("origin")).alias("origin"), strip_wrapping_quotes(F.col("dest")).alias("dest")
    )
    routes = legs.groupBy("origin", "dest").agg(F.count(F.lit(1)).alias("legs"))
    order = [F.col("legs").desc(), F.col("origin").asc(), F.col("dest").asc()]
    top = routes.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "origin", "dest", "legs"
    )


def distinct_tails_approx(spark: SparkSession, sf_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct aircraft per carrier (HyperLogLog++, ``rsd`` relative error)."""
    legs = read_legs(spark, sf_dir).select(carrier().alias("carrier"), F.col("tailnum"))
    real_tail = F.col("tailnum").isNotNull() & ~F.col("tailnum").isin("", "0", "NA")
    return (
        legs.where(real_tail)
        .groupBy("carrier")
        .agg(F.approx_count_distinct("tailnum", rsd).alias("tails"), F.count(F.lit(1)).alias("legs"))
    )


def delay_cause_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delay minutes per cause and month, and the legs that report any cause."""
    names = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]
    legs = read_legs(spark, sf_dir).select(
        integer_text("month", "int").alias("month"), *[integer_text(c).alias(c) for c in CAUSE_COLUMNS]
    )
    any_cause = F.lit(False)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
    return (
        legs.where(F.col("month").isNotNull())
        .groupBy("month")
        .agg(
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
            F.count_if(any_cause).alias("legs_with_cause"),
        )
    )


# DuckDB statements over the raw tables that state what the reports return.
_INT = "CASE WHEN regexp_full_match({c}, '-?[0-9]+(\\.0+)?') THEN TRY_CAST(regexp_extract({c}, '^(-?[0-9]+)', 1) AS BIGINT) END"
_UNQUOTE = "regexp_replace({c}, '(?s)^''(.*)''$', '\\1')"


def _int(c: str) -> str:
    return _INT.format(c=c)


MONTHLY_CARRIER_SUMMARY_SQL = f"""
SELECT CAST({_int('month')} AS INT) AS month, {_UNQUOTE.format(c='uniquecarrier')} AS carrier,
       COUNT(*) AS legs, COUNT(*) FILTER (WHERE {_int('cancelled')} = 1) AS cancelled,
       AVG({_int('arrdelay')}) AS mean_arrdelay,
       COUNT(*) FILTER (WHERE {_int('arrdelay')} >= 15) AS delayed_15
FROM flight_legs
WHERE {_int('month')} IS NOT NULL AND uniquecarrier IS NOT NULL
GROUP BY 1, 2
"""

BUSIEST_ROUTES_SQL = f"""
WITH r AS (
  SELECT {_UNQUOTE.format(c='origin')} AS origin, {_UNQUOTE.format(c='dest')} AS dest, COUNT(*) AS legs
  FROM flight_legs GROUP BY 1, 2)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY legs DESC, origin, dest) AS INT) AS rank, origin, dest, legs
FROM r ORDER BY legs DESC, origin, dest LIMIT 20
"""

DELAY_CAUSE_TOTALS_SQL = f"""
SELECT CAST({_int('month')} AS INT) AS month,
       COALESCE(SUM({_int('carrierdelay')}), 0) AS carrier_min,
       COALESCE(SUM({_int('weatherdelay')}), 0) AS weather_min,
       COALESCE(SUM({_int('nasdelay')}), 0) AS nas_min,
       COALESCE(SUM({_int('securitydelay')}), 0) AS security_min,
       COALESCE(SUM({_int('lateaircraftdelay')}), 0) AS late_aircraft_min,
       COUNT(*) FILTER (WHERE {_int('carrierdelay')} IS NOT NULL OR {_int('weatherdelay')} IS NOT NULL
                          OR {_int('nasdelay')} IS NOT NULL OR {_int('securitydelay')} IS NOT NULL
                          OR {_int('lateaircraftdelay')} IS NOT NULL) AS legs_with_cause
FROM flight_legs WHERE {_int('month')} IS NOT NULL GROUP BY 1
"""

_DELAY_SELECT = ", ".join(
    f"{c}" if c in STRING_COLUMNS else f"{_int(c)} AS {c}" for c in DELAY_COLUMNS
)

DELAY_TABLE_SQL = f"SELECT DISTINCT {_DELAY_SELECT} FROM flight_legs"

DUPLICATE_REPORT_SQL = f"""
SELECT COUNT(*) AS rows_before,
       (SELECT COUNT(*) FROM (SELECT DISTINCT {_DELAY_SELECT} FROM flight_legs)) AS rows_after,
       COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT {_DELAY_SELECT} FROM flight_legs)) AS duplicates_dropped
FROM flight_legs
"""

TABLE_PREVIEW_SQL = f"""
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PREVIEW_ORDER)}) AS INT) AS rank, *
FROM (SELECT DISTINCT {_DELAY_SELECT} FROM flight_legs)
ORDER BY {', '.join(c + ' ASC NULLS FIRST' for c in PREVIEW_ORDER)} LIMIT 10
"""

EXTERNAL_TABLE_SQL = f"""
SELECT CAST(month AS INT) AS month, COUNT(*) AS rows
FROM (SELECT DISTINCT {_DELAY_SELECT} FROM flight_legs) GROUP BY 1
"""

WAREHOUSE_LOAD_SQL = "SELECT " + ", ".join(
    c if c in STRING_COLUMNS else f"{_int(c)} AS {c}" for c in FLIGHT_COLUMNS
) + " FROM flight_legs"

DISTINCT_TAILS_EXACT_SQL = f"""
SELECT {_UNQUOTE.format(c='uniquecarrier')} AS carrier, COUNT(DISTINCT tailnum) AS tails, COUNT(*) AS legs
FROM flight_legs WHERE tailnum IS NOT NULL AND tailnum NOT IN ('', '0', 'NA') GROUP BY 1
"""


def carrier_delay_causes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Delay minutes per carrier and cause, and the legs reporting any cause.

    Carriers are compared on what drives their late arrivals; a hub or a
    large carrier is summed in every partition before its rows meet.
    """
    names = ["carrier_min", "weather_min", "nas_min", "security_min", "late_aircraft_min"]
    legs = read_legs(spark, sf_dir).select(carrier().alias("carrier"), *[integer_text(c).alias(c) for c in CAUSE_COLUMNS])
    any_cause = F.lit(False)
    for c in CAUSE_COLUMNS:
        any_cause = any_cause | F.col(c).isNotNull()
    return (
        legs.where(F.col("carrier").isNotNull())
        .groupBy("carrier")
        .agg(
            F.count(F.lit(1)).alias("legs"),
            F.count_if(any_cause).alias("legs_with_cause"),
            *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(n) for c, n in zip(CAUSE_COLUMNS, names)],
        )
    )


CARRIER_DELAY_CAUSES_SQL = f"""
SELECT {_UNQUOTE.format(c='uniquecarrier')} AS carrier, COUNT(*) AS legs,
       COUNT(*) FILTER (WHERE {_int('carrierdelay')} IS NOT NULL OR {_int('weatherdelay')} IS NOT NULL
                          OR {_int('nasdelay')} IS NOT NULL OR {_int('securitydelay')} IS NOT NULL
                          OR {_int('lateaircraftdelay')} IS NOT NULL) AS legs_with_cause,
       COALESCE(SUM({_int('carrierdelay')}), 0) AS carrier_min,
       COALESCE(SUM({_int('weatherdelay')}), 0) AS weather_min,
       COALESCE(SUM({_int('nasdelay')}), 0) AS nas_min,
       COALESCE(SUM({_int('securitydelay')}), 0) AS security_min,
       COALESCE(SUM({_int('lateaircraftdelay')}), 0) AS late_aircraft_min
FROM flight_legs WHERE uniquecarrier IS NOT NULL GROUP BY 1
"""


def warehouse_load_from_csv(spark: SparkSession, csv_path: str, table: str = WAREHOUSE_TABLE) -> DataFrame:
    """Load a folder of 29-column flight CSV files (one header line each) in truncate mode."""
    from tidepool.sources.csv import scan_csv_header

    legs = scan_csv_header(spark, csv_path, multi_line=False).select(*FLIGHT_COLUMNS)
    rows = typed_legs(legs)
    create_table_if_absent(spark, table, WAREHOUSE_DDL, work_dir(spark, "warehouse", table.replace(".", "_")))
    loaded = truncate_and_load(spark, rows, table)
    log.info("warehouse load from CSV: %s rows loaded into %s", loaded, table)
    return spark.table(table)


#: What is known of a leg once it has taken off.
TAKE_OFF_COLUMNS = ["depdelay", "taxiout", "crselapsedtime", "distance"]


def arrival_prediction(
    spark: SparkSession, sf_dir: str, cut: dt.date = dt.date(2008, 10, 1), model_dir: str | None = None
) -> DataFrame:
    """Predict the arrival delay of every leg that took off on ``cut`` or later.

    A linear model of departure delay, taxi time, planned duration and
    distance learns from the legs before ``cut``; it is saved under
    ``model_dir``.  Without any leg to learn from, a leg arrives as late as it
    left.
    """
    legs = typed_legs(read_legs(spark, sf_dir))
    date = F.concat("year", F.lit("-"), F.lpad(F.col("month").cast("string"), 2, "0"), F.lit("-"), F.lpad(F.col("dayofmonth").cast("string"), 2, "0"))
    legs = legs.withColumn("flight_date", date.try_cast("date")).withColumns(
        {f"known_{c}": F.coalesce(F.col(c), F.lit(0)).cast("double") for c in TAKE_OFF_COLUMNS}
    )
    flown = legs.where(F.col("depdelay").isNotNull() & F.col("taxiout").isNotNull())
    later = flown.where(F.col("flight_date") >= F.lit(cut))
    past = flown.where((F.col("flight_date") < F.lit(cut)) & F.col("arrdelay").isNotNull())
    known = ["flight_date", "uniquecarrier", "flightnum", "tailnum", "origin", "dest", "arrdelay"]
    if past.isEmpty():
        return later.select(*known, F.col("known_depdelay").alias("predicted_arrdelay"))
    saved = model_dir or new_run_dir(spark, "flights", "arrival_model")
    inputs = VectorAssembler(inputCols=[f"known_{c}" for c in TAKE_OFF_COLUMNS], outputCol="features")
    model = LinearRegression(labelCol="arrdelay", predictionCol="predicted_arrdelay", regParam=0.001)
    Pipeline(stages=[inputs, model]).fit(past).save(saved)
    return PipelineModel.load(saved).transform(later).select(*known, "predicted_arrdelay")
