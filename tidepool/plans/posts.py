"""Social-post jobs over the sharded record stream ``post_records``.

``post_records`` holds what the stream broker stores: ``shard_id``,
``sequence_number`` (fixed-width digits), ``partition_key`` (author handle),
``arrival_ts`` and the UTF-8 JSON message in ``data``.  The batch jobs here
read it as a table; ``tidepool.streaming`` runs the same transforms on a
stream.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidepool.functions.payloads import n_top_level_keys, payload_status
from tidepool.operators.enrich import EnrichmentResources, LanguageProfiles, detect_language, enrich, merge_into_record
from tidepool.operators.numbering import number_within_groups
from tidepool.operators.posts import (
    REALTIME_COLUMNS,
    filter_keyword,
    project_realtime_posts,
    project_search_posts,
)
from tidepool.sources.tables import read_table
from tidepool.session import new_run_dir
from tidepool.streaming.records import publish_records, sequence_order

KEYWORD = "c++"
SEARCH_KEYWORD = "#finals"
SEARCH_WINDOW = (dt.datetime(2024, 3, 2), dt.datetime(2024, 3, 3))


def read_records(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "post_records")


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def seq_key(c: str = "sequence_number"):
    """Sequence numbers compared as integers of any length."""
    return sequence_order(F.col(c))


def realtime_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return project_realtime_posts(read_records(spark, sf_dir))


def search_projection(spark: SparkSession, sf_dir: str) -> DataFrame:
    return project_search_posts(read_records(spark, sf_dir))


def keyword_filter(spark: SparkSession, sf_dir: str, keyword: str = KEYWORD) -> DataFrame:
    return filter_keyword(realtime_projection(spark, sf_dir), keyword)


def top_handles(spark: SparkSession, sf_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` authors with the most projected posts."""
    posts = realtime_projection(spark, sf_dir).where(F.col("handle").isNotNull())
    counts = posts.groupBy("handle").agg(F.count(F.lit(1)).alias("posts"))
    order = [F.col("posts").desc(), F.col("handle").asc()]
    top = counts.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "handle", "posts")


def decode(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Status of every payload (ok, bad_utf8, bad_json) and its key count."""
    records = read_records(spark, sf_dir)
    _, obj, status = payload_status(F.col("data"))
    return records.select(
        "shard_id",
        "sequence_number",
        status.alias("status"),
        F.when(obj.isNotNull(), n_top_level_keys(obj)).cast("int").alias("n_keys"),
    )


def language_detect(spark: SparkSession, sf_dir: str) -> DataFrame:
    profiles = LanguageProfiles.from_table(_table(spark, sf_dir, "lang_profiles"))
    posts = realtime_projection(spark, sf_dir)
    return detect_language(posts, "text", profiles).select("shard_id", "sequence_number", "SourceLanguageCode", "score")


def language_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    profiles = LanguageProfiles.from_table(_table(spark, sf_dir, "lang_profiles"))
    posts = detect_language(realtime_projection(spark, sf_dir), "text", profiles)
    return posts.groupBy("SourceLanguageCode").agg(F.count(F.lit(1)).alias("posts"))


def _enriched(spark: SparkSession, sf_dir: str, steps: tuple[str, ...]) -> DataFrame:
    resources = EnrichmentResources.from_dir(spark, sf_dir, entities="entities" in steps)
    return enrich(realtime_projection(spark, sf_dir), "text", resources, steps)


def translate_posts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each projected post with its source language and English text."""
    return _enriched(spark, sf_dir, ("translation",)).select(
        "shard_id", "sequence_number", "SourceLanguageCode", "TargetLanguageCode", "TranslatedText"
    )


def sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Sentiment label and shares of each post's translated text."""
    return _enriched(spark, sf_dir, ("sentiment",)).select(
        "shard_id", "sequence_number", "Sentiment", "Positive", "Negative", "Neutral", "Mixed"
    )


def sentiment_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Posts per sentiment label and their share of all projected posts."""
    counts = _enriched(spark, sf_dir, ("sentiment",)).groupBy("Sentiment").agg(F.count(F.lit(1)).alias("posts"))
    total = F.sum("posts").over(Window.partitionBy())
    return counts.withColumn("share", F.col("posts") / total)


def entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per entity occurrence in each translated post."""
    tagged = _enriched(spark, sf_dir, ("entities",))
    return tagged.select("shard_id", "sequence_number", F.posexplode("Entities").alias("entity_pos", "e")).select(
        "shard_id",
        "sequence_number",
        F.col("entity_pos").cast("int").alias("entity_pos"),
        F.col("e.text").alias("text"),
        F.col("e.type").alias("type"),
    )


def entity_type_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Entity occurrences and posts mentioning each entity type.

    Each post contributes one row per distinct type it mentions, carrying its
    number of mentions, so one aggregate gives both counts.
    """
    tagged = _enriched(spark, sf_dir, ("entities",)).select(F.col("Entities.type").alias("types"))
    per_type = F.transform(
        F.array_distinct(F.col("types")),
        lambda ty: F.struct(ty.alias("type"), F.size(F.filter(F.col("types"), lambda x: x == ty)).alias("n")),
    )
    rows = tagged.select(F.explode(per_type).alias("e")).select("e.type", "e.n")
    return rows.groupBy("type").agg(F.sum("n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("posts"))


def post_record_json(posts: DataFrame) -> DataFrame:
    """The ten projected fields of each post as the JSON record published to the stream."""
    fields = [c for c in REALTIME_COLUMNS if c not in ("shard_id", "sequence_number")]
    return posts.withColumn("record", F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}))


def enrich_merge(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each post record with its enrichment merged in (new keys win)."""
    resources = EnrichmentResources.from_dir(spark, sf_dir)
    posts = post_record_json(realtime_projection(spark, sf_dir))
    enriched = enrich(posts, "text", resources)
    return enriched.select("shard_id", "sequence_number", merge_into_record(F.col("record")).alias("data"))


def shard_listing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per shard: record count and first and last sequence numbers."""
    records = read_records(spark, sf_dir).select("shard_id", F.struct(seq_key().alias("k"), "sequence_number").alias("s"))
    return records.groupBy("shard_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("s").getField("sequence_number").alias("first_sequence"),
        F.max("s").getField("sequence_number").alias("last_sequence"),
    )


def replay_start(records: DataFrame, shard: int, since: dt.datetime) -> DataFrame:
    """The smallest sequence number of ``shard`` among rows arriving at or after ``since``."""
    return (
        records.where((F.col("shard_id") == shard) & (F.col("arrival_ts") >= F.lit(since)))
        .agg(F.min(seq_key()).alias("start"))
    )


def shard_replay(spark: SparkSession, sf_dir: str, shard: int = 1, since: dt.datetime = dt.datetime(2024, 3, 4)) -> DataFrame:
    """Rows of one shard from a start sequence number on, with their ordinal."""
    records = read_records(spark, sf_dir)
    start = replay_start(records, shard, since).first()["start"]
    rows = records.where(F.col("shard_id") == shard).withColumn("_k", seq_key())
    rows = rows.where(F.col("_k") >= F.lit(start)) if start is not None else rows.where(F.lit(False))
    numbered = number_within_groups(rows, "shard_id", [F.col("_k"), F.col("arrival_ts"), F.col("partition_key"), F.col("data")], "ordinal")
    return numbered.select("ordinal", "sequence_number", "partition_key", "arrival_ts", "data")


def stream_publish(spark: SparkSession, sf_dir: str, table_path: str | None = None) -> DataFrame:
    """Publish realtime-projected posts to a three-shard stream keyed by handle."""
    posts = post_record_json(project_realtime_posts(read_records(spark, sf_dir), extra=["arrival_ts"]))
    posts = posts.where(F.col("handle").isNotNull())
    path = table_path or new_run_dir(spark, "streams", "posts")
    published = publish_records(
        spark,
        posts.select(
            F.col("handle").alias("key"),
            F.col("record").alias("payload"),
            F.col("arrival_ts"),
            F.col("sequence_number").alias("source_sequence"),
        ),
        path,
        key="key",
        payload="payload",
        order=[F.col("arrival_ts"), seq_key("source_sequence"), F.col("payload")],
        shards=3,
    )
    return published


def search_capture(
    spark: SparkSession,
    sf_dir: str,
    mode: str = "search",
    keyword: str = SEARCH_KEYWORD,
    window: tuple[dt.datetime, dt.datetime] = SEARCH_WINDOW,
) -> DataFrame:
    """Search-mode collection over an arrival window, published to the stream."""
    if mode not in ("realtime", "search"):
        raise ValueError(f"mode must be 'realtime' or 'search', got {mode!r}")
    lo, hi = window
    records = read_records(spark, sf_dir).where(F.col("arrival_ts").between(F.lit(lo), F.lit(hi)))
    project = project_search_posts if mode == "search" else project_realtime_posts
    kept = filter_keyword(project(records), keyword).checkpoint()
    record = F.to_json(F.struct(*[c for c in kept.columns if c not in ("shard_id", "sequence_number")]), {"ignoreNullFields": "false"})
    publish_records(
        spark,
        kept.select(
            F.col("handle").alias("key"), record.alias("payload"), F.col("sequence_number").alias("source_sequence")
        ).where(F.col("key").isNotNull()),
        new_run_dir(spark, "streams", "search_posts"),
        key="key",
        payload="payload",
        order=[seq_key("source_sequence"), F.col("payload")],
        shards=3,
    )
    return kept


STREAM_SHARD_LISTING_SQL = """
SELECT shard_id, COUNT(*) AS records, MIN(sequence_number) AS first_sequence, MAX(sequence_number) AS last_sequence
FROM post_records GROUP BY shard_id
"""

SHARD_REPLAY_SQL = """
WITH s AS (SELECT MIN(sequence_number) AS start FROM post_records
           WHERE shard_id = 1 AND arrival_ts >= TIMESTAMP '2024-03-04 00:00:00')
SELECT ROW_NUMBER() OVER (ORDER BY sequence_number) AS ordinal, sequence_number, partition_key, arrival_ts, data
FROM post_records, s WHERE shard_id = 1 AND sequence_number >= s.start
"""


HASHTAG = "#[\\p{L}\\p{N}_]+"


def hashtag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Hashtags of the projected posts, case-folded: mentions and posts using each.

    A hashtag is ``#`` followed by letters, digits or underscores, not glued
    to a preceding letter, digit or underscore.  These are the keywords a
    search-mode capture would ask for.
    """
    tags = F.regexp_extract_all(F.lower(F.col("text")), F.lit("(?<![\\p{L}\\p{N}_])" + HASHTAG), 0)
    posts = realtime_projection(spark, sf_dir).select(tags.alias("tags"))
    per_tag = F.transform(
        F.array_distinct(F.col("tags")),
        lambda t: F.struct(t.alias("hashtag"), F.size(F.filter(F.col("tags"), lambda x: x == t)).alias("n")),
    )
    rows = posts.select(F.explode(per_tag).alias("e")).select("e.hashtag", "e.n")
    return rows.groupBy("hashtag").agg(F.sum("n").cast("bigint").alias("mentions"), F.count(F.lit(1)).alias("posts"))


def hourly_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Projected posts and distinct handles per arrival hour and shard, to size delivery buffers."""
    posts = project_realtime_posts(read_records(spark, sf_dir), extra=["arrival_ts"])
    return posts.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"), "shard_id").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("handle").alias("handles")
    )


def entity_sentiment(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per entity: the posts that mention it, in all and by sentiment.

    A post counts once for each entity that it mentions.
    """
    posts = _enriched(spark, sf_dir, ("sentiment", "entities"))
    mentions = posts.select("Sentiment", F.explode(F.array_distinct("Entities")).alias("e"))
    return mentions.groupBy("e.text", "e.type").agg(
        F.count(F.lit(1)).alias("posts"),
        *(F.count_if(F.col("Sentiment") == s.upper()).alias(s) for s in ("positive", "negative", "neutral", "mixed")),
    )


def surging(mentions: DataFrame, top: int = 10, hours: int = 24) -> DataFrame:
    """Per hour the ``top`` entities mentioned most above their hourly mean of the ``hours`` before.

    ``mentions`` has a row (``hour``, ``text``, ``type``) for each post and
    entity.  They are counted per hour first, so a popular entity is a few
    rows by the time its hours meet.  Ties go to the smaller text; entities
    that are not above their mean are left out.
    """
    counts = mentions.groupBy("hour", "text", "type").agg(F.count(F.lit(1)).alias("posts"))
    number = F.unix_seconds("hour") / 3600
    earlier = Window.partitionBy("text", "type").orderBy(number.cast("bigint")).rangeBetween(-hours, -1)
    rows = counts.withColumn("prior_posts", F.coalesce(F.sum("posts").over(earlier), F.lit(0)))
    rows = rows.withColumn("_surge", hours * F.col("posts") - F.col("prior_posts")).where("_surge > 0")
    best = Window.partitionBy("hour").orderBy(F.desc("_surge"), "text", "type")
    ranked = rows.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    return ranked.select("hour", "rank", "text", "type", "posts", "prior_posts")


def trending_entities(spark: SparkSession, sf_dir: str) -> DataFrame:
    """People, places and organisations that are suddenly talked about more than in the day before."""
    posts = project_realtime_posts(read_records(spark, sf_dir), extra=["arrival_ts"])
    tagged = enrich(posts, "text", EnrichmentResources.from_dir(spark, sf_dir), ("entities",))
    mentions = tagged.select(F.date_trunc("hour", "arrival_ts").alias("hour"), F.explode(F.array_distinct("Entities")).alias("e"))
    return surging(mentions.select("hour", "e.text", "e.type"))
