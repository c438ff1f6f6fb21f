"""Language identification trained on a labelled document corpus.

The hosted language detector of the post pipeline is rebuilt as token
profiles: this job learns them from ``documents`` (text with a language
label), saves them as a table, and detects the language of held-out
documents with the same scorer the post pipeline uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidepool.operators.enrich import LanguageProfiles, detect_language, train_language_profiles
from tidepool.sources.tables import read_table
from tidepool.session import work_dir
from tidepool.sinks.tables import write_partitioned_table

PROFILE_TABLE = "nlp.language_profiles"


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def split_holdout(docs: DataFrame, every: int = 5) -> tuple[DataFrame, DataFrame]:
    """Training rows (doc_id not divisible by ``every``) and held-out rows."""
    labelled = docs.where(F.col("lang").isNotNull())
    held = (F.col("doc_id") % every) == 0
    return labelled.where(~held), labelled.where(held)


def language_profile_training(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Learn profiles from training documents, save them, predict held-out languages."""
    train, held_out = split_holdout(read_documents(spark, sf_dir))
    profiles = train_language_profiles(train, "text", "lang")
    write_partitioned_table(spark, profiles, PROFILE_TABLE, work_dir(spark, "nlp", "language_profiles"), (), "snappy")
    learned = LanguageProfiles.from_table(spark.table(PROFILE_TABLE))
    predicted = detect_language(held_out.select("doc_id", "text"), "text", learned, key="doc_id")
    return predicted.select("doc_id", F.col("SourceLanguageCode").alias("lang_pred"))
