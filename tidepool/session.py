"""Session construction and the shared work area.

Jobs that write (tables, staged files, delivered streams) put their output
under a *work root*: the checkpoint directory the cluster names in
``spark.checkpoint.dir``.  On a cluster that is a shared file system, so every
executor and a restarted driver see the same files.  Nothing here falls back to
a machine-local temporary folder; a caller that runs locally (tests, a laptop)
sets the checkpoint directory itself before calling a job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.aggregatePushdown": "true",
    # A JSON object that repeats a key is still one object; the last value counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(
    master: str = "local[*]",
    shuffle_partitions: int = 8,
    app_name: str = "tidepool",
    extra_conf: dict | None = None,
) -> SparkSession:
    """Return a session configured the way every job here expects it.

    UTC session time zone (all timestamps are UTC wall clock), AQE on so that
    shuffle partitions coalesce and skewed joins split at run time, and the
    web UI off.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory of this application.

    Reads what the cluster configured (``spark.checkpoint.dir`` becomes the
    SparkContext checkpoint directory at start-up).  Raises when none is set:
    jobs must not invent a local folder on a cluster.
    """
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if configured:
        spark.sparkContext.setCheckpointDir(configured)
        return spark.sparkContext.getCheckpointDir()
    raise RuntimeError(
        "No checkpoint directory: set spark.checkpoint.dir to a shared folder "
        "or call spark.sparkContext.setCheckpointDir(path) before running a job"
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use ``fallback`` as checkpoint directory only when none is configured."""
    if not spark.sparkContext.getCheckpointDir():
        configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
        spark.sparkContext.setCheckpointDir(configured or fallback)
    return spark.sparkContext.getCheckpointDir()


def work_dir(spark: SparkSession, *parts: str) -> str:
    """A folder under the shared work root, e.g. ``work_dir(spark, "flights")``."""
    root = checkpoint_dir(spark).rstrip("/")
    return "/".join([root, "tidepool", *parts])


def dataset_tag(tables_dir: str) -> str:
    """A short catalog-safe tag for a folder of input tables.

    Jobs that keep state between runs (keyed tables that later runs upsert
    into) name that state after the dataset it was built from, so reruns on
    the same inputs find their table and other datasets never mix into it.
    """
    import hashlib
    import re

    base = re.sub(r"[^0-9A-Za-z]+", "_", tables_dir.rstrip("/").rsplit("/", 1)[-1]).strip("_").lower()
    digest = hashlib.sha1(tables_dir.rstrip("/").encode("utf-8")).hexdigest()[:8]
    return f"{base or 'tables'}_{digest}"


def new_run_dir(spark: SparkSession, *parts: str) -> str:
    """A fresh, never-used folder for one run of a job."""
    return work_dir(spark, *parts, f"run-{uuid.uuid4().hex[:12]}")
