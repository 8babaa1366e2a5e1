"""Session helpers: a tuned SparkSession and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall clock for rendered times,
# adaptive execution for runtime re-planning (partition coalescing, skew
# splitting, broadcast conversion of joins whose runtime size is small).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    # JSON objects may repeat a key; the last one counts.
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(app: str = "tidewater", master: str | None = None, **conf: str) -> SparkSession:
    """Return a SparkSession configured for the jobs in this package."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


FALLBACK_PARALLELISM = 8


def parallelism(spark: SparkSession) -> int:
    """Cores the cluster offers, from ``spark.default.parallelism`` or the
    scheduler; a session without a local SparkContext (Spark Connect) reads
    the setting or falls back to a fixed number."""
    try:
        return spark.sparkContext.defaultParallelism
    except Exception:
        return int(spark.conf.get("spark.default.parallelism", str(FALLBACK_PARALLELISM)))


def shared_dir(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Streaming checkpoints, file topics and keyed tables live below it, so
    they survive the loss of any executor.
    """
    path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        try:
            path = spark.sparkContext.getCheckpointDir()
        except Exception:
            path = None
    if not path:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    return path.rstrip("/")


def run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/tidewater/{name}/{uuid.uuid4().hex}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a table below the shared folder, for results that are read
    more than once: each is computed once and survives lost executors."""
    table = run_dir(df.sparkSession, name)
    df.write.parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table)
