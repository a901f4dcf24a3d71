"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, Observation, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"

_checkpoint_dir_lock = threading.Lock()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, setting it on the SparkContext if needed.

    A local session with none configured falls back to a temporary directory. On a cluster the
    setting is required, because executors cannot access the driver's temporary directory.
    """
    sc = spark.sparkContext
    with _checkpoint_dir_lock:
        active_dir = sc.getCheckpointDir()
        checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_SETTING, None) or active_dir
        if checkpoint_dir is None:
            if not sc.master.startswith("local"):
                raise RuntimeError(
                    f"set {CHECKPOINT_DIR_SETTING} to a folder all executors share"
                )
            checkpoint_dir = tempfile.mkdtemp(prefix="tiercast-")
        if active_dir is None:
            sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df``, truncating its lineage so that consumers do not recompute it."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize_to_parquet(df: DataFrame, prefix: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage like :func:`checkpoint`.

    A Parquet table has accurate size statistics, while a checkpoint inherits estimates that
    compound across loop iterations. Parquet also enables column pruning.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, prefix)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, prefix: str, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Return the result of :func:`materialize_to_parquet` and metrics observed during the write."""
    observation = Observation()
    metric_exprs = [
        aggregate.alias(f"measure_{i}") for i, aggregate in enumerate(aggregates)
    ]
    materialized_df = materialize_to_parquet(
        df.observe(observation, *metric_exprs), prefix
    )
    return materialized_df, [
        observation.get[f"measure_{i}"] for i in range(len(metric_exprs))
    ]
