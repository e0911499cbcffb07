"""Materialize intermediate results in the shared folder set by ``spark.checkpoint.dir``.

Data stored there survives executor loss, so only a failed node's running tasks need to be rerun.
"""

from __future__ import annotations

import tempfile
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from orderloom.session import is_local_mode
from orderloom.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_checkpoint_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, falling back to a temporary one only in local mode."""
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
            )
        fallback_folder = files.ManagedFolder(spark, tempfile.gettempdir(), "orderloom")
        fallback_folder.remove_at_exit()
        folder = fallback_folder.path
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a shared folder that is deleted when the application exits."""
    folder = files.ManagedFolder(spark, get_checkpoint_folder(spark), label)
    folder.remove_at_exit()
    return folder.path


def temporary_folder(spark: SparkSession, label: str) -> AbstractContextManager[str]:
    """Create a shared folder that is deleted when the ``with`` block exits."""
    return files.ManagedFolder(
        spark, get_checkpoint_folder(spark), label
    ).removed_afterwards()


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to avoid recomputing it in a plan that reads it several times."""
    get_checkpoint_folder(df.sparkSession)
    return df.checkpoint()


def checkpoint_with_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """Checkpoint ``df`` and compute aggregate metrics over all its rows in the same pass."""
    observation = Observation()
    checkpointed_df = checkpoint(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return checkpointed_df, observation.get


def staged(
    df: DataFrame, folder: str | None = None, spark: SparkSession | None = None
) -> DataFrame:
    """Stage ``df`` as a Parquet table under ``folder`` and read it back with ``spark``.

    Unlike a checkpoint, the table supports column pruning and gives the planner accurate size statistics.
    """
    spark = spark or df.sparkSession
    path = files.join(folder or create_scratch_folder(spark, "staged"), "rows")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
