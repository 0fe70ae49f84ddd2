"""Persist intermediate results in the cluster's shared directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from meterhouse.errors import ConfigurationError
from meterhouse.session import is_local_mode
from meterhouse.sources.storage import StoragePath
from meterhouse.sources.tables import ROWS_PER_FILE

CHECKPOINT_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, made ready for checkpoints.

    Only a session that runs on one machine may fall back on a temporary folder.
    """
    sc = spark.sparkContext
    current_checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(CHECKPOINT_SETTING, None) or current_checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise ConfigurationError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="meterhouse-")
    if not current_checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def create_scratch_dir(
    spark: SparkSession, label: str, lifetime: ExitStack | None = None
) -> StoragePath:
    """Create a subdirectory of the shared directory, deleted when ``lifetime`` closes or the application exits."""
    return StoragePath.of(spark, shared_folder(spark)).make_temporary_child(
        f"{label}-{uuid.uuid4().hex}", lifetime
    )


def checkpoint(frame: DataFrame) -> DataFrame:
    """Compute ``frame`` once and truncate its lineage. Intended for aggregates and iterative state."""
    shared_folder(frame.sparkSession)
    # toDF assigns new expression IDs to the columns; with the old IDs, a join back to ``frame`` can fail.
    return frame.toDF(*frame.columns).checkpoint()


def materialize(frame: DataFrame, lifetime: ExitStack | None = None) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, which is smaller for trip-level data and supports column pruning."""
    spark = frame.sparkSession
    path = str(create_scratch_dir(spark, "intermediate", lifetime) / "rows")
    frame.write.option("maxRecordsPerFile", ROWS_PER_FILE).parquet(path)
    return spark.read.schema(frame.schema).parquet(path)
