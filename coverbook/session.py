"""Spark session setup for the CLI, and the storage folder shared by all executors."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import SparkSession

from coverbook.errors import CoverbookError

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Performance tuning only: none of these settings affect job results.
_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Clean up this run's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording a Python call site for every column expression makes plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_DEFAULT_CONFIG = {
    # Landed tables are highly compressed, so even small files benefit from multiple tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # Streaming state grows with the number of insurers, so store it on disk, not on the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(
    app_name: str = "coverbook",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName(app_name).config(
        map={**_STARTUP_CONFIG, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    for key, value in _DEFAULT_CONFIG.items():
        spark.conf.set(key, spark.conf.get(key, value))
    return spark


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder path for intermediate data that must survive executor loss.

    On a cluster, configure it with ``spark.checkpoint.dir``. Only local sessions, whose executors
    share a disk, can fall back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder
    if not sc.master.startswith("local"):
        raise CoverbookError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="coverbook-"))
    return sc.getCheckpointDir()


def new_shared_subfolder(spark: SparkSession) -> str:
    """Return a unique subfolder path under :func:`get_shared_folder`."""
    return f"{get_shared_folder(spark)}/coverbook-{uuid.uuid4().hex}"
