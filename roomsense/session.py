"""Session settings and the shared working folder.

Jobs that write intermediate tables (models, exports, refreshed stores,
stream sinks and their checkpoints) put them under the folder the cluster
names in ``spark.checkpoint.dir``: it is shared by all executors and
survives the loss of any one of them. Each run takes a fresh sub-folder.
"""

from __future__ import annotations

import os
import uuid
from pathlib import Path

from pyspark.sql import SparkSession

# Settings a job relies on: adaptive execution (runtime broadcast choice,
# partition coalescing and skew-join splitting), UTC as the session zone for
# the few places where a wall-clock time meets a zoned one, removal of the
# checkpoint files a run wrote once they are no longer referenced, and the
# RocksDB state store, which keeps streaming state (one row per hourly cell
# for the hourly statistics stream) on local disk instead of the JVM heap.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(master: str | None = None, app: str = "roomsense", **conf: str) -> SparkSession:
    """A session with the recommended settings; extra settings override them."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Where it is unset, a folder in the warehouse takes its place, which all executors share too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    root = root or f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/_checkpoints"
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def share_package(spark: SparkSession) -> None:
    """Let Python workers look for this package where the driver has it, in a folder they share.

    Elsewhere the package must be installed on the executors or sent with ``--py-files``.
    """
    root = str(Path(__file__).resolve().parent.parent)
    paths = [p for p in spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def shuffle_partitions(spark: SparkSession) -> int:
    """The session's shuffle partition count, or its default parallelism when that is not a number."""
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return max(1, spark.sparkContext.defaultParallelism)


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job, below the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/roomsense/{name}-{uuid.uuid4().hex}"
