"""Run settings shared by the jobs: run date, work folder, session options."""

from __future__ import annotations

import datetime as _dt
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# The run date stamped on order lines that carry no date.  It is fixed rather
# than "today" so that a rerun over the same export rebuilds identical tables;
# pass ``as_of`` (or set ``tiffin.asOf``) when processing a new export.
DEFAULT_AS_OF = _dt.date(2021, 1, 1)

AS_OF_CONF = "tiffin.asOf"
INPUT_FORMAT_CONF = "tiffin.inputFormat"
WORK_DIR_CONF = "tiffin.workDir"

# Session options the jobs are designed for.  Adaptive execution re-plans
# joins from measured sizes, splits skewed join partitions and coalesces
# small shuffle partitions; streaming state lives in RocksDB on local disk
# (checkpointed to the shared folder) instead of executor memory.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
}


def resolve_as_of(spark: SparkSession, as_of=None) -> _dt.date:
    """The run date: the argument, else the ``tiffin.asOf`` setting, else the default."""
    if as_of is None:
        as_of = spark.conf.get(AS_OF_CONF, None) or DEFAULT_AS_OF
    if isinstance(as_of, _dt.datetime):
        return as_of.date()
    if isinstance(as_of, _dt.date):
        return as_of
    return _dt.date.fromisoformat(str(as_of))


def work_root(spark: SparkSession) -> str:
    """Shared folder for tables a job writes for itself.

    Taken from ``tiffin.workDir`` or the cluster's ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a private temporary
    folder, which is then also registered as its checkpoint folder.
    """
    root = spark.conf.get(WORK_DIR_CONF, None) or spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir (or tiffin.workDir) to a folder shared by the cluster"
            )
        root = tempfile.mkdtemp(prefix="tiffin-")
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(os.path.join(root, "checkpoints"))
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, purpose: str) -> str:
    """A fresh, never reused folder below the work root for one run."""
    return f"{work_root(spark)}/tiffin-runs/{purpose}-{uuid.uuid4().hex}"


def build_session(app_name: str = "tiffin", master: str | None = None, **conf) -> SparkSession:
    """A session with the recommended options; explicit ``conf`` wins."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
