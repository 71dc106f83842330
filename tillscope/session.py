"""Spark session helpers.

Jobs never create their own session; they take the caller's. `local_session`
is a convenience for scripts and tests on one machine. `checkpoint_root`
returns the shared folder where jobs write intermediate layers: it is the
cluster's `spark.checkpoint.dir`, never a machine-local default.
"""

from __future__ import annotations

import os
import re
import shutil
import tempfile

from pyspark.sql import SparkSession

_SHIPPED: set[str] = set()


def local_session(cores: int = 8, app_name: str = "tillscope", memory: str = "8g") -> SparkSession:
    """A local-mode session tuned for small inputs: no UI, AQE on, few shuffle partitions."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.driver.host", "127.0.0.1")
        .config("spark.driver.bindAddress", "127.0.0.1")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def ensure_checkpoint_dir(spark: SparkSession, fallback: str) -> str:
    """Use the session's checkpoint folder; set `fallback` only when none is configured."""
    current = checkpoint_root(spark, required=False)
    if current:
        return current
    spark.sparkContext.setCheckpointDir(fallback)
    return checkpoint_root(spark)


def checkpoint_root(spark: SparkSession, required: bool = True) -> str | None:
    """The shared folder named by the cluster for checkpoints and intermediate tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and required:
        raise RuntimeError(
            "No checkpoint folder: set spark.checkpoint.dir to a folder every executor can reach"
        )
    return root.rstrip("/") if root else None


def shared_root(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names, the same for every application (each checkpoints in a folder below it)."""
    return (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_root(spark).rsplit("/", 1)[0]).rstrip("/")


def prepare_local(spark: SparkSession) -> None:
    """Defaults for a single-machine (local master) session; no-op on a cluster.

    A local session with no checkpoint folder gets a fresh scratch folder, and
    the package is handed to the Python workers (a cluster passes it with
    --py-files instead), so pandas UDFs import it from any working folder.
    """
    if not re.match(r"local(\[|$)", spark.sparkContext.master):
        return
    ensure_checkpoint_dir(spark, tempfile.mkdtemp(prefix="tillscope-ckpt-"))
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package = os.path.dirname(os.path.abspath(__file__))
    archive = shutil.make_archive(
        os.path.join(tempfile.mkdtemp(prefix="tillscope-pkg-"), "tillscope"),
        "zip",
        root_dir=os.path.dirname(package),
        base_dir=os.path.basename(package),
    )
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)
