"""Session helpers: a tuned local session and the shared working folder.

Jobs that cut lineage or write intermediate tables put them under the folder
named by ``spark.checkpoint.dir``. On a cluster that folder must be shared
storage (HDFS, an object store) so that a lost executor's output survives; the
library only reads the setting. Only a local-mode session without the setting
gets a folder of its own under the system temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile

from pyspark.sql import SparkSession


def get_spark(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "bramble") -> SparkSession:
    """Build (or reuse) a session with the settings the jobs are tuned for.

    AQE is on so Spark coalesces small shuffle partitions and splits skewed
    join partitions at run time; ANSI mode stays on (bad casts raise, so the
    parsers use ``try_cast``).
    """
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )


def _checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and not sc.getCheckpointDir():
        if not (sc.master or "").startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a shared folder (HDFS or object store); "
                "iterative and streaming jobs keep their state there"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="bramble-"))
    elif not sc.getCheckpointDir():  # DataFrame.checkpoint() needs the folder too
        sc.setCheckpointDir(root)
    # A running session does not accept the setting, but its context keeps the folder.
    return (root or sc.getCheckpointDir()).rstrip("/")


def work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder name under the shared checkpoint folder for one run.

    The folder keeps the scheme of the checkpoint folder and is only ever
    reached through Spark, which creates it on the first write.
    """
    return f"{_checkpoint_root(spark)}/bramble/{purpose}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint()`` has a reliable folder to write to."""
    _checkpoint_root(spark)


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in Python workers (once per context).

    Pandas UDFs refer to functions of this package, so executors need it on
    their path, as ``spark-submit --py-files`` would arrange. The zip is built
    in a temporary file of the driver process; ``addPyFile`` copies it to the
    executors, so it does not depend on where the shared folder lives.
    """
    sc = spark.sparkContext
    if getattr(sc, "_bramble_shipped", False):
        return
    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    target = os.path.join(tempfile.mkdtemp(prefix="bramble-py-"), "bramble.zip")
    with zipfile.ZipFile(target, "w", zipfile.ZIP_DEFLATED) as zf:
        for base, _, files in os.walk(pkg_dir):
            for name in files:
                if name.endswith(".py"):
                    full = os.path.join(base, name)
                    zf.write(full, os.path.relpath(full, os.path.dirname(pkg_dir)))
    sc.addPyFile(target)
    sc._bramble_shipped = True


def shared_dir(spark: SparkSession, *parts: str) -> str:
    """A stable folder under the shared checkpoint folder (e.g. for saved models)."""
    return "/".join([_checkpoint_root(spark), "bramble", *parts])
