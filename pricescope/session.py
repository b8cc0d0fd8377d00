"""Session helpers: a tuned local session for tests and a shared work folder."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int | None = None,
                  app_name: str = "pricescope") -> SparkSession:
    """A local-mode session with the settings the library is tuned for.

    Adaptive execution re-plans joins and coalesces small shuffle partitions at
    run time; the session time zone is pinned to UTC so dates never shift.
    """
    parts = shuffle_partitions or cores
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(parts))
        .config("spark.default.parallelism", str(parts))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "16g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def work_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints, streaming state and job outputs.

    On a cluster this is the folder named by ``spark.checkpoint.dir``, which
    every executor can reach.  Only a local-mode session without that setting
    gets a fresh temporary folder of its own, which is then registered as the
    checkpoint folder so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
    folder = tempfile.mkdtemp(prefix="pricescope-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def work_folder(spark: SparkSession, name: str) -> str:
    """A new, unique sub-folder of the shared work folder for one run."""
    return f"{work_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """A new sub-folder of the shared work folder that is removed again when the block ends."""
    folder = work_folder(spark, name)
    try:
        yield folder
    finally:
        made = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        made.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(made, True)


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Makes this package importable in local-mode Python workers, once per
    application.  Needed before Python functions of the package run inside
    tasks, e.g. in ``applyInPandas``.  On a cluster the package must already
    be installed on the executors (or passed with ``--py-files``), so nothing
    is staged there."""
    import importlib.util
    import shutil

    context = spark.sparkContext
    app = context.applicationId
    if app in _SHIPPED or not context.master.startswith("local"):
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    if importlib.util.find_spec("pricescope") is not None and os.getcwd() == os.path.dirname(package_dir):
        _SHIPPED.add(app)
        return
    staging = tempfile.mkdtemp(prefix="pricescope-pkg-")
    archive = shutil.make_archive(os.path.join(staging, "pricescope"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="pricescope")
    context.addPyFile(archive)
    _SHIPPED.add(app)
