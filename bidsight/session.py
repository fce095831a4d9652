"""Spark session defaults and the shared work folder.

Jobs that write intermediate tables or streaming checkpoints put them under
the folder that the cluster names in ``spark.checkpoint.dir``. That folder
must be shared storage visible to every executor. Only a local-mode session
(a developer machine or a test) may fall back to a fresh temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid
import zipfile
from pathlib import Path

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}
ARROW_BATCH = {
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(32 << 20),
}


def build_session(
    app_name: str = "bidsight",
    master: str | None = None,
    shuffle_partitions: int | None = None,
    conf: dict[str, str] | None = None,
) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    settings = dict(DEFAULT_CONF)
    if shuffle_partitions:
        settings["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ship_package(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Send this package to the Python workers, once per application.

    Workers on other machines, and those started from another folder, could not
    import it otherwise.
    """
    package = Path(__file__).parent
    name = f"{package.name}.zip"
    if name in spark.sparkContext._python_includes:
        return
    archive = os.path.join(tempfile.mkdtemp(prefix="bidsight-package-"), name)
    with zipfile.ZipFile(archive, "w") as out:
        for file in sorted(package.rglob("*.py")):
            out.write(file, file.relative_to(package.parent))
    spark.sparkContext.addPyFile(archive)


def prepare_workers(spark: SparkSession) -> None:
    """Send the workers this package, and bound what they get at once by rows and bytes.

    The default of 10,000 rows suits numbers; with long texts it would fill a worker. The
    bounds stay set for the session, since Spark reads them when a result is asked for.
    """
    ship_package(spark)
    for key, value in ARROW_BATCH.items():
        spark.conf.set(key, value)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from the session (``SparkContext.getCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting). A local-mode session without one gets
    a fresh temporary folder; any other session without one is an error,
    because a machine-local folder is not visible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at shared storage "
                "visible to every executor"
            )
        configured = tempfile.mkdtemp(prefix="bidsight-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), "bidsight-runs", f"{job}-{uuid.uuid4().hex[:12]}")
