"""Session helpers: building a session and finding the shared work folder.

Jobs that write files (sinks, stream checkpoints, lineage cuts) put them under the
folder that ``spark.checkpoint.dir`` names, because on a cluster that is storage every
executor can reach. A local session without the setting gets a fresh folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import shutil
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "tablecraft", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the library relies on."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job outputs.

    Taken from the session's checkpoint directory or ``spark.checkpoint.dir``. Only a
    local session may lack it; it then gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder; its parent is the configured root.
        return current.rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
        configured = tempfile.mkdtemp(prefix="tablecraft-")
    sc.setCheckpointDir(configured)
    return configured


def run_dir(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of a job, below the shared folder."""
    root = shared_dir(spark)
    path = f"{root}/tablecraft/{job}/{uuid.uuid4().hex}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.replace("file:", "", 1), exist_ok=True)
    return path


def job_dir(spark: SparkSession, job: str, data_dir: str) -> str:
    """The lasting folder of a job over one data folder, where a rerun finds its output."""
    name = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{shared_dir(spark)}/tablecraft/{job}/{name}"


_SHIPPED: set[str] = set()


def ship_to_executors(spark: SparkSession) -> None:
    """Make ``tablecraft`` importable in executor Python workers.

    Operators that run Python on executors (pandas batch writers and readers, the
    stateful repricing function) refer to functions of this package, which the workers
    import by name. Where the package is not installed on the executors, a zip of it is
    written once per application to the shared folder and added with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    target = run_dir(spark, "pyfiles")
    local = target.replace("file:", "", 1) if "://" not in target or target.startswith("file:") else None
    staging = local if local is not None else tempfile.mkdtemp(prefix="tablecraft-pyfiles-")
    archive = shutil.make_archive(os.path.join(staging, "tablecraft"), "zip",
                                  root_dir=os.path.dirname(package_dir), base_dir="tablecraft")
    if local is None:
        from pyarrow import fs
        filesystem, path = fs.FileSystem.from_uri(target)
        with open(archive, "rb") as src, filesystem.open_output_stream(f"{path}/tablecraft.zip") as dst:
            dst.write(src.read())
        archive = f"{target}/tablecraft.zip"
    sc.addPyFile(archive)
    _SHIPPED.add(sc.applicationId)


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    This computes an intermediate result once and cuts its lineage, so a lost executor
    costs a read instead of a recomputation. The folder stays until the caller's job
    has ended, because the result is read lazily.
    """
    path = f"{run_dir(df.sparkSession, job)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
