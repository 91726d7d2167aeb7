"""Session settings and shared storage locations."""

from __future__ import annotations

import hashlib
import io
import os
import re
import uuid
import zipfile

from pyspark.sql import SparkSession

# Settings every job in the library relies on: UTC dates, AQE for runtime
# re-planning and skew-join splitting, Arrow for the pandas stages.
# Byte-based partition coalescing is off: the per-symbol window stages are
# bound by CPU, not bytes, and merging their shuffle partitions by size would
# leave cores idle; ``spark.sql.shuffle.partitions`` sets their width.
# Case mapping uses the JVM rules (symbols are ASCII), which is several
# times faster than the ICU rules for upper-casing.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "tidemark",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or fetch a session with the library's settings applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> SparkSession:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in DEFAULT_CONF.items():
        spark.conf.set(key, value)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names.

    A session on one machine may leave it unset; a folder of its own below its
    warehouse directory is then registered as the checkpoint folder. On a cluster such a
    folder could be local to each machine, so an unset folder is an error.
    """
    value = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if value:
        return value
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    value = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") \
        + f"/_checkpoints/{spark.sparkContext.applicationId}"
    spark.sparkContext.setCheckpointDir(value)
    return value


def shared_folder(spark: SparkSession, *parts: str) -> str:
    """A fresh folder below the cluster's checkpoint folder.

    Jobs that write intermediate tables put them here so that every executor
    can read them back.
    """
    return os.path.join(checkpoint_root(spark), *parts, uuid.uuid4().hex)


def write_shared_file(spark: SparkSession, path: str, data: bytes) -> str:
    """Write a small file through Hadoop's file systems, so that any scheme works."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    stream = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(target, True)
    try:
        stream.write(bytearray(data))
    finally:
        stream.close()
    return path


def _package_archive() -> bytes:
    package_dir = os.path.dirname(os.path.abspath(__file__))
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for folder, _, files in os.walk(package_dir):
            for name in files:
                if name.endswith((".py", ".sql")):
                    full = os.path.join(folder, name)
                    archive.write(full, os.path.relpath(full, os.path.dirname(package_dir)))
    return buffer.getvalue()


def job_folder(spark: SparkSession, root: str, job: str) -> str:
    """The folder of a job's tables: always the same for the same input folder and job.

    A rerun finds there what the run before it stored, to replace or to continue it.
    """
    place = hashlib.sha256(root.rstrip("/").encode()).hexdigest()[:16]
    return f"{checkpoint_root(spark).rstrip('/')}/jobs/{place}/{job}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in the Python workers of every executor.

    The package is zipped once per application into the shared checkpoint
    folder, whatever its file system, and registered with ``addPyFile``.
    """
    sc = spark.sparkContext
    if sc.applicationId not in _SHIPPED:
        sc.addPyFile(write_shared_file(spark, shared_folder(spark, "code") + "/tidemark.zip",
                                       _package_archive()))
        _SHIPPED.add(sc.applicationId)
