"""Session settings and the shared folder for checkpoints and job outputs."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the projection relies on: UTC clocks, adaptive execution for join
# choice, skew splitting and partition coalescing, and no Spark UI server.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.speculation": "false",
}


def build_session(master: str | None = None, app_name: str = "jobtrail",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings, plus any given ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return root.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one job run."""
    return f"{checkpoint_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def ship_package(spark: SparkSession, *packages: str) -> str:
    """Zip the named importable packages (default: ``jobtrail``) and add the archive to
    every Python worker's path, as ``--py-files`` would; returns the archive path.

    Python code that Spark runs on workers (the delivery sender) is pickled by
    reference, so workers must be able to import the modules it comes from.
    """
    import importlib
    import os
    import tempfile
    import zipfile

    names = packages or ("jobtrail",)
    archive = os.path.join(tempfile.mkdtemp(prefix="run-"), "packages.zip")
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as zf:
        for name in names:
            folder = os.path.dirname(importlib.import_module(name).__file__)
            base = os.path.dirname(folder)
            for root, _, files in os.walk(folder):
                for f in files:
                    if f.endswith(".py"):
                        path = os.path.join(root, f)
                        zf.write(path, os.path.relpath(path, base))
    spark.sparkContext.addPyFile(archive)
    return archive
