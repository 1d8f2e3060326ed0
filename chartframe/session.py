"""Session helpers: a local session for tests and tools, and the shared work folder."""

from __future__ import annotations

import hashlib
import os
import re
import tempfile
import uuid

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def local_session(
    cores: int | str = "*", shuffle_partitions: int = 8, app: str = "chartframe", memory: str = "16g"
) -> SparkSession:
    """A local session with adaptive execution on, for tests and command-line use.

    In local mode the driver JVM runs every task, so ``memory`` sizes the heap
    all tasks share.
    """
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app).config("spark.driver.memory", memory)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_dir(spark: SparkSession) -> str:
    """This application's folder below the shared checkpoint folder, for temporary data.

    On a cluster ``spark.checkpoint.dir`` must name storage every executor can
    reach; Spark keeps each application's checkpoints in its own subfolder.
    A session that runs in one process gets a fresh folder where the setting is
    missing; any other session is refused, since its executors could not see it.
    """
    context = spark.sparkContext
    if not context.getCheckpointDir():
        context.setCheckpointDir(shared_dir(spark))
    return context.getCheckpointDir()


def shared_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder itself, the same for every application using it."""
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        return named
    if current := spark.sparkContext.getCheckpointDir():
        return os.path.dirname(current)
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return tempfile.mkdtemp(prefix="chartframe-")


def output_dir(spark: SparkSession, job: str, source: str | None = None) -> str:
    """A fixed output folder for ``job`` below the shared checkpoint folder.

    The folder is the same for every application, so stream checkpoints and
    keyed tables resume after a restart. With ``source`` (the input location)
    the folder is specific to that input, so different inputs never mix.
    """
    name = job if source is None else f"{job}-{hashlib.sha1(source.encode()).hexdigest()[:10]}"
    return _join(shared_dir(spark), "chartframe-output", name)


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, never used folder for one run of ``job`` in this application's work folder."""
    return _join(work_dir(spark), "chartframe-runs", f"{job}-{uuid.uuid4().hex[:12]}")


def _join(base: str, *parts: str) -> str:
    if "://" in base:
        return "/".join([base.rstrip("/"), *parts])
    return os.path.join(base, *parts)
