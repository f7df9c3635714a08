"""Session settings the operators rely on.

Event times are instants and every rendered time is UTC, so the session time
zone is pinned to UTC.  Adaptive execution re-plans shuffles at run time,
splits skewed join partitions and coalesces small ones.
"""

from __future__ import annotations

import os
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "trackstream", conf: dict | None = None) -> SparkSession:
    """Create or reuse a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    A cluster names its shared folder in ``spark.checkpoint.dir``; it is used
    as it is.  Only when nothing is set (a local session, as in tests) a new
    local folder is taken.
    """
    current = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if current:
        if not spark.sparkContext.getCheckpointDir():
            spark.sparkContext.setCheckpointDir(current)
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; name a folder every executor shares"
        )
    local = tempfile.mkdtemp(prefix="trackstream-checkpoints-")
    spark.conf.set("spark.checkpoint.dir", local)
    spark.sparkContext.setCheckpointDir(local)
    return local


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Change session settings for a ``with`` block, then put the earlier values back.

    A streaming query keeps the settings that hold when it starts.
    """
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def scratch_dir(spark: SparkSession, name: str) -> str:
    """Path of a new folder under the shared checkpoint folder; the job that writes to it creates it."""
    return f"{ensure_checkpoint_dir(spark).rstrip('/')}/{name}-{os.urandom(6).hex()}"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    Only the stateful stream enrichment runs Python on executors.  Where the
    package is not installed on the cluster, it is zipped once per Spark
    context and distributed with ``addPyFile``.
    """
    sc = spark.sparkContext
    if getattr(sc, "_trackstream_shipped", False):
        return
    import shutil

    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="trackstream-pkg-")
    archive = shutil.make_archive(
        os.path.join(staging, "trackstream"), "zip", root_dir=os.path.dirname(package_dir), base_dir="trackstream"
    )
    sc.addPyFile(archive)
    sc._trackstream_shipped = True
