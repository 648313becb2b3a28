"""Session settings the jobs rely on."""

from __future__ import annotations

import datetime as dt
import tempfile

from pyspark.sql import SparkSession

DEFAULT_AS_OF = dt.datetime(2025, 12, 1, tzinfo=dt.timezone.utc)


def build_session(app: str = "opslake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the settings the jobs assume: UTC, adaptive execution, no UI."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    settings = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    settings.update(conf or {})
    for key, value in settings.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def prepare(spark: SparkSession) -> SparkSession:
    """Put a session in the state jobs expect: calendar days and clocks in UTC."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def as_of_or_default(as_of: dt.datetime | None) -> dt.datetime:
    """The reporting instant, defaulting to the end of the landed period."""
    if as_of is None:
        return DEFAULT_AS_OF
    if as_of.tzinfo is None:
        return as_of.replace(tzinfo=dt.timezone.utc)
    return as_of


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a local master with no setting, a fresh folder under the system temp
    directory is set, so tests and single-machine runs work; on a cluster the
    setting is required, because executors must share the folder.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    if sc.master.startswith("local"):
        folder = tempfile.mkdtemp(prefix="opslake-checkpoint-")
        sc.setCheckpointDir(folder)
        return sc.getCheckpointDir() or folder
    raise RuntimeError(
        "spark.checkpoint.dir is not set; name a folder all executors share"
    )
