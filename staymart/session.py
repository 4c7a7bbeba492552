"""Session helpers: building a session for local use and locating shared storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(app_name: str = "staymart", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    """A session tuned for this library: AQE on, UTC clock, no web UI.

    On a cluster, pass ``master=None`` and let spark-submit decide; the number of
    shuffle partitions should then be sized to the data (AQE coalesces small ones).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return (
        builder
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and intermediate tables.

    It is read from ``spark.checkpoint.dir``. Only a local session (as in tests)
    that names none gets a fresh temporary folder; on a cluster the setting is
    required, since a machine-local folder would not be shared by executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        current = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not current:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder every executor can reach")
        current = tempfile.mkdtemp(prefix="staymart-")
        spark.conf.set(_CHECKPOINT_KEY, current)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(current)
    return _strip_scheme_for_local(current)


def _strip_scheme_for_local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") and not path.startswith("file://") else path


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared folder, one per call."""
    return os.path.join(shared_dir(spark), "staymart", name, uuid.uuid4().hex)
