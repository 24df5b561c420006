"""Session helpers: a sensible builder for local use and the shared work folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the engine relies on: UTC instants, adaptive execution with skew-join
# splitting, and no web UI.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8, app_name: str = "lodgeline",
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the engine's recommended settings."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder every executor can reach, as named by ``spark.checkpoint.dir``.

    Intermediate tables, stream checkpoints and layer outputs of self-contained runs live
    under it. The setting belongs to the cluster; this function only reads it.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/lodgeline/{label}-{uuid.uuid4().hex[:12]}"


def unique_suffix() -> str:
    """A short random suffix, e.g. to keep observation names unique across concurrent runs."""
    return "_" + uuid.uuid4().hex[:8]
