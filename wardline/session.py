"""Session settings and the shared folder that jobs write to.

Jobs never pick a machine-local folder on their own: everything they write
(tables, stream checkpoints, lineage cuts) goes below the folder the cluster
names in ``spark.checkpoint.dir``, or below a folder the caller passes in.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings the jobs rely on. AQE re-plans joins and coalesces small shuffle
# partitions at run time; skew-join splitting guards the heavy provider and
# the bare-source surrogate keys; UTC keeps date arithmetic on timestamps
# independent of where the driver runs.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(master: str | None = None, app_name: str = "wardline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_folder(spark: SparkSession) -> str:
    """The cluster-wide folder named by ``spark.checkpoint.dir``.

    Raises when the session has none: a job must not fall back to a local
    temporary folder, which executors on other machines cannot see.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return folder.rstrip("/")


def fresh_run_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the shared folder for one run of a job."""
    return f"{shared_folder(spark)}/wardline/{purpose}-{uuid.uuid4().hex[:12]}"
