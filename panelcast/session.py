"""Session helpers: recommended settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", app: str = "panelcast",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    builder = SparkSession.builder.master(master).appName(app)
    conf = dict(RECOMMENDED_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by the cluster for checkpoints and written tables.

    Jobs that write tables or cut lineage put their output under this folder, so it
    must be visible to every executor. It is read from the session and never guessed.
    """
    sc = spark.sparkContext
    root = None
    try:
        root = sc.getCheckpointDir()
    except Exception:
        root = None
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
        if root:
            # Named by the cluster but not yet applied to this context: apply it, so
            # DataFrame.checkpoint() writes to the same shared folder.
            sc.setCheckpointDir(root)
    if not root:
        raise ValueError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors")
    return root.rstrip("/")


def work_path(spark: SparkSession, job: str, *parts: str, fresh: bool = False) -> str:
    """A folder for one job's output under the shared work folder.

    fresh=True adds a unique suffix, so a batch job never touches output of another
    run. fresh=False gives a stable path per input, used by streams, whose checkpoint
    and batch-keyed output must be found again after a restart.
    """
    tag = hashlib.sha1("|".join(parts).encode("utf-8")).hexdigest()[:12] if parts else "default"
    path = f"{checkpoint_root(spark)}/panelcast/{job}/{tag}"
    if fresh:
        path += f"/{uuid.uuid4().hex[:12]}"
    return path


def cut_lineage(df):
    """Materialise a DataFrame reliably (checkpoint in the shared folder)."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
