"""Session settings and shared work folders.

``build_session`` gives the settings the jobs are tuned for; the jobs also
work on a caller's session, and ``prepare`` applies the only setting they
depend on for correct results (last-key-wins JSON parsing).
"""

from __future__ import annotations

import tempfile
import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

from chanlake.functions.json import use_last_key_wins

RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    # Photo bytes travel to the detector in Arrow batches; keep them small.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "256",
    "spark.sql.variant.allowDuplicateKeys": "true",
}


def build_session(master: str | None = None, app_name: str = "chanlake",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """A session with the recommended settings; ``conf`` overrides them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    prepare(spark)
    return spark


def prepare(spark: SparkSession) -> SparkSession:
    """Apply the settings the jobs rely on to an existing session."""
    use_last_key_wins(spark)
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    When a local session has none, a fresh folder is created and registered as
    the checkpoint directory; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        root = tempfile.mkdtemp(prefix="chanlake-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_run_id(label: str = "run") -> str:
    """A sortable, unique id for one job run."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{label}-{stamp}-{uuid.uuid4().hex[:8]}"


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A new folder under the shared checkpoint root for one job run."""
    return f"{checkpoint_root(spark)}/chanlake-work/{new_run_id(label)}"
