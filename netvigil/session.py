"""Session-level helpers: where durable intermediate data may be written."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and job scratch tables.

    Uses the directory the session already has, else ``spark.checkpoint.dir``.
    Only a local-mode session without either gets a private temporary folder;
    a cluster session without a shared folder is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if configured:
        sc.setCheckpointDir(configured)
    elif sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="netvigil-ckpt-"))
    else:
        raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running this job")
    return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder under the checkpoint root for one job's tables."""
    return f"{checkpoint_root(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` with a reliable checkpoint in the shared folder."""
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a scratch table and read back: more compact than a checkpoint."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def planning_session(spark: SparkSession) -> SparkSession:
    """A session for plans with very many checks on the same data, which slow down the optimizer.

    It shares the cluster and has the caller's settings, but does not carry checks
    through the plan. The caller's own session, and what runs in it, is not changed.
    """
    own = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if spark.conf.isModifiable(key):
            own.conf.set(key, value)
    own.conf.set("spark.sql.constraintPropagation.enabled", "false")
    return own


def require_new(spark: SparkSession, path: str) -> None:
    """Fail at once, not after hours of work, when an output folder exists already."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    if folder.getFileSystem(spark._jsc.hadoopConfiguration()).exists(folder):
        raise FileExistsError(f"{path} exists already; choose another folder or ask for it to be replaced")
