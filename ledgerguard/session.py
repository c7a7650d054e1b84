"""Session helpers: a local session for tests and scripts, and the shared
folder that jobs write their tables and checkpoints to."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_ROOT_KEY = "spark.checkpoint.dir"


def local_session(cores: str = "*", shuffle_partitions: int = 8, app: str = "ledgerguard") -> SparkSession:
    """A local session with the settings the jobs are tuned for.

    On a cluster, build the session with the cluster's own settings instead;
    the jobs only rely on AQE being on and on ``spark.checkpoint.dir``
    naming a shared folder.
    """
    spark = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "16g")
        .config("spark.cleaner.referenceTracking.cleanCheckpoints", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    It is the cluster's ``spark.checkpoint.dir``.  Only a local session
    without one gets a fresh temporary folder, which is then registered as
    its checkpoint folder; a cluster session without one is an error, since
    a machine-local folder would not survive the loss of an executor.
    """
    root = spark.conf.get(WORK_ROOT_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master
    if master != "local" and not master.startswith("local["):
        raise RuntimeError(f"set {WORK_ROOT_KEY} to a shared folder before running jobs that write")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ledgerguard-"))
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` has a folder, and return it."""
    root = work_root(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder under the shared work root for one run of ``job``."""
    return f"{work_root(spark)}/ledgerguard/{job}/{uuid.uuid4().hex}"


def materialize(df):
    """Write ``df`` to the shared checkpoint folder and return a DataFrame that
    reads it back, cutting the lineage; a lost executor later re-reads the
    checkpoint instead of recomputing the steps before it.  An eager
    checkpoint computes the rows once."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
