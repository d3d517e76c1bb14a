"""Session helpers: a tuned local session and the shared working folder."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a job of this package relies on.  AQE re-plans joins at runtime
# (broadcast when a side turns out small, split skewed partitions), which
# matters here because one subject can own a large share of form rows.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Wide projections of many CASE columns make constraint inference
    # exponential at planning time; the inferred filters are not needed.
    "spark.sql.constraintPropagation.enabled": "false",
    # Intermediate tables go once nothing refers to them any more.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}


def relax_constraint_inference(spark: SparkSession) -> None:
    """Turn off constraint inference for a session that plans wide projections.

    With dozens of CASE columns, inferring IS NOT NULL constraints through
    projections, generators and joins is exponential in the number of
    columns at planning time; it only adds filters, so results are unchanged.
    """
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "cohortkit") -> SparkSession:
    """Build (or reuse) a local session with the settings above."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.driver.memory", "8g")
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """Folder shared by all executors, taken from ``spark.checkpoint.dir``.

    On a cluster the setting must name shared storage.  Only a local-mode
    session without the setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = sc.getConf().get("spark.checkpoint.dir")
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir().rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder on shared storage")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortkit-shared-"))
    return sc.getCheckpointDir().rstrip("/")


def lasting_dir(spark: SparkSession, purpose: str, data_dir: str) -> str:
    """The folder that every run of one job over one data folder shares, in
    any session, under the folder that ``spark.checkpoint.dir`` names."""
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir") or shared_root(spark)
    key = hashlib.sha256(data_dir.rstrip("/").encode()).hexdigest()[:16]
    return f"{configured.rstrip('/')}/cohortkit/{purpose}/{key}"


def settled(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that all its
    readers see the same rows in the same partitions."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def new_run_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, never-before-used folder under the shared root for one run."""
    return f"{shared_root(spark)}/cohortkit/{purpose}/run-{uuid.uuid4().hex}"
