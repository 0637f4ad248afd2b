"""Spark session settings and the shared work folder for job outputs and checkpoints."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings every job relies on: UTC session clock, adaptive execution (runtime
# re-planning, skew-join splitting, broadcast only for sides measured small).
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def build_session(app_name: str = "shopflow", master: str | None = None, conf: dict | None = None) -> SparkSession:
    """A session with the library's defaults; ``conf`` entries override them."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir``. Without it a local session gets a fresh
    temporary folder, kept for later calls; a cluster raises ValueError, since
    its machines would not see each other's folders.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("spark.checkpoint.dir must name a folder that all machines of the cluster share")
        root = tempfile.mkdtemp(prefix="shopflow-")
        spark.conf.set("spark.checkpoint.dir", root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared root for one run of ``job``."""
    return f"{shared_root(spark)}/shopflow/{job}/{uuid.uuid4().hex}"


def materialize(df: DataFrame, name: str) -> DataFrame:
    """``df`` computed once and read back, with its lineage cut.

    For frames that several later jobs read (statistics, sampling for a
    sort, counts). The rows are written once as Parquet in a fresh folder
    under the shared root (``spark.checkpoint.dir``), so a lost executor
    loses nothing; a reliable RDD checkpoint would compute the frame twice.
    """
    spark = df.sparkSession
    path = f"{new_work_dir(spark, name)}/data"
    df.write.parquet(path)
    return spark.read.parquet(path)
