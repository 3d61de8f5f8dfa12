"""Session settings the jobs rely on, and the shared checkpoint folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings a cluster deployment is expected to carry; applied by the
# command-line entry points, never forced on a caller's session.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Basket building uses collect_set, an object aggregate that switches
    # from hashing to sorting after this many keys per task (128 by default).
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
}


def build_session(app_name: str, conf: dict[str, str] | None = None) -> SparkSession:
    """Session for a submitted application; the master comes from the submitter."""
    builder = SparkSession.builder.appName(app_name)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables, named by ``spark.checkpoint.dir``.

    Every executor must be able to reach it, so a lost executor never takes
    intermediate rows with it.  Where the setting is missing, a folder in the
    session's warehouse is used, as the warehouse is shared as well.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            folder = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_intermediate"
        sc.setCheckpointDir(folder)
        root = sc.getCheckpointDir()
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared checkpoint folder for one run's outputs."""
    return f"{checkpoint_root(spark).rstrip('/')}/basketflow-{name}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return the written table.

    Later steps read the table instead of replaying the plan, a lost executor
    only rereads files, and the planner knows the table's real size when it
    chooses between a broadcast and a shuffle join.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark, "table")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
