"""Session settings and shared storage for runs.

Jobs write their outputs and cut long lineages under one shared folder: the
session's checkpoint directory (``spark.checkpoint.dir``) when the cluster sets
one, otherwise the SQL warehouse directory, unless that is on a cluster
machine's local file system. Neither is a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a settlement session wants: adaptive execution re-plans joins from
# runtime sizes and splits skewed partitions (one seller or product can own a
# large share of all lines); ANSI mode makes decimal overflow fail loudly.
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "dayclose",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings settlement jobs rely on."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, "spark.ui.enabled": "false", "spark.ui.showConsoleProgress": "false", **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir`` from the session; when it is unset, falls
    back to ``<warehouse>/_dayclose`` and registers that as the checkpoint
    directory, so ``DataFrame.checkpoint`` works. On a cluster a warehouse on
    the local file system is one machine's disk, which other executors cannot
    read, so there the fallback is refused and the setting is required.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
    if machine_local(warehouse, sc.master):
        raise ValueError("set spark.checkpoint.dir to a folder every executor can read (the SQL warehouse "
                         f"{warehouse} is on the local file system)")
    root = f"{warehouse}/_dayclose"
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir().rstrip("/")


def machine_local(folder: str, master: str) -> bool:
    """Whether ``folder`` is on one machine's own disk while jobs run on a cluster."""
    return folder.startswith("file:") and not master.startswith("local")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one run."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def empty_frame(spark: SparkSession, schema: str) -> DataFrame:
    """An empty frame with the columns of ``schema`` (``"name type, ..."``), planned on the JVM.

    ``createDataFrame([])`` parallelizes a Python list and starts a Python
    worker per partition for no rows; a literal row filtered by ``false``
    becomes an empty local relation that the optimizer removes from joins.
    """
    fields = [part.strip().split(None, 1) for part in schema.split(",")]
    return (spark.range(1).select(*[F.lit(None).cast(kind).alias(name) for name, kind in fields])
                 .where(F.lit(False)))


def freeze(df: DataFrame, name: str = "frozen") -> DataFrame:
    """Store ``df`` as Parquet under the shared root and read it back, cutting lineage.

    Reused intermediate results (confirmed lines, headers) are frozen so that
    they are computed once, and a lost executor re-reads stored files instead
    of recomputing the whole plan. Writing a table costs one job, where an
    eager ``checkpoint()`` computes the plan twice; the read-back also prunes
    columns for each consumer.
    """
    spark = df.sparkSession
    path = new_work_dir(spark, f"_frozen/{name}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
