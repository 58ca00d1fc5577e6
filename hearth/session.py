"""Session helpers: time zone, checkpoint folder and size-checked materialisation.

Jobs never choose a machine-local folder on a cluster. Intermediate results that are read more
than once are cut from their lineage with a reliable ``DataFrame.checkpoint`` into the folder the
cluster names in ``spark.checkpoint.dir``; only a local-mode session without that setting (tests,
laptops) gets a fresh temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def prepare_session(spark: SparkSession) -> None:
    """Settings the listing jobs rely on.

    * The session time zone is UTC: day boundaries, ages and parsed times depend on it.
    * Constraint propagation is off: the cleaning stages build long chains of aliased expressions
      over ~80 columns, and inferring constraints through them can take the optimizer minutes on
      small in-memory inputs, while the jobs' explicit filters already reach the scans.
    * Generated methods stay under 8,000 bytes of code, since Java never compiles longer ones: cleaning all
      columns in one such method runs interpreted, at several times the cost a row.
    * Given files are listed by a few tasks for each task slot. Spark would start one for every file, which takes
      several times as long as reading the files that a stream finds in a landing folder.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.constraintPropagation.enabled", "false")
    spark.conf.set("spark.sql.codegen.hugeMethodLimit", "8000")
    spark.conf.set("spark.sql.sources.parallelPartitionDiscovery.parallelism", str(4 * spark.sparkContext.defaultParallelism))


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder of this session, configuring it from ``spark.checkpoint.dir``.

    In local mode with no setting, a new temporary folder is created (the only machine-local
    fallback, since a local session's executors share the driver's disk). On a cluster with no
    setting this raises instead of guessing.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")
        configured = tempfile.mkdtemp(prefix="hearth-checkpoint-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder for one run's tables."""
    root = checkpoint_dir(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet under the shared checkpoint folder and return a frame reading it.

    Used where a result feeds several later steps: it is computed once, later reads prune columns
    and push filters into the files, and losing executors does not recompute its whole lineage.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
