"""Session helpers: a local session for development and the shared folder for durable outputs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def local_session(
    cpus: int = 8, shuffle_partitions: int = 8, app: str = "stintwise", driver_memory: str = "16g"
) -> SparkSession:
    """A local session with adaptive execution on and the web UI off, for tests and benchmarks."""
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", driver_memory)
        .getOrCreate()
    )
    shared_root(spark)
    return spark


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and durable outputs, from ``spark.checkpoint.dir``.

    Without that setting the context's checkpoint folder is used, and a local master that has
    neither gets a fresh temporary folder. A cluster must name a shared folder, because a
    machine-local one would not survive the loss of an executor.
    """
    context = spark.sparkContext
    active = context._jsc.sc().getCheckpointDir()
    root = spark.conf.get(CHECKPOINT_KEY, None) or (active.get() if active.isDefined() else None)
    if not root:
        if not context.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="stintwise-")
    if not active.isDefined():
        context.setCheckpointDir(root)
    return root.rstrip("/")


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so later steps start from there."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def fresh_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/stintwise/{name}/run-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder as Parquet, so later steps read only the columns they need."""
    spark = df.sparkSession
    path = fresh_path(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def files_digest(spark: SparkSession, paths: list[str]) -> str:
    """A hash of the names, sizes and times of all files under ``paths``, which changes whenever their data do."""
    jvm = spark.sparkContext._jvm
    found = []
    for path in paths:
        jpath = jvm.org.apache.hadoop.fs.Path(path)
        files = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listFiles(jpath, True)
        while files.hasNext():
            status = files.next()
            found.append(f"{status.getPath().toString()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:24]


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a Hadoop glob pattern, sorted."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = fs.globStatus(jpath)
    if found is None:
        return []
    return sorted(str(s.getPath().toString()) for s in found)

