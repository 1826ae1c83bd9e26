"""Where jobs keep intermediate and output tables.

Jobs that write tables or cut lineage use the shared folder the cluster names
in ``spark.checkpoint.dir``. On a cluster that setting must be present; only a
local-mode session without it gets a private folder, so that tests and
single-machine runs work without configuration.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_CHECKPOINT_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session, set up if it is missing.

    Reads ``spark.checkpoint.dir`` (or the SparkContext's checkpoint folder).
    When neither is set, a local-mode session gets a fresh temporary folder;
    any other master raises, because a machine-local folder is not shared.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or sc.getConf().get(_CHECKPOINT_KEY, None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError(f"set {_CHECKPOINT_KEY} to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="spreadlens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def shared_folder(spark: SparkSession) -> str:
    """A folder that later sessions with the same ``spark.checkpoint.dir`` find again."""
    own = checkpoint_root(spark)
    configured = spark.conf.get(_CHECKPOINT_KEY, None) or spark.sparkContext.getConf().get(_CHECKPOINT_KEY, None)
    return f"{(configured or own).rstrip('/')}/spreadlens"


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/spreadlens/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Write ``df`` once as Parquet under the checkpoint folder and read it back.

    The result has no lineage: a lost executor re-reads the files instead of
    recomputing the history, which matters inside iterative loops. Unlike an
    RDD checkpoint, the data is computed once (not once to count and again to
    save) and stored columnar and compressed.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/spreadlens/stage-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing(df: DataFrame) -> Iterator[DataFrame]:
    """``cut_lineage(df)`` for the length of a ``with`` block; its files are removed at the end.

    Results that are needed later must have been written or collected by then.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/spreadlens/passing-{uuid.uuid4().hex}"
    try:
        df.write.parquet(path)
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs, made = _fs(spark, path)
        fs.delete(made, True)


def spread(df: DataFrame) -> DataFrame:
    """``df`` spread over at least as many tasks as the cluster has cores.

    A large input already arrives in many splits and passes through untouched;
    only an input read as fewer partitions than cores (one small file, say) is
    redistributed round-robin, so a CPU-heavy step such as JSON parsing does
    not run in a single task.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def write_table(df: DataFrame, path: str, mode: str = "errorifexists", partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` and return the table read back."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    reader = df.sparkSession.read if partition_by else df.sparkSession.read.schema(df.schema)
    return reader.parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, through the Hadoop file system of the session."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is an existing file (not a folder)."""
    fs, p = _fs(spark, path)
    return bool(fs.exists(p)) and bool(fs.getFileStatus(p).isFile())


def child_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under ``path`` (empty when it does not exist)."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())
