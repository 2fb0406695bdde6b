"""Session helpers: the shared work folder and lineage cuts.

Every job that materializes intermediate data writes it below the folder the
cluster names in ``spark.checkpoint.dir``, so that the data survives the loss
of an executor. Nothing is written to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


# Session setting naming the shared folder where jobs publish their tables.
OUTPUT_DIR_SETTING = "waivra.output.dir"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder of this session, or None when unset.

    Reads ``spark.checkpoint.dir`` from the session (and hands it to the
    SparkContext when only the setting is present).
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        return None
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir().rstrip("/")


def output_root(spark: SparkSession) -> str:
    """Shared folder for published tables, run folders and stream checkpoints.

    ``waivra.output.dir`` when set, else a folder below the checkpoint folder,
    else below the SQL warehouse, both of which a cluster keeps on shared storage.
    """
    configured = spark.conf.get(OUTPUT_DIR_SETTING, None)
    if configured:
        return configured.rstrip("/")
    ck = checkpoint_dir(spark)
    if ck:
        return f"{ck}/waivra"
    return f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/waivra"


def new_work_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unused path below the shared output folder."""
    return f"{output_root(spark)}/{purpose}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once so that gates and the result read the same rows.

    With a checkpoint folder the rows are written there and the lineage is cut
    (a lost executor costs a re-read, not a rerun); without one they are
    persisted, and Spark recomputes lost blocks from the lineage.
    """
    if checkpoint_dir(df.sparkSession):
        return df.checkpoint(eager=True)
    kept = df.persist()
    kept.count()
    return kept


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system holding ``path`` and the JVM ``Path`` for it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def read_written(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read back a parquet folder this run wrote with ``schema``.

    Giving the schema keeps an empty write (no partition folders) readable
    and skips the schema inference pass over the files.
    """
    return spark.read.schema(schema).parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def has_data_files(spark: SparkSession, path: str) -> bool:
    """Whether any parquet file lies at or below ``path``."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return False
    files = fs.listFiles(jpath, True)
    while files.hasNext():
        if files.next().getPath().getName().endswith(".parquet"):
            return True
    return False


def rename_path(spark: SparkSession, src: str, dst: str) -> bool:
    """Atomically publish ``src`` under the name ``dst`` (one rename)."""
    fs, jsrc = hadoop_fs(spark, src)
    _, jdst = hadoop_fs(spark, dst)
    parent = jdst.getParent()
    if parent is not None and not fs.exists(parent):
        fs.mkdirs(parent)
    return bool(fs.rename(jsrc, jdst))


def publish_path(spark: SparkSession, src: str, dst: str) -> None:
    """:func:`rename_path` that fails when the file system refuses the rename."""
    if not rename_path(spark, src, dst):
        raise OSError(f"could not publish {src} as {dst}")


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly below ``path``; empty when it is absent."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(jpath))
