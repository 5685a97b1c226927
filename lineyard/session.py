"""Session settings and shared-storage helpers."""

from __future__ import annotations

import tempfile
import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings the engine relies on: UTC wall clock for every timestamp, dynamic
# partition overwrite so a source's partition can be replaced on its own, and AQE
# so joins against small per-source tables become broadcasts from measured sizes.
SESSION_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Set when a session is built: checkpoint files of tables no longer referenced
# are removed by Spark itself.
CONTEXT_CONF = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Most rows, and most bytes written as JSON, of a table that may be broadcast after measuring it.
BROADCAST_MAX_ROWS = 200_000
BROADCAST_MAX_BYTES = 100_000_000


def apply_session_conf(spark: SparkSession) -> SparkSession:
    for key, value in SESSION_CONF.items():
        spark.conf.set(key, value)
    return spark


def build_session(master: str | None = None, app_name: str = "lineyard",
                  extra: dict | None = None) -> SparkSession:
    """A session with the engine's settings; the Spark UI stays off."""
    builder = SparkSession.builder.appName(app_name).config("spark.ui.enabled", "false")
    if master:
        builder = builder.master(master)
    for key, value in {**CONTEXT_CONF, **SESSION_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Only a local-mode session without the setting (a test or a laptop run) gets
    a fresh temporary folder of its own; on a cluster the setting is required.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
        if not path and spark.sparkContext.master.startswith("local"):
            path = tempfile.mkdtemp(prefix="lineyard-checkpoints-")
        if not path:
            raise RuntimeError("spark.checkpoint.dir is not set; lineyard needs a shared folder")
        spark.sparkContext.setCheckpointDir(path)
        path = spark.sparkContext.getCheckpointDir() or path
    return path.rstrip("/")


def new_shared_path(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for this run."""
    return f"{shared_dir(spark)}/lineyard-{name}-{uuid.uuid4().hex}"


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Broadcast a configuration-sized table only after measuring its rows and bytes.

    Above a bound the frame is returned unchanged and the planner (AQE) picks
    the join from runtime sizes.
    """
    held = df.limit(max_rows + 1).agg(
        F.count(F.lit(1)).alias("rows"), F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")).first()
    return F.broadcast(df) if held["rows"] <= max_rows and (held["bytes"] or 0) <= max_bytes else df


def _file_system(spark: SparkSession, path: str):
    """A path and the file system that holds it, as Spark's own readers see them."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath, hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system holds it."""
    hpath, fs = _file_system(spark, path)
    return fs.exists(hpath)


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names in a folder; none if there is no such folder."""
    hpath, fs = _file_system(spark, path)
    return [s.getPath().getName() for s in fs.listStatus(hpath)] if fs.exists(hpath) else []


def read_text(spark: SparkSession, path: str) -> str:
    """A small text file."""
    hpath, fs = _file_system(spark, path)
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def write_text_once(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file that appears whole or not at all; FileExistsError if the path is taken."""
    jvm = spark.sparkContext._jvm
    target, fs = _file_system(spark, path)
    draft = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft)
    stream.write(bytearray(text.encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 0)
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.makeQualified(target).toUri(), spark.sparkContext._jsc.hadoopConfiguration())
    try:
        context.rename(fs.makeQualified(draft), fs.makeQualified(target), options)
    except Py4JJavaError as e:
        fs.delete(draft, False)
        if "FileAlreadyExists" in str(e.java_exception):
            raise FileExistsError(path) from None
        raise


def folder_state(spark: SparkSession, path: str) -> list[tuple[str, int, int, int]]:
    """Name, bytes, files and time of change of each table in a folder."""
    hpath, fs = _file_system(spark, path)
    tables = []
    for status in fs.listStatus(hpath):
        held = fs.getContentSummary(status.getPath())
        tables.append((status.getPath().getName(), held.getLength(), held.getFileCount(), status.getModificationTime()))
    return sorted(tables)
