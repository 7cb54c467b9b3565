"""Session and scratch-space helpers.

Every job that cuts lineage or stages a rewrite writes under the folder the
cluster names in ``spark.checkpoint.dir``. Nothing is written to a
machine-local temporary folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def build_session(app_name: str = "tickerlake", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the settings the jobs expect.

    Session time zone is UTC (bronze ``loaded_at`` is UTC), adaptive query
    execution is on so shuffles coalesce and skewed joins split at runtime.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf or {})
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the directory set with ``SparkContext.setCheckpointDir``.
    If neither is set, a local-mode session gets a fresh temporary folder;
    any other session raises, since a machine-local folder would break on a
    cluster.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every "
                "executor can reach")
        # A single-machine session may use a fresh local folder.
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="tickerlake-"))
        root = spark.sparkContext.getCheckpointDir()
    return root.rstrip("/")


_made: set[str] = set()


def new_folder(parent: str, purpose: str) -> str:
    """The path of a fresh folder under ``parent``, which this run may remove again."""
    path = f"{parent.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"
    _made.add(path)
    return path


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A fresh, unique folder under the checkpoint root for one use."""
    return new_folder(f"{checkpoint_root(spark)}/tickerlake", purpose)


def _locate(spark: SparkSession, path: str) -> tuple:
    """The cluster file system that holds a path, and the path as it knows it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(hpath)


def remove_own_path(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made through :func:`new_folder`; refuses any other."""
    if path not in _made:
        raise ValueError(f"refusing to remove a path this run did not create: {path}")
    fs, hpath = _locate(spark, path)
    fs.delete(hpath, True)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists on the cluster file system."""
    fs, hpath = _locate(spark, path)
    return bool(fs.exists(hpath))


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly under a path, in order."""
    fs, hpath = _locate(spark, path)
    return sorted(x.getPath().getName() for x in fs.listStatus(hpath) if x.isDirectory())


def read_small_file(spark: SparkSession, path: str) -> str | None:
    """The text of a small file, or None if there is none."""
    fs, hpath = _locate(spark, path)
    if not fs.exists(hpath):
        return None
    stream = fs.open(hpath)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def replace_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file in one step: readers find the old text or the new one."""
    sc = spark.sparkContext
    fs, hpath = _locate(spark, path)
    _, draft = _locate(spark, f"{path}.{uuid.uuid4().hex}")
    stream = fs.create(draft, False)
    stream.write(bytearray(text.encode()))
    stream.close()
    rename = getattr(sc._jvm.org.apache.hadoop.fs, "Options$Rename")
    options = sc._gateway.new_array(rename, 1)
    options[0] = rename.OVERWRITE
    files = sc._jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), sc._jsc.hadoopConfiguration())
    files.rename(draft, hpath, options)
