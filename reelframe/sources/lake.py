"""The lake: the shared folder where bronze, silver and gold tables are written.

Tables are Parquet directories under one root. The root is, in order of
preference: an explicit argument, the session setting ``spark.reelframe.lake``,
or a folder inside the cluster's shared checkpoint folder
(``spark.checkpoint.dir``), one per source dataset and layout version. A machine-local folder is
never chosen implicitly: on a cluster every executor must see the same files.

Writes replace the whole table (``mode("overwrite")``), so a rerun never
duplicates rows, and Spark's output committer only publishes a table once
every task has finished, marking it with ``_SUCCESS``.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession

LAKE_SETTING = "spark.reelframe.lake"
CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Version of the table and checkpoint layout under the shared folder. A new
# layout starts from fresh folders instead of resuming state written by an
# incompatible one; restarts within a layout resume as usual.
LAKE_LAYOUT = "v2"


def shared_dir(spark: SparkSession) -> str | None:
    """The cluster's shared checkpoint folder, if the session names one."""
    configured = spark.conf.get(CHECKPOINT_SETTING, None)
    if configured:
        return configured.rstrip("/")
    current = spark.sparkContext.getCheckpointDir()
    if current:
        # SparkContext appends a random sub-folder; its parent is the setting.
        return current.rstrip("/").rsplit("/", 1)[0]
    return None


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint()`` write into the shared folder."""
    base = shared_dir(spark)
    if base is None:
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder every executor can reach"
        )
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base


def lake_for(spark: SparkSession, source_dir: str, root: str | None = None) -> "Lake":
    """The lake that holds the tables derived from ``source_dir``."""
    if root is None:
        root = spark.conf.get(LAKE_SETTING, None)
    if root is None:
        base = shared_dir(spark)
        if base is None:
            raise RuntimeError(
                f"no lake folder: set {LAKE_SETTING} or {CHECKPOINT_SETTING}"
            )
        source = source_dir.rstrip("/")
        digest = hashlib.sha1(source.encode("utf-8")).hexdigest()[:12]
        root = f"{base}/reelframe-lake/{LAKE_LAYOUT}/{os.path.basename(source)}-{digest}"
    return Lake(spark, root)


class Lake:
    """Named Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    # -- tables -----------------------------------------------------------
    def write(
        self,
        df: DataFrame,
        name: str,
        partition_by: list[str] | None = None,
    ) -> DataFrame:
        """Replace table ``name`` with ``df`` and return a fresh read of it."""
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(name))
        # read back with the written schema: an empty table has no files (or
        # no partition folders) to infer it from
        columns = [c for c in df.columns if c not in (partition_by or [])]
        schema = df.select(*columns, *(partition_by or [])).schema
        return self.read(name, schema)

    def read(self, name: str, schema=None) -> DataFrame:
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(self.path(name))

    def committed(self, name: str) -> bool:
        """True when table ``name`` was completely written."""
        return self._fs_exists(f"{self.path(name)}/_SUCCESS")

    def children(self, name: str) -> list[str]:
        """Names of the sub-folders of ``name`` (empty when it is missing)."""
        return self._fs_list(self.path(name))

    # -- file system (Hadoop API, so any cluster file system works) ------
    def _fs(self, path: str):
        jvm = self.spark.sparkContext._jvm
        hpath = jvm.org.apache.hadoop.fs.Path(path)
        conf = self.spark.sparkContext._jsc.hadoopConfiguration()
        return hpath.getFileSystem(conf), hpath

    def _fs_exists(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath))

    def make_temporary(self) -> None:
        """Create the lake's root, to be removed when the session's JVM ends."""
        fs, hpath = self._fs(self.root)
        fs.mkdirs(hpath)
        fs.deleteOnExit(hpath)

    def is_dir(self, path: str) -> bool:
        fs, hpath = self._fs(path)
        return bool(fs.exists(hpath)) and bool(fs.getFileStatus(hpath).isDirectory())

    def data_files(self, path: str) -> list[str]:
        """Data files under ``path`` (a file or a folder), in name order;
        hidden and marker files (``_SUCCESS``, ``.crc``) are skipped."""
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        if not fs.getFileStatus(hpath).isDirectory():
            return [path]
        files = []
        iterator = fs.listFiles(hpath, True)
        while iterator.hasNext():
            status = iterator.next()
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                files.append(status.getPath().toString())
        return sorted(files)

    def _fs_list(self, path: str) -> list[str]:
        fs, hpath = self._fs(path)
        if not fs.exists(hpath):
            return []
        return sorted(
            status.getPath().getName()
            for status in fs.listStatus(hpath)
            if status.isDirectory()
        )
