"""Helpers for directories and scratch space on the cluster's shared file system."""

import tempfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from landledger.errors import SettingError
from landledger.operators.joins import estimated_bytes
from landledger.session import is_single_machine, session_settings

SCRATCH_SETTING = "spark.checkpoint.dir"

# A fact row takes a few bytes in a file or shuffle, but 10-20 times as much in task memory.
TASK_BYTES = 8 * 1024 * 1024

_PARTITION_SIZE_SETTINGS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_INITIAL_PARTITIONS_SETTING = (
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
)


class Folder:
    """A directory of small control files, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._new_path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_path = self._new_path(path)
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(hadoop_path)

    @property
    def address(self) -> str:
        """The directory's fully qualified URI, which resolves the same way on every node."""
        return self._path.toString()

    def create(self) -> None:
        """Create the directory if it does not exist."""
        self._files.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically by renaming a temporary file. Return False if it exists."""
        temp_path = self._new_path(self._path, f"_pending-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.has(name) and self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            return True
        if not self.has(name):
            raise OSError(f"could not create {name} in {self.address}")
        return False


@cache
def _local_scratch_dir() -> str:
    return tempfile.mkdtemp(prefix="landledger-")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Name a fresh folder under ``spark.checkpoint.dir``, where every executor can reach it.

    Raises:
        SettingError: If the setting is missing on a cluster. A session on a single machine falls
            back on a temporary folder.
    """
    root = (
        spark.conf.get(SCRATCH_SETTING, None) or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not is_single_machine(spark):
            raise SettingError(
                f"set {SCRATCH_SETTING} to a folder that all executors share"
            )
        root = _local_scratch_dir()
    return f"{root.rstrip('/')}/{purpose}-{uuid4().hex}"


class ScratchFolder:
    """A unique scratch directory, private to its creator, who is responsible for removing it."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._folder = Folder(spark, scratch_folder(spark, purpose))
        self._folder.create()
        self.address = self._folder.address
        self.name = self.address.rpartition("/")[2]

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._folder._files.delete(self._folder._path, True)


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to shared scratch space and read them back, to avoid recomputing them.

    Unlike a cache, the copy survives executor loss and gives the optimizer accurate size
    statistics.
    """
    scratch_path = scratch_folder(rows.sparkSession, purpose)
    rows.write.parquet(scratch_path)
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


def limit_task_size(
    spark: SparkSession, data_bytes: int = 0
) -> AbstractContextManager[None]:
    """Temporarily cap partitions at about `TASK_BYTES`, so the task count scales with data size.

    Shuffles get enough partitions for ``data_bytes`` of files. Session settings that already
    produce smaller partitions are preserved.
    """
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    settings = {
        name: str(min(parse_bytes(spark.conf.get(name, str(TASK_BYTES))), TASK_BYTES))
        for name in _PARTITION_SIZE_SETTINGS
    }
    initial_partitions = spark.conf.get(
        _INITIAL_PARTITIONS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
    )
    if data_bytes // TASK_BYTES > int(initial_partitions):
        settings[_INITIAL_PARTITIONS_SETTING] = str(data_bytes // TASK_BYTES)
    return session_settings(spark, settings)


@contextmanager
def splittable(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Yield ``rows`` with a known size and a layout that can be split under `limit_task_size`.

    A scan cannot split a Parquet row group, and row group size is set by the file's writer. Large
    tables are therefore rewritten to a scratch copy with small row groups, deleted on exit.
    """
    if estimated_bytes(rows) <= TASK_BYTES:
        yield rows
        return
    folder = ScratchFolder(rows.sparkSession, purpose)
    try:
        rows.write.option("parquet.block.size", TASK_BYTES).parquet(
            folder.address, mode="append"
        )
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.address)
    finally:
        folder.remove()


def coalesce_cached_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Allow AQE to coalesce small partitions of DataFrames cached within this context."""
    config_key = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"
    return session_settings(spark, {config_key: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the context and unpersist on exit."""
    with coalesce_cached_partitions(rows.sparkSession):
        rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
