"""Corpus table I/O and DataFrame helpers shared by the operators."""

import math
from collections.abc import Callable, Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.operators.joins import estimated_bytes
from landledger.session import session_settings
from landledger.sources.storage import ScratchFolder, materialize

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Column pairs that hold 128-bit fingerprints: ROW_KEY covers id and text, TEXT_KEY only text.
ROW_KEY = ("row_high", "row_low")
TEXT_KEY = ("text_high", "text_low")

_SMALL_SPLIT_BYTES = 4 * 1024 * 1024
_MIN_TASK_BYTES = 256 * 1024
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def repartition_if_small(docs: DataFrame) -> DataFrame:
    """Repartition a table only if it is too small to provide one input split per core."""
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    size_bytes = estimated_bytes(docs)
    if not _MIN_TASK_BYTES < size_bytes < num_cores * _SMALL_SPLIT_BYTES:
        return docs
    return docs.repartition(min(num_cores, math.ceil(size_bytes / _MIN_TASK_BYTES)))


def shuffle_file_cleanup(spark: SparkSession) -> AbstractContextManager:
    """Make Spark delete shuffle files when each query ends instead of at garbage collection."""
    return session_settings(spark, _SHUFFLE_CLEANUP_CONF)


def store(rows: DataFrame, label: str) -> DataFrame:
    """Materialize an intermediate result in shared scratch space and delete its shuffle files."""
    with shuffle_file_cleanup(rows.sparkSession):
        return materialize(rows, label)


class CheckpointScope(AbstractContextManager):
    """Context manager for temporary checkpoints, which are deleted on release or on exit."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folders: list[ScratchFolder] = []
        self._tables: list[tuple[DataFrame, ScratchFolder]] = []

    def __exit__(self, *exc_info: object) -> None:
        for folder in self._folders:
            folder.remove()

    def store(self, rows: DataFrame, label: str) -> DataFrame:
        """Checkpoint an intermediate result in this scope."""
        return self.store_slices([rows], label)

    def store_slices(self, slices: Iterable[DataFrame], label: str) -> DataFrame:
        """Checkpoint a result slice by slice, so only one slice has shuffle files at a time."""
        folder = ScratchFolder(self._spark, label)
        self._folders.append(folder)
        schemas = [store(rows, f"{folder.name}/slice").schema for rows in slices]
        table = self._spark.read.schema(schemas[0]).parquet(
            folder.address, recursiveFileLookup=True
        )
        self._tables.append((table, folder))
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete checkpoints that are no longer needed. Tables outside this scope are ignored."""
        for checkpoint, folder in self._tables:
            if any(checkpoint is table for table in tables):
                folder.remove()


def sanitize_text(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def fingerprint(names: Sequence[str], *values: Column) -> list[Column]:
    """Hash values into one independent 64-bit column per name."""
    return [
        F.xxhash64(F.lit(salt), *values).alias(name) for salt, name in enumerate(names)
    ]


def row_key(*extra_keys: Column) -> list[Column]:
    """Fingerprint a document by id, text and any extra keys, since ids may be null or duplicated."""
    return fingerprint(ROW_KEY, F.col("doc_id"), F.col("text"), *extra_keys)


def group_key(*columns: str) -> Column:
    """Serialize columns into a non-null join key, so groups with null values also match."""
    return F.to_json(F.array(*columns).cast("array<string>"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``, so Spark does not recompute it in every array lambda."""
    return F.transform(F.array(value), func)[0]


def evaluation_barrier(*columns: Column) -> Column:
    """Force named columns to be evaluated once in this projection instead of at each use."""
    return F.inline(F.array(F.struct(*columns)))


def pack_row(docs: DataFrame, *columns: Column) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions, and add ``columns``."""
    return docs.select(F.struct("*").alias("row"), *columns)


def pack_and_join(
    docs: DataFrame, annotations: DataFrame, *extra_keys: Column
) -> DataFrame:
    """Apply `pack_row` and left-join ``annotations``, which must be unique on `ROW_KEY`."""
    return pack_row(docs, *row_key(*extra_keys)).join(
        annotations, list(ROW_KEY), "left"
    )


def unpack_row(rows: DataFrame, **columns: Column) -> DataFrame:
    """Reverse `pack_row`. Each given column replaces one of the same name in place or is appended."""
    output_columns = {
        name.lower(): F.col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    output_columns.update({name: F.col(name) for name in columns})
    projected = rows.select(
        "row", *(column.alias(name) for name, column in columns.items())
    )
    return projected.select(*output_columns.values())
