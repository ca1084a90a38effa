"""Directory trees of collected files, and archive tables that store a tree as one row per file."""

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager
from dataclasses import dataclass
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from landledger.functions.text import export_period
from landledger.session import session_settings, pickle_module_by_value
from landledger.sources.storage import Folder

pickle_module_by_value(__name__)

# Maximum bytes per micro-batch. Any remaining backlog is deferred to later batches.
BATCH_SETTING = "spark.landledger.stream.batchBytes"
DEFAULT_BATCH_BYTES = 64 * 1024**3

_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_BLOCK_OF_LINES = r"(?s).{1,250000}+[^\n]*+|\A\z"
_MAX_NAME_LENGTH = 200


@dataclass(frozen=True)
class FileTree:
    """The files under a root directory, each identified by its relative ``path``.

    Spark ignores names that start with ``.`` or ``_``, so a collector can upload under such a
    name and rename the file once it is complete.

    Attributes:
        escaped: Whether the names were escaped by `extract_archive` and must be decoded.
    """

    spark: SparkSession
    root: str
    escaped: bool = False

    def files(self) -> DataFrame:
        """Read each file as a single row of ``path`` and binary ``content``."""
        scan_df = self._scan("binaryFile")
        non_empty_files_df = scan_df.select(self._path(), "content")
        # Spark skips zero-byte files, so recover them from the file listing.
        empty_files_df = self._listing(scan_df).join(
            non_empty_files_df, "path", "left_anti"
        )
        return non_empty_files_df.union(
            empty_files_df.withColumn("content", F.lit(b""))
        )

    def lines(self) -> DataFrame:
        """Read exports as ``path``, ``position`` and ``line``, splitting large files across tasks.

        Only ``<folder>/<stem>.csv`` files are opened. Every file, regardless of name or size, also
        produces one empty placeholder line to record that it exists.
        """
        scan_df = self._scan("text")
        placeholders_df = self._listing(scan_df).select(
            "path", F.lit(0).alias("block"), F.lit("")
        )
        return with_positions(self._export_lines(scan_df).union(placeholders_df))

    def line_stream(self) -> DataFrame:
        """Stream export lines as files arrive. Apply `with_positions` to each micro-batch."""
        reader = (
            create_file_stream_reader(self.spark)
            .options(**_OPTIONS)
            .schema("value string")
        )
        return self._export_lines(reader.text(self.root))

    def _scan(self, file_format: str) -> DataFrame:
        with tune_for_small_files(self.spark):
            return self.spark.read.load(self.root, file_format, **_OPTIONS)

    def _listing(self, scan_df: DataFrame) -> DataFrame:
        """Return a scan's input file paths as a DataFrame, built entirely in the JVM."""
        jvm = self.spark._jvm
        file_uris = self.spark._jsparkSession.createDataset(
            jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
                scan_df._jdf.inputFiles()
            ),
            jvm.org.apache.spark.sql.Encoders.STRING(),
        )
        return DataFrame(file_uris.toDF(), self.spark).select(self._path("value"))

    def _export_lines(self, text_df: DataFrame) -> DataFrame:
        block_start = F.col("_metadata.file_block_start").alias("block")
        # Spark uses the path filter to prune files before opening them.
        exports_df = text_df.filter(export_period(self._path()).isNotNull())
        return exports_df.select(
            self._path(), block_start, F.col("value").alias("line")
        )

    def _path(self, uri_column: str = "_metadata.file_path") -> Column:
        root = re.sub(r"^[^:]+:(//[^/]*)?", "", Folder(self.spark, self.root).address)
        prefix_pattern = (
            rf"\A[^:]+:(//[^/]*)?(/[^/]+){{{root.rstrip('/').count('/')}}}/"
        )
        path = _percent_decode(F.regexp_replace(uri_column, prefix_pattern, ""))
        if self.escaped:
            path = _percent_decode(F.regexp_replace(path, "!/!|@", ""))
        return path.alias("path")


def create_file_stream_reader(spark: SparkSession) -> DataStreamReader:
    """Create a stream reader that ingests files of any age in size-limited micro-batches."""
    batch_bytes = spark.conf.get(BATCH_SETTING, str(DEFAULT_BATCH_BYTES))
    return spark.readStream.options(maxFileAge="36500d", maxBytesPerTrigger=batch_bytes)


def _decode_content() -> Column:
    return F.regexp_replace(F.col("content").cast("string"), _BYTE_ORDER_MARK, "")


def _percent_decode(text: Column) -> Column:
    return F.url_decode(F.replace(text, F.lit("+"), F.lit("%2B")))


def tune_for_small_files(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the number of tasks Spark uses to list and read many small files."""
    listing_parallelism = 2 * spark.sparkContext.defaultParallelism
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            listing_parallelism
        ),
        "spark.sql.files.openCostInBytes": "64KB",
    }
    return session_settings(spark, settings)


def with_positions(lines_df: DataFrame) -> DataFrame:
    """Add a ``position`` that orders lines within each file. Apply directly after the scan."""
    position = F.struct("block", F.monotonically_increasing_id().alias("number"))
    return lines_df.select("path", position.alias("position"), "line")


def read_archive_lines(archive_df: DataFrame) -> DataFrame:
    """Split an archive table's text ``content`` into lines, as `FileTree.lines` does for files.

    Content is repartitioned in blocks of whole lines, so large files are spread across tasks.
    """
    blocks = F.posexplode(
        F.regexp_extract_all(_decode_content(), F.lit(_BLOCK_OF_LINES), 0)
    )
    return (
        archive_df.select("path", blocks.alias("block", "text"))
        .repartition("path", "block")
        .select(
            "path", "block", F.posexplode(F.split("text", "\n")).alias("number", "line")
        )
        .select("path", F.struct("block", "number").alias("position"), "line")
    )


def extract_archive(archive_df: DataFrame, root: str) -> FileTree:
    """Write an archive's ``path`` and ``content`` rows as files, using the executors.

    Names are escaped where needed, so every path maps to a distinct file that is visible to Spark
    and cannot resolve outside ``root``. Writes are idempotent, so task retries are safe.
    """
    folder = Folder(archive_df.sparkSession, root)
    folder.create()
    files_df = archive_df.select("path", F.col("content").cast("binary"))
    written_paths_df = files_df.mapInArrow(
        partial(_write_files, folder.address), "path string"
    )
    written_paths_df.write.format("noop").mode("append").save()
    return FileTree(archive_df.sparkSession, root, escaped=True)


def _write_files(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, base_path = FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", root), safe="/:@")
    )
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            target_path = f"{base_path}/{_escape_path(path)}"
            fs.create_dir(target_path.rpartition("/")[0])
            with fs.open_output_stream(target_path, compression=None) as file:
                file.write(content.as_buffer())
        yield batch.select(["path"])


def _escape_path(path: str) -> str:
    """Percent-encode a path and wrap all but plain directory and data file names in ``@``.

    The markers stop Spark from ignoring or decompressing a file, and prevent path traversal via
    ``..``. Names over the length limit are split into subdirectories, separated by ``!/!``.
    """
    *dir_names, file_name = (quote(name, safe=" ()+,") for name in path.split("/"))
    segments = [
        name if re.fullmatch(r"[^._][^.]*", name) else f"@{name}@" for name in dir_names
    ]
    segments.append(
        file_name
        if re.fullmatch(r"[^._].*\.(csv|txt|xlsx)", file_name)
        else f"@@{file_name}@"
    )
    return "/".join(
        "!/!".join(
            segment[i : i + _MAX_NAME_LENGTH]
            for i in range(0, len(segment), _MAX_NAME_LENGTH)
        )
        for segment in segments
    )
