"""Parquet tables with atomic multi-table commits.

Overwriting a Parquet directory is not atomic: a failed job leaves a partial table behind. So every
write goes to a new directory, and a numbered release manifest lists the current directories::

    <root>/<table>/<write id>/part-*.parquet
    <root>/_releases/<number>.json

Reading a table is a plain scan of its directories. A table that exceeds `PART_BYTES` is hash
partitioned by geocode at its next upsert, and later upserts rewrite only the affected partitions.

Files are never overwritten or deleted, so readers get snapshot isolation. Writers use optimistic
concurrency: a commit fails if a concurrent commit changed anything it read. Across processes, this
requires a file system on which renaming onto an existing file fails, such as HDFS.
"""

from __future__ import annotations

import hashlib
import json
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import partial
from threading import Lock
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.errors import ConflictError, MissingTableError
from landledger.operators.constraints import validate_constraints
from landledger.operators.joins import (
    estimated_bytes,
    lookup_join,
    split_by_bloom_filter,
)
from landledger.operators.reshape import union_all
from landledger.schemas import Table
from landledger.session import run_concurrently
from landledger.sources.storage import (
    TASK_BYTES,
    Folder,
    scratch_folder,
    limit_task_size,
)

PART_BYTES = 1024**3
MAX_PARTS = 4096

# Appended directories are compacted into the partitions once there are this many.
MAX_APPENDS = 8

# A large upsert skips the shuffle unless a task would then write more than this many files.
_MAX_SEGMENTS = 8

# A scan can split a file only at row group boundaries.
_FILE_OPTIONS = {"parquet.block.size": TASK_BYTES}

_publish_lock = Lock()

ManifestEntry = dict[str, Any]


class Snapshot:
    """The tables of a warehouse as of one release.

    Attributes:
        marks: Metadata that jobs commit atomically with their tables, such as a stream's last
            committed batch ID.
    """

    def __init__(self, spark: SparkSession, root: str, release: dict[str, Any]) -> None:
        self.spark = spark
        self.marks = release["marks"]
        self._root = root
        self._tables = release["tables"]

    def tables(self) -> list[Table]:
        """List the stored tables. Each has only its name set, which is enough for `read`."""
        return [Table(name) for name in sorted(self._tables) if self._tables[name]]

    def folders(self) -> list[str]:
        """List the data directories in use. A retention job may delete any no reader needs."""
        entries = filter(None, self._tables.values())
        return sorted(
            f"{self._root}/{folder}" for entry in entries for folder in _folders(entry)
        )

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return self._entry(table) is not None

    def read(self, table: Table) -> DataFrame:
        """Read the table as a DataFrame."""
        if not (entry := self._entry(table)):
            raise MissingTableError(
                f"{table.name} has not been loaded into {self._root}"
            )
        return self._scan(entry, _folders(entry))

    def version(self, tables: Iterable[Table]) -> str:
        """Return a hash that changes whenever any of the given tables is written."""
        return hashlib.sha256(
            json.dumps(list(map(self._entry, tables))).encode()
        ).hexdigest()

    def sized_tasks(self, *inputs: DataFrame) -> AbstractContextManager[None]:
        """Return a `limit_task_size` context sized for the stored tables plus ``inputs``."""
        entries = filter(None, self._tables.values())
        stored_dfs = (self._scan(entry, _folders(entry)) for entry in entries)
        return limit_task_size(
            self.spark, sum(map(estimated_bytes, (*stored_dfs, *inputs)))
        )

    def _entry(self, table: Table) -> ManifestEntry | None:
        return self._tables.get(table.name)

    def _scan(self, entry: ManifestEntry, folders: Iterable[str | None]) -> DataFrame:
        paths = (f"{self._root}/{folder}" for folder in folders if folder)
        return self.spark.read.schema(entry["schema"]).parquet(*paths)


def _folders(entry: ManifestEntry) -> list[str]:
    return [*filter(None, entry["parts"]), *entry["appended"]]


class Transaction(Snapshot):
    """Pending changes, visible only to this transaction until they are committed atomically."""

    def __init__(self, spark: SparkSession, root: str, release: dict[str, Any]) -> None:
        self.changes: dict[str, dict[str, Any]] = {section: {} for section in release}
        self._base, self._looked_at = release, set()
        pending_release = {
            section: ChainMap(self.changes[section], release[section])
            for section in release
        }
        super().__init__(spark, root, pending_release)

    def declare(self, table: Table) -> None:
        """Create an empty table with its declared schema if it does not exist."""
        if not self.has(table):
            self._point(table, table.ddl, [None])

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._point(table, table.ddl or rows.schema.toDDL(), [self._write(table, rows)])

    def replace_all(self, dfs_by_table: Mapping[Table, DataFrame]) -> None:
        """Overwrite several tables concurrently."""
        run_concurrently(
            self.spark, *(partial(self.replace, *item) for item in dfs_by_table.items())
        )

    def drop(self, table: Table) -> None:
        """Drop the table from the next release, keeping its files for older snapshots."""
        self._tables[table.name] = None

    def append(self, table: Table, rows: DataFrame) -> None:
        """Append ``rows`` to the table."""
        if not self._has_data(table):
            self.replace(table, rows)
            return
        entry = self._entry(table)
        appended_folders = [*entry["appended"], self._write(table, rows)]
        self._tables[table.name] = entry | {"appended": appended_folders}
        if len(appended_folders) >= MAX_APPENDS:
            self._rewrite(table)

    def upsert(
        self, table: Table, rows: DataFrame, instead_of: DataFrame | None = None
    ) -> None:
        """Insert ``rows``, replacing existing rows with the same key or slice key.

        Args:
            table: The target table.
            rows: The rows to upsert. Evaluated more than once.
            instead_of: The keys to replace. Defaults to the keys of ``rows``. Must include the
                table's geocode column, or its first column if it has no geocode.
        """
        if instead_of is None and not (table.key or table.slice_key):
            raise ValueError(f"{table.name} declares no key to upsert on")
        if not self._has_data(table):
            self.replace(table, rows)
            return
        keys_df = (
            rows.select(*table.key or table.slice_key)
            if instead_of is None
            else instead_of
        )
        self._rewrite(table, rows, keys_df.distinct())

    def adopt(self, branch_snapshot: Snapshot) -> None:
        """Promote the tables of a `Warehouse.branch`, dropping all other non-streamed tables."""
        for table in self.tables():
            if not self._tables[table.name]["streamed"]:
                self.drop(table)
        self._tables.update(branch_snapshot._tables)

    def verify(self, table: Table) -> None:
        """Fail the transaction if the table, including pending changes, violates a constraint."""
        validate_constraints(table, self.read)

    def applied_to(self, release: dict[str, Any]) -> dict[str, Any]:
        """Return the manifest produced by applying the pending changes to ``release``.

        Raises:
            ConflictError: If a concurrent commit changed a table that was read or a mark being set.
        """
        for section, names in {
            "tables": self._looked_at,
            "marks": self.changes["marks"],
        }.items():
            for name in names:
                if release[section].get(name) != self._base[section].get(name):
                    raise ConflictError(
                        f"another job changed {name} in {self._root}; run again"
                    )
        merged = {
            section: release[section] | self.changes[section] for section in release
        }
        return merged | {
            "tables": {name: e for name, e in merged["tables"].items() if e}
        }

    def _entry(self, table: Table) -> ManifestEntry | None:
        if table.name not in self.changes["tables"]:
            self._looked_at.add(table.name)
        return super()._entry(table)

    def _has_data(self, table: Table) -> bool:
        return self.has(table) and bool(_folders(self._entry(table)))

    def _write(self, table: Table, rows: DataFrame) -> str:
        folder = f"{table.name}/{uuid4().hex}"
        table.conform(rows).write.options(**_FILE_OPTIONS).parquet(
            f"{self._root}/{folder}"
        )
        return folder

    def _point(self, table: Table, schema: str, parts: list[str | None]) -> None:
        entry = {
            "schema": schema,
            "parts": parts,
            "appended": [],
            "streamed": table.streamed,
        }
        self._tables[table.name] = entry

    def _rewrite(
        self,
        table: Table,
        inserts_df: DataFrame | None = None,
        deletes_df: DataFrame | None = None,
    ) -> None:
        """Rewrite partitions affected by appends, ``inserts_df`` or the keys in ``deletes_df``."""
        entry = self._entry(table)
        existing_df = self.read(table)
        parts = entry["parts"]
        num_parts = len(entry["parts"])
        while num_parts < MAX_PARTS and num_parts * PART_BYTES < estimated_bytes(
            existing_df
        ):
            num_parts *= 2
        partition_key = (
            "geocode" if "geocode" in existing_df.columns else existing_df.columns[0]
        )
        part_col = F.pmod(
            F.xxhash64(F.col(partition_key).cast("string")), num_parts
        ).alias("part")
        affected_ids = range(num_parts)
        if num_parts == len(parts) > 1:
            change_dfs = (self._scan(entry, entry["appended"]), inserts_df, deletes_df)
            part_ids_df = union_all(
                df.select(part_col) for df in change_dfs if df is not None
            )
            affected_ids = {part_id for (part_id,) in part_ids_df.distinct().collect()}

        old_folders = (
            folder for part_id, folder in enumerate(parts) if part_id in affected_ids
        )
        df = self._scan(entry, [*old_folders, *entry["appended"]])
        unchanged_dfs = []
        if deletes_df is not None:
            if estimated_bytes(df) > TASK_BYTES and num_parts <= _MAX_SEGMENTS * len(
                parts
            ):
                df, *unchanged_dfs = split_by_bloom_filter(
                    df, deletes_df, deletes_df.columns
                )
            df = lookup_join(
                df, deletes_df, deletes_df.columns, "left_anti"
            ).unionByName(table.conform(inserts_df))
        folder = f"{table.name}/{uuid4().hex}"
        partitioned_df = df.select("*", part_col)
        if not unchanged_dfs or num_parts > _MAX_SEGMENTS:
            partitioned_df = partitioned_df.hint("rebalance", "part")
        output_df = union_all(
            [partitioned_df, *(df.select("*", part_col) for df in unchanged_dfs)]
        )
        sorted_df = output_df.sortWithinPartitions("part", partition_key)
        sorted_df.write.options(**_FILE_OPTIONS).parquet(
            f"{self._root}/{folder}", partitionBy="part"
        )

        written = set(Folder(self.spark, f"{self._root}/{folder}").names())
        new_parts = {
            n: f"{folder}/part={n}" if f"part={n}" in written else None
            for n in affected_ids
        }
        self._point(
            table, entry["schema"], list((dict(enumerate(parts)) | new_parts).values())
        )


class Warehouse:
    """A directory of tables on a file system shared by all executors."""

    def __init__(self, spark: SparkSession, root: str, log: str = "_releases") -> None:
        self.spark = spark
        self.root = Folder(spark, root).address
        self._log = Folder(spark, f"{self.root}/{log}")
        self._seen = 0

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Warehouse:
        """Create an empty warehouse in shared scratch space."""
        return cls(spark, scratch_folder(spark, purpose))

    def branch(self, name: str) -> Warehouse:
        """Open a separate release log that starts empty and is hidden from main log readers."""
        return type(self)(self.spark, self.root, f"_branches/{name}")

    def snapshot(self) -> Snapshot:
        """Return a snapshot of the latest release for consistent reads across tables."""
        return Snapshot(self.spark, self.root, self._latest()[1])

    def read(self, table: Table) -> DataFrame:
        """Read the latest committed version of a table."""
        return self.snapshot().read(table)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite a single table and commit."""
        with self.transaction() as txn:
            txn.replace(table, rows)

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction and commit it as one release if the block exits without an error.

        Raises:
            ConflictError: If another job has changed a table that the transaction read.
        """
        txn = Transaction(self.spark, self.root, self._latest()[1])
        yield txn
        if any(txn.changes.values()):
            self._publish(txn)

    def _latest(self) -> tuple[int, dict[str, Any]]:
        """Return the latest version and manifest. List the log once, then probe for newer ones."""
        version = self._seen or max(
            map(_parse_release_number, self._log.names()), default=0
        )
        while self._log.has(_release_filename(version + 1)):
            version += 1
        self._seen = version
        if not version:
            return 0, {"tables": {}, "marks": {}}
        return version, json.loads(self._log.read_text(_release_filename(version)))

    def _publish(self, txn: Transaction) -> None:
        """Commit the next release, rebasing and retrying if another job writes it first."""
        committed = False
        with _publish_lock:
            while not committed:
                version, release = self._latest()
                manifest_json = json.dumps(txn.applied_to(release))
                committed = self._log.create_text(
                    _release_filename(version + 1), manifest_json
                )


def _release_filename(version: int) -> str:
    return f"{version:010d}.json"


def _parse_release_number(name: str) -> int:
    return int(name.removesuffix(".json")) if name.endswith(".json") else 0
