"""Load transition exports, stored as ``<city folder>/<period>.csv``, into the staging table.

The files do not identify their city, so a manually maintained list maps each folder to a city.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.errors import LoadRefusedError
from landledger.functions.numbers import zero_if_null
from landledger.functions.text import top_folder
from landledger.operators.joins import lookup_join
from landledger.schemas import STAGING_TRANSITION, Table
from landledger.session import run_concurrently
from landledger.sources.exports import parse_lines, summarize_files
from landledger.sources.file_tree import tune_for_small_files
from landledger.sources.storage import materialize
from landledger.sources.warehouse import Transaction, Warehouse

log = logging.getLogger(__name__)

QUARANTINED_FILES = Table("quarantine_transition_files", key=("path",))
MISSING_FOLDERS = Table("missing_city_folders")

_MAX_NAMES_IN_MESSAGE = 10


@dataclass(frozen=True)
class Intake:
    """A batch of parsed export files and their validation results.

    Attributes:
        lines: Parsed lines from `parse_listed_lines`.
        files: Per-file validation results from `validate_files`.
        city_folders: The folder-to-city mapping.
    """

    lines: DataFrame
    files: DataFrame
    city_folders: DataFrame

    @property
    def rows(self) -> DataFrame:
        """The staging rows of the accepted files."""
        lines = lookup_join(self.lines, self._accepted, ["path"])
        return STAGING_TRANSITION.conform(
            lines.filter(F.col("position") > F.col("header"))
        )

    @property
    def slices(self) -> DataFrame:
        """The distinct ``geocode`` and ``period`` pairs in the staging rows."""
        return (
            self._accepted.filter(F.col("data_lines") > 0)
            .select("geocode", "period")
            .distinct()
        )

    @property
    def refused_files(self) -> DataFrame:
        """The ``path``, ``slug``, ``reason`` and ``bad_lines`` of each rejected file."""
        return self.files.filter("reason IS NOT NULL").select(
            "path", "slug", "reason", "bad_lines"
        )

    @property
    def missing_folders(self) -> DataFrame:
        """The listed cities that have no files."""
        return self.city_folders.join(
            self.files.select("slug").distinct(), "slug", "left_anti"
        )

    @property
    def _accepted(self) -> DataFrame:
        return self.files.filter("period IS NOT NULL AND reason IS NULL")


def resolve_folders(city_folders: DataFrame, municipalities: DataFrame) -> DataFrame:
    """Add each folder's count of municipality ``matches``, and its ``geocode`` if unambiguous."""
    geocode_lookup = municipalities.groupBy("municipality", "state").agg(
        F.count("*").alias("matches"),
        F.when(F.count("*") == 1, F.min("geocode")).alias("geocode"),
    )
    resolved = lookup_join(
        city_folders, geocode_lookup, ["municipality", "state"], "left"
    )
    return resolved.withColumn("matches", zero_if_null("matches"))


def unresolved_reason() -> Column:
    """Return the reason `resolve_folders` found no geocode, or null if it found one."""
    matches = F.col("matches")
    return F.when(matches == 0, "unknown_city").when(matches > 1, "ambiguous_city")


def parse_listed_lines(lines: DataFrame, city_folders: DataFrame) -> DataFrame:
    """Parse only the lines from folders listed in ``city_folders``."""
    with_slug = lines.withColumn("slug", top_folder(F.col("path")))
    return parse_lines(
        lookup_join(with_slug, city_folders.select("slug"), ["slug"], "left_semi")
    )


def validate_files(
    parsed: DataFrame, city_folders: DataFrame, municipalities: DataFrame
) -> DataFrame:
    """Summarize each file, adding its city and its rejection ``reason``, if any.

    An export is rejected if it has a malformed line or an area too large to store. Any file is
    rejected if its folder maps to an unknown or ambiguous city.
    """
    is_export = F.col("period").isNotNull()
    reason = (
        unresolved_reason()
        .when(is_export & (F.col("bad_lines") > 0), "bad_lines")
        .when(is_export & F.col("has_huge_area"), "area_too_large")
    )
    folders = resolve_folders(city_folders, municipalities)
    return lookup_join(summarize_files(parsed), folders, ["slug"]).withColumn(
        "reason", reason
    )


def validate_exports(
    lines: DataFrame, city_folders: DataFrame, municipalities: DataFrame
) -> Intake:
    """Parse and validate every file in the listed folders, and return a batch ready for staging.

    Files are parsed once and never collected into a single task: each file's validation result is
    aggregated from its lines, then joined back to them.
    """
    with tune_for_small_files(lines.sparkSession):
        parsed = materialize(parse_listed_lines(lines, city_folders), "export-lines")
    files = materialize(
        validate_files(parsed, city_folders, municipalities), "export-files"
    )
    return Intake(parsed, files, city_folders)


def load_transitions(batch: Intake, warehouse: Warehouse, strict: bool = False) -> int:
    """Atomically replace the transition staging table and return its row count.

    Raises:
        LoadRefusedError: If ``strict`` is set and any file was rejected. The staging table is
            left unchanged, and the quarantine table lists every rejected file.
    """
    if strict and (paths := _format_sample_values(batch.refused_files, "path")):
        warehouse.replace(QUARANTINED_FILES, batch.refused_files)
        raise LoadRefusedError(
            f"refused files, all listed in {QUARANTINED_FILES.name}: {paths}"
        )
    with warehouse.transaction() as txn:
        txn.replace_all(
            {
                STAGING_TRANSITION: batch.rows,
                QUARANTINED_FILES: batch.refused_files,
                MISSING_FOLDERS: batch.missing_folders,
            }
        )
    if slugs := _format_sample_values(txn.read(MISSING_FOLDERS), "slug"):
        log.warning(
            "cities without exports, all listed in %s: %s", MISSING_FOLDERS.name, slugs
        )
    row_count = txn.read(STAGING_TRANSITION).count()
    log.info("loaded %d rows into %s", row_count, STAGING_TRANSITION.name)
    return row_count


def upsert_slices(batch: Intake, txn: Transaction) -> None:
    """Upsert accepted exports into staging by city and period, and update the quarantine table."""
    run_concurrently(
        txn.spark,
        lambda: txn.upsert(STAGING_TRANSITION, batch.rows, instead_of=batch.slices),
        lambda: txn.upsert(
            QUARANTINED_FILES, batch.refused_files, batch.files.select("path")
        ),
    )


def merge_transitions(batch: Intake, warehouse: Warehouse) -> DataFrame:
    """Run `upsert_slices` in a transaction and return a merge report.

    Returns:
        One row per stored slice, with the ``action`` taken, the previous row count
        (``old_rows``), and the ``row_count`` and ``area_ha`` read back after the merge.
    """
    with warehouse.transaction() as txn:
        txn.declare(STAGING_TRANSITION)
        before = txn.read(STAGING_TRANSITION)
        upsert_slices(batch, txn)
    return _build_merge_report(before, txn.read(STAGING_TRANSITION), batch.slices)


def _build_merge_report(
    before: DataFrame, after: DataFrame, incoming_slices: DataFrame
) -> DataFrame:
    key = list(STAGING_TRANSITION.slice_key)
    action = (
        F.when(F.col("offered").isNull(), "kept")
        .when(F.col("old_rows").isNull(), "added")
        .otherwise("replaced")
    )
    return (
        compute_slice_totals(after)
        .join(before.groupBy(key).agg(F.count("*").alias("old_rows")), key, "left")
        .join(incoming_slices.withColumn("offered", F.lit(True)), key, "left")
        .withColumns({"action": action, "old_rows": zero_if_null("old_rows")})
        .select(*key, "action", "old_rows", "row_count", "area_ha")
    )


def compute_slice_totals(staging: DataFrame) -> DataFrame:
    """Return the staged ``row_count`` and total ``area_ha`` for each city and period."""
    slices = staging.groupBy(*STAGING_TRANSITION.slice_key)
    return slices.agg(
        F.count("*").alias("row_count"), F.sum("area_ha").alias("area_ha")
    )


def _format_sample_values(df: DataFrame, column: str) -> str:
    """Format a column's first few sorted values for a message, or return "" if there are none."""
    names = [
        row[0]
        for row in df.select(column).orderBy(column).take(_MAX_NAMES_IN_MESSAGE + 1)
    ]
    return ", ".join(
        names[:_MAX_NAMES_IN_MESSAGE] + ["..."] * (len(names) > _MAX_NAMES_IN_MESSAGE)
    )
