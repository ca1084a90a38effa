"""Streaming jobs that stage incoming transition exports and update pasture shares."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.analysis.origins import pasture_area_aggregates, with_pasture_percent
from landledger.functions.classes import is_new_urban
from landledger.functions.text import export_period
from landledger.ingest.transitions import (
    QUARANTINED_FILES,
    Intake,
    validate_files,
    parse_listed_lines,
)
from landledger.model import LandModel, filter_known_labels
from landledger.operators.reshape import first_per_key
from landledger.schemas import AREA_TYPE, PERCENT_TYPE, STAGING_TRANSITION, Table
from landledger.session import run_concurrently
from landledger.sources.file_tree import FileTree, read_archive_lines, with_positions
from landledger.sources.storage import cached, materialize
from landledger.sources.warehouse import Transaction
from landledger.streaming.job import StreamJob, deduplicate_stream

PASTURE_SHARES = Table(
    "live_pasture_shares",
    {
        "geocode": "bigint",
        "period": "string",
        "pastagem_ha": AREA_TYPE,
        "total_ha": AREA_TYPE,
        "pastagem_pct": PERCENT_TYPE,
    },
    optional=("pastagem_ha", "pastagem_pct"),
    key=("geocode", "period"),
    streamed=True,
)

RECEIVED_FILES = Table("received_export_files", {"path": "string"}, streamed=True)


def _register_new_files(archive_df: DataFrame, txn: Transaction) -> DataFrame:
    """Record and return a batch's new exports, deduplicated by path as in a directory tree."""
    txn.declare(RECEIVED_FILES)
    exports_df = archive_df.filter(export_period(F.col("path")).isNotNull())
    new_files_df = exports_df.join(
        txn.read(RECEIVED_FILES).hint("shuffle_hash"), "path", "left_anti"
    )
    txn.append(RECEIVED_FILES, new_files_df.select("path").distinct())
    return first_per_key(new_files_df, ["path"], ["modified_at"])


def stage_files(
    source: FileTree | DataFrame,
    city_folders_df: DataFrame,
    municipalities_df: DataFrame,
) -> StreamJob:
    """Append each new file in a directory tree to the staging table, or quarantine it.

    A file never spans batches, so it is validated with the same rules as in a full load.

    Args:
        source: The directory tree, or a stream of its files with ``path``, ``content`` and
            ``modified_at`` columns. Spark lists the entire tree on every start, so prefer the
            stream when there are very many files.
        city_folders_df: The city folder lookup table.
        municipalities_df: The municipalities that the folders refer to.
    """
    is_tree = isinstance(source, FileTree)

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        lines_df = (
            with_positions(batch_df)
            if is_tree
            else read_archive_lines(_register_new_files(batch_df, txn))
        )
        with (
            cached(parse_listed_lines(lines_df, city_folders_df)) as parsed_df,
            cached(
                validate_files(parsed_df, city_folders_df, municipalities_df)
            ) as files_df,
        ):
            export_batch = Intake(parsed_df, files_df, city_folders_df)
            run_concurrently(
                txn.spark,
                lambda: txn.append(STAGING_TRANSITION, export_batch.rows),
                lambda: txn.upsert(QUARANTINED_FILES, export_batch.refused_files),
            )

    stream_df = source.line_stream() if is_tree else source
    return StreamJob("stage_files", stream_df, write_batch, STAGING_TRANSITION)


def track_pasture_shares(transitions_df: DataFrame, model: LandModel) -> StreamJob:
    """Incrementally update pasture's share of new urban land, ignoring duplicate rows.

    Deduplication state holds only rows for new urban land, and the join to the municipality table
    happens after aggregation.
    """
    legend_df = materialize(model.legend, "legend")
    new_urban_df = filter_known_labels(
        transitions_df.filter(is_new_urban(model.study)), legend_df
    )
    deduped_df = deduplicate_stream(new_urban_df.drop("loaded_at"))
    totals_df = deduped_df.groupBy(*PASTURE_SHARES.key).agg(
        *pasture_area_aggregates(model.study)
    )

    def write_batch(batch_df: DataFrame, txn: Transaction) -> None:
        matched_df = batch_df.join(model.municipalities, "geocode", "left_semi")
        txn.upsert(PASTURE_SHARES, with_pasture_percent(matched_df))

    return StreamJob(
        "pasture_shares", totals_df, write_batch, PASTURE_SHARES, aggregated=True
    )
