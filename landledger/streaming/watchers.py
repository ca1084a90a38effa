"""Factories that build each streaming job from an inbox directory and a model's static tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from landledger.model import SourceModel
from landledger.sources.file_tree import FileTree, create_file_stream_reader
from landledger.sources.tables import source_schema
from landledger.streaming import coverage, monitoring, transitions
from landledger.streaming.job import StreamJob

Watcher = Callable[[str, SourceModel], StreamJob]


def export_files(
    inbox: str, model: SourceModel, escaped: bool = False, archived: bool = False
) -> StreamJob:
    """Build a job that stages the CSV exports that collectors write to a directory tree.

    If ``archived`` is true, the inbox instead contains Parquet files with one row per export.
    """
    if archived:
        source = _read_inbox_stream("transition_files", inbox, model)
    else:
        source = FileTree(model.spark, inbox, escaped)
    return transitions.stage_files(
        source, model.sources["city_folders"], model.municipalities
    )


def pasture_shares(inbox: str, model: SourceModel) -> StreamJob:
    """Build a job that tracks pasture's share of new urban land in incoming transition rows."""
    return transitions.track_pasture_shares(
        _read_inbox_stream("transition_rows", inbox, model), model
    )


def area_alerts(inbox: str, model: SourceModel) -> StreamJob:
    """Build a job that alerts on exports whose total area is outside their territory bounds."""
    transitions_df = _read_inbox_stream("transition_rows", inbox, model)
    return monitoring.monitor_export_areas(
        transitions_df, model.sources["expectations"]
    )


def collection_progress(inbox: str, model: SourceModel) -> StreamJob:
    """Build a job that tracks the decades covered by incoming transition rows."""
    return monitoring.track_collection_progress(
        _read_inbox_stream("transition_rows", inbox, model), model.study
    )


def daily_intake(inbox: str, model: SourceModel) -> StreamJob:
    """Build a job that aggregates incoming transition rows by day and state."""
    return monitoring.aggregate_daily_intake(
        _read_inbox_stream("transition_rows", inbox, model), model.municipalities
    )


def coverage_updates(inbox: str, model: SourceModel) -> StreamJob:
    """Build a job that upserts the latest version of each incoming coverage record."""
    updates_df = _read_inbox_stream("coverage_updates", inbox, model)
    return coverage.upsert_latest_coverage(updates_df, model.municipalities)


def _read_inbox_stream(table_name: str, inbox: str, model: SourceModel) -> DataFrame:
    """Stream the Parquet files of a source table as they appear in the inbox."""
    return (
        create_file_stream_reader(model.spark)
        .schema(source_schema(table_name))
        .parquet(inbox)
    )


WATCHERS: dict[str, Watcher] = {
    "export-files": export_files,
    "pasture-shares": pasture_shares,
    "area-alerts": area_alerts,
    "collection-progress": collection_progress,
    "daily-intake": daily_intake,
    "coverage-updates": coverage_updates,
}
