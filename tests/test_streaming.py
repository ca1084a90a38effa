"""Tests for streaming jobs across micro-batches: late data, duplicates, restarts and crashes."""

import os
from dataclasses import replace
from datetime import date, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from landledger.ingest.transitions import QUARANTINED_FILES
from landledger.model import SourceModel
from landledger.session import session_settings
from landledger.sources.file_tree import BATCH_SETTING
from landledger.streaming import watchers
from landledger.streaming.coverage import QUARANTINED_LATEST_COVERAGE
from landledger.streaming.job import StreamJob
from tests.compare import collect_rows
from tests.delivery import (
    DECADES,
    NEW_YEAR,
    make_transition_row,
    place,
    make_sheet_row,
    update,
    write_source_tables,
    write_files,
    write_table,
)

FIRST_DECADE = DECADES[0]


def get_day_timestamp(day):
    return NEW_YEAR + timedelta(days=day - 1)


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    bounds = {
        "rule_id": 1,
        "measure": "territory_area",
        "geocode": 1,
        "low_ha": 9,
        "high_ha": 11,
    }
    source_dir = write_source_tables(
        tmp_path_factory.mktemp("static"),
        municipalities=[place(1)],
        city_folders=[place(1) | {"slug": "alfa"}],
        coverage_sheet=[
            make_sheet_row(1, kind, {}) for kind in ("urban", "pasture", "cane")
        ],
        expectations=[bounds],
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield SourceModel(spark, source_dir)


@pytest.fixture
def inbox(tmp_path):
    (tmp_path / "inbox").mkdir()
    return tmp_path / "inbox"


@pytest.fixture
def deliver(model, inbox, warehouse):
    """Write rows to the inbox, process them with a new job instance, and return its output table."""
    file_ids = count()

    def run_job(job_factory, *rows, table="transition_rows"):
        write_table(inbox / f"{next(file_ids)}.parquet", table, list(rows))
        job = job_factory(str(inbox), model)
        job.catch_up(warehouse)
        return warehouse.read(job.table)

    return run_job


def test_deduplicates_row_redelivered_much_later(deliver):
    row = make_transition_row(1, FIRST_DECADE, "cane", "urban", 30)
    assert collect_rows(deliver(watchers.pasture_shares, row)) == [
        (1, FIRST_DECADE, None, 30, None)
    ]
    later_rows = [
        row | {"loaded_at": get_day_timestamp(300)},
        make_transition_row(1, FIRST_DECADE, "pasture", "urban", 10),
    ]
    assert collect_rows(deliver(watchers.pasture_shares, *later_rows)) == [
        (1, FIRST_DECADE, 10, 40, 25)
    ]


def test_alert_is_raised_cleared_and_raised_again(deliver):
    row = make_transition_row(1, FIRST_DECADE, "cane", "cane", 5)
    alerts = [
        collect_rows(deliver(watchers.area_alerts, row), "total_ha", "alert")
        for _ in range(3)
    ]
    assert alerts == [[(5, "too_small")], [], [(15, "too_large")]]


def test_late_row_can_move_completion_time_earlier(deliver):
    rows = [
        make_transition_row(
            1,
            decade,
            "cane",
            "cane",
            1,
            export_id=i,
            loaded_at=get_day_timestamp(10 + i),
        )
        for i, decade in enumerate(DECADES)
    ]
    job_factory = watchers.collection_progress
    assert collect_rows(deliver(job_factory, *rows[:3])) == [
        (1, 3, 3, get_day_timestamp(10), None)
    ]
    assert collect_rows(deliver(job_factory, *rows)) == [
        (1, 4, 4, get_day_timestamp(10), get_day_timestamp(13))
    ]
    assert collect_rows(
        deliver(job_factory, rows[3] | {"loaded_at": get_day_timestamp(1)})
    ) == [(1, 4, 4, get_day_timestamp(1), get_day_timestamp(12))]


def test_stale_update_does_not_overwrite_newer_value(deliver, warehouse):
    def apply_updates(*rows):
        latest_df = deliver(watchers.coverage_updates, *rows, table="coverage_updates")
        return collect_rows(latest_df, "area_ha", "deliveries")

    assert apply_updates(
        update(1, "urban", 2026, 5, day=9), update(7, "urban", 2026, 1)
    ) == [(5, 1)]
    assert apply_updates(update(1, "urban", 2026, 8, day=2)) == [(5, 2)]
    assert collect_rows(
        warehouse.read(QUARANTINED_LATEST_COVERAGE), "geocode", "area_ha"
    ) == [(7, 1)]


@pytest.mark.parametrize("moment", ["before publishing", "after publishing"])
@pytest.mark.parametrize(
    ("watch", "expected"),
    [
        (watchers.daily_intake, (date(2026, 1, 1), "SP", 3, 1, 7)),
        (watchers.pasture_shares, (1, FIRST_DECADE, 7, 7, 100)),
    ],
    ids=["totals in the table", "totals in the state store"],
)
def test_batch_is_applied_exactly_once_after_crash(deliver, watch, expected, moment):
    original_apply = StreamJob.apply

    def apply_and_crash(job, batch_df, batch_id, warehouse):
        def store(df, txn):
            job.store(df, txn)
            if moment == "before publishing":
                raise ConnectionError("made-up crash")

        original_apply(replace(job, store=store), batch_df, batch_id, warehouse)
        raise ConnectionError("made-up crash")

    deliver(watch, make_transition_row(1, FIRST_DECADE, "pasture", "urban", 1))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(StreamJob, "apply", apply_and_crash)
        deliver(watch, make_transition_row(1, FIRST_DECADE, "pasture", "urban", 2))
    later_row = make_transition_row(
        1, FIRST_DECADE, "pasture", "urban", 4, loaded_at=get_day_timestamp(60)
    )
    assert collect_rows(deliver(watch, later_row)) == [expected]


def test_files_are_staged_once_regardless_of_modification_time(model, inbox, warehouse):
    job = watchers.export_files(str(inbox), model)
    write_files(
        inbox, {"alfa/a.csv": "h\nSoja,Cana,1", "alfa/bad.csv": "h\nSoja,Cana,2\nSoja"}
    )
    job.catch_up(warehouse)
    write_files(inbox, {"alfa/late 1.csv": "h\nSoja,Cana,4"})
    os.utime(inbox / "alfa/late 1.csv", (10**9, 10**9))
    job.catch_up(warehouse)
    job.catch_up(warehouse)
    assert collect_rows(warehouse.read(job.table), "period", "area_ha") == [
        ("a", 1),
        ("late 1", 4),
    ]
    assert collect_rows(warehouse.read(QUARANTINED_FILES), "path") == [
        ("alfa/bad.csv",)
    ]


def test_backlog_is_batched_and_compacted_without_checkpoint_or_cache_leaks(
    model, inbox, warehouse, monkeypatch
):
    monkeypatch.setattr("landledger.sources.warehouse.MAX_APPENDS", 3)
    exports = {f"alfa/{i}.csv": f"h\nSoja,Cana,{i}" for i in range(8)}
    # The corrupted archive is synthetic test data.
    write_files(inbox, exports | {"alfa/backup.gz": b"\x1f\x8b\x08" + bytes(99)})
    spark = model.spark
    job = watchers.export_files(str(inbox), model)
    checkpoints_before = os.listdir(spark.conf.get("spark.checkpoint.dir"))
    spark.catalog.clearCache()
    with session_settings(spark, {BATCH_SETTING: "1"}):
        watchers.export_files(str(inbox), model).catch_up(warehouse)

    snapshot = warehouse.snapshot()
    assert collect_rows(snapshot.read(job.table), "area_ha") == [(i,) for i in range(8)]
    assert snapshot.marks[job.name] == 8 and len(snapshot.folders()) <= 4
    assert os.listdir(spark.conf.get("spark.checkpoint.dir")) == checkpoints_before
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()
