"""Test streaming ingestion of exports stored as archive rows, using synthetic files."""

from datetime import timedelta

import pytest

from landledger.ingest.transitions import QUARANTINED_FILES
from landledger.model import SourceModel
from landledger.sources.tables import create_literal_df, source_schema
from landledger.streaming import watchers
from tests.compare import collect_rows
from tests.delivery import NEW_YEAR


def write(spark, table, rows, output_dir):
    create_literal_df(spark, rows, source_schema(table)).coalesce(1).write.parquet(
        output_dir, mode="append"
    )


def make_export_file(stem, area, day_offset=0):
    return (
        f"alfa/{stem}.csv",
        f"1985,1995,ha\nSoja,Cana,{area}\n",
        NEW_YEAR + timedelta(days=day_offset),
    )


@pytest.fixture
def folder(spark, tmp_path):
    tables = {
        "municipalities": (1, "Alfa", "SP", 10),
        "city_folders": ("alfa", "Alfa", "SP"),
    }
    for table, row in tables.items():
        write(spark, table, [row], f"{tmp_path}/{table}.parquet")
    (tmp_path / "inbox").mkdir()
    return tmp_path


def test_deduplicates_paths_across_restarts_and_quarantines_bad_files(
    spark, folder, warehouse
):
    model = SourceModel(spark, str(folder))
    inbox = f"{folder}/inbox"
    first_batch = [
        make_export_file("a", 1),
        make_export_file("a", 1),
        make_export_file("bad", "much"),
    ]
    for batch in (
        first_batch,
        [make_export_file("a", 5, 1), make_export_file("b", 2, 1)],
    ):
        write(spark, "transition_files", batch, inbox)
        job = watchers.export_files(inbox, model, archived=True)
        job.catch_up(warehouse)
    assert collect_rows(warehouse.read(job.table), "period", "area_ha") == [
        ("a", 1),
        ("b", 2),
    ]
    quarantined = collect_rows(warehouse.read(QUARANTINED_FILES), "path", "reason")
    assert quarantined == [("alfa/bad.csv", "bad_lines")]
