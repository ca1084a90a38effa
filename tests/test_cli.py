"""Test the CLI end to end, from raw workbooks and CSV files to SQL query results."""

import pytest

from landledger.cli import main
from landledger.quality.warehouse_gate import FAILURES_PER_CITY
from landledger.schemas import MODEL_TABLES, Table
from landledger.sources.database import open_database
from landledger.streaming.monitoring import DAILY_INTAKE
from tests import worked_example as example
from tests.compare import collect_rows
from tests.delivery import (
    TRANSLATIONS,
    population_rows,
    update,
    make_workbook,
    write_files,
    write_table,
)


def run(*args, **options):
    flags = (f"--{name.replace('_', '-')}={value}" for name, value in options.items())
    return main([*args, *flags])


def format_csv(rows, *columns):
    lines = [columns, *([f'"{row[column]}"' for column in columns] for row in rows)]
    return "\n".join(map(",".join, lines))


@pytest.fixture(scope="module")
def raw(tmp_path_factory):
    """Write the worked example as raw input files and return their root directory."""
    root = tmp_path_factory.mktemp("raw")
    sheet = [
        list(example.COVERAGE_SHEET_ROWS[0]),
        *(list(row.values()) for row in example.COVERAGE_SHEET_ROWS),
    ]
    files = {
        "population/all.xlsx": make_workbook(
            {"Municípios": [["t"], ["h"], *example.POPULATION_CELLS]}
        ),
        "coverage/all.xlsx": make_workbook({"COVERAGE_11": sheet}),
        "folders.csv": format_csv(example.FOLDER_ROWS, "slug", "municipality", "state"),
        "translations.csv": format_csv(TRANSLATIONS, "class_name_en", "class_name_pt"),
    }
    write_files(
        root,
        files
        | {f"exports/{path}": text for path, text in example.EXPORT_FILES.items()},
    )
    return root


def assert_same_model(warehouse, expected):
    for table in MODEL_TABLES:
        assert collect_rows(warehouse.read(table)) == collect_rows(expected.read(table))


def test_build_from_raw_files_then_query_with_sql(
    raw, warehouse, example_warehouse, capsys
):
    exit_code = run(
        "build",
        warehouse=warehouse.root,
        population=raw / "population",
        coverage=raw / "coverage",
        exports=raw / "exports",
        city_folders=raw / "folders.csv",
        translations=raw / "translations.csv",
        population_rows=len(example.PLACES),
        coverage_rows=len(example.COVERAGE_SHEET_ROWS),
        anchor=example.ALFA,
        peers=4,
    )
    assert exit_code == 0 and "fact_transition" in capsys.readouterr().out
    assert_same_model(warehouse, example_warehouse)

    statement = """
        SELECT reason, pastagem_pct
        FROM quarantine_transitions JOIN pasture_share_by_period USING (geocode, period)
    """
    assert run("sql", statement, warehouse=warehouse.root) == 0
    assert "|unknown_origin|56.0" in capsys.readouterr().out


def test_stream_processes_available_input_files(example_dir, warehouse, tmp_path):
    inbox = tmp_path / "inbox"
    write_table(inbox / "1.parquet", "transition_rows", example.FLOWS)
    exit_code = run(
        "stream",
        "daily-intake",
        inbox=inbox,
        data=example_dir,
        warehouse=warehouse.root,
    )
    assert exit_code == 0
    assert collect_rows(warehouse.read(DAILY_INTAKE), "row_count") == [
        (len(example.FLOWS),)
    ]


def test_copy_to_database_requires_url(spark, example_warehouse):
    assert run("copy-to-database", warehouse=example_warehouse.root) == 1
    with open_database(spark) as database:
        assert (
            run("copy-to-database", warehouse=example_warehouse.root, url=database.url)
            == 0
        )
        assert database.number("SELECT count(*) FROM dim_municipality") == len(
            example.PLACES
        )


def test_query_writes_results_to_output_directory(spark, example_dir, tmp_path):
    output_dir = tmp_path / "peers"
    assert (
        run(
            "query",
            "population_peers",
            data=example_dir,
            output=output_dir,
            format="csv",
        )
        == 0
    )
    assert spark.read.csv(str(output_dir), header=True).count() == 6 * 5
