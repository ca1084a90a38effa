"""Command-line interface with one subcommand per job. See ``python -m landledger --help``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from landledger.catalog import QUERIES
from landledger.errors import LandLedgerError, LoadRefusedError, SettingError
from landledger.ingest import coverage, population, transitions, workbooks
from landledger.model import SourceModel
from landledger.plans import (
    build,
    database_copy,
    dimensions,
    facts,
    refresh,
    updates,
    views,
)
from landledger.quality import gate, warehouse_gate
from landledger.schemas import (
    DIM_MUNICIPALITY,
    STAGING_COVERAGE,
    STAGING_POPULATION,
    STAGING_TRANSITION,
    Table,
)
from landledger.session import get_session
from landledger.sources.database import URL_SETTING, Database
from landledger.sources.file_tree import (
    FileTree,
    read_archive_lines,
    tune_for_small_files,
)
from landledger.sources.tables import read_source
from landledger.sources.warehouse import Warehouse
from landledger.streaming.watchers import WATCHERS
from landledger.study import DEFAULT_STUDY, Study

log = logging.getLogger(__name__)

_MAX_DISPLAY_ROWS = 50
_SHEETS_HELP = "a .parquet table of sheet rows, or a folder of .xlsx workbooks"
_EXPORTS_HELP = (
    "a folder tree of <city folder>/<period>.csv files, or a .parquet archive of it"
)
_LIST_HELP = "a .csv or .parquet list of "


class Commands:
    """Subcommand handlers that run on a SparkSession with the parsed ``options``."""

    def __init__(self, spark: SparkSession, options: Namespace) -> None:
        self.spark = spark
        self.options = options
        self.study = Study(
            anchor=options.anchor,
            peer_count=options.peers,
            first_year=options.first_year,
            last_year=options.last_year,
        )

    @property
    def warehouse(self) -> Warehouse:
        """The warehouse specified by ``--warehouse``."""
        return Warehouse(self.spark, self.options.warehouse)

    def ingest_population(self) -> None:
        """Replace the population staging table."""
        sheet_df, quarantine_tables = self._population_sheet()
        row_count = population.load_population(
            sheet_df,
            self.warehouse,
            state=self.options.state,
            expected_rows=self.options.expected_rows,
            set_aside=quarantine_tables,
        )
        print(f"{row_count} population rows loaded")

    def ingest_coverage(self) -> None:
        """Replace the coverage staging table."""
        sheet_df, quarantine_tables = self._coverage_sheet()
        row_count = coverage.load_coverage(
            sheet_df,
            self.warehouse,
            self.study,
            state=self.options.state,
            cities=self.options.city,
            expected_rows=self.options.expected_rows,
            set_aside=quarantine_tables,
        )
        print(f"{row_count} coverage rows loaded")

    def ingest_transitions(self) -> None:
        """Replace the transition staging table. The municipality dimension must be loaded."""
        row_count = transitions.load_transitions(
            self._intake(), self.warehouse, self.options.strict
        )
        print(f"{row_count} transition rows loaded")

    def merge_transitions(self) -> None:
        """Merge new exports into staging, replacing rows with the same city and period."""
        report_df = transitions.merge_transitions(self._intake(), self.warehouse)
        report_df.groupBy("action").count().show()

    def build(self) -> None:
        """Rebuild staging, dimensions and facts from the raw files, and publish them together."""
        population_df, population_quarantine = self._population_sheet()
        coverage_df, coverage_quarantine = self._coverage_sheet()
        inputs = build.BuildInputs(
            population_sheet=population_df,
            coverage_sheet=coverage_df,
            export_lines=self._export_lines(),
            city_folders=self._source("city_folders", self.options.city_folders),
            class_translations=self._source(
                "class_translations", self.options.translations
            ),
            expected_population_rows=self.options.population_rows,
            expected_coverage_rows=self.options.coverage_rows,
            set_aside=population_quarantine | coverage_quarantine,
        )
        build.build(inputs, self.warehouse, self.study, self.options.resume)
        build.summarize_tables(self.warehouse.snapshot()).show(truncate=False)

    def load_facts(self) -> None:
        """Reload both fact tables from the staging tables, adding any new classes."""
        translations_df = self._source("class_translations", self.options.translations)
        with self.warehouse.transaction() as txn:
            dimensions.insert_new_classes(
                txn.read(STAGING_COVERAGE), translations_df, txn
            )
            facts.load_coverage_facts(txn.read(STAGING_COVERAGE), txn)
            facts.load_transition_facts(txn.read(STAGING_TRANSITION), txn)

    def update_population(self) -> None:
        """Update the municipality dimension from staged population and rebuild comparison groups."""
        with self.warehouse.transaction() as txn:
            municipalities_df = dimensions.deduplicate_municipalities(
                txn.read(STAGING_POPULATION)
            )
            if self.options.insert_only:
                dimensions.insert_new_municipalities(municipalities_df, txn)
                dimensions.write_comparison_groups(txn, self.study)
            else:
                dimensions.refresh_comparison_groups(municipalities_df, txn, self.study)
            dimensions.flag_comparison_group(txn, self.study)

    def update_coverage(self) -> None:
        """Upsert or append coverage updates into the fact table."""
        updates_df = self._source("coverage_updates", self.options.updates)
        translations_df = self._source("class_translations", self.options.translations)
        apply_updates = (
            updates.append_coverage
            if self.options.append_only
            else updates.upsert_coverage
        )
        with self.warehouse.transaction() as txn:
            apply_updates(updates_df, translations_df, txn)

    def refresh(self) -> None:
        """Apply coverage updates and new exports to the fact tables, and report changed views."""
        views.publish_views(self.warehouse.snapshot(), self.study)
        previous_views = views.get_published_views(self.spark)
        updates_df = self._source("coverage_updates", self.options.updates)
        translations_df = self._source("class_translations", self.options.translations)
        refresh.refresh(
            self.warehouse, translations_df, updates_df, self._intake(), self.study
        )
        changes_df = refresh.changed_answers(
            previous_views, views.get_published_views(self.spark)
        )
        self._deliver(changes_df.filter("added_rows + removed_rows + changed_rows > 0"))

    def check_warehouse(self) -> None:
        """Validate the warehouse tables and record the result. Fails unless all checks pass."""
        rules_df = self._source("expectations", self.options.expectations)
        warehouse_gate.check_warehouse(self.warehouse, rules_df, self.study)
        failures_df = self.warehouse.read(warehouse_gate.FAILURES_PER_CITY).filter(
            "failures > 0"
        )
        failures_df.show(_MAX_DISPLAY_ROWS, truncate=False)
        warehouse_gate.require_gate_passed(self.warehouse.snapshot())

    def quality_gate(self) -> None:
        """Run every blocking check on a folder of source tables. Fails unless all pass."""
        reports = Warehouse(self.spark, self.options.reports)
        gate_passed = gate.run_gate(
            SourceModel(self.spark, self.options.data, self.study), reports
        )
        reports.read(gate.GATE_SUMMARY).show(truncate=False)
        if not gate_passed:
            raise LoadRefusedError(
                f"not publishable; the failing rows are in {reports.root}"
            )

    def copy_to_database(self) -> None:
        """Replace a SQL database's copy of the dimensions, the facts and the dashboard's views."""
        url = self.options.url or self.spark.conf.get(URL_SETTING, None)
        if not url:
            raise SettingError(f"pass --url or set {URL_SETTING}")
        snapshot = self.warehouse.snapshot()
        database = Database(self.spark, url)
        database_copy.copy_warehouse(
            snapshot, database, self.study, self.options.only_if_checked
        )

    def stream(self) -> None:
        """Run a streaming job that updates a table as files arrive in a directory."""
        model = SourceModel(self.spark, self.options.data, self.study)
        job = WATCHERS[self.options.job](self.options.inbox, model)
        with tune_for_small_files(self.spark):
            job.start(self.warehouse, self.options.every).awaitTermination()

    def sql(self) -> None:
        """Run a SQL statement against the warehouse tables and analysis views."""
        views.publish_tables_and_views(self.warehouse.snapshot(), self.study)
        self._deliver(self.spark.sql(self.options.statement))

    def query(self) -> None:
        """Run a built-in query on a folder of source tables with the default study."""
        self._deliver(QUERIES[self.options.name](self.spark, self.options.data))

    def _source(self, name: str, path: str) -> DataFrame:
        return read_source(self.spark, name, path, self.study)

    def _population_sheet(self) -> tuple[DataFrame, dict[Table, DataFrame]]:
        path = self.options.population
        if _is_parquet(path):
            return self._source("population_sheet", path), {}
        return workbooks.read_population_sheets(FileTree(self.spark, path))

    def _coverage_sheet(self) -> tuple[DataFrame, dict[Table, DataFrame]]:
        path = self.options.coverage
        if _is_parquet(path):
            return self._source("coverage_sheet", path), {}
        return workbooks.read_coverage_sheets(FileTree(self.spark, path), self.study)

    def _export_lines(self) -> DataFrame:
        path = self.options.exports
        if _is_parquet(path):
            return read_archive_lines(self._source("transition_files", path))
        return FileTree(self.spark, path).lines()

    def _intake(self) -> transitions.Intake:
        folders_df = self._source("city_folders", self.options.city_folders)
        municipalities_df = self.warehouse.read(DIM_MUNICIPALITY)
        return transitions.validate_exports(
            self._export_lines(), folders_df, municipalities_df
        )

    def _deliver(self, result_df: DataFrame) -> None:
        if self.options.output:
            result_df.write.save(
                self.options.output, self.options.format, header=True, escape='"'
            )
        else:
            result_df.show(_MAX_DISPLAY_ROWS, truncate=False)


def _is_parquet(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")


_ARGUMENTS = {
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "job": {"choices": sorted(WATCHERS)},
    "statement": {"help": "Spark SQL"},
    "--warehouse": {"required": True, "help": "the warehouse's folder"},
    "--data": {
        "required": True,
        "help": "a folder with each source table as <name>.parquet",
    },
    "--population": {"required": True, "help": _SHEETS_HELP},
    "--coverage": {"required": True, "help": _SHEETS_HELP},
    "--exports": {"required": True, "help": _EXPORTS_HELP},
    "--city-folders": {
        "required": True,
        "help": _LIST_HELP + "slug, municipality, state",
    },
    "--translations": {
        "required": True,
        "help": _LIST_HELP + "class_name_en, class_name_pt",
    },
    "--updates": {
        "required": True,
        "help": "a .parquet table of later coverage figures",
    },
    "--reports": {
        "required": True,
        "help": "the folder for the failing rows and the verdict",
    },
    "--expectations": {"required": True, "help": _LIST_HELP + "rules for the checks"},
    "--inbox": {"required": True, "help": "the folder to watch"},
    "--state": {"help": "load only this state, spelled as the sheet spells it"},
    "--city": {"action": "append", "help": "load only this city; may be repeated"},
    "--expected-rows": {
        "type": int,
        "help": "refuse the load if the row count differs",
    },
    "--population-rows": {
        "type": int,
        "help": "refuse the build unless so many places load",
    },
    "--coverage-rows": {
        "type": int,
        "help": "refuse the build unless the sheets are this long",
    },
    "--strict": {
        "action": "store_true",
        "help": "change nothing if any file is refused",
    },
    "--resume": {"action": "store_true", "help": "continue a build that stopped"},
    "--insert-only": {
        "action": "store_true",
        "help": "leave stored municipalities as they are",
    },
    "--append-only": {
        "action": "store_true",
        "help": "refuse batches that touch stored facts",
    },
    "--only-if-checked": {
        "action": "store_true",
        "help": "refuse unless check-warehouse passed",
    },
    "--url": {"help": f"the JDBC address; by default the setting {URL_SETTING}"},
    "--every": {
        "help": "keep running at an interval like '1 minute' instead of catching up once"
    },
    "--output": {
        "help": f"a new folder for the result; by default {_MAX_DISPLAY_ROWS} rows are shown"
    },
    "--format": {"choices": ["parquet", "csv", "json"], "default": "parquet"},
    "--anchor": {"type": int, "help": "geocode of the city being studied"},
    "--peers": {"type": int, "help": "how many peers join each anchor"},
    "--first-year": {"type": int, "help": "the first mapped year"},
    "--last-year": {"type": int, "help": "the last mapped year"},
}
_YEARS = "--first-year --last-year"
_COMMANDS: dict[Callable[[Commands], None], str] = {
    Commands.build: (
        "--warehouse --population --coverage --exports --city-folders --translations "
        f"--population-rows --coverage-rows --anchor --peers {_YEARS} --resume"
    ),
    Commands.ingest_population: "--warehouse --population --state --expected-rows",
    Commands.ingest_coverage: f"--warehouse --coverage --state --city --expected-rows {_YEARS}",
    Commands.ingest_transitions: "--warehouse --exports --city-folders --strict",
    Commands.merge_transitions: "--warehouse --exports --city-folders",
    Commands.load_facts: "--warehouse --translations",
    Commands.update_population: "--warehouse --insert-only --anchor --peers",
    Commands.update_coverage: "--warehouse --updates --translations --append-only",
    Commands.refresh: (
        "--warehouse --updates --exports --city-folders --translations --peers --output --format"
    ),
    Commands.quality_gate: f"--data --reports {_YEARS}",
    Commands.check_warehouse: f"--warehouse --expectations {_YEARS}",
    Commands.copy_to_database: f"--warehouse --url --only-if-checked --peers {_YEARS}",
    Commands.stream: f"job --inbox --warehouse --data --every {_YEARS}",
    Commands.sql: f"statement --warehouse --output --format --anchor --peers {_YEARS}",
    Commands.query: "name --data --output --format",
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="landledger", description="Land-cover change analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, arguments in _COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for argument in arguments.split():
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        subparser.set_defaults(
            run=handler,
            anchor=DEFAULT_STUDY.anchor,
            peers=DEFAULT_STUDY.peer_count,
            first_year=DEFAULT_STUDY.first_year,
            last_year=DEFAULT_STUDY.last_year,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return 0 on success, or 1 if it raises a `LandLedgerError`."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    try:
        options.run(Commands(get_session(), options))
    except LandLedgerError as error:
        log.error("%s", error)
        return 1
    return 0
